"""Which columns determine others, apart from some faulty rows.

A set of columns determines another column if few rows would have to go for
rows equal in the set to be equal in the other column too.  Adding columns to a
set never makes it worse, so sets are tried from both ends: where a small one
determines a column, larger ones around it aren't counted, and where a large one
fails to, no part of it is.  Most sets of middle size, which have by far the
most groups, are settled that way.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.operators.components import ensure_checkpoint_folder

VEHICLE_COLUMNS = ("body_type", "brand", "condition", "engine_capacity", "fuel_type", "man_year", "model", "transmission", "trim_edition")


def _kept_rows(rows: DataFrame, columns: Sequence[str], wanted: set[tuple[tuple[int, ...], int]]) -> dict[tuple[tuple[int, ...], int], int]:
    """For each ``(set, other)`` how many rows can stay: per group of the set, those with the other column's most frequent value."""
    dependents: dict[tuple[int, ...], list[int]] = {}
    for chosen, other in wanted:
        dependents.setdefault(tuple(sorted((*chosen, other))), []).append(other)
    # Spark numbers a grouping by a binary digit for each column that isn't in it.
    number = {both: sum(1 << (len(columns) - 1 - i) for i in range(len(columns)) if i not in both) for both in dependents}
    others = F.create_map(*(F.lit(x) for both, n in number.items() for x in (n, dependents[both])))
    groups = rows.groupingSets([[columns[i] for i in both] for both in dependents], *columns)
    groups = groups.agg(F.sum("n").alias("n"), F.grouping_id().cast("int").alias("grouping"))
    each = groups.withColumn("other", F.explode(F.element_at(others, F.col("grouping"))))
    rest = [F.when(F.col("other") != i, F.col(c)).alias(c) for i, c in enumerate(columns)]
    most = each.select("grouping", "other", "n", *rest).groupBy("grouping", "other", *columns).agg(F.max("n").alias("n"))
    kept = most.groupBy("grouping", "other").agg(F.sum("n").alias("n")).collect()
    of = {n: both for both, n in number.items()}
    return {(tuple(i for i in of[r.grouping] if i != r.other), r.other): r.n for r in kept}


def column_dependencies(rows: DataFrame, columns: Sequence[str] = VEHICLE_COLUMNS, max_error: str = "0.1") -> DataFrame:
    """One row per set of ``columns`` and column it determines: ``determinants, dependent, violations``.

    ``violations`` is the least number of rows to remove, at most ``max_error``
    of all.  Sets of which a part already determines the column are left out.
    NULL equals NULL.  Rows are first counted by their values, and each size of
    set is one more aggregation of these counts, if any set of it is still open.
    The result and the driver hold at most one row per set and column, whatever
    the table's size.
    """
    spark, columns, error = rows.sparkSession, sorted(columns), Fraction(max_error)
    ensure_checkpoint_folder(spark)
    counted = rows.groupBy(*columns).agg(F.count("*").alias("n")).checkpoint()
    total = counted.agg(F.sum("n")).first()[0] or 0
    counted_sets: dict[tuple[tuple[int, ...], int], int] = {}

    def determines(violations: int) -> bool:
        return violations <= error * total

    def settled(chosen: tuple[int, ...], other: int) -> bool:
        """Whether a part of the set determines the column, or a larger set doesn't."""
        return any(
            o == other and (set(tried) < set(chosen) if determines(n) else set(tried) > set(chosen))
            for (tried, o), n in counted_sets.items()
        )

    sizes = sorted(range(1, len(columns)), key=lambda size: (min(size, len(columns) - size), -size))
    for size in sizes if total else ():
        sets = combinations(range(len(columns)), size)
        wanted = {(s, other) for s in sets for other in range(len(columns)) if other not in s and not settled(s, other)}
        if wanted:
            counted_sets |= {pair: total - n for pair, n in _kept_rows(counted, columns, wanted).items()}
    found = {(s, other): n for (s, other), n in counted_sets.items() if determines(n) and not settled(s, other)}
    result = [(",".join(columns[i] for i in chosen), columns[other], n) for (chosen, other), n in found.items()]
    return spark.createDataFrame(result, "determinants string, dependent string, violations bigint")
