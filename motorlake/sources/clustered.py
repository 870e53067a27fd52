"""Storing a table so that filters on either of two columns read little of it.

Both columns are cut into equally full steps, and the binary digits of a row's
two steps are taken in turn for one sort key.  Rows near each other in both
columns then lie in the same few files, whose smallest and largest values let
Spark pass over the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Binary digits of each column's step.
DIGITS = 6
#: Rows of a file, and the fewest files.
FILE_ROWS, MIN_FILES = 1_000_000, 64


def _step(column: Column, cuts: list) -> Column:
    """How many of the ascending ``cuts`` are at or below the value; 0 for NULL."""
    if not cuts:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= column)), F.lit(0)) * column.isNotNull().cast("int")


def interleaved(a: Column, b: Column, digits: int = DIGITS) -> Column:
    """One number from the binary digits of two, taken in turn."""
    key = F.lit(0)
    for i in range(digits):
        for j, step in enumerate((b, a)):
            key = key + F.shiftleft(F.shiftright(step, i).bitwiseAND(F.lit(1)), 2 * i + j)
    return key


def write_clustered(table: DataFrame, path: str, first: str, second: str, files: int | None = None) -> None:
    """Store ``table`` at ``path``, arranged by both columns together.  All rows are kept, also those with NULLs."""
    numbers = [F.col(first).cast("double"), F.col(second).cast("double")]
    shares = [i / (1 << DIGITS) for i in range(1, 1 << DIGITS)]
    found = table.agg(F.count("*"), *(F.percentile_approx(n, shares, 10_000) for n in numbers)).first()
    files = files or max(MIN_FILES, found[0] // FILE_ROWS)
    steps = [_step(n, sorted(set(cuts or []))) for n, cuts in zip(numbers, found[1:])]
    spread = F.xxhash64(*table.columns)  # many rows with the same key still fill several files
    keyed = table.withColumn("_key", interleaved(*steps)).withColumn("_spread", spread)
    ordered = keyed.repartitionByRange(files, "_key", "_spread").sortWithinPartitions("_key", first, second)
    ordered.drop("_key", "_spread").write.parquet(path)
