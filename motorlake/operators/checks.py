"""Data checks: each returns its offending rows or a report of counts.

A check passes when it finds nothing.  Row checks (``not_null``,
``accepted_range``) of one table are evaluated together in a single
aggregate, whatever their number; each ``unique`` check adds one aggregation
keyed by its column, which also answers ``not_null`` of that column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_RANGE = "accepted_range"
CHECK_NAMES = (NOT_NULL, UNIQUE, ACCEPTED_RANGE)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_layer", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

# The lineage checks that every layer runs.
LINEAGE_CHECKS = (("_load_id", NOT_NULL), ("_row_id", NOT_NULL), ("_row_id", UNIQUE))
# Mandatory business columns of the clean table.
REQUIRED_FIELDS = ("area", "brand", "model", "man_year", "listing_title", "url")
# Declared inclusive bounds of the numeric clean columns; None is unbounded.
RANGE_BOUNDS = (
    ("man_year", 1900, 2025),
    ("reg_year", 1900, 2025),
    ("km_run", 0, 1_000_000),
    ("price", 0, 10_000_000),
    ("views", 0, None),
    ("vehicle_age_years", 0, 125),
)


@dataclass(frozen=True)
class Check:
    """One declared check of one column."""

    column_name: str
    check_name: str
    min_value: float | None = None
    max_value: float | None = None
    key: object = None

    def __post_init__(self) -> None:
        if self.check_name not in CHECK_NAMES:
            raise ValueError(f"unknown check {self.check_name!r}")


def out_of_range(c: Column, lo: float | None, hi: float | None) -> Column:
    """True for a non-NULL value outside the inclusive bounds."""
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return c.isNotNull() & cond


def row_failure(check: Check) -> Column:
    """Predicate of an offending row for a row-level check."""
    c = F.col(check.column_name)
    if check.check_name == NOT_NULL:
        return c.isNull()
    if check.check_name == ACCEPTED_RANGE:
        return out_of_range(c, check.min_value, check.max_value)
    raise ValueError(f"{check.check_name} is not a row check")


def check_not_null(df: DataFrame, column: str, keep: Sequence[str] = ("_load_id", "_row_id")) -> DataFrame:
    """Rows whose ``column`` is NULL; empty text passes."""
    return df.where(F.col(column).isNull()).select(*keep)


def check_unique(df: DataFrame, column: str, with_null: bool = False) -> DataFrame:
    """Each non-NULL value seen in two or more rows, with its row count.

    The failure count of the check is the number of rows returned (values),
    not the number of surplus rows.  ``with_null`` adds a row for NULL if any
    row has it, be it only one.
    """
    rows = df if with_null else df.where(F.col(column).isNotNull())
    counts = rows.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
    repeated = F.col("occurrences") > 1
    return counts.where(repeated | F.col("value").isNull() if with_null else repeated)


def check_range(df: DataFrame, bounds: Iterable[tuple[str, float | None, float | None]] = RANGE_BOUNDS) -> DataFrame:
    """Per bounded column: rows with a non-NULL value outside the bounds."""
    bounds = list(bounds)
    counts = df.agg(
        *[F.count_if(out_of_range(F.col(c), lo, hi)).alias(f"f{i}") for i, (c, lo, hi) in enumerate(bounds)]
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(lo).cast("bigint").alias("min_value"),
            F.lit(hi).cast("bigint").alias("max_value"),
            F.col(f"f{i}").cast("bigint").alias("failures"),
        )
        for i, (c, lo, hi) in enumerate(bounds)
    ]
    return counts.select(F.inline(F.array(*rows))).withColumn("status", status(F.col("failures")))


def check_required_fields(df: DataFrame, columns: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """NULL count of each mandatory column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"f{i}") for i, c in enumerate(columns)])
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"f{i}").cast("bigint").alias("failures"))
        for i, c in enumerate(columns)
    ]
    return counts.select(F.inline(F.array(*rows))).withColumn("status", status(F.col("failures")))


def status(failures: Column, enabled: Column | None = None) -> Column:
    """'pass' for zero failures; otherwise 'fail', or 'warn' when disabled."""
    bad = F.lit("fail") if enabled is None else F.when(enabled, F.lit("fail")).otherwise(F.lit("warn"))
    return F.when(failures == 0, F.lit("pass")).otherwise(bad)


def evaluate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failure counts of ``checks`` on ``df``: columns ``idx`` (position in
    ``checks``) and ``failures``.  An empty table gives 0, never NULL.

    Row checks share one aggregate; each ``unique`` check is a keyed
    aggregation of its column followed by a global count of repeated values.
    That aggregation counts the column's NULLs too.  The other ``not_null``
    checks, if there are no range checks, ask only for rows that fail: Parquet
    skips partitions and row groups that have no NULLs.
    """
    spark = df.sparkSession
    parts: list[DataFrame] = []
    unique = dict.fromkeys(c.column_name for c in checks if c.check_name == UNIQUE)
    keyed = [(i, c) for i, c in enumerate(checks) if c.column_name in unique and c.check_name in (UNIQUE, NOT_NULL)]
    row_checks = [(i, c) for i, c in enumerate(checks) if (i, c) not in keyed]
    if row_checks:
        failures = {i: row_failure(c) for i, c in row_checks}
        only_nulls = all(c.check_name == NOT_NULL for _, c in row_checks)
        rows = df.where(reduce(or_, failures.values())) if only_nulls else df
        agg = rows.agg(*[F.count_if(failure).alias(f"f{i}") for i, failure in failures.items()])
        entries = [F.struct(F.lit(i).alias("idx"), F.col(f"f{i}").cast("bigint").alias("failures")) for i in failures]
        parts.append(agg.select(F.inline(F.array(*entries))))
    for column in unique:
        nulls = F.sum(F.when(F.col("value").isNull(), F.col("occurrences")))
        counts = check_unique(df, column, with_null=True).agg(
            F.count("value").alias(UNIQUE), F.coalesce(nulls, F.lit(0)).alias(NOT_NULL)
        )
        entries = [
            F.struct(F.lit(i).alias("idx"), F.col(c.check_name).cast("bigint").alias("failures"))
            for i, c in keyed
            if c.column_name == column
        ]
        parts.append(counts.select(F.inline(F.array(*entries))))
    if not parts:
        return spark.createDataFrame([], "idx int, failures bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_report(layers: Sequence[tuple[str, DataFrame]], checks: Sequence[tuple[str, str]] = LINEAGE_CHECKS) -> DataFrame:
    """The same checks over several named tables, one report row each."""
    spark = layers[0][1].sparkSession
    parts = []
    for layer, df in layers:
        declared = [Check(col, name) for col, name in checks]
        meta = spark.createDataFrame(
            [(i, layer, c.column_name, c.check_name) for i, c in enumerate(declared)],
            "idx int, table_layer string, column_name string, check_name string",
        )
        parts.append(F.broadcast(meta).join(evaluate(df, declared), "idx").drop("idx"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", status(F.col("failures"))).select(*REPORT_SCHEMA.names)


def load_rules(rules: DataFrame, layer: str | None = None, enabled_only: bool = False) -> list[dict]:
    """Bring the declared check rules to the driver to plan their checks.

    Rules are configuration: people declare them, so they don't grow with
    the data.
    """
    if layer is not None:
        rules = rules.where(F.col("table_layer") == layer)
    if enabled_only:
        rules = rules.where(F.col("enabled"))
    picked = rules.select("rule_id", "table_layer", "column_name", "check_name", "min_value", "max_value", "enabled")
    return [r.asDict() for r in picked.collect()]


def rule_report(tables: dict[str, DataFrame], rules: DataFrame, enabled_only: bool = False, layers: Sequence[str] | None = None) -> DataFrame:
    """Evaluate declared rules, each against the table of its layer.

    Layers that share one table are evaluated together, and rules that
    declare the same check on the same table are computed once.  Output:
    ``rule_id, table_layer, column_name, check_name, enabled, failures,
    status`` with status 'pass', 'fail' (enabled) or 'warn'.
    """
    declared = load_rules(rules, enabled_only=enabled_only)
    if layers is not None:
        declared = [r for r in declared if r["table_layer"] in layers]
    missing = {r["table_layer"] for r in declared} - set(tables)
    if missing:
        raise ValueError(f"no table given for rule layers {sorted(missing)}")
    spark = rules.sparkSession
    by_table: dict[int, tuple[DataFrame, list[dict]]] = {}
    for r in declared:
        df = tables[r["table_layer"]]
        by_table.setdefault(id(df), (df, []))[1].append(r)
    parts = []
    for df, mine in by_table.values():
        distinct: dict[tuple, int] = {}
        for r in mine:
            distinct.setdefault((r["column_name"], r["check_name"], r["min_value"], r["max_value"]), len(distinct))
        checks = [Check(c, n, lo, hi) for (c, n, lo, hi) in distinct]
        evaluated = evaluate(df, checks)
        ids = spark.createDataFrame(
            [(distinct[(r["column_name"], r["check_name"], r["min_value"], r["max_value"])], r["rule_id"]) for r in mine],
            "idx int, rule_id bigint",
        )
        parts.append(F.broadcast(ids).join(evaluated, "idx").drop("idx"))
    if not parts:
        return spark.createDataFrame(
            [], "rule_id bigint, table_layer string, column_name string, check_name string, enabled boolean, failures bigint, status string"
        )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    meta = rules.select("rule_id", "table_layer", "column_name", "check_name", "enabled")
    return (
        F.broadcast(meta)
        .join(counts, "rule_id")
        .withColumn("status", status(F.col("failures"), F.col("enabled")))
        .select("rule_id", "table_layer", "column_name", "check_name", "enabled", "failures", "status")
    )


def failing_rows(df: DataFrame, rules: list[dict], id_column: str = "_row_id") -> DataFrame:
    """Every offending row of each rule: ``rule_id, _row_id, offending_value``.

    All row checks are evaluated in one scan that lists each row's failures;
    ``unique`` joins the rows back to the repeated values found by a keyed
    aggregation, rather than windowing over a possibly hot value.
    """
    parts, failures = [], []
    for r in rules:
        col = r["column_name"]
        rid = F.lit(r["rule_id"]).cast("bigint").alias("rule_id")
        if r["check_name"] == UNIQUE:
            repeated = check_unique(df, col).select(F.col("value"))
            keyed = df.where(F.col(col).isNotNull()).withColumn("_value", F.col(col).cast("string"))
            hit = keyed.join(repeated, keyed["_value"] == repeated["value"], "left_semi")
            parts.append(hit.select(rid, F.col(id_column), F.col("_value").alias("offending_value")))
        else:
            check = Check(col, r["check_name"], r["min_value"], r["max_value"])
            value = F.lit(None).cast("string") if r["check_name"] == NOT_NULL else F.col(col).cast("string")
            failures.append(F.when(row_failure(check), F.struct(rid, value.alias("offending_value"))))
    if failures:
        found = df.select(id_column, F.inline(F.filter(F.array(*failures), lambda f: f.isNotNull())))
        parts.append(found.select("rule_id", id_column, "offending_value"))
    if not parts:
        return df.sparkSession.createDataFrame([], "rule_id bigint, _row_id string, offending_value string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_pass(report: DataFrame) -> bool:
    """True when no report row failed.  Runs one small aggregate."""
    row = report.agg(F.count_if(F.col("status") == "fail").alias("n")).first()
    return row["n"] == 0
