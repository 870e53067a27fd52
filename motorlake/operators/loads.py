"""Load-level monitoring: reconciliation with the load log, freshness,
posting lag, layer parity and replayed inserts.

Per-load figures come from partial aggregations keyed by ``_load_id``; the
load log holds one row per load, so joins against it are joins of two
per-load tables, never of listing rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.operators.enrich import utc_date
from motorlake.operators.listings import LOAD_ID, ROW_ID


def load_time(load_id_col: str = LOAD_ID):
    """UTC instant of a load id's integer seconds."""
    return F.timestamp_seconds(F.floor(F.col(load_id_col).try_cast("decimal(38,6)")).cast("bigint"))


def load_reconciliation(raw: DataFrame, load_log: DataFrame) -> DataFrame:
    """Per load id in raw or the log: raw rows, distinct row ids, log entry."""
    per_load = raw.groupBy(F.col(LOAD_ID).alias("load_id")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct(ROW_ID).alias("distinct_row_ids")
    )
    log = load_log.select("load_id", "inserted_at", "status", F.lit(True).alias("in_log"))
    joined = per_load.join(log, "load_id", "full_outer")
    return joined.select(
        "load_id",
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.col("distinct_row_ids"), F.lit(0)).cast("bigint").alias("distinct_row_ids"),
        F.coalesce(F.col("in_log"), F.lit(False)).alias("in_log"),
        "inserted_at",
        F.col("status").cast("bigint"),
    )


def daily_load_activity(raw: DataFrame, load_log: DataFrame) -> DataFrame:
    """Per UTC day of commit: loads, their raw rows, empty loads, last commit."""
    per_load = raw.groupBy(F.col(LOAD_ID).alias("load_id")).agg(F.count(F.lit(1)).alias("rows"))
    log = load_log.select("load_id", "inserted_at")
    joined = log.join(per_load, "load_id", "left")
    return joined.groupBy(utc_date(F.col("inserted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("loads"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(F.col("rows").isNull()).cast("bigint").alias("empty_loads"),
        F.max("inserted_at").alias("last_inserted_at"),
    )


def posting_lag_by_load(clean: DataFrame, late_days: int = 30) -> DataFrame:
    """Per load: dated rows, rows older than ``late_days`` before the load
    time, rows claiming a time after it, and the largest lag in days."""
    t = load_time()
    day_us = 86_400 * 1_000_000
    return (
        clean.withColumn("_t", t)
        .withColumn("_lag", F.unix_micros(F.col("_t")) - F.unix_micros(F.col("posted_on")))
        .groupBy(LOAD_ID)
        .agg(
            F.first("_t").alias("load_time"),
            F.count(F.lit(1)).alias("rows"),
            F.count("posted_on").alias("dated_rows"),
            F.count_if(F.col("_lag") > late_days * day_us).alias("late_rows"),
            F.count_if(F.col("_lag") < 0).alias("future_rows"),
            F.max(F.floor(F.col("_lag") / day_us)).cast("int").alias("max_lag_days"),
        )
        .select(LOAD_ID, "load_time", "rows", "dated_rows", "late_rows", "future_rows", "max_lag_days")
    )


def layer_row_parity(layers: Sequence[DataFrame]) -> DataFrame:
    """Per load: row counts of each layer and whether all layers hold the
    same multiset of row ids.

    The layers are tagged and unioned, then counted per (load, row id) in one
    aggregation (partial on the map side), then per load.
    """
    tagged = None
    for i, df in enumerate(layers):
        part = df.select(LOAD_ID, ROW_ID, F.lit(i).alias("_layer"))
        tagged = part if tagged is None else tagged.unionByName(part)
    n = len(layers)
    per_id = tagged.groupBy(LOAD_ID, ROW_ID).agg(
        *[F.count_if(F.col("_layer") == i).alias(f"c{i}") for i in range(n)]
    )
    same = F.lit(True)
    for i in range(1, n):
        same = same & (F.col(f"c{i}") == F.col("c0"))
    names = ["raw_rows", "staging_rows", "clean_rows"] if n == 3 else [f"layer{i}_rows" for i in range(n)]
    return per_id.groupBy(LOAD_ID).agg(
        *[F.sum(f"c{i}").cast("bigint").alias(names[i]) for i in range(n)],
        F.bool_and(same).alias("ids_match"),
    )


def duplicate_row_report(raw: DataFrame) -> DataFrame:
    """Row ids stored more than once, with their load, copy count and
    whether all copies are equal in every column (NULLs equal).

    Repeated ids are found from the id column alone; only rows with such an
    id are then compared, by the minimum and maximum of the whole row as a
    struct, which are equal exactly when all copies are identical.
    """
    counts = raw.groupBy(ROW_ID).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    cols = [c for c in raw.columns]
    repeated = raw.join(counts.select(ROW_ID), ROW_ID, "left_semi")
    whole = F.struct(*cols)
    compared = repeated.groupBy(ROW_ID).agg(
        F.min(LOAD_ID).alias(LOAD_ID),
        F.count(F.lit(1)).alias("copies"),
        F.min(whole).alias("_lo"),
        F.max(whole).alias("_hi"),
    )
    return compared.select(ROW_ID, LOAD_ID, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def reconcile_files(files: DataFrame, ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare the CSV files of a folder with what the loads took from them.

    ``files`` has ``file_name`` and the number of data ``records`` of each
    file, ``ledger`` one row per file that a load took.  Loads that left no
    rows in ``raw`` broke off and don't count.
    """
    ledger = ledger.where(F.col("file_name").endswith(".csv"))
    whole = ledger.join(raw.select(LOAD_ID).distinct(), F.col("load_id") == F.col(LOAD_ID), "left_semi")
    taken = whole.groupBy("file_name").agg(
        F.count_distinct("load_id").alias("loads"), F.sum(F.coalesce("rows_loaded", F.lit(0))).alias("rows_loaded")
    )
    names = files.select("file_name").union(ledger.select("file_name")).distinct()
    known = files.select("file_name", F.lit(True).alias("in_folder"), F.col("records").cast("bigint"))
    loads, rows = F.coalesce("loads", F.lit(0)), F.coalesce("rows_loaded", F.lit(0))
    status = (
        F.when(F.col("in_folder").isNull(), "gone")
        .when(loads == 0, "not loaded")
        .when(loads > 1, "repeated")
        .when(rows != F.col("records"), "incomplete")
        .otherwise("loaded")
    )
    return names.join(known, "file_name", "left").join(taken, "file_name", "left").select(
        "file_name",
        F.coalesce("in_folder", F.lit(False)).alias("in_folder"),
        "records",
        loads.cast("bigint").alias("loads"),
        rows.cast("bigint").alias("rows_loaded"),
        status.alias("status"),
    )
