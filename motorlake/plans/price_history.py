"""A stored price history that takes in loads as they arrive, in any order.

The folder holds numbered versions of the price per ad and load, and of the
history.  Merging loads writes their prices, and the history of the ads anew
that they have or had, and nothing of any others; readers take the newest of
each load and ad.  Now and then a version is written whole, so that readers
never put together more than a few parts.  The number of files follows the
amount of data and not the number of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.operators.history import load_prices, merge_price_history, price_versions
from motorlake.operators.listings import LOAD_ID
from motorlake.sources.raw_store import LOAD_DAY, replace_load, replace_load_in_day

#: Every so many versions all prices and the whole history are written.
WHOLE_EVERY = 16

HISTORY_SCHEMA = "url string, valid_from_load string, valid_to_load string, price int, is_current boolean"
PRICE_SCHEMA = f"url string, {LOAD_ID} string, price int"


def _parts(spark: SparkSession, folder: str, kind: str, schema: str, versions: range) -> DataFrame:
    reader = spark.read.schema(f"{schema}, version int").option("basePath", f"{folder}/{kind}")
    return reader.parquet(*(f"{folder}/{kind}/version={n}" for n in versions))


def _newest(spark: SparkSession, folder: str, kind: str, schema: str, changes: str, key: str, version: int) -> DataFrame:
    """The rows of ``kind`` as of ``version``: of each ``key`` those of the last version that has it among its ``changes``."""
    whole = version - version % WHOLE_EVERY
    rows = _parts(spark, folder, kind, schema, range(whole, version + 1))
    if version == whole:
        return rows.drop("version")
    changed = _parts(spark, folder, changes, f"{key} string", range(whole + 1, version + 1))
    newest = changed.groupBy(key).agg(F.max("version").alias("_newest"))
    current = F.col("version") == F.coalesce("_newest", F.lit(whole))
    return rows.join(newest, key, "left").where(current).drop("version", "_newest")


def _prices(spark: SparkSession, folder: str, version: int) -> DataFrame:
    points = _newest(spark, folder, "prices", PRICE_SCHEMA, "loads", LOAD_ID, version)
    return points.withColumn("_order", F.col(LOAD_ID).try_cast("decimal(38,6)"))


def start_price_history(clean: DataFrame, folder: str) -> DataFrame:
    """Build the history in an empty ``folder`` from all loads in ``clean``."""
    spark = clean.sparkSession
    load_prices(clean).select("url", LOAD_ID, "price").write.parquet(f"{folder}/prices/version=0")
    price_versions(_prices(spark, folder, 0)).write.parquet(f"{folder}/versions/version=0")
    return read_price_history(spark, folder, 0)


def read_price_history(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """The history as it was after merge number ``version``; 0 is the one that was started with."""
    return _newest(spark, folder, "versions", HISTORY_SCHEMA, "changed", "url", version)


def merge_loads(clean: DataFrame, load_ids: list[str], folder: str, version: int) -> DataFrame:
    """Merge new, late or corrected loads into version ``version - 1``.

    ``clean`` holds all rows of the loads ``load_ids``, and may hold others; a
    load without rows is taken back.  A repeated merge gives the same version
    again.
    """
    spark, whole = clean.sparkSession, version % WHOLE_EVERY == 0

    def stored(rows: DataFrame, kind: str) -> DataFrame:
        path = f"{folder}/{kind}/version={version}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    loads = stored(spark.createDataFrame([(i,) for i in load_ids], f"{LOAD_ID} string").distinct(), "loads")
    before = _prices(spark, folder, version - 1).select("url", LOAD_ID, "price")
    points = load_prices(clean.join(loads, LOAD_ID, "left_semi")).select("url", LOAD_ID, "price")
    others = before.join(loads, LOAD_ID, "left_anti").select("url", LOAD_ID, "price")
    points = stored(others.union(points) if whole else points, "prices")
    touched = points.union(before).join(loads, LOAD_ID, "left_semi")
    ads = stored(touched.select("url").distinct(), "changed")
    if whole:
        merged = merge_price_history(read_price_history(spark, folder, version - 1), _prices(spark, folder, version), ads)
    else:
        merged = price_versions(_prices(spark, folder, version).join(ads, "url", "left_semi"))
    stored(merged, "versions")
    return read_price_history(spark, folder, version)


def withdraw_load(spark: SparkSession, load_id: str, tables: list[str], folder: str, version: int) -> DataFrame:
    """Take one load back from stored ``tables``, partitioned by load or by day of load time, and from the price history.

    Other loads' rows stay as they are.  Loading the same rows again under
    the same id brings the load back.
    """
    for table in tables:
        stored = spark.read.parquet(table)
        if LOAD_DAY in stored.columns:
            replace_load_in_day(stored.drop(LOAD_DAY).limit(0), table, load_id)
        else:
            replace_load(stored.limit(0), table, load_id)
    nothing = spark.createDataFrame([], f"url string, price int, {LOAD_ID} string")
    return merge_loads(nothing, [load_id], folder, version)
