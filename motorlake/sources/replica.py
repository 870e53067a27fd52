"""Keeping a copy of a keyed table up to date by sending only what changed.

Both tables are cut into the same parts by a hash of the key.  Equal checksums
show which parts are equal; only the others are compared row by row, sent and
rewritten.  The same row hashes serve for both, so comparing rows moves keys and
hashes and no other columns.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlake.operators.components import ensure_checkpoint_folder

PART = "_part"
#: Parts of a copy; with more of them, less is sent for a single change.
PARTS = 64


def _parted(table: DataFrame, key: str, parts: int) -> DataFrame:
    return table.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))


def _row_hashes(parted: DataFrame) -> list[Column]:
    """Two 64-bit hashes of each row; NULLs are hashed by their place."""
    columns = [F.col(c) for c in parted.columns if c != PART]
    nulls = [c.isNull() for c in columns]
    return [F.xxhash64(F.lit(i), *columns, *nulls) for i in (1, 2)]


def _checksums(parted: DataFrame) -> DataFrame:
    """Per part its number of rows and the sums of their hashes."""
    sums = [F.sum(h.cast("decimal(38,0)")) for h in _row_hashes(parted)]
    return parted.groupBy(PART).agg(F.struct(F.count("*"), *sums).alias("sums"))


def _compare_rows(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """The keys whose rows differ, with their ``change``."""
    rows = [t.select(key, F.struct(*_row_hashes(t)).alias(side)) for t, side in ((new, "new"), (old, "old"))]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "changed")
    return rows[0].join(rows[1], key, "full").select(key, change.alias("change")).where("change IS NOT NULL")


def _write_parts(parted: DataFrame, path: str) -> None:
    stored = parted.repartition(PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    stored.partitionBy(PART).parquet(path)


def write_copy(table: DataFrame, path: str, key: str, parts: int = PARTS) -> None:
    """Store a whole copy of ``table`` at ``path``."""
    _write_parts(_parted(table, key, parts), path)


def _read_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(PART, T.IntegerType())])).parquet(path)


def read_copy(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return _read_parts(spark, path, schema).drop(PART)


def replicate_changes(source: DataFrame, path: str, key: str, parts: int = PARTS) -> DataFrame:
    """Make the copy at ``path`` equal to ``source`` and return one row per key that differed.

    ``change`` is ``added``, ``removed`` or ``changed``.  Keys are unique and
    not NULL in both tables, and ``parts`` is what the copy was written with.
    A run that breaks off leaves each part as it was or up to date, and the
    next run does the rest.
    """
    spark = source.sparkSession
    ensure_checkpoint_folder(spark)
    # Kept on disk, so that the source is computed once for the checksums and for what is sent.
    computed, old = _parted(source, key, parts).persist(StorageLevel.DISK_ONLY), _read_parts(spark, path, source.schema)
    try:
        sums = _checksums(computed).withColumnRenamed("sums", "new").join(_checksums(old), PART, "full")
        differing = sums.where(~F.col("new").eqNullSafe(F.col("sums"))).select(PART, F.col("new").isNull().alias("gone")).collect()
        changed = F.col(PART).isin([r[PART] for r in differing])
        new = computed.where(changed).checkpoint()
    finally:
        computed.unpersist()
    # Kept before the copy is rewritten, as the old rows are gone afterwards.
    changes = _compare_rows(new, old.where(changed), key).checkpoint()
    _write_parts(new, path)
    for part in (r[PART] for r in differing if r["gone"]):
        new.limit(0).drop(PART).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PART}={part}")
    return changes
