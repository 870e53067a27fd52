"""Profiles of raw values, to see what cleaning must handle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: NULLs, blank strings (NULL for non-string columns) and
    exact distinct non-NULL values.

    Each row is unpivoted into narrow (column, value-as-text) pairs and
    counted per pair, with map-side partial aggregation; NULL, blank and
    distinct counts all follow from that one table of value counts, so the
    data is scanned and shuffled once.  Doubles are written after adding
    ``0.0``, which makes ``-0.0`` and ``0.0`` one value as Spark compares them.
    """
    fields = df.schema.fields
    entries = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        entries.append(F.struct(F.lit(i).alias("idx"), c.cast("string").alias("value")))
    pairs = df.select(F.inline(F.array(*entries)))
    counts = pairs.groupBy("idx", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = counts.groupBy("idx").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.trim("value") == "", F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    names = df.sparkSession.createDataFrame(
        [(i, f.name, isinstance(f.dataType, T.StringType)) for i, f in enumerate(fields)],
        "idx int, column_name string, is_text boolean",
    )
    return (
        F.broadcast(names)
        .join(per_column, "idx", "left")
        .select(
            "column_name",
            F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
            F.when(F.col("is_text"), F.coalesce(F.col("blanks"), F.lit(0))).cast("bigint").alias("blanks"),
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        )
    )


def brand_spelling_variants(raw: DataFrame, column: str = "brandx") -> DataFrame:
    """Spellings that differ only in case or surrounding spaces, grouped by
    their trimmed lower-case key; only keys with two or more spellings."""
    spellings = (
        raw.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("listings"))
        .withColumn("brand_key", F.lower(F.regexp_replace(F.col("spelling"), r"^ +| +$", "")))
    )
    keys = spellings.groupBy("brand_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return spellings.join(keys.select("brand_key"), "brand_key", "left_semi").select("brand_key", "spelling", "listings")
