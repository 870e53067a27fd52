"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlake.operators.listings import conform_raw


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: all listing times are UTC.

    Tables with thousands of load folders are listed by 64 tasks, not by one
    for each folder.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw listings table, conformed to the 21 raw columns."""
    return conform_raw(read_table(spark, folder, "vehicle_ads_raw"))
