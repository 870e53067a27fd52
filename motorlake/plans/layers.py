"""Layer builds: raw to staging to clean, each published and checked.

Each build is an ordinary function call, so the order raw -> staging ->
clean is fixed by construction and a failing layer raises before the next
one starts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.operators import checks as K
from motorlake.operators import enrich as E
from motorlake.operators import listings as L
from motorlake.sources import catalog
from motorlake.sources.loader import load_landing_folder
from motorlake.sources.raw_store import read_raw_table

STAGING = "staging"
CLEAN = "intermediate"
LISTINGS = "car_listings"


@dataclass
class Build:
    version: catalog.Version
    table: DataFrame
    report: DataFrame
    quarantine: DataFrame | None = None


def _checked(spark: SparkSession, version: catalog.Version, layer: str) -> Build:
    """Run the layer's lineage checks on the published version and store the
    report beside it, so every build leaves a record of its checks."""
    table = spark.read.parquet(version.path)
    report_path = version.path + "_checks"
    K.check_report([(layer, table)]).write.mode("errorifexists").parquet(report_path)
    return Build(version, table, spark.read.parquet(report_path))


def build_staging_layer(raw: DataFrame, root: str, table: str = LISTINGS) -> Build:
    """Publish the staging projection of ``raw`` and report its checks."""
    version = catalog.materialize_table(L.stage_listings(raw), root, STAGING, table)
    return _checked(raw.sparkSession, version, "staging")


def build_clean_layer(staging: DataFrame, root: str, on_error: str = "raise", table: str = LISTINGS) -> Build:
    """Publish the clean model of ``staging`` and report its checks.

    Under ``on_error='raise'`` an unparseable value fails the write and the
    previously published table stays as it was.  Under ``'null'`` the
    unparseable values are written to a quarantine side table next to the
    published version before it is exposed.
    """
    spark = staging.sparkSession
    version = catalog.write_version(L.clean_listings(staging, on_error), root, CLEAN, table)
    quarantine = None
    if on_error == "null":
        side = version.path + "_quarantine"
        L.quarantine_values(staging).write.mode("errorifexists").parquet(side)
        quarantine = spark.read.parquet(side)
    catalog.expose(spark, version)
    build = _checked(spark, version, "clean")
    build.quarantine = quarantine
    return build


ENRICHED = "marts"


def build_enriched_layer(
    clean: DataFrame, root: str, as_of: dt.date | str, run_at: dt.datetime | str, table: str = LISTINGS
) -> Build:
    """Publish the clean listings with all derived columns as their own
    table, separate from the clean table, and report its checks."""
    version = catalog.materialize_table(E.enrich_listings(clean, as_of, run_at), root, ENRICHED, table)
    return _checked(clean.sparkSession, version, "enriched")


def refresh_all_layers(
    spark: SparkSession, landing: str, raw_path: str, root: str, load_id: str, on_error: str = "null"
) -> DataFrame:
    """Load the landing folder as a new load, rebuild staging then clean
    from the whole raw table, and return the nine lineage checks."""
    load_landing_folder(spark, landing, raw_path, load_id)
    raw = read_raw_table(spark, raw_path)
    staging = build_staging_layer(raw, root)
    clean = build_clean_layer(staging.table, root, on_error)
    return K.check_report([("raw", raw)]).unionByName(staging.report).unionByName(clean.report)


def gated_publish(
    clean: DataFrame,
    rules: DataFrame,
    root: str,
    as_of: dt.date | str,
    run_at: dt.datetime | str,
    table: str = LISTINGS,
) -> DataFrame:
    """Publish ``clean`` only if every enabled clean-layer rule passes.

    The candidate is written as an unexposed version and the rules run on
    what was written.  The name is repointed only when all pass; otherwise
    readers keep the previous version.  Returns the per-rule report with
    ``published``.
    """
    spark = clean.sparkSession
    version = catalog.write_version(clean, root, CLEAN, table)
    written = spark.read.parquet(version.path)
    extended = written.select(
        "*",
        E.vehicle_age(F.col("man_year"), as_of).alias("vehicle_age_years"),
        E.typed_columns(run_at)[-1],
    )
    report = K.rule_report({"clean": extended}, rules.where(F.col("table_layer") == "clean"), enabled_only=True)
    report_path = version.path + "_report"
    report.write.mode("errorifexists").parquet(report_path)
    stored = spark.read.parquet(report_path)
    passed = K.all_pass(stored)
    if passed:
        catalog.expose(spark, version)
    return stored.select("rule_id", "column_name", "check_name", "failures", "status", F.lit(passed).alias("published"))
