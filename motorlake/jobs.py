"""Runnable jobs: each reads the tables of a data folder and returns the
result of one operator as a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds the stored
tables as ``<name>.parquet``.  Jobs never collect results; the caller
decides whether to show, write or count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.functions.cleansing import keep_first_segment, standardize_whitespace
from motorlake.operators import checks as K
from motorlake.operators import dependencies as D
from motorlake.operators import enrich as E
from motorlake.operators import expected_price as X
from motorlake.operators import history as H
from motorlake.operators import listings as L
from motorlake.operators import loads as LD
from motorlake.operators import market as M
from motorlake.operators import profile as P
from motorlake.operators import reposts
from motorlake.operators import spelling
from motorlake.operators import summary as S
from motorlake.sources.raw_store import stamp_lineage as stamp
from motorlake.sources.tables import prepare_session, read_raw_listings, read_table

# Reference date and processing time of the derived columns.
AS_OF = "2024-12-31"
RUN_AT = "2025-01-01T00:00:00+00:00"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return read_raw_listings(spark, folder)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings with unparseable values set to NULL."""
    return L.clean_listings(L.stage_listings(_raw(spark, folder)), on_error="null")


def _clean_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings extended with the columns that clean rules name."""
    clean = _clean(spark, folder)
    return clean.select(
        "*",
        E.vehicle_age(F.col("man_year"), AS_OF).alias("vehicle_age_years"),
        E.typed_columns(RUN_AT)[-1],
    )


# Layer models -----------------------------------------------------------


def stage_listings(spark: SparkSession, folder: str) -> DataFrame:
    return L.stage_listings(_raw(spark, folder))


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    return L.rename_columns(_raw(spark, folder))


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return L.blank_to_null(_raw(spark, folder))


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def clean_area(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).select(L.ROW_ID, "area", keep_first_segment(F.col("area")).alias("area_clean"))


def clean_engine_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_report(_raw(spark, folder), "engine_capacity")


def clean_km_run(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_report(_raw(spark, folder), "km_run")


def clean_price(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_report(_raw(spark, folder), "price", keep_input=False)


def clean_posted_on(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_report(_raw(spark, folder), "posted_on", value_name="posted_on_ts")


def clean_reg_year(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_report(_raw(spark, folder), "reg_year")


def clean_views(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_report(_raw(spark, folder), "views", value_name="views_int")


def clean_man_year(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_report(_raw(spark, folder), "man_year")


def quarantine_unparseable_values(spark: SparkSession, folder: str) -> DataFrame:
    return L.quarantine_values(_raw(spark, folder))


# Derived columns ---------------------------------------------------------


def vehicle_age(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select(
        L.ROW_ID, "man_year", E.vehicle_age(F.col("man_year"), AS_OF).alias("vehicle_age_years")
    )


def price_per_year(spark: SparkSession, folder: str) -> DataFrame:
    age = E.vehicle_age(F.col("man_year"), AS_OF)
    return _clean(spark, folder).select(
        L.ROW_ID, "price", age.alias("vehicle_age_years"), E.price_per_year(F.col("price"), age).alias("price_per_year")
    )


def recent_listing(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select(
        L.ROW_ID, "posted_on", E.is_recent(F.col("posted_on"), AS_OF).alias("is_recent_listing")
    )


def price_category(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select(L.ROW_ID, "price", E.price_category(F.col("price")).alias("price_category"))


def mileage_category(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select(
        L.ROW_ID, "km_run", E.mileage_category(F.col("km_run")).alias("mileage_category")
    )


def typed_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select(L.ROW_ID, *E.typed_columns(RUN_AT))


def standardize_text(spark: SparkSession, folder: str) -> DataFrame:
    cols = ("area", "body_type", "brand", "condition", "fuel_type", "listing_title", "model", "sold_by",
            "subarea", "transmission", "trim_edition")
    return _clean(spark, folder).select(L.ROW_ID, *[standardize_whitespace(F.col(c)).alias(c) for c in cols])


def enrich_listings(spark: SparkSession, folder: str) -> DataFrame:
    return E.enrich_listings(_clean(spark, folder), AS_OF, RUN_AT)


# Dashboards ---------------------------------------------------------------


def brand_price_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return S.brand_price_dashboard(_clean(spark, folder))


def listing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.listing_summary(_clean(spark, folder))


def listings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return S.listings_per_day(_clean(spark, folder))


def top_models_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return S.top_models_by_brand(_clean(spark, folder))


def area_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.area_price_summary(_clean(spark, folder))


def fuel_transmission_mix(spark: SparkSession, folder: str) -> DataFrame:
    return S.fuel_transmission_mix(_clean(spark, folder))


def seller_type_prices(spark: SparkSession, folder: str) -> DataFrame:
    return S.seller_type_prices(_clean(spark, folder))


def monthly_brand_prices(spark: SparkSession, folder: str) -> DataFrame:
    return S.monthly_brand_prices(_clean(spark, folder))


def price_category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return S.price_category_distribution(_clean(spark, folder))


def mileage_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    return S.mileage_by_condition(_clean(spark, folder))


def vehicle_age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return S.vehicle_age_distribution(_clean(spark, folder), AS_OF)


def median_price_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return S.median_price_by_brand(_clean(spark, folder))


def approx_median_price_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_median_price_by_brand(_clean(spark, folder))


def distinct_ads_per_brand(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_ads_per_brand(_clean(spark, folder))


def approx_distinct_ads_per_area(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_distinct_ads_per_area(_clean(spark, folder))


def recent_listings_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return S.recent_listings_by_area(_clean(spark, folder), AS_OF)


# Ad histories -------------------------------------------------------------


def relisted_ads(spark: SparkSession, folder: str) -> DataFrame:
    return H.relisted_ads(_raw(spark, folder))


def latest_listing_per_ad(spark: SparkSession, folder: str) -> DataFrame:
    return H.latest_listing_per_ad(_clean(spark, folder))


def price_drops(spark: SparkSession, folder: str) -> DataFrame:
    return H.price_drops(_clean(spark, folder))


def ad_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.ad_price_history(_clean(spark, folder))


def views_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return H.views_leaderboard(_clean(spark, folder))


# Checks -------------------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_not_null(_clean(spark, folder), "model")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_unique(_clean(spark, folder), L.ROW_ID)


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_range(_clean_checked(spark, folder))


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_required_fields(_clean(spark, folder))


def check_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    staging = L.stage_listings(raw)
    clean = L.clean_listings(staging, on_error="null")
    return K.check_report([("raw", raw), ("staging", staging), ("clean", clean)])


def rule_driven_check_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    checked = _clean_checked(spark, folder)
    rules = read_table(spark, folder, "check_rules")
    return K.rule_report({"raw": raw, "staging": checked, "clean": checked}, rules)


def check_failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    rules = K.load_rules(read_table(spark, folder, "check_rules"), layer="clean")
    return K.failing_rows(_clean_checked(spark, folder), rules)


# Loads ----------------------------------------------------------------------


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return LD.load_reconciliation(_raw(spark, folder), read_table(spark, folder, "load_log"))


def daily_load_activity(spark: SparkSession, folder: str) -> DataFrame:
    return LD.daily_load_activity(_raw(spark, folder), read_table(spark, folder, "load_log"))


def posting_lag_by_load(spark: SparkSession, folder: str) -> DataFrame:
    return LD.posting_lag_by_load(_clean(spark, folder))


def layer_row_parity(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    staging = L.stage_listings(raw)
    clean = L.clean_listings(staging, on_error="null")
    return LD.layer_row_parity([raw, staging, clean])


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    return LD.duplicate_row_report(_raw(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.column_null_profile(_raw(spark, folder))


def brand_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return P.brand_spelling_variants(_raw(spark, folder))


# Lineage --------------------------------------------------------------------


def stamp_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The business columns restamped as one new load with fresh row ids."""
    return stamp(_raw(spark, folder).select(*L.BUSINESS_COLUMNS), "load-restamp")


def time_on_market(spark: SparkSession, folder: str) -> DataFrame:
    return H.time_on_market(_clean(spark, folder))


def price_drop_rate_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return H.price_drop_rate_by_brand(_clean(spark, folder))


# Stock of ads --------------------------------------------------------------


def listing_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return M.listing_freshness(_clean(spark, folder))


def seller_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return M.seller_dashboard(_clean(spark, folder), read_table(spark, folder, "ad_sellers"))


def repeat_posters(spark: SparkSession, folder: str) -> DataFrame:
    return M.repeat_posters(_clean(spark, folder), read_table(spark, folder, "ad_sellers"))


def active_ads_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return M.active_ads_by_day(_clean(spark, folder))


def underpriced_ads(spark: SparkSession, folder: str) -> DataFrame:
    return M.underpriced_ads(_clean(spark, folder))


# Ads of a partner site --------------------------------------------------


def reposted_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Partner ads that offer one vehicle again with a reworded description."""
    prepare_session(spark)
    return reposts.reposted_vehicles(read_table(spark, folder, "partner_ads"))


def canonical_models(spark: SparkSession, folder: str) -> DataFrame:
    """The usual spelling of each brand and model that partner ads name."""
    prepare_session(spark)
    return spelling.canonical_models(read_table(spark, folder, "partner_ads"), _raw(spark, folder))


def expected_price(spark: SparkSession, folder: str) -> DataFrame:
    """What each ad's vehicle should cost by its model, age and distance driven."""
    return X.expected_price(H.latest_listing_per_ad(_clean(spark, folder)))


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle columns that determine others; replayed rows count once."""
    return D.column_dependencies(_clean(spark, folder).dropDuplicates([L.ROW_ID]))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard figures for every combination of filters."""
    return S.dashboard_cube(_clean(spark, folder))
