"""Derived columns appended to the clean listings.

All thresholds are parameters and nothing reads the clock: callers pass the
reference date ``as_of`` and the processing time ``run_at``.  Every column is a
row-local expression, so enrichment fuses with the clean projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.operators.listings import CLEAN_COLUMNS

PRICE_BANDS = ((1_000_000, "budget"), (2_500_000, "mid-range"), (5_000_000, "premium"))
PRICE_TOP = "luxury"
MILEAGE_BANDS = ((30_000, "low"), (80_000, "medium"), (150_000, "high"))
MILEAGE_TOP = "very_high"
RECENT_DAYS = 30

ENRICHED_COLUMNS = (
    "vehicle_age_years",
    "price_per_year",
    "is_recent_listing",
    "price_category",
    "mileage_category",
    "price_numeric",
    "kilometers_runx_numeric",
    "posted_on_date",
    "created_at",
)


def _date(as_of: dt.date | str) -> Column:
    return F.lit(dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of)


def _utc_instant(run_at: dt.datetime | str) -> Column:
    if isinstance(run_at, str):
        run_at = dt.datetime.fromisoformat(run_at)
    if run_at.tzinfo is None:
        run_at = run_at.replace(tzinfo=dt.timezone.utc)
    micros = int(run_at.timestamp()) * 1_000_000 + run_at.microsecond
    return F.timestamp_micros(F.lit(micros))


def vehicle_age(man_year: Column, as_of: dt.date | str) -> Column:
    """Whole years from the manufacture year to the year of ``as_of``; NULL
    where the difference is beyond 32 bits."""
    return (F.year(_date(as_of)).cast("bigint") - man_year).try_cast("int")


def price_per_year(price: Column, age: Column) -> Column:
    """Price over age as an exact decimal rounded half up to 2 places, when
    the age is positive."""
    quotient = price.cast("decimal(18,2)") / age.cast("decimal(18,0)")
    return F.when(price.isNotNull() & (age > 0), F.round(quotient, 2).cast("decimal(18,2)"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))


def is_recent(posted_on: Column, as_of: dt.date | str, days: int = RECENT_DAYS) -> Column:
    """Posting date within ``days`` days up to ``as_of``, both inclusive."""
    day = utc_date(posted_on)
    ref = _date(as_of)
    return F.when(posted_on.isNotNull(), day.between(F.date_sub(ref, days), ref))


def banded(value: Column, bands: tuple[tuple[int, str], ...], top: str) -> Column:
    """Label by strict upper bounds; NULL stays NULL."""
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for bound, label in bands:
        expr = expr.when(value < bound, F.lit(label))
    return expr.otherwise(F.lit(top))


def price_category(price: Column) -> Column:
    return banded(price, PRICE_BANDS, PRICE_TOP)


def mileage_category(km_run: Column) -> Column:
    return banded(km_run, MILEAGE_BANDS, MILEAGE_TOP)


def typed_columns(run_at: dt.datetime | str) -> list[Column]:
    return [
        F.col("price").cast("decimal(18,2)").alias("price_numeric"),
        F.col("km_run").cast("decimal(18,2)").alias("kilometers_runx_numeric"),
        utc_date(F.col("posted_on")).alias("posted_on_date"),
        _utc_instant(run_at).alias("created_at"),
    ]


def enrich_listings(clean: DataFrame, as_of: dt.date | str, run_at: dt.datetime | str) -> DataFrame:
    """The 21 clean columns unchanged, then every declared derived column."""
    age = vehicle_age(F.col("man_year"), as_of)
    return clean.select(
        *CLEAN_COLUMNS,
        age.alias("vehicle_age_years"),
        price_per_year(F.col("price"), age).alias("price_per_year"),
        is_recent(F.col("posted_on"), as_of).alias("is_recent_listing"),
        price_category(F.col("price")).alias("price_category"),
        mileage_category(F.col("km_run")).alias("mileage_category"),
        *typed_columns(run_at),
    )
