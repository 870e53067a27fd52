"""Dashboard summaries over clean listings.

Every summary is one ``groupBy().agg()``: Spark computes partial aggregates
on the map side, so a hot group (one brand holding a third of all rows) adds
one row per map task to the shuffle, not one row per listing.  Group values
compare exactly and NULL forms its own group, which is Spark's ``groupBy``
semantics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.operators import enrich as E


def _measures() -> dict[str, Column]:
    price = F.col("price")
    return {
        "listings": F.count(F.lit(1)),
        "priced": F.count(price),
        "avg_price": F.avg(price).cast("double"),
        "min_price": F.min(price),
        "max_price": F.max(price),
        "total_price": F.sum(price.cast("bigint")),
        "avg_km_run": F.avg(F.col("km_run")).cast("double"),
        "ads": F.count_distinct(F.col("url")),
    }


def summarize(
    df: DataFrame,
    by: Sequence[str | Column],
    measures: Sequence[str] = ("listings", "priced", "avg_price", "min_price", "max_price"),
    grain: str | None = None,
    time_col: str = "posted_on",
    top: int | None = None,
    order_by: str = "listings",
) -> DataFrame:
    """Group listings by ``by`` and compute the named ``measures``.

    ``grain`` (``day``, ``week``, ``month``...) adds a leading time bucket of
    ``time_col``.  ``top`` keeps the ``top`` groups with the largest
    ``order_by``, ties broken by the group keys ascending.
    """
    known = _measures()
    unknown = [m for m in measures if m not in known]
    if unknown:
        raise ValueError(f"unknown measures {unknown}; choose from {sorted(known)}")
    keys: list[Column] = []
    if grain is not None:
        keys.append(F.date_trunc(grain, F.col(time_col)).alias(grain))
    keys.extend(F.col(k) if isinstance(k, str) else k for k in by)
    out = df.groupBy(*keys).agg(*[known[m].alias(m) for m in measures])
    if top is not None:
        key_names = [c for c in out.columns if c not in measures]
        out = out.orderBy(F.col(order_by).desc(), *[F.col(k).asc_nulls_first() for k in key_names]).limit(top)
    return out


def brand_price_dashboard(clean: DataFrame) -> DataFrame:
    """Listings per brand with the count, range and total of their prices."""
    return summarize(clean, ["brand"], ("listings", "priced", "min_price", "max_price", "total_price"))


def listing_summary(clean: DataFrame, by: Sequence[str] = ("brand", "condition")) -> DataFrame:
    return summarize(clean, by, ("listings", "priced", "avg_price", "min_price", "max_price"))


def area_price_summary(clean: DataFrame) -> DataFrame:
    return summarize(clean, ["area"], ("listings", "avg_price", "min_price", "max_price"))


def seller_type_prices(clean: DataFrame) -> DataFrame:
    return summarize(clean, ["sold_by", "condition"], ("listings", "avg_price", "avg_km_run"))


def listings_per_day(clean: DataFrame) -> DataFrame:
    day = E.utc_date(F.col("posted_on")).alias("day")
    return summarize(clean, [day], ("listings", "avg_price"))


def monthly_brand_prices(clean: DataFrame) -> DataFrame:
    month = F.trunc(E.utc_date(F.col("posted_on")), "month").alias("month")
    return summarize(clean, ["brand", month], ("listings", "avg_price"))


def _with_share(counts: DataFrame) -> DataFrame:
    """Add ``share`` = listings over the grand total.  The total is a scalar
    subquery over the (small) grouped counts, evaluated once."""
    total = counts.select(F.sum("listings")).scalar()
    return counts.withColumn("share", (F.col("listings") / total).cast("double"))


def fuel_transmission_mix(clean: DataFrame) -> DataFrame:
    return _with_share(summarize(clean, ["fuel_type", "transmission"], ("listings",)))


def price_category_distribution(clean: DataFrame) -> DataFrame:
    cat = E.price_category(F.col("price")).alias("price_category")
    return _with_share(summarize(clean, [cat], ("listings",)))


def mileage_by_condition(clean: DataFrame) -> DataFrame:
    cat = E.mileage_category(F.col("km_run")).alias("mileage_category")
    return summarize(clean, [cat, "condition"], ("listings", "avg_price"))


def vehicle_age_distribution(clean: DataFrame, as_of: dt.date | str) -> DataFrame:
    age = E.vehicle_age(F.col("man_year"), as_of).alias("vehicle_age_years")
    return summarize(clean, [age], ("listings", "avg_price"))


def top_models_by_brand(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` models with most listings per brand, ties by model.

    Counting happens first (partial aggregation), so the ranking window sees
    one row per (brand, model), not one per listing.
    """
    counts = (
        clean.where(F.col("brand").isNotNull() & F.col("model").isNotNull())
        .groupBy("brand", "model")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    w = Window.partitionBy("brand").orderBy(F.col("listings").desc(), F.col("model").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("brand", F.col("rank").cast("int"), "model", "listings")
    )


def median_price_by_brand(clean: DataFrame) -> DataFrame:
    """Exact median of non-NULL prices per brand.

    ``percentile`` keeps a value-to-count map per group and merges maps
    across partitions, so its state is bounded by distinct prices, not rows.
    """
    return (
        clean.where(F.col("price").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("priced"), F.percentile(F.col("price"), F.lit(0.5)).alias("median_price"))
        .select("brand", "priced", F.col("median_price").cast("double"))
    )


def approx_median_price_by_brand(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median with rank error at most ``1 / accuracy`` of the
    group size, from a mergeable quantile sketch."""
    return (
        clean.where(F.col("price").isNotNull())
        .groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("priced"),
            F.percentile_approx(F.col("price"), 0.5, accuracy).cast("int").alias("approx_median_price"),
        )
    )


def distinct_ads_per_brand(clean: DataFrame) -> DataFrame:
    return summarize(clean, ["brand"], ("ads", "listings"))


def approx_distinct_ads_per_area(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct ads per area from one mergeable sketch of ``2 ** lg_config_k``
    registers: exact for small areas, with a relative error around 1% beyond."""
    return clean.groupBy("area").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_config_k)), F.lit(0)).cast("bigint").alias("approx_ads"),
        F.count(F.lit(1)).alias("listings"),
    )


def recent_listings_by_area(clean: DataFrame, as_of: dt.date | str) -> DataFrame:
    recent = clean.where(E.is_recent(F.col("posted_on"), as_of))
    return recent.groupBy("area").agg(
        F.count(F.lit(1)).alias("recent_listings"), F.count_distinct("url").alias("recent_ads")
    )


def dashboard_cube(clean: DataFrame) -> DataFrame:
    """Listings, distinct ads and average price for each choice of the filters area, brand, condition and month.

    ``filters`` names those in use; the others are NULL.  Rows are first summed
    up per ad and filter values, so the sixteen choices multiply these sums
    and not the listings.
    """
    by = ["area", "brand", "condition", "month"]
    month = F.trunc(F.to_date("posted_on"), "month").alias("month")
    sums = [F.count("*").alias("listings"), F.count("price").alias("priced"), F.sum(F.col("price").cast("long")).alias("total")]
    per_ad = clean.select("area", "brand", "condition", month, "url", "price").groupBy(*by, "url").agg(*sums)
    return per_ad.cube(*by).agg(
        F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in by)).alias("filters"),
        F.sum("listings").alias("listings"),
        F.count_distinct("url").alias("ads"),
        F.sum("priced").alias("priced"),
        (F.sum("total") / F.nullif(F.sum("priced"), F.lit(0))).alias("avg_price"),
    ).select("filters", *by, "listings", "ads", "priced", "avg_price")
