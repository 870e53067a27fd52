"""Ad histories across loads: relisting, latest state, price changes.

An ad is identified by its ``url``; loads are ordered by their id read as a
decimal number (the load time).  Per-ad work first collapses rows to one per
(url, load) with a partial aggregation, so windows over an ad see at most one
row per load that carried it, however many listing rows there were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.operators.listings import CLEAN_COLUMNS, LOAD_ID, ROW_ID

# Seconds of load time whose loads of one ad are ordered together.
SPAN_SECONDS = 30 * 86_400


def load_order(load_id: Column) -> Column:
    """Sort key of a load id: its decimal value, then its text."""
    return F.struct(load_id.try_cast("decimal(38,6)").alias("n"), load_id.alias("t"))


def relisted_ads(raw: DataFrame) -> DataFrame:
    """Ads seen in two or more loads, with first and last load."""
    order = load_order(F.col(LOAD_ID))
    return (
        raw.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.count_distinct(LOAD_ID).alias("loads"),
            F.count(F.lit(1)).alias("sightings"),
            F.min(order).getField("t").alias("first_load"),
            F.max(order).getField("t").alias("last_load"),
        )
        .where(F.col("loads") > 1)
    )


def latest_listing_per_ad(clean: DataFrame) -> DataFrame:
    """Each ad's clean row from the latest load holding it; within that load
    the row with the smallest ``_row_id``.

    One aggregation: the minimum of a struct whose leading fields are the
    negated load order and the row id.  ``min`` combines map-side, so a hot
    url costs one struct per map task in the shuffle.
    """
    n = F.col(LOAD_ID).try_cast("decimal(38,6)")
    key = F.struct(
        F.when(n.isNull(), 1).otherwise(0).alias("k0"),
        (-n).alias("k1"),
        F.col(ROW_ID).alias("k2"),
        F.struct(*CLEAN_COLUMNS).alias("row"),
    )
    picked = clean.where(F.col("url").isNotNull()).groupBy("url").agg(F.min(key).alias("m"))
    return picked.select(*[F.col("m.row").getField(c).alias(c) for c in CLEAN_COLUMNS])


def load_prices(clean: DataFrame) -> DataFrame:
    """Per non-NULL url and load, the largest non-NULL price; loads with no
    price for the url are left out."""
    return (
        clean.where(F.col("url").isNotNull() & F.col("price").isNotNull())
        .groupBy("url", LOAD_ID)
        .agg(F.max("price").alias("price"))
        .withColumn("_order", F.col(LOAD_ID).try_cast("decimal(38,6)"))
    )


def _price_changes(points: DataFrame) -> DataFrame:
    """The loads that changed an ad's price, and its first: with the priced load before as ``_prev``, and the ad's last as ``_final``.

    Loads are compared within fixed spans of load time first.  What is then
    ordered per ad are its changes and one load of each span, so however often
    an ad was loaded, no task orders more than that or a span's loads.
    """
    point = F.struct("_order", LOAD_ID, "price")
    span, ad = Window.partitionBy("url", "_span"), Window.partitionBy("url")
    changed = F.col("_prev").isNull() | (F.col("_prev.price") != F.col("price"))
    inside = points.withColumn("_span", F.floor(F.col("_order") / SPAN_SECONDS)).select(
        "url", LOAD_ID, "_order", "price", F.lag(point).over(span.orderBy("_order", LOAD_ID)).alias("_prev"), F.max(point).over(span).alias("_last")
    )
    across = inside.where(changed).select(
        "url",
        LOAD_ID,
        "_order",
        "price",
        F.coalesce("_prev", F.lag("_last").over(ad.orderBy("_order", LOAD_ID))).alias("_prev"),
        F.max("_last").over(ad).alias("_final"),
    )
    return across.where(changed)


def price_drops(clean: DataFrame) -> DataFrame:
    """Per url and load, a price below the previous priced load's price."""
    return (
        _price_changes(load_prices(clean))
        .where(F.col("price") < F.col("_prev.price"))
        .select(
            "url",
            LOAD_ID,
            F.col("_prev").getField(LOAD_ID).alias("previous_load"),
            F.col("_prev.price").alias("previous_price"),
            "price",
        )
    )


HISTORY_COLUMNS = ("url", "valid_from_load", "valid_to_load", "price", "is_current")


def price_versions(points: DataFrame) -> DataFrame:
    """Runs of successive loads with equal price, one row per run.

    ``points`` has one price per ad and load, as :func:`load_prices` gives.
    A run starts where the price differs from that of the load before, and
    ends with the load before the next start, or with the ad's last load.
    """
    runs = _price_changes(points).withColumn("_to", F.lead("_prev").over(Window.partitionBy("url").orderBy("_order", LOAD_ID)))
    return runs.select(
        "url",
        F.col(LOAD_ID).alias("valid_from_load"),
        F.coalesce("_to", "_final").getField(LOAD_ID).alias("valid_to_load"),
        "price",
        F.col("_to").isNull().alias("is_current"),
    )


def ad_price_history(clean: DataFrame) -> DataFrame:
    """Versioned price history of every ad, built from all loads at once."""
    return price_versions(load_prices(clean))


def merge_price_history(history: DataFrame, points: DataFrame, changed_ads: DataFrame) -> DataFrame:
    """``history`` with the versions of ``changed_ads`` made anew from all their ``points``.

    Other ads' versions are taken over as they are.  As changed ads are
    computed from every load, late and rewritten loads fit in anywhere.
    """
    changed = changed_ads.select("url").distinct()
    kept = history.join(changed, "url", "left_anti").select(*HISTORY_COLUMNS)
    return kept.unionByName(price_versions(points.join(changed, "url", "left_semi")))


def views_leaderboard(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed ads with brand and model of their latest row.

    ``orderBy().limit()`` becomes a per-partition top-k merged on one task
    (k rows per partition).  Only the k winning urls are joined, through a
    broadcast of at most k rows, to their latest listing.
    """
    top = (
        clean.where(F.col("url").isNotNull() & F.col("views").isNotNull())
        .groupBy("url")
        .agg(F.max("views").alias("max_views"))
        .orderBy(F.col("max_views").desc(), F.col("url").asc())
        .limit(k)
    )
    candidates = clean.join(F.broadcast(top.select("url")), "url", "left_semi")
    latest = latest_listing_per_ad(candidates).select("url", "brand", "model")
    ranked = top.join(F.broadcast(latest), "url", "left")
    w = Window.orderBy(F.col("max_views").desc(), F.col("url").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "url", F.col("max_views").cast("int"), "brand", "model")


def time_on_market(clean: DataFrame) -> DataFrame:
    """Per ad: first posting time, last load that carried it, days between
    them (rounded down), loads seen, price versions and the current price.

    One aggregation per ad plus the per-ad price history aggregated again;
    both are keyed by url, so the join is of two per-ad tables.
    """
    n = F.col(LOAD_ID).try_cast("decimal(38,6)")
    per_ad = (
        clean.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.min("posted_on").alias("first_posted_on"),
            F.max(F.struct(n.alias("n"), F.col(LOAD_ID).alias("id"))).alias("_last"),
            F.count_distinct(LOAD_ID).alias("loads"),
        )
    )
    history = ad_price_history(clean)
    versions = history.groupBy("url").agg(
        F.count(F.lit(1)).alias("price_versions"),
        F.max(F.when(F.col("is_current"), F.col("price"))).alias("current_price"),
    )
    last_time = F.timestamp_seconds(F.floor(F.col("_last.n")).cast("bigint"))
    days = F.floor((F.unix_micros(last_time) - F.unix_micros(F.col("first_posted_on"))) / (86_400 * 1_000_000))
    return per_ad.join(versions, "url", "left").select(
        "url",
        "first_posted_on",
        F.col("_last.id").alias("last_load"),
        days.cast("int").alias("days_on_market"),
        F.col("loads").cast("bigint"),
        F.coalesce(F.col("price_versions"), F.lit(0)).cast("bigint").alias("price_versions"),
        F.col("current_price").cast("int"),
    )


def price_drop_rate_by_brand(clean: DataFrame) -> DataFrame:
    """Per brand of each ad's latest row: ads, ads with at least one price
    drop between loads, their share, and the mean drop as a fraction of the
    previous price over all drops."""
    latest = latest_listing_per_ad(clean).select("url", "brand")
    drops = price_drops(clean).groupBy("url").agg(
        F.count(F.lit(1)).alias("_drops"),
        F.sum((F.col("previous_price") - F.col("price")) / F.col("previous_price")).alias("_frac_sum"),
    )
    per_ad = latest.join(drops, "url", "left")
    return per_ad.groupBy("brand").agg(
        F.count(F.lit(1)).alias("ads"),
        F.count("_drops").alias("ads_with_drop"),
        (F.count("_drops") / F.count(F.lit(1))).cast("double").alias("drop_share"),
        (F.sum("_frac_sum") / F.sum("_drops")).cast("double").alias("avg_drop_fraction"),
    )
