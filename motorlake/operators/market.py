"""The stock of ads on the market: who offers it, how fresh it is and what stands out.

All reports start from each ad's latest clean row, so an ad counts once
however many loads carried it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.operators.enrich import utc_date
from motorlake.operators.history import latest_listing_per_ad, load_order
from motorlake.operators.listings import LOAD_ID


def load_seconds(load_id: Column) -> Column:
    """A load's time in seconds, as its id gives it."""
    return load_id.try_cast("decimal(38,6)")


def listing_freshness(clean: DataFrame, days: int = 30) -> DataFrame:
    """Per brand and area, how many ads were still seen in the last ``days`` days of loads."""
    newest = clean.select(F.max(load_seconds(F.col(LOAD_ID)))).scalar()
    fresh = load_seconds(F.col(LOAD_ID)) >= newest - F.lit(days * 86_400)
    return latest_listing_per_ad(clean).groupBy("brand", "area").agg(
        F.count(F.lit(1)).alias("ads"),
        F.count_if(fresh).alias("fresh_ads"),
        (F.count_if(fresh) / F.count(F.lit(1))).alias("fresh_share"),
    )


def seller_dashboard(clean: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller, the number of ads, their median price, main brand and views.

    Ads without a known seller are one row.  A seller's prices and brands are
    kept as value counts, so its state grows with distinct values, not ads.
    """
    ads = latest_listing_per_ad(clean).join(sellers.select("url", "seller_id"), "url", "left")
    return ads.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("ads"),
        F.count("price").alias("priced"),
        F.percentile("price", F.lit(0.5)).cast("double").alias("median_price"),
        F.mode("brand", True).alias("top_brand"),
        F.sum(F.col("views").cast("bigint")).alias("total_views"),
    )


def plain_title(title: Column) -> Column:
    """A title without differences in case and white space."""
    return F.trim(F.lower(F.regexp_replace(title, r"[ \t\r\n]+", " ")))


def repeat_posters(clean: DataFrame, sellers: DataFrame, min_ads: int = 3) -> DataFrame:
    """Private sellers with the same title under ``min_ads`` or more ads, and when those were listed."""
    private = latest_listing_per_ad(clean).where(F.col("sold_by") == "Individual")
    titled = private.select("url", plain_title(F.col("listing_title")).alias("title")).where(F.col("title") != "")
    titled = titled.join(sellers.where(F.col("seller_id").isNotNull()).select("url", "seller_id"), "url")
    order = load_order(F.col(LOAD_ID))
    seen = clean.where(F.col("url").isNotNull()).groupBy("url").agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    return (
        titled.join(seen, "url")
        .groupBy("seller_id", "title")
        .agg(
            F.count(F.lit(1)).alias("ads"),
            F.min("_first").getField("t").alias("first_load"),
            F.max("_last").getField("t").alias("last_load"),
        )
        .where(F.col("ads") >= min_ads)
    )


def active_ads_by_day(clean: DataFrame) -> DataFrame:
    """Per day and brand, the ads on the market, and those first and last seen that day.

    Ads are first counted by the days on which they come and go.  Running
    totals over those few rows give the stock, which then holds until the
    brand's next change, so no ad is repeated for its days.
    """
    day = utc_date(F.timestamp_seconds(F.floor(load_seconds(F.col(LOAD_ID))).cast("bigint")))
    span = clean.where(F.col("url").isNotNull()).groupBy("url").agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    ads = latest_listing_per_ad(clean).select("url", "brand").join(span, "url")

    def move(day: Column, come: int, last: int, gone: int) -> Column:
        values = {"come": come, "last": last, "gone": gone}
        return F.struct(day.alias("day"), *(F.lit(v).alias(k) for k, v in values.items()))

    moves = F.array(move(F.col("_first"), 1, 0, 0), move(F.col("_last"), 0, 1, 0), move(F.date_add("_last", 1), 0, 0, 1))
    moves = ads.select("brand", F.inline(moves))
    daily = moves.groupBy("brand", "day").agg(*(F.sum(c).alias(c) for c in ("come", "last", "gone")))
    order = Window.partitionBy("brand").orderBy("day")
    stock = daily.withColumn("active_ads", F.sum(F.col("come") - F.col("gone")).over(order)).withColumn(
        "_until", F.date_sub(F.lead("day").over(order), 1)
    )
    held = stock.where(F.col("active_ads") > 0).select(
        "*", F.explode(F.sequence(F.col("day"), F.col("_until"))).alias("_day")
    )
    that_day = F.col("_day") == F.col("day")
    return held.select(
        F.col("_day").alias("day"),
        "brand",
        "active_ads",
        F.when(that_day, F.col("come")).otherwise(0).cast("bigint").alias("first_seen"),
        F.when(that_day, F.col("last")).otherwise(0).cast("bigint").alias("last_seen"),
    )


def underpriced_ads(clean: DataFrame, min_peers: int = 5) -> DataFrame:
    """Ads below half the median price of at least ``min_peers`` ads of the same brand, model and year."""
    like = ["brand", "model", "man_year"]
    ads = latest_listing_per_ad(clean).select("url", *like, "price").dropna()
    peers = ads.groupBy(*like).agg(
        F.count(F.lit(1)).alias("peer_ads"), F.percentile("price", F.lit(0.5)).cast("double").alias("peer_median")
    )
    found = ads.join(peers.where(F.col("peer_ads") >= min_peers), like).where(2 * F.col("price").cast("double") < F.col("peer_median"))
    return found.select("url", *like, "price", "peer_ads", "peer_median")
