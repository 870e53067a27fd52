"""Small summaries of each load, from which questions about many loads are answered without their rows.

A load's prices are kept as a quantile sketch and its ads as a theta sketch.
Sketches of several loads can be merged, so any group of loads has a summary of
its own, and a load that is loaded again only replaces its own summary.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlake.operators.history import SPAN_SECONDS
from motorlake.operators.listings import LOAD_ID

#: Size of the price sketches: shares read from them are off by less than 0.005.
PRICE_SKETCH = 2048
#: Equal shares that the compared distributions are cut into.
PRICE_STEPS = 400
#: The ads' sketches hold two to the power of this many ads; with fewer, counts are exact.
AD_SKETCH = 14
#: 1% limit of the two-sample Kolmogorov-Smirnov test, before the sizes of the samples.
KS_LIMIT = 1.63

SUMMARY_SCHEMA = "prices long, price_sketch binary, ad_sketch binary"


def load_summaries(clean: DataFrame) -> DataFrame:
    """One row per load: the number of its non-NULL ``prices``, and sketches of its prices and ads."""
    # The sketch passes over empty texts, so every address gets a first letter.
    ad = F.when(F.col("url").isNotNull(), F.concat(F.lit("u"), F.col("url")))
    return clean.groupBy(LOAD_ID).agg(
        F.count("price").alias("prices"),
        F.kll_sketch_agg_bigint(F.col("price").cast("long"), PRICE_SKETCH).alias("price_sketch"),
        F.theta_sketch_agg(ad, AD_SKETCH).alias("ad_sketch"),
    )


def store_load_summaries(clean: DataFrame, path: str) -> None:
    """Summarize the loads in ``clean`` and add them to the table at ``path``; they take the place of the loads' earlier summaries.

    Each call adds a few files, however many loads it has.
    """
    # Sorts by time; the random part tells calls of the same moment apart.
    stored = f"{datetime.now(UTC).isoformat(timespec='microseconds')} {uuid.uuid4().hex}"
    load_summaries(clean).withColumn("stored", F.lit(stored)).write.mode("append").parquet(path)


def read_load_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The newest summary of each load."""
    stored = spark.read.schema(f"{SUMMARY_SCHEMA}, {LOAD_ID} string, stored string").parquet(path)
    newest = stored.groupBy(F.col(LOAD_ID).alias("_load")).agg(F.max("stored").alias("_newest"))
    of_newest = F.col(LOAD_ID).eqNullSafe(F.col("_load")) & (F.col("stored") == F.col("_newest"))
    return stored.join(newest, of_newest, "left_semi").drop("stored")


def _earlier(value: str, merge, combine) -> Column:
    """``merge`` of ``value`` over all loads before, from those of the same span of time and those of earlier spans."""
    window = Window.partitionBy("_span").orderBy("_order", LOAD_ID).rowsBetween(Window.unboundedPreceding, -1)
    inside, before = merge(value).over(window), F.col(f"_before_{value}")
    return F.when(before.isNull(), inside).when(inside.isNull(), before).otherwise(combine(inside, before))


def largest_share_difference(a: Column, b: Column) -> Column:
    """The largest difference between the shares of values at or below any amount in two price sketches.

    Each sketch gives an equal number of amounts that stand for equal shares.
    Going through all of them in order, the difference is taken after the last
    of equal amounts, as many prices are the same round number.
    """
    ranks = F.array(*(F.lit((i + 0.5) / PRICE_STEPS) for i in range(PRICE_STEPS)))

    def steps(sketch: Column, step: int) -> Column:
        amounts = F.kll_sketch_get_quantile_bigint(sketch, ranks)
        return F.transform(amounts, lambda x: F.struct(x.alias("amount"), F.lit(step).alias("step")))

    def move(state: Column, one: Column) -> Column:
        new = one["amount"] != state["amount"]
        most = F.when(new, F.greatest(state["most"], F.abs(state["ahead"]))).otherwise(state["most"])
        return F.struct(one["amount"].alias("amount"), (state["ahead"] + one["step"]).alias("ahead"), most.alias("most"))

    start = F.struct(F.lit(None).cast("long").alias("amount"), F.lit(0).alias("ahead"), F.lit(0).alias("most"))
    every = F.array_sort(F.concat(steps(a, 1), steps(b, -1)))
    return F.aggregate(every, start, move, lambda state: state["most"] / PRICE_STEPS)


def load_price_drift(summaries: DataFrame) -> DataFrame:
    """Per load with prices, how far their distribution is from that of all earlier loads together.

    ``drift`` runs from 0 to 1, and ``drifted`` tells whether it is beyond what
    chance explains.  Only summaries are read.  Loads are put in order within
    spans of time whose merged summaries carry over, so no task sees all loads.
    """
    loads = summaries.where("prices > 0").select(LOAD_ID, "prices", "price_sketch")
    loads = loads.withColumn("_order", F.col(LOAD_ID).try_cast("decimal(38,6)"))
    loads = loads.withColumn("_span", F.coalesce(F.floor(F.col("_order") / SPAN_SECONDS), F.lit(-1)))
    spans = loads.groupBy("_span").agg(F.sum("prices").alias("n"), F.kll_merge_agg_bigint("price_sketch").alias("s"))
    ordered = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "_span", F.sum("n").over(ordered).alias("_before_prices"), F.kll_merge_agg_bigint("s").over(ordered).alias("_before_price_sketch")
    )
    compared = loads.join(spans, "_span").select(
        LOAD_ID,
        "prices",
        F.coalesce(_earlier("prices", F.sum, lambda a, b: a + b), F.lit(0)).alias("earlier_prices"),
        "price_sketch",
        _earlier("price_sketch", F.kll_merge_agg_bigint, F.kll_sketch_merge_bigint).alias("_earlier"),
    )
    drift = F.when(F.col("earlier_prices") > 0, largest_share_difference(F.col("price_sketch"), F.col("_earlier")))
    limit = KS_LIMIT * F.sqrt(1 / F.col("prices") + 1 / F.col("earlier_prices"))
    judged = compared.select(LOAD_ID, "prices", "earlier_prices", drift.alias("drift"))
    return judged.withColumn("drifted", F.when(F.col("drift").isNotNull(), F.col("drift") > limit))


def load_month(load_id: Column) -> Column:
    """First day of the UTC month of a load id, which is a time in seconds."""
    return F.trunc(F.to_date(F.timestamp_seconds(load_id.try_cast("decimal(38,6)"))), "month")


def ads_shared_by_months(summaries: DataFrame) -> DataFrame:
    """Per pair of months with ads: about how many ads both have, and how many only the earlier one."""
    months = summaries.groupBy(load_month(F.col(LOAD_ID)).alias("month")).agg(F.theta_union_agg("ad_sketch", AD_SKETCH).alias("ads"))
    months = months.where(F.col("month").isNotNull() & (F.theta_sketch_estimate("ads") > 0))
    last = months.agg(F.max("month")).first()[0]
    following = F.explode(F.sequence(F.add_months("month", 1), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    pairs = months.where(F.col("month") < F.lit(last)).select("month", F.col("ads").alias("earlier"), following.alias("later_month"))
    pairs = pairs.join(months.withColumnRenamed("month", "later_month"), "later_month")
    return pairs.select(
        "month",
        "later_month",
        F.theta_sketch_estimate(F.theta_intersection("earlier", "ads")).alias("shared_ads"),
        F.theta_sketch_estimate(F.theta_difference("earlier", "ads")).alias("left_ads"),
    )
