"""Price drops of ads, emitted as loads stream in.

The stream's state holds for each ad the last load that had a price for it,
and that price.  Ads are kept in groups, as Python is called once for each
group that a micro-batch touches and not once for each ad.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from motorlake.operators.listings import LOAD_ID, clean_listings
from motorlake.streaming.raw_streams import raw_stream

#: Groups that the ads are dealt to by their addresses; fixed for as long as a checkpoint is used.
AD_GROUPS = 1024

DROP_SCHEMA = f"url string, {LOAD_ID} string, previous_load string, previous_price int, price int"
STATE_SCHEMA = "url array<string>, load_time array<decimal(38,6)>, load_id array<string>, price array<int>"


def find_drops(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The drops of one group's ads in a micro-batch; keeps each ad's newest load price as state.

    Loads that aren't newer than the ad's one in the state were compared before
    and are passed over.
    """
    last = {url: tuple(at) for url, *at in zip(*state.get)} if state.exists else {}
    prices: dict[tuple[str, Decimal, str], int] = {}
    for rows in batches:
        for *at, price in zip(rows["url"], rows["load_time"], rows[LOAD_ID], rows["price"]):
            prices[tuple(at)] = max(int(price), prices.get(tuple(at), int(price)))
    drops = []
    for (url, *load), price in sorted(prices.items()):
        before = last.get(url)
        if before is not None and tuple(load) <= before[:2]:
            continue
        if before is not None and price < before[2]:
            drops.append((url, load[1], before[1], before[2], price))
        last[url] = (*load, price)
    state.update(tuple(map(list, zip(*((url, *at) for url, at in last.items())))))
    yield pd.DataFrame(drops, columns=["url", LOAD_ID, "previous_load", "previous_price", "price"])


def start_stream_price_drops(
    spark: SparkSession,
    raw_path: str,
    out_path: str,
    checkpoint: str,
    processing_time: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Append each ad's price drops between successive loads to ``out_path``.

    A load's price for an ad is the largest among its rows there.  Loads must
    arrive whole and in the order of their ids, read as decimal numbers; several may come in one
    micro-batch.  Rows without an address, a price or a numeric load id are
    ignored.  A replayed batch replaces its own output.
    """
    priced = clean_listings(raw_stream(spark, raw_path), "null").select(
        "url", LOAD_ID, "price", F.col(LOAD_ID).try_cast("decimal(38,6)").alias("load_time")
    )
    grouped = priced.dropna().withColumn("ads", F.pmod(F.xxhash64("url"), F.lit(AD_GROUPS))).groupBy("ads")
    drops = grouped.applyInPandasWithState(
        find_drops, DROP_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = drops.writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_price_drops(spark: SparkSession, out_path: str) -> DataFrame:
    """All drops emitted so far."""
    return spark.read.schema(DROP_SCHEMA).parquet(out_path).select("url", LOAD_ID, "previous_load", "previous_price", "price")
