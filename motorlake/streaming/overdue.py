"""Reports of export feeds whose next delivery fails to arrive in time.

Between micro-batches only each feed's latest delivery is remembered.  The
newest delivery of any feed is the stream's time: a deadline that it has passed
is missed, whether or not the feed ever delivers again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DELIVERY_SCHEMA = "delivery_id bigint, feed_id bigint, delivered_at timestamp, next_due_at timestamp"


def judge_deliveries(deliveries: DataFrame) -> DataFrame:
    """``deliveries`` with ``missed``, whether the next one came too late or is overdue, and ``latest``, whether there is none yet.

    Rows already marked as ``reported`` aren't missed again.
    """
    order = Window.partitionBy("feed_id").orderBy("delivered_at", "delivery_id")
    now = deliveries.agg(F.max("delivered_at")).first()[0]
    following = F.lead("delivered_at").over(order)
    late = F.coalesce(following, F.lit(now)) > F.col("next_due_at")
    missed = F.coalesce(late & ~F.col("reported"), F.lit(False))
    return deliveries.select("*", missed.alias("missed"), following.isNull().alias("latest"))


def start_stream_overdue_exports(
    deliveries: DataFrame, out_path: str, checkpoint: str, processing_time: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Report missed deadlines of the streamed ``deliveries`` under ``out_path``, each once.

    A feed's deliveries arrive in order of time.  A batch reads what the one
    before left and writes beside it, so a replayed batch gives the same
    reports again in the same place.
    """
    schema = f"{DELIVERY_SCHEMA}, reported boolean"

    def report(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("reported", F.lit(False))
        if batch_id:
            rows = rows.union(batch.sparkSession.read.schema(schema).parquet(f"{out_path}/latest/{(batch_id - 1) % 2}"))
        judged = judge_deliveries(rows).persist()
        try:
            judged.where("missed").select(*batch.columns).write.mode("overwrite").parquet(f"{out_path}/missed/batch={batch_id}")
            latest = judged.where("latest").select(*batch.columns, (F.col("reported") | F.col("missed")).alias("reported"))
            latest.write.mode("overwrite").parquet(f"{out_path}/latest/{batch_id % 2}")
        finally:
            judged.unpersist()

    columns = ("delivery_id", "feed_id", "delivered_at", "next_due_at")
    writer = deliveries.select(*columns).writeStream.foreachBatch(report).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_overdue_exports(spark: SparkSession, out_path: str) -> DataFrame:
    """All deliveries reported so far whose next one missed its deadline."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{out_path}/missed").drop("batch")
