"""Streaming ingestion of the landing folder into the raw table.

The stream watches the folder for new ``*.csv`` files through the
binary-file source, selecting only file metadata so no content is read by
the stream itself.  Each micro-batch's files are loaded with the batch
loader as one load whose id is derived from the stream name and the batch
number: a replayed batch rewrites exactly its own load partition, and the
checkpoint records which files were taken, so each file counts once across
stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from motorlake.sources.landing import refuse_hidden_files
from motorlake.sources.loader import load_files

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


# Older than any file: an export counts whenever it is dropped, whatever its modification time.
MAX_FILE_AGE = "36500d"


def batch_load_id(stream_name: str, batch_id: int) -> str:
    return f"{stream_name}-{batch_id:08d}"


def landing_file_stream(spark: SparkSession, landing: str, glob: str = "*.csv", max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
    # By default, files a week older than the newest one are passed over for good.
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(landing)
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").cast("bigint").alias("size_bytes"),
    )


def ingest_batch(files: DataFrame, raw_path: str, stream_name: str, batch_id: int) -> None:
    """Load one micro-batch of landing files as its own load.  Running it
    again for the same batch replaces that load, never doubling it."""
    listed = files.persist()
    try:
        if listed.isEmpty():
            return
        load_files(files.sparkSession, listed, raw_path, batch_load_id(stream_name, batch_id))
    finally:
        listed.unpersist()


def start_stream_ingest(
    spark: SparkSession,
    landing: str,
    raw_path: str,
    checkpoint: str,
    stream_name: str,
    processing_time: str | None = None,
    available_now: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start ingesting new landing files into the raw table.

    Files whose names start with ``_`` or ``.`` can't be read; the start, or
    the next batch, fails with their names instead of passing over them.
    """
    refuse_hidden_files(spark, landing, "*.csv")
    files = landing_file_stream(spark, landing, max_files=max_files)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        refuse_hidden_files(spark, landing, "*.csv")
        ingest_batch(batch, raw_path, stream_name, batch_id)

    writer = files.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
