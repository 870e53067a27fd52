"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Use the folder in ``spark.checkpoint.dir``; only a local session without one gets a temporary folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(folder or tempfile.mkdtemp(prefix="motorlake-checkpoint-"))


def _summary(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; the root is the component's smallest node.

    Alternates two steps until nothing changes: each node's larger
    neighbours are linked to the smallest node it knows, then its smaller
    ones are.  Every step is one minimum per node and one join, so a node with
    many neighbours is pre-aggregated and can be split; the number of steps
    grows with the logarithm of the graph's size.  Each step's edges are
    checkpointed, which keeps them when executors are lost.
    """
    ensure_checkpoint_folder(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = edges.checkpoint()
    before = _summary(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        linked = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = linked.groupBy("a").agg(F.min("b").alias("m"))
        small = linked.join(least, "a")
        edges = (
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a > b")
            .union(least.select("a", F.col("m").alias("b")))
            .distinct()
            .checkpoint()
        )
        now = _summary(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
