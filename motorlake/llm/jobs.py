"""The corpus jobs over the stored tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm.contamination import measure_contamination
from motorlake.llm.licenses import scan_licenses
from motorlake.llm.line_dedup import remove_repeated_lines
from motorlake.llm.mixture_packing import pack_mixture
from motorlake.llm.nearest import nearest_vectors
from motorlake.llm.personal_data import scan_personal_data
from motorlake.llm.quality_model import score_quality
from motorlake.llm.repetition import score_repetition
from motorlake.llm.simhash import near_duplicates
from motorlake.llm.token_matrix import pack_token_matrix


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return score_repetition(_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without three-line windows and 50-word passages that occurred before in the corpus."""
    return remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id in its group of near copies."""
    return near_duplicates(_table(spark, folder, "documents"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document, with their labels."""
    return scan_licenses(_table(spark, folder, "documents"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mail and network addresses, card, phone and account numbers in every document."""
    return scan_personal_data(_table(spark, folder, "documents"))


def mixture_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into training sequences that mix the sources evenly."""
    return pack_mixture(_table(spark, folder, "documents"))


def token_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids in rows of 2048, with piece boundaries and positions."""
    return pack_token_matrix(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items."""
    return measure_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score from a model of the labelled ones."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
