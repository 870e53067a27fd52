"""Preparing the documents table for training, stage by stage.

Each stage takes what the one before kept and writes its own result, so every
decision can be looked at later, and a failed run can be continued by giving
its folder again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm.components import ensure_checkpoint_folder
from motorlake.llm.contamination import measure_contamination
from motorlake.llm.line_dedup import remove_repeated_lines
from motorlake.llm.mixture_packing import pack_mixture
from motorlake.llm.repetition import keep_unrepetitive
from motorlake.llm.simhash import near_duplicates


#: Words that a text needs after lines were removed from it.
MIN_WORDS = 20


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves; NULL and empty texts go."""
    return keep_unrepetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines and long passages that an earlier document has.

    One that loses more than two thirds of its text is a near copy of earlier
    ones and goes as a whole, as does one that is left with too few words.
    ``n_chars`` is the length of the text that stays.
    """
    before = _unused_name(docs)
    kept = remove_repeated_lines(docs.withColumn(before, F.length("text"))).drop("n_removed_lines")
    length = F.length("text")
    enough = (3 * length >= F.col(before)) & (F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= MIN_WORDS)
    kept = kept.where(length.isNull() | (length == F.col(before)) | enough)
    return kept.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def _unused_name(docs: DataFrame) -> str:
    """A name that no column of ``docs`` has."""
    return "_" + max((c for c in docs.columns), key=len)


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Rows are told apart by id and text, as ids may be missing or used twice; those with an id sort first."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    name = _unused_name(docs)
    return docs.withColumn(name, key), name


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, one row: that with the smallest id; one without an id only if all lack it."""
    rows, key = _with_row_key(docs)
    groups = near_duplicates(rows, shingle=3, max_bits=2, id_column=key)
    later = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return rows.join(later, key, "left_anti").dropDuplicates([key]).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't hold a notable share of benchmark passages."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    rows, key = _with_row_key(docs)
    found = measure_contamination(rows, benchmark, id_column=key).where("contaminated")
    return rows.join(found.select(key).distinct(), key, "left_anti").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents' tokens in training sequences, one row per piece."""
    return pack_mixture(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def _finished(spark: SparkSession, out: str, name: str) -> str | None:
    """The table that an earlier run completed for a stage, if any."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out, f"{name}-*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Take the documents of ``folder`` through all stages; returns the packed pieces.

    Each stage's result is a Parquet table in ``out``, by default a new folder
    in the shared checkpoint folder.  Stages that an earlier run completed in
    ``out`` are not run again; what it left unfinished is ignored.
    """
    ensure_checkpoint_folder(spark)
    out = out or f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = _finished(spark, out, name)
        if path is None:
            path = f"{out}/{name}-{uuid.uuid4().hex}"
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
