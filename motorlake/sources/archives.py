"""Reading CSV exports straight from the zip archives they were put away in.

Spark reads the archives as files, so they can lie wherever it can read.  Each
is opened by one task, which passes its exports on record by record.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.sources import landing as LF

#: Records passed on together.
BATCH = 2_000


def export_records(archive: bytes, glob: str) -> Iterator[tuple[str, list[str], Iterator[list[str]]]]:
    """Name, header labels and records of each packed export whose base name matches; blank lines are passed over."""
    csv.field_size_limit(1 << 31)
    with zipfile.ZipFile(io.BytesIO(archive)) as packed:
        for info in packed.infolist():
            name = info.filename.rpartition("/")[2]
            if name and fnmatchcase(name, glob):
                with packed.open(info) as stream:
                    records = csv.reader(io.TextIOWrapper(stream, "utf-8-sig", newline=""))
                    yield name, next(records, []), (r for r in records if r)


def _read(spark: SparkSession, folder: str, glob: str, records: bool) -> DataFrame:
    """One row per record, or per export with its header labels, as ``fields``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                archive = batch.column(0)[i].as_py()
                for name, labels, rows in export_records(batch.column(1)[i].as_py(), glob):
                    if not records:
                        rows = iter([labels])
                    while part := [r for _, r in zip(range(BATCH), rows)]:
                        # Records shorter than the header lack their last values.
                        part = [r + [None] * (len(labels) - len(r)) for r in part]
                        columns = [pa.array([x] * len(part), pa.string()) for x in (archive, name)]
                        yield pa.RecordBatch.from_arrays([*columns, pa.array(part, pa.list_(pa.string()))], names=["archive_name", "file_name", "fields"])

    found = files.select("_metadata.file_name", "content").mapInArrow(run, "archive_name string, file_name string, fields array<string>")
    return found.withColumn("file_path", F.concat_ws("/", "archive_name", "file_name"))


def archived_exports_read(spark: SparkSession, folder: str, columns: Sequence[str], glob: str = "*.csv") -> DataFrame:
    """The exports in all zip archives of ``folder`` as one text table, with ``archive_name`` and ``file_name`` first.

    Columns are matched by name and missing values read as in
    :func:`motorlake.sources.landing.csv_read`.  An archive may have up to 2 GB.
    """
    headers = _read(spark, folder, glob, records=False)
    headers = headers.withColumn("names", LF.normalized_names(F.col("fields"), F.col("file_path")))
    fields = F.transform("fields", lambda x: F.when(~x.isin(*LF.NA_TOKENS), x)).alias("fields")
    records = _read(spark, folder, glob, records=True).select("file_path", fields)
    table = LF.bind_by_name(records, headers, columns)
    archive = F.substring_index("file_path", "/", 1).alias("archive_name")
    return table.select(archive, "file_name", *columns)
