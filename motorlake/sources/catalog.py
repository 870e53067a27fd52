"""Publishing tables under a layer name so readers never see a broken one.

A build writes a new, uniquely named version folder.  Only after the write
has completed is the catalog view ``<namespace>.<table>`` repointed to it,
with ``CREATE OR REPLACE VIEW``: readers resolve the name either to the old
version or to the new one.  A failed write leaves the view untouched, and
the partial folder of that failed attempt is removed.  Earlier versions are
kept for readers still running against them, until the job that wrote them
prunes them through :class:`PublishedTable`.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Version:
    namespace: str
    table: str
    path: str

    @property
    def name(self) -> str:
        return f"{self.namespace}.{self.table}"


def _quote(identifier: str) -> str:
    if not identifier.replace("_", "").isalnum():
        raise ValueError(f"not a plain identifier: {identifier!r}")
    return f"`{identifier}`"


def ensure_namespace(spark: SparkSession, root: str, namespace: str) -> None:
    """Create the layer namespace if missing, located under ``root``."""
    location = f"{root.rstrip('/')}/{namespace}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)} LOCATION '{location}'")


def _delete_path(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def write_version(df: DataFrame, root: str, namespace: str, table: str) -> Version:
    """Write ``df`` as a new version folder without exposing it.  On failure
    the folder this call created is removed and the error re-raised."""
    spark = df.sparkSession
    ensure_namespace(spark, root, namespace)
    stamp = f"v{int(time.time() * 1000)}_{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{namespace}/{table}/{stamp}"
    try:
        df.write.mode("errorifexists").parquet(path)
    except Exception:
        _delete_path(spark, path)
        raise
    return Version(namespace, table, path)


def expose(spark: SparkSession, version: Version) -> None:
    """Point the layer name at a completed version."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote(version.namespace)}.{_quote(version.table)} "
        f"AS SELECT * FROM parquet.`{version.path}`"
    )


def materialize_table(df: DataFrame, root: str, namespace: str, table: str) -> Version:
    """Rebuild ``namespace.table`` from ``df``: write a version, then expose it."""
    version = write_version(df, root, namespace, table)
    expose(df.sparkSession, version)
    return version


class PublishedTable:
    """A table that one long-running job rebuilds again and again.

    It remembers the versions it wrote, so that :meth:`prune` can remove old
    ones.  Folders that another job or an earlier run wrote are never touched.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str, table: str):
        self.spark, self.root, self.namespace, self.table = spark, root, namespace, table
        self._unpublished: list[Version] = []
        self._published: dict[int, Version] = {}

    def build(self, df: DataFrame) -> Version:
        """Write a version that readers don't see until it is published."""
        version = write_version(df, self.root, self.namespace, self.table)
        self._unpublished.append(version)
        return version

    def publish(self, version: Version) -> None:
        """Point readers to a version built here."""
        self._unpublished.remove(version)
        expose(self.spark, version)
        self._published[max(self._published, default=0) + 1] = version

    def _is_current(self, version: Version) -> bool:
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(self.namespace)}.{_quote(self.table)}")
        return any(version.path in row.data_type for row in described.where("col_name = 'View Text'").collect())

    def prune(self, keep: int) -> None:
        """Remove builds that were never published, and versions older than the newest and the ``keep`` before it.

        The version that readers get always stays.  Pruning again changes nothing.
        """
        if keep < 0:
            raise ValueError("the number of versions to keep can't be negative")
        for version in self._unpublished:
            _delete_path(self.spark, version.path)
        self._unpublished.clear()
        for number in sorted(self._published)[: -keep - 1]:
            if not self._is_current(self._published[number]):
                _delete_path(self.spark, self._published.pop(number).path)

    def versions(self) -> DataFrame:
        """The stored versions: ``version`` by order of publishing, ``is_current`` for readers, and ``rows``."""
        found = self.spark.createDataFrame([], "version int, is_current boolean, rows bigint")
        for number, version in self._published.items():
            rows = self.spark.read.parquet(version.path).agg(F.count(F.lit(1)).alias("rows"))
            found = found.union(rows.select(F.lit(number), F.lit(self._is_current(version)), "rows"))
        return found


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a named catalog table or view."""
    return spark.table(name)
