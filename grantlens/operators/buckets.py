"""A keyed table split into buckets, of which an upsert writes only those it touches.

Folders are ``<path>/version=<id>/bucket=<n>``. A write adds a version with the buckets it
touches; readers take the newest version of each bucket. Nothing is overwritten, so a
reader of the versions before a write isn't disturbed, and a stopped write isn't seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators.latest import upsert

#: Buckets of a table; fixed when it is first written, as a key's bucket depends on their number.
BUCKETS = 32


@dataclass(frozen=True)
class BucketedTable:
    """A table at ``path`` with one row per ``key``."""

    spark: SparkSession
    path: str
    key: str
    buckets: int = BUCKETS

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def _write(self, placed: DataFrame, version: str) -> None:
        placed.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.path}/version={version}")

    def replace(self, rows: DataFrame, version: str) -> None:
        """Write all ``rows`` as the whole table. Versions must ascend as text; empty buckets are written too."""
        # A row without a key marks each bucket as written, so that no older version of it is read.
        marks = self.spark.range(self.buckets).select(F.col("id").cast("int").alias("bucket"))
        self._write(self._placed(rows).unionByName(marks, allowMissingColumns=True), version)

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The table, or only some of its ``buckets``; None before the first write."""
        try:
            versions = self.spark.read.option("basePath", self.path).parquet(self.path)
        except AnalysisException:
            return None
        if buckets is not None:
            versions = versions.where(F.col("bucket").isin(buckets))
        newest = versions.groupBy("bucket").agg(F.max("version").alias("version"))
        # One row per bucket, so that whole folders of older versions are skipped.
        current = versions.join(F.broadcast(newest), ["bucket", "version"], "left_semi")
        return current.where(F.col(self.key).isNotNull()).drop("version", "bucket")

    def upsert(self, new: DataFrame, version: str) -> None:
        """Put ``new`` (one row per key) over the table, and write the buckets that it touches."""
        placed = self._placed(new)
        touched = [r["bucket"] for r in placed.select("bucket").distinct().collect()]
        if touched:
            self._write(self._placed(upsert(self.read(touched), new, [self.key])), version)
