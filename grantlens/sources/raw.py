"""Raw input tables stored as Parquet, one folder per table name.

``award_rows`` and ``abstract_rows`` hold export rows exactly as read from the
zipped CSV members (all text), with their position ``(archive, member, row_no)``.
``tag_lines`` holds the tagger's result lines, ``result_files`` the fetched result
files, ``batches`` and ``batch_items`` the tagging batch registry, ``vocabulary``
a phrase list, ``catalog_pages`` the export listing pages and ``archive_files``
the local archive listing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("award_rows", "abstract_rows", "batches", "batch_items", "tag_lines", "result_files",
              "vocabulary", "catalog_pages", "archive_files", "export_archives")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class RawInputs:
    """Lazy access to the raw tables of one input folder; each table is read once."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
