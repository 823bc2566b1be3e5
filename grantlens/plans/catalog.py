"""Decide which export archives to download."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def refresh_archives(entries: DataFrame, files: DataFrame, skip_fresh: bool = False) -> DataFrame:
    """Each catalog entry with its newest local copy and the action to take.

    The local copy is the ``archive_files`` row with the same file name (latest
    ``modified``, ties by path). With ``skip_fresh`` an entry is skipped only when the
    copy is strictly newer than 00:00 UTC of the catalog's update date; otherwise
    every entry is fetched.
    """
    newest = Window.partitionBy("file_name").orderBy(F.col("modified").desc_nulls_last(), F.col("path").asc())
    local = (files.select("file_name", F.col("path").alias("local_path"), F.col("modified").alias("local_modified"),
                          F.row_number().over(newest).alias("_rn"), "path", "modified")
             .filter(F.col("_rn") == 1).select("file_name", "local_path", "local_modified"))
    joined = entries.join(local, "file_name", "left")
    midnight_utc = F.timestamp_seconds(F.unix_date(F.col("last_updated")).cast("bigint") * F.lit(86400))
    fresh = F.col("local_modified") > midnight_utc
    action = F.when(F.lit(bool(skip_fresh)) & F.coalesce(fresh, F.lit(False)), F.lit("skip")).otherwise(F.lit("fetch"))
    return joined.select("url", "download_url", "file_name", "last_updated", "local_path", "local_modified",
                         action.alias("action"))
