"""Running count of tagged awards per concept while result lines stream in.

Lines may arrive in any order and more than once. The stream parses them, keeps
valid concept rows, drops repeated ``(application_id, cui)`` pairs with streaming
deduplication (its state lives in the checkpoint, so a restart never double
counts) and maintains ``count`` per concept as a streaming aggregation. Each
micro-batch writes the complete counts as a new version of the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.sources.tag_lines import parse_tag_lines
from grantlens.streaming.deltas import read_version, run_to_end, write_delta


def term_count_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                      files_per_trigger: int = 1) -> None:
    """Stream tag-line files from ``source_dir``; versions of ``(cui, awards)`` go to ``table_dir``."""
    schema = spark.read.parquet(source_dir).schema
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    pairs = (parse_tag_lines(lines.select("batch_id", "line_no", "line"))
             .filter(F.col("cui") != "").select("application_id", "cui")
             .dropDuplicates(["application_id", "cui"]))
    counts = pairs.groupBy("cui").agg(F.count(F.lit(1)).alias("awards"))

    def publish(batch: DataFrame, epoch: int) -> None:
        write_delta(batch, table_dir, epoch)

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def current_term_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts published by the last micro-batch."""
    latest = read_version(spark, table_dir)
    if latest is None:
        return spark.createDataFrame([], "cui string, awards bigint")
    return latest.select("cui", "awards")
