"""Keep the award table current as raw export rows stream in.

Each micro-batch is typed exactly like the batch load (a bad value fails the batch
and stops the stream), thinned to its last row per key, and written as a delta
that keeps the reading-order columns. The current table is the last row per key
over all deltas, so rows that arrive out of reading order still lose to later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators.latest import latest_per_key
from grantlens.plans.loading import AWARD_FIELDS, READING_ORDER, type_award_rows
from grantlens.streaming.deltas import read_deltas, run_to_end, write_delta


def upsert_award_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                        files_per_trigger: int = 1) -> None:
    """Stream raw award-row files from ``source_dir`` into the award deltas under ``table_dir``."""
    schema = spark.read.parquet(source_dir).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)

    def apply(batch: DataFrame, epoch: int) -> None:
        latest = latest_per_key(type_award_rows(batch), ["application_id"], READING_ORDER)
        write_delta(latest, table_dir, epoch)

    run_to_end(stream.writeStream.foreachBatch(apply), checkpoint)


def current_awards(spark: SparkSession, table_dir: str) -> DataFrame:
    """The award table as of the last completed micro-batch."""
    deltas = read_deltas(spark, table_dir)
    return latest_per_key(deltas, ["application_id"], READING_ORDER).select(*AWARD_FIELDS)
