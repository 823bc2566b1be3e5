"""Per-epoch delta folders written from ``foreachBatch``.

A micro-batch writes only its own rows to ``<table_dir>/epoch=<batch_id>/attempt=<id>``,
a folder no earlier attempt used, so nothing is ever overwritten or deleted. A
retried epoch recomputes the same rows from the same input; readers keep one
complete attempt per epoch (the file committer publishes an attempt's files only
when its write succeeds). Together with the stream checkpoint every arrival is
applied exactly once, and each micro-batch writes in proportion to what arrived.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_ATTEMPT = re.compile(r"/epoch=(-?\d+)/attempt=([^/]+)/")


def write_delta(df: DataFrame, table_dir: str, epoch: int) -> None:
    df.write.mode("errorifexists").parquet(f"{table_dir}/epoch={int(epoch)}/attempt=a{uuid.uuid4().hex}")


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None
                   ) -> tuple[int, DataFrame] | None:
    """``(epoch, rows)`` of the newest version of a table written as one full version per epoch.

    ``before`` limits the search to earlier epochs. The epoch is found from the file
    listing, so no job scans the data to pick it. None when there is no such version.
    """
    deltas = read_deltas(spark, table_dir)
    if deltas is None:
        return None
    epochs = {int(m.group(1)) for m in map(_ATTEMPT.search, deltas.inputFiles()) if m}
    epochs = {e for e in epochs if before is None or e < before}
    if not epochs:
        return None
    top = max(epochs)
    return top, deltas.filter(F.col("epoch") == top).drop("epoch")


def read_version(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The rows of :func:`latest_version`, or None."""
    found = latest_version(spark, table_dir, before)
    return None if found is None else found[1]


def read_deltas(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame | None:
    """All deltas of a table with their ``epoch`` (one attempt per epoch); None before the first."""
    try:
        deltas = spark.read.parquet(table_dir)
    except AnalysisException:
        if schema is None:
            return None
        return spark.createDataFrame([], schema + ", epoch int")
    # Attempts per epoch come from the file listing (metadata only); an epoch normally
    # has one, and only epochs with several need a filter.
    attempts = defaultdict(set)
    for path in deltas.inputFiles():
        found = _ATTEMPT.search(path)
        if found:
            attempts[int(found.group(1))].add(found.group(2))
    repeated = {epoch: min(names) for epoch, names in attempts.items() if len(names) > 1}
    if repeated:
        keep = ~F.col("epoch").isin(list(repeated))
        for epoch, name in repeated.items():
            keep = keep | ((F.col("epoch") == epoch) & (F.col("attempt") == name))
        deltas = deltas.filter(keep)
    return deltas.drop("attempt")


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
