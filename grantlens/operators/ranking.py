"""Consecutive ranks over a whole table without a single-partition window.

The table is range-partitioned and sorted by the key, each row gets
``monotonically_increasing_id`` (partition index in the high bits, position in the
partition in the low 33 bits), and the result is checkpointed so the layout is fixed.
Per-partition row counts (one row per partition, so a proven small table) give each
partition's offset, and rank = offset + position + 1. Cost: one range shuffle of
the key columns plus a tiny aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.session import checkpoint_dir

_LOW_BITS = 33


def consecutive_rank(df: DataFrame, key: str, rank_col: str = "rank") -> DataFrame:
    """Add ranks 1, 2, 3... in ascending ``key`` order (keys are assumed unique)."""
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(F.col(key).asc()).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    ranked = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.withColumn(rank_col, F.col("_offset") + local + F.lit(1)).drop("_mid", "_part", "_offset")
