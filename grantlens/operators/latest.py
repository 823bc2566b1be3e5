"""Upsert semantics: the last row of each key wins.

``latest_per_key`` ranks rows inside each key by the reading-order columns and keeps
the first in descending order. Spark plans ``row_number() ... = 1`` with a partial
window group limit before the shuffle, so repeated keys are thinned map-side and
the exchange carries about one row per key and input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is last when sorted by ``order`` ascending."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``old`` whose key is not in ``new``, plus all of ``new`` (one row per key)."""
    kept = old.join(new.select(*keys), list(keys), "left_anti")
    return kept.unionByName(new)


def replace_groups(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Replace the whole row set of every ``key`` value that appears in ``new``."""
    kept = old.join(new.select(key).distinct(), key, "left_anti")
    return kept.unionByName(new)


def last_source_wins(rows: DataFrame, key: str, source: str) -> DataFrame:
    """Keep, per ``key``, only the rows from the greatest ``source``.

    This is the end state of applying sources in ascending order where each source
    replaces all earlier rows of the keys it names. One shuffle on ``key``.
    """
    w = Window.partitionBy(key)
    return rows.withColumn("_top", F.max(source).over(w)).filter(F.col(source) == F.col("_top")).drop("_top")
