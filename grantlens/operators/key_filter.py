"""A filter of fixed size that tells which 64-bit keys can't be in a table.

It says yes for every key of the table, and now and then for others, more often the more
keys there are. Joins after it stay exact; it only spares them rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, 4 MB; at most one row of 64 bits each is broadcast or collected.
BITS = 1 << 25


def bit_words(keys: DataFrame, column: str) -> DataFrame:
    """The filter of a column of hashes as ``(at, bits)``, at most ``BITS / 64`` rows."""
    place = F.col(column).bitwiseAND(BITS - 1)
    return (keys.select(F.shiftright(place, 6).alias("at"), F.expr(f"shiftleft(1L, cast({column} & 63 AS int))").alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")))


def collected_bits(keys: DataFrame, column: str) -> np.ndarray:
    """The filter as an array of 64-bit words, for tasks in Python."""
    found = bit_words(keys, column).toArrow()
    bits = np.zeros(BITS // 64, dtype=np.uint64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, key: int) -> bool:
    """Whether a signed 64-bit ``key`` can be in the table that ``bits`` were collected from."""
    return bool(int(bits[(key & BITS - 1) >> 6]) >> (key & 63) & 1)


def marked(rows: DataFrame, column: str, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: whether the hash in ``column`` can be in that column of ``keys``."""
    words = bit_words(keys, column).select(F.col("at").alias("_at"), F.col("bits").alias("_bits"))
    at: Column = F.shiftright(F.col(column).bitwiseAND(BITS - 1), 6)
    held = F.expr(f"coalesce(shiftrightunsigned(_bits, cast({column} & 63 AS int)) & 1, 0) = 1")
    return rows.join(F.broadcast(words), at == F.col("_at"), "left").withColumn(name, held).drop("_at", "_bits")
