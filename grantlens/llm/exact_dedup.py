"""Exact duplicate removal by tree-merging sorted digest runs.

Every input partition becomes one run: its texts' digests in sorted order, each with the
identifier to keep and the number of copies. Runs are merged in rounds, ``fan_in`` runs
into one, until a single logical run is left; it stays spread over the cluster by digest.
A text that fills a third of the table is one row per run before anything is shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.storage import checkpointed


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged; null becomes empty.

    ``lower`` does the same, faster, where all characters are single bytes.
    """
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id``, the SHA-256 ``digest`` of the normalised text, a second ``proof`` and the ``run``."""
    normal = docs.select(F.col(id_col).alias("id"), lower_ascii(F.col(text_col)).alias("normal"))
    return normal.select(
        "id", F.unhex(F.sha2("normal", 256)).alias("digest"),
        F.struct(F.octet_length("normal").alias("n_bytes"), F.xxhash64("normal").alias("check")).alias("proof"),
        F.spark_partition_id().alias("run"))


def _merge(runs: DataFrame, run: Column) -> DataFrame:
    """Merge the runs with equal ``run`` number. Struct minima make Spark sort each side by
    digest and merge the sorted rows."""
    return runs.groupBy(run.alias("run"), "digest").agg(
        F.min("best").alias("best"), F.sum("copies").alias("copies"),
        F.min("low").alias("low"), F.max("high").alias("high"))


def merge_runs(digests: DataFrame, keep: str = "smallest", fan_in: int = 16) -> DataFrame:
    """One row per distinct digest: ``digest``, ``keep_id`` and ``group_size``.

    Fails if two texts share a digest but differ in length or in the second hash, so a
    digest never joins texts that are not equal.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    n_runs = 1 + (digests.agg(F.max("run")).first()[0] or 0)
    rank = F.col("id") if keep == "smallest" else F.bitwise_not(F.col("id"))
    runs = _merge(digests.select(
        "run", "digest", F.struct(F.col("id").isNull().alias("missing"), rank.alias("rank"), "id").alias("best"),
        F.lit(1).cast("long").alias("copies"), F.col("proof").alias("low"), F.col("proof").alias("high")),
        F.col("run"))
    while n_runs > 1:
        runs = _merge(runs, F.floor(F.col("run") / fan_in).cast("int"))
        n_runs = -(-n_runs // fan_in)
    checked = F.when(F.col("low") == F.col("high"), F.col("copies")).otherwise(
        F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("long"))
    return runs.select("digest", F.col("best.id").alias("keep_id"), checked.alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     fan_in: int = 16) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z. Ids are integers.

    * a null text counts as empty, so all null and empty texts form one group
    * a null id never wins over another id; a group of null ids only has a null ``keep_id``
    * rows that repeat an id and text share its fate: all of them are kept or none
    * an empty table gives an empty result; other columns of ``docs`` are ignored
    """
    digests = checkpointed(text_digests(docs, id_col, text_col))
    groups = merge_runs(digests, keep, fan_in)
    return digests.join(groups, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
