"""Turn a raw document table into packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``, works on all
that its predecessor kept, and returns the documents it keeps; the last returns the
pieces of the packed sequences. ``run`` applies them to the ``documents`` table of a
folder and writes every step's result, so that a lost executor costs one step at most.

Steps judge rows, not ids: rows that share a ``doc_id``, or have none, but differ in text
are judged apart. Between steps a row is known by a 64-bit hash of its id and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm import exact_dedup, language, packing, queries, simhash
from grantlens.llm.storage import stored

#: Column that holds the hash while rows are matched.
ROW = "_corpus_row"


def row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def kept_once(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, and one only of those that share a hash.

    ``docs`` has the hash as column ``ROW``, and ``judged`` has ``(ROW, kept)`` for every row.
    Only exceptions are written and matched: rows to drop, and hashes that occur repeatedly.
    """
    marks = stored(judged.groupBy(ROW).agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
                   .where("NOT kept OR rows > 1").select(ROW, "kept"), "row-marks")
    repeated = docs.join(marks.where("kept"), ROW, "left_semi").dropDuplicates([ROW])
    return docs.join(marks, ROW, "left_anti").unionByName(repeated).drop(ROW)


def identified_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in some language; texts without letters go."""
    rows = docs.withColumn(ROW, row_hash())
    found = language.identify_languages(rows, language.learn_profiles(docs), id_col=ROW)
    dropped = stored(found.where(F.col("lang_pred") == language.UNDETERMINED).select(ROW).distinct(), "dropped-rows")
    return rows.join(dropped, ROW, "left_anti").drop(ROW)


def exact_copies_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    found = exact_dedup.exact_duplicates(docs, keep="largest")
    digest = F.sha2(exact_dedup.lower_ascii(F.col("text")), 256)
    return kept_once(docs.withColumn(ROW, F.xxhash64("doc_id", digest)),
                     found.select(F.xxhash64("doc_id", "text_sha256").alias(ROW), "kept"))


def near_copies_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    rows = docs.withColumn(ROW, row_hash())
    found = simhash.near_duplicates(rows, id_col=ROW)
    return kept_once(rows, found.select(ROW, (F.col(ROW) == F.col("component_id")).alias("kept")))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the training sequences that hold the documents, with their token ids."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identified_language),
    ("exact deduplication", exact_copies_removed),
    ("near deduplication", near_copies_removed),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = queries.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-stage")
    return docs
