"""The operators applied to the tables of an input folder, each as ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm import (byte_bpe, decontamination, embedding_dedup, exact_dedup, language, line_templates, packing,
                           simhash, token_counts, url_filter, whitening)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest id."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"), keep="largest")


def document_token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded lengths of all documents with the totals for every context limit."""
    return token_counts.length_histogram(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint in hexadecimal and its group of near copies."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def held_out() -> Column:
    """Documents kept out of learning: a third, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones not held out."""
    docs = table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(~held_out()))
    found = language.identify_languages(docs, profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the multilingual ranks and decoded again, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(table(spark, data_dir, "documents"), ranks), ranks)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links to near copies of the same label and their group."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


#: Hosts and paths whose verdict is known.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by the known rules, or by token combinations learned from them."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how many of its words belong to passages of the benchmark, and of which items."""
    found = decontamination.find_test_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end_word"] - s["first_word"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding, one a row, with figures of the fit.

    ``deviation`` is the squared distance to the mean, times the squared number of vectors.
    """
    found, fit = whitening.whiten(table(spark, data_dir, "embeddings"))
    apart = F.zip_with("steps", F.array(*(F.lit(s).cast("long") for s in fit.sums)),
                       lambda x, s: (x * F.lit(fit.count).cast("long") - s).cast("decimal(19,0)"))
    squared = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x * x).cast("decimal(38,0)"))
    shares = F.array(*(F.lit(float(v / fit.total_variance)) for v in fit.variances)).cast("array<double>")
    return (found.select("vec_id", squared.cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(fit.identity_error).alias("identity_error")))
