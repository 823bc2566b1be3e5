"""Exact token statistics of a corpus from its histogram of encoded lengths.

Documents are aggregated by their number of tokens. Suffix sums over that histogram then
answer, without touching the texts again, how many tokens there are, the quantiles, and
how many tokens are left when documents are cut at any context limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.storage import checkpointed
from grantlens.llm.tokens import ID_BYTES, text_encoder

#: Lengths whose suffix sums are computed together.
SPAN = 4096


def token_lengths(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``n_tokens`` of every row; a null text has 0."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_path).encode
        for batch in batches:
            lengths = [len(encode(t)) // ID_BYTES if t else 0 for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(lengths, dtype=np.int64))], ["n_tokens"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(counted, "n_tokens long")


def length_histogram(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """One row per encoded length that occurs, with sums over all lengths from it upwards.

    * ``n_tokens``, ``docs``: the length and its documents
    * ``docs_at_least``, ``tokens_at_least``: documents of this length or longer, their tokens
    * ``tokens_cut``: tokens left in the whole corpus when every document is cut to ``n_tokens``
    * ``share_up_to``: share of documents that fit ``n_tokens`` whole

    Null and empty texts have length 0; an empty table gives an empty result; columns
    other than the text are ignored. Sums are taken per span of lengths and then over
    the spans, so no task holds more than one span or the short list of spans.
    """
    counts = checkpointed(token_lengths(docs, tokenizer_path, text_col).groupBy("n_tokens")
                          .agg(F.count("*").alias("docs"))
                          .withColumn("span", F.floor(F.col("n_tokens") / SPAN))
                          .withColumn("tokens", F.col("n_tokens") * F.col("docs")))
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    totals = (counts.groupBy("span").agg(F.sum("docs").alias("d"), F.sum("tokens").alias("t"))
              .select("span", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("docs_above"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_above")))
    whole = counts.agg(F.sum("docs").alias("all_docs"), F.sum("tokens").alias("all_tokens")).first()
    here = Window.partitionBy("span").orderBy(F.desc("n_tokens"))
    sums = counts.join(totals, "span").select(
        "n_tokens", "docs", (F.sum("docs").over(here) + F.col("docs_above")).alias("docs_at_least"),
        (F.sum("tokens").over(here) + F.col("tokens_above")).alias("tokens_at_least"))
    return (sums.withColumn("tokens_cut", F.lit(whole.all_tokens) - F.col("tokens_at_least")
                            + F.col("n_tokens") * F.col("docs_at_least"))
            .withColumn("share_up_to", (F.lit(whole.all_docs) - F.col("docs_at_least") + F.col("docs"))
                        / F.lit(whole.all_docs)))


def tokens_at_limit(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit`` tokens, for any limit; 0 for an empty histogram."""
    return histogram.agg(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("docs"))).first()[0] or 0


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents do not exceed; null for an empty histogram."""
    return histogram.where(F.col("share_up_to") >= share).agg(F.min("n_tokens")).first()[0]
