"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams in order. A document's own list is
compared with every profile by the out-of-place distance: how far each n-gram's rank is
from its rank in the profile, or the whole list length where the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
UNDETERMINED = "und"
#: Bits of a code point; three fit a signed long.
POINT_BITS = 21
#: Characters whose n-grams are counted at once; longer texts are counted in parts.
PART = 1 << 20


class Profiles(NamedTuple):
    """``ranks[i, j]`` is the rank of ``grams[j]`` in the profile of ``languages[i]``."""
    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Per code point: itself if it is a letter, else a blank."""
    points = range(0x110000)
    return np.fromiter((p if chr(p).isalpha() else 32 for p in points), dtype=np.int64, count=len(points))


def gram_codes(text: str) -> np.ndarray:
    """Codes of all 1-, 2- and 3-grams of the text's lower-cased words, with one blank around words.

    None reaches from one word into the next, so texts can be counted together in any order.
    """
    points = letter_table()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    blank = points == 32
    points = points[~(blank & np.roll(blank, 1)) | (np.arange(len(points)) == 0)]
    if len(points) < 3:
        return np.empty(0, dtype=np.int64)
    pairs = points[:-1] << POINT_BITS | points[1:]
    triples = (pairs[:-1] << POINT_BITS | points[2:])[points[1:-1] != 32]
    return np.concatenate([points[points != 32], pairs, triples])


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct n-gram codes in ascending order, and their counts."""
    if len(text) <= PART:
        return np.unique(gram_codes(text), return_counts=True)
    parts = [np.unique(gram_codes(text[i:i + PART]), return_counts=True) for i in range(0, len(text), PART)]
    codes, places = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(places, np.concatenate([p[1] for p in parts])).astype(np.int64)


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of every non-null language, from all of ``docs``.

    N-grams are counted in the tasks and summed by Spark; the driver receives ``size``
    n-grams per language. Ties rank by code point. Rows without text or language add nothing.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                codes, counts = gram_counts(" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes, pa.int64()),
                     pa.array(counts, pa.int64())], ["lang", "gram", "n"])

    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (rows.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).collect())
    languages = sorted({r["lang"] for r in top})
    grams = np.array(sorted({r["gram"] for r in top}), dtype=np.int64)
    ranks = np.full((len(languages), len(grams)), -1, dtype=np.int64)
    for r in top:
        ranks[languages.index(r["lang"]), np.searchsorted(grams, r["gram"])] = r["place"] - 1
    return Profiles(languages, grams, ranks)


def best_language(text: str | None, profiles: Profiles, size: int = PROFILE_SIZE) -> tuple[str | None, float]:
    """The nearest profile's language and 1 minus its distance as a share of the largest possible one."""
    codes, counts = gram_counts(text or "")
    if not len(codes) or codes[-1] >> POINT_BITS == 0:
        return UNDETERMINED, 0.0
    if not profiles.languages:
        return None, 0.0
    own = codes[np.argsort(-counts, kind="stable")[:size]]
    places = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    ranks = np.where(profiles.grams[places] == own, profiles.ranks[:, places], -1)
    distance = np.where(ranks >= 0, np.abs(ranks - np.arange(len(own))), size).sum(axis=1)
    best = int(distance.argmin())
    return profiles.languages[best], float(1 - distance[best] / (size * len(own)))


def identify_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``lang_pred`` and ``score`` between 0 and 1, from the whole text.

    * a null text, or one without letters, is ``und`` with score 0
    * without profiles, a text with letters has a null language and score 0
    * equally near profiles: the first language in alphabetical order
    * repeated rows are judged alike; an empty table gives an empty result; other columns
      of ``docs`` are ignored
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best_language(t, profiles) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(judged, "id long, lang_pred string, score double").withColumnRenamed("id", id_col))
