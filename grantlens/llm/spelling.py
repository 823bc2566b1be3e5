"""Spelling variants: words one edit apart, found by pivotal grams.

The bigrams of a word are ordered from rare to common. Its first three are its prefix, and
two of the prefix that don't overlap are its pivots, so one edit leaves a pivot as it is. Of
two words one edit apart, the one whose prefix ends earlier therefore has a pivot in the
prefix of the other. One edit also leaves the first or the second half of a word as it is, so
words are compared only where they share that half besides the pivot.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.storage import stored

#: Small letters for A-Z in Latin-1; a letter is one of these, or one from À to ÿ.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Bigrams in the prefix of a word: one edit changes at most two.
PREFIX = 3
#: Pivots of one key that meet the prefixes in one group; a key with more is split.
GROUP = 500


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)`` for words of at least ``min_letters`` letters that occur at least ``min_count`` times.

    Words are maximal runs of Latin-1 letters (and × and ÷) with A-Z lower-cased. Null and
    empty texts have none; repeated rows count each; an empty table gives an empty result.
    """
    words = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % min_letters)

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                           pa.array(counts.values(), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                letters = (text.as_py() or "").encode("latin-1", "replace").translate(LOWER)
                counts.update(map(itemgetter(0), words.finditer(letters)))
                if len(counts) >= COUNTED_WORDS:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)

    return (docs.select(F.col(text_col).alias("text")).mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def gram_counts(words: DataFrame) -> dict[str, int]:
    """How many times each bigram occurs in the distinct ``words``. Two of 90 letters make at most 8,100."""
    grams = F.expr("transform(sequence(1, char_length(word) - 1), i -> substring(word, i, 2))")
    return dict(words.where("char_length(word) > 1").select(F.explode(grams).alias("gram")).groupBy("gram").count().collect())


def pivots(prefix: list[tuple[int, int]], length: int) -> tuple[int, int]:
    """The places of two bigrams of ``prefix`` that don't overlap and have the smallest sum of ranks.

    ``prefix`` holds ranks and places. Going through the places of the word, the best single
    bigram and the best pair so far are kept.
    """
    ranks = {place: rank for rank, place in prefix}
    unknown = (1 << 62, ())
    singles, pair = [unknown, unknown], unknown
    for place in range(length - 1):
        if place in ranks:
            before, chosen = singles[place]
            pair = min(pair, (before + ranks[place], (*chosen, place)))
            singles.append(min(singles[-1], (ranks[place], (place,))))
        else:
            singles.append(singles[-1])
    return pair[1]


def gram_keys(word: str, ranks: dict[str, int]) -> tuple[int, list[tuple[str, int]], list[tuple[str, int]]]:
    """The rank of the last prefix bigram, and ``(key, place)`` of the pivots and of the prefix.

    A key is the half of the word that an edit leaves and a bigram that it leaves. A word
    one edit longer or shorter may be cut one letter later or earlier; the prefix has keys
    for all its cuts.
    """
    size = len(word)
    grams = sorted((ranks[word[i:i + 2]], i) for i in range(size - 1))
    last = grams[PREFIX - 1][0]
    prefix = [g for g in grams if g[0] <= last]
    chosen, middle = pivots(prefix, size), size // 2
    left = [p for p in chosen if p + 2 <= middle][:1] or chosen
    right = [p for p in chosen if p >= middle][:1] or chosen
    own = [(f"{word[p:p + 2]}{word[:middle]}<", p) for p in left] + [(f"{word[p:p + 2]}>{word[middle:]}", p) for p in right]
    heads = {n // 2 for n in (size - 1, size, size + 1)}
    tails = {n - n // 2 for n in (size - 1, size, size + 1)}
    others = [(f"{word[p:p + 2]}{half}", p) for half in [*(f"{word[:n]}<" for n in heads),
                                                         *(f">{word[size - n:]}" for n in tails)] for _, p in prefix]
    return last, own, others


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for both orders of every pair of ``words`` one edit apart."""
    counts = gram_counts(words)
    ranks = {gram: i for i, gram in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                last, own, others = gram_keys(word, ranks)
                rows += [(word, n, last, True, key, place) for key, place in own]
                rows += [(word, n, last, False, key, place) for key, place in others]
            types = pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string(), pa.int32()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)],
                                             ["word", "n", "last", "pivot", "key", "place"])

    keys = stored(words.mapInArrow(keyed, "word string, n long, last int, pivot boolean, key string, place int"),
                  "gram-keys")
    # Many words may begin or end alike: their pivots are dealt into parts, and each part meets all prefixes.
    split = stored(keys.where("pivot").groupBy("key").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
                   .where("parts > 1"), "split-keys")
    parts = F.coalesce("parts", F.lit(1))
    a = keys.where("pivot").join(split, "key", "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int")).alias("a")
    b = (keys.where("NOT pivot").join(split, "key", "left")
         .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).alias("b"))
    near = F.expr("""abs(a.place - b.place) <= 1 AND abs(char_length(a.word) - char_length(b.word)) <= 1
                     AND (a.last < b.last OR a.last = b.last AND a.word < b.word) AND levenshtein(a.word, b.word, 1) = 1""")
    pairs = stored(a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.part") == F.col("b.part")) & near)
                   .selectExpr("a.word", "a.n", "b.word AS near", "b.n AS near_n").distinct(), "near-words")
    return pairs.unionByName(pairs.selectExpr("near AS word", "near_n AS n", "word AS near", "n AS near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the steps from ``word`` to ``form`` end. Steps double until none is left."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        steps = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(steps, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(steps, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Per row of ``words`` (``word`` and count ``n``): its usual spelling and how many words are near.

    Words are near if one inserted, deleted or replaced character turns one into the other.
    ``form`` is the near word with the largest count, the first in code-point order of
    several, if its count ``form_n`` is at least ``ratio`` times ``n``; else both are null.
    ``root`` is where the forms lead in the end, ``n_near`` the number of near words.

    Words must be distinct, not null and of at least four Latin-1 letters, as
    :func:`count_words` gives them. An empty table gives an empty result. Words that share
    half their letters and a rare bigram are compared with each other, so the work grows
    faster than the vocabulary where many words begin or end alike.
    """
    words = stored(words.select("word", "n"), "words")
    best = (near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"),
                                                       F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
            .select("word", "n_near", F.when(-F.col("best.col1") >= ratio * F.col("n"), F.col("best.near")).alias("form"),
                    F.when(-F.col("best.col1") >= ratio * F.col("n"), -F.col("best.col1")).alias("form_n")))
    best = stored(best, "usual-forms")
    roots = last_forms(best.where("form IS NOT NULL"))
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
