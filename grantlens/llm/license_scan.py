"""Licences of files: notices matched by TF-IDF cosine, else the nearest licence file's.

Every line of every text is a passage, and so is every run of consecutive sentences or
parts of wrapped ones, up to twice the longest notice; a licence file is one as a whole, too.
Passages are compared with known notices as sparse TF-IDF vectors. Only passages with a
word that a match cannot do without are compared. A file without a notice of its own
takes the licence of the licence file in its directory or the nearest one above.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.storage import checkpointed

NOTICES_FILE = Path(__file__).with_name("license_notices.txt")
WORD = r"[\p{L}\p{N}]+(?:\.\p{N}+)*"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
#: Where a text is cut into sentences and lines.
PIECE_END = r"\n|(?<=[.!?:;])\s+"
#: Number of the passage that is a whole licence file.
WHOLE_FILE = -1


def known_notices() -> list[tuple[str, str]]:
    """``(licence, wording)`` of the built-in notices."""
    notices, license_id = [], ""
    for line in NOTICES_FILE.read_text(encoding="utf-8").splitlines():
        if line.startswith("["):
            license_id = line.strip("[]")
        elif line and not line.startswith("#"):
            notices.append((license_id, line))
    return notices


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def notice_vectors(notices: list[tuple[str, str]], passages: int, found_in: dict[str, int], threshold: float
                   ) -> tuple[dict[str, float], list[tuple[int, str, str, float]], set[str]]:
    """Word weights, the notices' unit vectors, and the words that a match needs.

    A word's weight falls with the number of passages it is in. Of each notice, the most
    common words are left out of the needed ones as long as they alone stay below
    ``threshold``, so a passage without a needed word cannot match.
    """
    counts = [Counter(re.findall(r"[^\W_]+(?:\.\d+)*", text.lower())) for _, text in notices]
    weights = {w: math.log((2 + passages) / (1 + found_in.get(w, 0))) for c in counts for w in c}
    vectors, needed = [], set()
    for i, ((license_id, _), c) in enumerate(zip(notices, counts)):
        norm = math.sqrt(sum((n * weights[w]) ** 2 for w, n in c.items()))
        common = 0.0
        for word in sorted(c, key=lambda w: (weights[w], w)):
            value = c[word] * weights[word] / norm
            common += value * value
            vectors.append((i, license_id, word, value))
            if math.sqrt(common) >= threshold * 0.999:
                needed.add(word)
    return weights, vectors, needed


def runs_of_pieces(files: DataFrame, needed: Column, most_words: int) -> DataFrame:
    """``(file, passage, pieces, words)``: runs of consecutive pieces with a needed word and ``most_words`` at most.

    ``passage`` is the run's first piece and ``pieces`` their number, from 1.
    """
    texts = files.where(F.arrays_overlap(words_of(F.col("text")), needed))
    split = F.filter(F.transform(F.split("text", PIECE_END), words_of), lambda words: F.size(words) > 0)
    # Behind a generator, so that the text is not split again for every piece.
    texts = texts.select("file", F.explode(F.array(split)).alias("split"))
    # One piece a row before its followers are listed: all lists of a long text wouldn't fit in memory.
    pieces = texts.select("file", "split", F.posexplode("split").alias("passage", "piece"))
    starts = pieces.select("file", "passage", F.slice("split", F.col("passage") + 1, most_words).alias("ahead"))
    starts = starts.where(F.arrays_overlap(F.flatten("ahead"), needed))
    runs = starts.select("file", "passage", "ahead", F.explode(F.sequence(F.lit(1), F.size("ahead"))).alias("pieces"))
    runs = runs.select("file", "passage", "pieces", F.flatten(F.slice("ahead", 1, F.col("pieces"))).alias("words"))
    return runs.where((F.size("words") <= most_words) & F.arrays_overlap("words", needed))


def own_licenses(files: DataFrame, notices: list[tuple[str, str]], threshold: float) -> DataFrame:
    """``(file, license, score)`` of the best matching notice of each file that has one."""
    spark = files.sparkSession
    lines = files.select("file", F.posexplode(F.split("text", "\n")).alias("passage", "text"))
    whole = files.where(F.col("path").rlike(LICENSE_FILE)).select("file", F.lit(WHOLE_FILE).alias("passage"), "text")
    passages = lines.unionByName(whole).select("file", "passage", words_of(F.col("text")).alias("words"))
    vocabulary = sorted({w for _, text in notices for w in re.findall(r"[^\W_]+(?:\.\d+)*", text.lower())})
    known = F.array(*map(F.lit, vocabulary))
    total = F.lit("")
    counted = passages.select(F.explode(F.array_append(F.array_intersect("words", known), total)).alias("word"))
    found_in = {r["word"]: r["count"] for r in counted.groupBy("word").count().collect()}
    weights, vectors, needed = notice_vectors(notices, found_in.pop("", 0), found_in, threshold)
    if not needed:
        return spark.createDataFrame([], "file long, license string, score double")
    needed_words = F.array(*map(F.lit, sorted(needed)))
    longest = max(len(re.findall(r"[^\W_]+(?:\.\d+)*", text)) for _, text in notices)
    open_passages = (passages.where(F.arrays_overlap("words", needed_words)).withColumn("pieces", F.lit(0))
                     .unionByName(runs_of_pieces(files, needed_words, 2 * longest)))
    weight_table = spark.createDataFrame(list(weights.items()), "word string, weight double")
    keys = ["file", "passage", "pieces"]
    terms = checkpointed(
        open_passages.select(*keys, F.explode("words").alias("word")).groupBy(*keys, "word").agg(F.count("*").alias("n"))
        .join(weight_table, "word", "left")
        .withColumn("value", F.col("n") * F.coalesce("weight", F.lit(max(weights.values())))))
    norms = terms.groupBy(*keys).agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    vector_table = spark.createDataFrame(vectors, "notice int, license string, word string, part double")
    products = terms.join(vector_table, "word").groupBy(*keys, "notice", "license").agg(
        F.sum(F.col("value") * F.col("part")).alias("product"))
    scores = products.join(norms, keys).withColumn("score", F.least(F.col("product") / F.col("norm"), F.lit(1.0)))
    return (scores.where(F.col("score") >= threshold).groupBy("file")
            .agg(F.max(F.struct("score", "license")).alias("best")).select("file", "best.license", "best.score"))


def scan_licenses(files: DataFrame, threshold: float = 0.7, notices: list[tuple[str, str]] | None = None,
                  id_col: str = "doc_id", text_col: str = "text", path_col: str = "path") -> DataFrame:
    """Per row: the id, ``license``, ``score`` and ``origin``: ``notice``, ``directory`` or null.

    ``notices`` are ``(licence, wording)`` pairs, the built-in ones by default. A word that
    no notice has weighs as much as the rarest that one has.

    * a null or empty text has no notice, but may inherit; a null path inherits nothing
    * equally good notices, or licence files in one directory: the greatest identifier
    * rows that repeat id, path and text are judged alike; an empty table gives an empty result
    """
    rows = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    rows = rows.withColumn("file", F.xxhash64("id", "path", "text"))
    own = checkpointed(own_licenses(rows, known_notices() if notices is None else notices, threshold))
    names = rows.select("id", "path", "file").join(own, "file", "left")
    parts = F.size(F.split("path", "/"))
    folder = F.call_function("substring_index", F.col("path"), F.lit("/"), parts - 1)
    licensed = (names.where(F.col("path").rlike(LICENSE_FILE) & F.col("license").isNotNull())
                .groupBy(folder.alias("folder")).agg(F.max(F.struct("score", "license")).alias("stated")))
    above = F.transform(F.sequence(F.lit(0), parts - 1),
                        lambda i: F.call_function("substring_index", F.col("path"), F.lit("/"), i))
    inherited = (names.where("license IS NULL AND path IS NOT NULL").select("file", F.explode(above).alias("folder"))
                 .join(licensed, "folder").groupBy("file")
                 .agg(F.max(F.struct(F.char_length("folder"), "stated")).alias("nearest"))
                 .select("file", F.col("nearest.stated").alias("stated")))
    origin = F.when(F.col("license").isNotNull(), "notice").when(F.col("stated").isNotNull(), "directory")
    return names.join(inherited, "file", "left").select(
        F.col("id").alias(id_col), F.coalesce("license", "stated.license").alias("license"),
        F.coalesce("score", "stated.score").alias("score"), origin.alias("origin"))
