"""Text matching over abstracts: vocabulary tagging and near-duplicate detection.

Both stay in the JVM: tokens come from ``regexp_extract_all``, shingles from higher-order
array functions, and matching from equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions.text import BOILERPLATE_PATTERNS, tokens, with_tokens
from grantlens.operators.key_filter import marked
from grantlens.plans.loading import ABSTRACT_TABLE_SQL
from grantlens.session import checkpoint_dir

# MinHash LSH layout: BANDS bands of ROWS hashes. A pair with Jaccard 0.9 becomes a
# candidate with probability 1 - (1 - 0.9**5)**20 > 0.99999998; candidates are then
# verified with their exact Jaccard similarity.
BANDS = 20
ROWS = 5


def phrase_occurrences(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``application_id`` and the columns of ``phrases``, once for each place where the phrase stands.

    ``docs`` has ``(application_id, toks)``; ``phrases`` a column ``phrase`` of tokens joined by
    one space. A phrase is looked up by its word that is rarest in the texts: around each such
    word, the runs of words are taken that a phrase with it could be. Filters of fixed size drop
    other words and runs where the texts are read, so that little more than the matches is shuffled.
    """
    checkpoint_dir(docs.sparkSession)
    listed = phrases.select("phrase").distinct().withColumn("words", F.split("phrase", " "))
    places = listed.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("before", "anchor"))
    counts = docs.select(F.explode("toks").alias("anchor")).groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    # A word that no text has is the rarest, so that its phrases are never looked at.
    rarest = places.join(counts, "anchor", "left").groupBy("phrase").agg(
        F.min_by(F.struct("anchor", "before", "length"), F.struct(F.coalesce("n", F.lit(0)), "before")).alias("a")).select(
        "phrase", "a.*", F.xxhash64("a.anchor").alias("word"), F.xxhash64("phrase", "a.before").alias("run")).checkpoint(eager=True)
    # A single small integer, fetched as a plan literal.
    longest = rarest.agg(F.coalesce(F.max("length"), F.lit(1))).scalar()
    margin = F.array_repeat(F.lit(""), longest - 1)
    padded = docs.select("application_id", "toks", F.explode(F.array(F.concat(margin, "toks", margin))).alias("padded"))
    words = padded.select("application_id", "padded", F.posexplode("toks").alias("at", "anchor")).withColumn("word", F.xxhash64("anchor"))
    around = marked(words, "word", rarest, "known").filter("known").select(
        "application_id", "anchor", F.slice("padded", F.col("at") + 1, F.lit(2 * longest - 1)).alias("around"))
    there = F.array_join(F.slice("around", F.lit(longest) - F.col("before"), F.col("length")), " ")
    runs = around.join(rarest.select("anchor", "before", "length").distinct(), "anchor").select(
        "application_id", "before", there.alias("phrase")).withColumn("run", F.xxhash64("phrase", "before"))
    # The place of the rarest word is compared too: a run can also be taken around another of its words.
    found = marked(runs, "run", rarest, "known").filter("known").join(
        rarest.select("phrase", "before").join(phrases, "phrase"), ["phrase", "before"])
    return found.select("application_id", *phrases.columns)


def vocabulary_phrases(vocabulary: DataFrame) -> DataFrame:
    """``(phrase, cui, term)``: one row per distinct (normalised phrase, cui)."""
    norm = vocabulary.filter(F.col("cui").isNotNull()).select(tokens(F.col("phrase")).alias("toks"), "cui", "term")
    norm = norm.filter(F.size("toks") > 0)
    return norm.groupBy(F.array_join("toks", " ").alias("phrase"), "cui").agg(F.max("term").alias("term"))


def tag_abstracts_with_vocabulary(abstracts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Tag rows ``(application_id, cui, term, score, type, misc, location, path)`` from phrase matches.

    Texts are cleaned of boilerplate, lower-cased and tokenised; every occurrence of a
    phrase's tokens (overlaps included) is a match; score is the match count of all the
    concept's phrases.
    """
    docs = with_tokens(abstracts.filter(F.col("abstract_text").isNotNull()), "abstract_text", "toks",
                       "application_id", clean=True)
    per = phrase_occurrences(docs, vocabulary_phrases(vocabulary)).groupBy("application_id", "cui").agg(F.count(F.lit(1)).alias("_n"), F.max("term").alias("term"))
    empty = F.lit("")
    return per.select("application_id", "cui", "term", F.col("_n").cast("string").alias("score"),
                      empty.alias("type"), empty.alias("misc"), empty.alias("location"), empty.alias("path"))


def tagger_agreement(matched: DataFrame, given: DataFrame) -> DataFrame:
    """Per concept, awards where both ``matched`` and ``given`` name it or only one does, with precision and recall."""
    sides = [df.filter(F.col("cui") != "").select("application_id", "cui").distinct().withColumn("side", F.lit(i))
             for i, df in ((1, matched), (2, given))]
    both = sides[0].unionByName(sides[1]).groupBy("application_id", "cui").agg(F.sum("side").alias("sides"))
    counts = both.groupBy("cui").agg(*[F.count_if(F.col("sides") == n).alias(name) for n, name in
                                       ((3, "n_both"), (1, "n_matched_only"), (2, "n_tagger_only"))])
    share = lambda other: F.try_divide(F.col("n_both"), F.col("n_both") + F.col(other))
    return counts.withColumns({"precision": share("n_matched_only"), "recall": share("n_tagger_only")})


def _shingle_hashes(toks: Column, width: int = 3) -> Column:
    """Distinct 64-bit hashes of the runs of ``width`` consecutive tokens; NULL for shorter texts.

    Each shingle is hashed from its tokens in place (no sub-arrays or joined strings), so
    distinct sets, digests, MinHash and exact Jaccard all work on longs. ``toks`` must be
    a projected column: inside the lambda an expression would be evaluated again for
    every position.
    """
    return F.array_distinct(F.when(F.size(toks) >= width, F.transform(
        F.sequence(F.lit(1), F.size(toks) - F.lit(width - 1)),
        lambda i: F.xxhash64(*[F.element_at(toks, i + F.lit(j)) for j in range(width)]))))


# Prime just above 2**32: hashes (a + k * b) mod P over 32-bit a, b never overflow a long.
_PRIME = 4294967311


def minhash_signatures(sets: DataFrame, key: str, column: str, n_hashes: int) -> DataFrame:
    """``(key, mh)``: MinHash signature of each set as an array of ``n_hashes`` longs.

    Elements are 64-bit hashes, exploded once; hash ``k`` of an element is ``(a + k * b) mod P``
    from its low and high 32 bits, so the minima are plain aggregate functions in generated code.
    """
    elems = sets.select(key, F.explode(column).alias("_e")).select(
        key, F.col("_e").bitwiseAND(F.lit(0xFFFFFFFF)).alias("_a"),
        F.shiftrightunsigned(F.col("_e"), 32).alias("_b"))
    mins = [F.min(F.pmod(F.col("_a") + F.col("_b") * F.lit(k), F.lit(_PRIME))).alias(f"_h{k}")
            for k in range(n_hashes)]
    return elems.groupBy(key).agg(*mins).select(key, F.array(*[f"_h{k}" for k in range(n_hashes)]).alias("mh"))


def matched_texts(abstracts: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Each award's text group, and ``(ga, gb, similarity)`` for groups with Jaccard >= threshold.

    Shingles are kept as 64-bit hashes. Abstracts with the same shingle set are first
    collapsed into one group (by a SHA-256 digest of the sorted set), so MinHash and
    verification run once per distinct set. Group pairs whose bands collide are verified exactly.
    """
    checkpoint_dir(abstracts.sparkSession)
    docs = with_tokens(abstracts.filter(F.col("abstract_text").isNotNull()), "abstract_text", "toks",
                       "application_id")
    docs = docs.filter(F.size("toks") >= 3).select("application_id", _shingle_hashes(F.col("toks")).alias("sh"))
    docs = docs.select("application_id", "sh", F.sha2(F.array_join(F.sort_array("sh"), ","), 256).alias("gkey"))
    groups = docs.groupBy("gkey").agg(F.first("sh").alias("sh")).withColumn("g", F.monotonically_increasing_id()).checkpoint(eager=True)
    signed = minhash_signatures(groups, "g", "sh", BANDS * ROWS)
    bands = signed.select("g", F.explode(F.array(*[
        F.xxhash64(F.lit(b), F.slice("mh", b * ROWS + 1, ROWS)) for b in range(BANDS)])).alias("bucket"))
    candidates = (bands.withColumnRenamed("g", "a").join(bands.withColumnRenamed("g", "b"), "bucket")
                  .filter(F.col("a") < F.col("b")).select("a", "b").distinct().checkpoint(eager=True))
    # Most texts are like no other, so their shingles needn't be shuffled again.
    paired = candidates.select(F.explode(F.array("a", "b")).alias("g")).select(F.xxhash64("g").alias("key"))
    sets = marked(groups.withColumn("key", F.xxhash64("g")), "key", paired, "paired").filter("paired")
    verified = (candidates.join(sets.select(F.col("g").alias("a"), F.col("gkey").alias("ga"), F.col("sh").alias("sa")), "a")
                .join(sets.select(F.col("g").alias("b"), F.col("gkey").alias("gb"), F.col("sh").alias("sb")), "b")
                .select("ga", "gb", (F.size(F.array_intersect("sa", "sb"))
                                     / F.size(F.array_union("sa", "sb"))).alias("similarity"))
                .filter(F.col("similarity") >= float(threshold)))
    return docs.select("gkey", "application_id"), verified


def near_duplicate_links(abstracts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(id_a, id_b, similarity)``: near-duplicate abstracts without listing all pairs of copies.

    The smallest award of each text stands for it: it is linked to every other award with
    that text (similarity 1) and to the smallest award of every similar text. Candidates
    share one of 20 MinHash bands: of pairs at a similarity of 0.8, about 1 in 2,800 is missed.
    """
    members, verified = matched_texts(abstracts, threshold)
    members = members.checkpoint(eager=True)
    first = members.groupBy("gkey").agg(F.min("application_id").alias("first")).checkpoint(eager=True)
    copies = members.join(first, "gkey").filter(F.col("application_id") > F.col("first")).select(
        F.col("first").alias("x"), F.col("application_id").alias("y"), F.lit(1.0).alias("similarity"))
    similar = (verified.join(first.toDF("ga", "x"), "ga").join(first.toDF("gb", "y"), "gb")
               .select("x", "y", "similarity"))
    return copies.unionByName(similar).select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"),
                                              "similarity")


def near_duplicate_abstracts(abstracts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(id_a, id_b, similarity)`` for all pairs of awards whose abstracts have Jaccard >= threshold, copies included."""
    members, verified = matched_texts(abstracts, threshold)
    members = members.checkpoint(eager=True)
    same = (members.withColumnRenamed("application_id", "x").join(
        members.withColumnRenamed("application_id", "y"), "gkey")
            .filter(F.col("x") < F.col("y")).select("x", "y", F.lit(1.0).alias("similarity")))
    across = (verified.join(members.withColumnRenamed("gkey", "ga").withColumnRenamed("application_id", "x"), "ga")
              .join(members.withColumnRenamed("gkey", "gb").withColumnRenamed("application_id", "y"), "gb")
              .select("x", "y", "similarity"))
    pairs = same.unionByName(across)
    return pairs.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity")


# Reference SQL (DuckDB, over the raw tables as views). Phrase lengths run up to 12
# tokens here; longer vocabulary phrases would need a larger bound.
_CLEAN_SQL = "abstract_text"
for _pattern in BOILERPLATE_PATTERNS:
    _CLEAN_SQL = "regexp_replace({}, '{}', '', 'g')".format(_CLEAN_SQL, _pattern.replace("'", "''"))


def _tokens_sql(x: str) -> str:
    return rf"regexp_extract_all(lower({x}), '[\p{{L}}\p{{N}}]+')"


TAG_ABSTRACTS_WITH_VOCABULARY_SQL = f"""
WITH abstract AS ({ABSTRACT_TABLE_SQL}),
phrases AS (
  SELECT array_to_string({_tokens_sql("phrase")}, ' ') AS phrase, cui, max(term) AS term
  FROM vocabulary WHERE cui IS NOT NULL AND len({_tokens_sql("phrase")}) > 0 GROUP BY 1, 2),
docs AS (SELECT application_id, {_tokens_sql(_CLEAN_SQL)} AS t FROM abstract WHERE abstract_text IS NOT NULL),
grams AS (
  SELECT application_id, unnest(list_transform(range(1, len(t) - n + 2), lambda i: array_to_string(t[i:i + n - 1], ' ')))
         AS phrase
  FROM docs, range(1, 13) AS r(n) WHERE len(t) >= n)
SELECT g.application_id, p.cui, max(p.term) AS term, CAST(count(*) AS VARCHAR) AS score,
       '' AS type, '' AS misc, '' AS location, '' AS path
FROM grams g JOIN phrases p USING (phrase) GROUP BY g.application_id, p.cui
"""
