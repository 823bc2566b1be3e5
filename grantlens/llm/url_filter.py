"""URL filtering by association rules.

Given rules for hosts and paths judge the URLs they fit. Those URLs are also labelled
examples: FP-growth finds the combinations of URL tokens that go with a verdict, and the
rules with enough support and confidence judge the other URLs. Both kinds of rule are
found through an index (host suffix, rarest token), not by testing every rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.storage import checkpointed

VERDICT = "verdict="
#: Verdict of a URL that no rule fits.
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def url_items(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: host labels, words of the path with digits as ``0``, and query parameter names."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.regexp_replace(F.lower(path), "[0-9]+", "0"), "[^\\p{L}\\p{M}0]+"),
                        lambda x: F.concat(F.lit("path:"), x))
    names = F.transform(F.regexp_extract_all(url, F.lit("[?&]([^=&#]+)"), 1), lambda x: F.concat(F.lit("query:"), x))
    return F.filter(F.array_distinct(F.concat(labels, words, names)), lambda x: ~x.endswith(":"))


def fitting_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(id, rule, verdict)`` of the longest rule that fits each page's ``host`` and ``path``.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    suffixes = F.transform(F.sequence(F.lit(1), F.size(F.split("host", r"\."))),
                           lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i))
    fits = (pages.select("id", "path", F.explode(suffixes).alias("rule_host")).join(rules, "rule_host")
            .where(F.col("path").startswith(F.col("rule_path")))
            .withColumn("rule", F.concat("rule_host", "rule_path")))
    longest = F.max(F.struct(F.char_length("rule"), "rule", "rule_verdict"))
    return fits.groupBy("id").agg(longest.alias("best")).select(
        "id", F.col("best.rule").alias("rule"), F.col("best.rule_verdict").alias("verdict"))


def learn_token_rules(examples: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules ``(tokens, verdict, confidence, support, key)`` from rows of ``items`` and ``verdict``.

    ``key`` is the rule's rarest token.
    """
    baskets = checkpointed(examples.select(F.array_append("items", F.concat(F.lit(VERDICT), "verdict")).alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    told = F.col("consequent")[0]
    rules = model.associationRules.where(told.startswith(VERDICT)).select(
        F.monotonically_increasing_id().alias("rule_id"), F.col("antecedent").alias("tokens"),
        F.substring(told, len(VERDICT) + 1, 1000).alias("verdict"), "confidence", "support")
    singles = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rules = checkpointed(rules)
    rarest = (rules.select("rule_id", F.explode("tokens").alias("token")).join(singles, "token")
              .groupBy("rule_id").agg(F.min(F.struct("freq", "token")).alias("rarest")))
    return rules.join(rarest, "rule_id").select("tokens", "verdict", "confidence", "support",
                                                F.col("rarest.token").alias("key"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], min_support: float = 0.01,
               min_confidence: float = 0.8, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row: the id, ``host``, ``path``, the given ``rule`` that fits (or null) and the ``verdict``.

    ``rules`` are ``(host, path, verdict)`` with verdicts ``allow`` and ``block``. Without a
    fitting rule the learned token rule with the highest confidence decides, then the
    highest support, then ``block`` before ``allow``; where none matches, the URL is allowed.

    * a null URL, or one without ``://``, has an empty host and path and is allowed
    * repeated rows, with or without an id, are judged alike
    * no given rules: nothing is learned and all is allowed; an empty table gives an empty result
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"))
    urls = checkpointed(rows.select("url").distinct().select(
        F.monotonically_increasing_id().alias("id"), "url", url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path")).withColumn("items", url_items(F.col("url"), F.col("host"), F.col("path"))))
    given = spark.createDataFrame(rules, "rule_host string, rule_path string, rule_verdict string")
    ruled = checkpointed(fitting_rules(urls, given))
    learned = learn_token_rules(urls.join(ruled, "id"), min_support, min_confidence)
    open_urls = urls.join(ruled, "id", "left_anti")
    matches = (open_urls.select("id", "items", F.explode("items").alias("key")).join(learned, "key")
               .where(F.size(F.array_except("tokens", "items")) == 0))
    best = matches.groupBy("id").agg(F.max(F.struct("confidence", "support", "verdict")).alias("best")).select(
        "id", F.lit(None).cast("string").alias("rule"), F.col("best.verdict").alias("verdict"))
    judged = urls.join(ruled.unionByName(best), "id", "left").select(
        F.col("url").alias("known"), "host", "path", "rule", F.coalesce("verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
    return rows.join(judged, F.col("url").eqNullSafe(F.col("known"))).select(
        F.col("page").alias(id_col), "host", "path", "rule", "verdict")
