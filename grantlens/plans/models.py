"""Learned and fitted views: share forecasts, trend-shape clusters, abstract topics, a concept tagger.

Everything is a Spark job: aggregates for the forecast, MLlib k-means for the
clusters, and joins plus aggregations for the tagger, whose model is a table of
phrase-to-concept probabilities learned from tagged abstracts.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions.text import clean_abstract, tokens, with_tokens
from grantlens.plans.text_match import phrase_occurrences, vocabulary_phrases


# Share forecast -----------------------------------------------------------------------

def term_share_forecast(term_years: DataFrame) -> DataFrame:
    """Next-year share of each concept from a least-squares line through its yearly shares.

    The line covers every fiscal year of the table; a year without the concept counts as
    share 0. The next year is the one after the latest. With a single year in the table
    its share is kept (persistence); forecasts are clipped to [0, 1].
    """
    years = term_years.select("fy").distinct().agg(
        F.count(F.lit(1)).alias("n"), F.avg("fy").alias("mean"), F.max("fy").alias("last"),
        F.sum(F.col("fy").cast("double") * F.col("fy")).alias("squares")).first()
    n, mean, last_year = years["n"], years["mean"] or 0.0, years["last"]
    spread = (years["squares"] or 0.0) - n * mean * mean
    last = F.max_by(F.struct("fy", "prop"), F.col("fy"))
    fit = term_years.groupBy("cui").agg(
        F.max("term").alias("term"), F.count(F.lit(1)).alias("n_years"), last.alias("_last"),
        F.sum("prop").alias("_total"), F.sum((F.col("fy") - F.lit(mean)) * F.col("prop")).alias("_product"))
    next_year = F.lit(None if last_year is None else last_year + 1).cast("int")
    raw = F.col("_last.prop")
    if n >= 2:
        raw = F.col("_total") / n + F.col("_product") / F.lit(spread) * (next_year - F.lit(mean))
    return fit.select(
        "cui", "term", "n_years", F.col("_last.fy").alias("last_fy"), F.col("_last.prop").alias("last_prop"),
        next_year.alias("next_fy"), F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)).alias("forecast"),
        F.lit("linear" if n >= 2 else "persistence").alias("method"))


# Trend-shape clusters -----------------------------------------------------------------

def trend_shape_clusters(term_years: DataFrame, k: int = 6, min_years: int = 1, seed: int = 7) -> DataFrame:
    """Cluster concepts by the shape of their yearly share curve.

    Each concept with at least ``min_years`` years becomes a vector over all fiscal years
    of the table (0 where it has no row), divided by its peak so that only the shape
    counts; k-means groups the vectors. The fiscal-year span is small and fixed, so the
    pivot has a bounded number of columns.
    """
    years = sorted(r[0] for r in term_years.select("fy").distinct().collect())
    eligible = term_years.groupBy("cui").agg(F.count(F.lit(1)).alias("n_years"), F.max("prop").alias("_peak"),
                                             F.max("term").alias("term"))
    eligible = eligible.filter(F.col("n_years") >= int(min_years))
    wide = term_years.groupBy("cui").pivot("fy", years).agg(F.first("prop"))
    cols = [str(y) for y in years]
    shaped = wide.join(eligible, "cui").select(
        "cui", "term", "n_years", *[(F.coalesce(F.col(f"`{c}`"), F.lit(0.0)) / F.col("_peak")).alias(f"y{c}")
                                    for c in cols])
    features = VectorAssembler(inputCols=[f"y{c}" for c in cols], outputCol="features").transform(shaped)
    model = KMeans(k=int(k), seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features)
    peak_year = F.array_position(F.array(*[F.col(f"y{c}") for c in cols]), F.lit(1.0))
    year_arr = F.array(*[F.lit(int(c)) for c in cols])
    return clustered.select("cui", "term", F.col("cluster").cast("int"), "n_years",
                            F.element_at(year_arr, peak_year.cast("int")).alias("peak_fy"))


# Abstract topics ----------------------------------------------------------------------

def abstract_topic_clusters(abstracts: DataFrame, k: int = 12, n_features: int = 1 << 14, max_iter: int = 20,
                            seed: int = 11) -> DataFrame:
    """Topic of each abstract from k-means over its TF-IDF weighted words.

    Returns ``(application_id, topic, top_words)``, the ten words whose counts stand out
    most in the topic. Words are hashed into a vector of fixed size, so every word of every
    abstract takes part at any vocabulary size. Abstracts without words have no topic.
    """
    docs = abstracts.filter(F.col("abstract_text").isNotNull()).select(
        "application_id", tokens(clean_abstract(F.col("abstract_text"))).alias("toks"))
    docs = StopWordsRemover(inputCol="toks", outputCol="words").transform(docs).filter(F.size("words") > 0)
    counts = HashingTF(inputCol="words", outputCol="counts", numFeatures=n_features).transform(
        docs.select("application_id", "words")).checkpoint(eager=True)
    if counts.isEmpty():
        return counts.select("application_id", F.lit(0).alias("topic"), F.col("words").alias("top_words"))
    weighted = IDF(inputCol="counts", outputCol="weights").fit(counts).transform(counts)
    unit = Normalizer(inputCol="weights", outputCol="features").transform(weighted)
    model = KMeans(k=int(k), maxIter=max_iter, seed=seed, predictionCol="topic").fit(unit)
    placed = model.transform(unit).select("application_id", "topic", "words").checkpoint(eager=True)
    in_topic = placed.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(
        F.count(F.lit(1)).alias("n"))
    overall = in_topic.groupBy("word").agg(F.sum("n").alias("all"))
    standing_out = F.col("n") * F.col("n") / F.col("all")
    ranked = in_topic.join(overall, "word").withColumn("place", F.row_number().over(
        Window.partitionBy("topic").orderBy(standing_out.desc(), "word"))).filter(F.col("place") <= 10)
    top = ranked.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("top_words"))
    return placed.join(top, "topic").select("application_id", "topic", "top_words")


# Concept tagger -----------------------------------------------------------------------

def phrase_dictionary(vocabulary: DataFrame, labels: DataFrame) -> DataFrame:
    """``phrase``: the vocabulary phrases plus the normalised labels of tags."""
    label_phrases = labels.select(F.array_join(tokens(F.col("term")), " ").alias("phrase")).filter(
        F.col("phrase") != "")
    return vocabulary_phrases(vocabulary).select("phrase").unionByName(label_phrases).distinct()


def phrase_matches(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct ``(application_id, phrase)`` for dictionary phrases found in each cleaned text."""
    docs = with_tokens(texts, "abstract_text", "toks", "application_id", clean=True)
    return phrase_occurrences(docs, dictionary.select("phrase")).distinct()


def fit_concept_tagger(matches: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Learn ``P(cui | phrase in text)`` and concept priors from phrase matches of tagged texts.

    ``matches`` and ``labels`` cover the same training awards. Returns ``(model, priors)``
    with columns ``(phrase, cui, p)`` and ``(cui, p)``. One award without the concept is
    added to each phrase's count, so that phrases seen once or twice weigh less.
    """
    labels = labels.select("application_id", "cui").distinct()
    n_docs = labels.select(F.count_distinct("application_id").cast("double")).scalar()
    doc_freq = matches.groupBy("phrase").agg(F.count(F.lit(1)).alias("_df"))
    joint = matches.join(labels, "application_id").groupBy("phrase", "cui").agg(F.count(F.lit(1)).alias("_c"))
    model = joint.join(doc_freq, "phrase").select("phrase", "cui", (F.col("_c") / (F.col("_df") + 1)).alias("p"))
    priors = labels.groupBy("cui").agg((F.count(F.lit(1)) / n_docs).alias("p"))
    return model, priors


def predict_concepts(texts: DataFrame, model: DataFrame, priors: DataFrame, max_per_award: int = 30,
                     min_score: float = 0.05, prior_floor: float = 0.2) -> DataFrame:
    """``(application_id, cui, score)``: best phrase evidence or prior per concept, at most 30 per award.

    Concepts whose prior reaches ``prior_floor`` are proposed for every award with their
    prior as score. Priors sum to the mean number of labels per award, so at most
    (mean labels) / ``prior_floor`` concepts qualify; they are fetched as literals and
    attached with ``explode``.
    """
    phrases = model.select("phrase").distinct()
    return predict_from_matches(texts.select("application_id"), phrase_matches(texts, phrases), model, priors,
                                max_per_award, min_score, prior_floor)


def predict_from_matches(awards: DataFrame, matches: DataFrame, model: DataFrame, priors: DataFrame,
                         max_per_award: int = 30, min_score: float = 0.05, prior_floor: float = 0.2) -> DataFrame:
    """Predictions for ``awards`` from their already computed phrase matches."""
    # The score is a maximum, so evidence below the threshold can go before the join.
    evidence = matches.join(model.filter(F.col("p") >= F.lit(min_score)), "phrase").groupBy("application_id", "cui").agg(F.max("p").alias("score"))
    common = priors.filter(F.col("p") >= F.lit(prior_floor)).collect()
    scored = evidence
    if common:
        offers = F.array(*[F.struct(F.lit(r["cui"]).alias("cui"), F.lit(float(r["p"])).alias("score"))
                           for r in common])
        from_priors = awards.select("application_id", F.explode(offers).alias("_o")).select(
            "application_id", "_o.cui", "_o.score")
        scored = evidence.unionByName(from_priors)
    scored = scored.groupBy("application_id", "cui").agg(F.max("score").alias("score"))
    ranked = scored.filter(F.col("score") >= F.lit(min_score)).withColumn("_r", F.row_number().over(
        Window.partitionBy("application_id").orderBy(F.col("score").desc(), F.col("cui"))))
    return ranked.filter(F.col("_r") <= int(max_per_award)).select("application_id", "cui", "score")


def micro_f1(predicted: DataFrame, truth: DataFrame, threshold: float = 0.5) -> float:
    """Micro-averaged F1 of predictions with ``score >= threshold`` against true ``(application_id, cui)``."""
    pred = predicted.filter(F.col("score") >= threshold).select("application_id", "cui").distinct()
    true = truth.select("application_id", "cui").distinct()
    tp = pred.join(true, ["application_id", "cui"], "left_semi").count()
    n_pred, n_true = pred.count(), true.count()
    if n_pred == 0 or n_true == 0:
        return 0.0
    precision, recall = tp / n_pred, tp / n_true
    return 0.0 if tp == 0 else 2 * precision * recall / (precision + recall)
