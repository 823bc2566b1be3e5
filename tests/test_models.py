"""Share forecast, trend-shape clusters and the concept tagger on small made-up inputs."""

from __future__ import annotations

import numpy as np
import pytest

from grantlens import runs
from grantlens.plans import models

TERM_YEARS = "fy int, cui string, term string, count bigint, prop double"


def test_forecast_matches_least_squares(spark):
    rows = [(2010, "A", "a", 1, 0.10), (2011, "A", "a", 1, 0.20), (2013, "A", "a", 1, 0.35),
            (2012, "B", "b", 1, 0.50), (2013, "C", "c", 1, 0.90), (2012, "C", "c", 1, 0.99)]
    got = {r["cui"]: r for r in models.term_share_forecast(spark.createDataFrame(rows, TERM_YEARS)).collect()}
    years = [2010, 2011, 2012, 2013]
    slope, intercept = np.polyfit(years, [0.10, 0.20, 0.0, 0.35], 1)
    assert got["A"]["next_fy"] == 2014 and got["A"]["method"] == "linear"
    assert got["A"]["forecast"] == pytest.approx(intercept + slope * 2014)
    slope, intercept = np.polyfit(years, [0.0, 0.0, 0.5, 0.0], 1)
    assert got["B"]["forecast"] == pytest.approx(intercept + slope * 2014)
    assert 0.0 <= got["C"]["forecast"] <= 1.0 and got["C"]["last_fy"] == 2013


def test_trend_shapes_separate_risers_from_spikes(spark):
    rows = []
    for i in range(6):
        rows += [(2010 + y, f"R{i}", "riser", 1, 0.01 * (y + 1) * (1 + 0.01 * i)) for y in range(8)]
        rows += [(2014, f"S{i}", "spike", 1, 0.3 + 0.01 * i)]
    got = {r["cui"]: r for r in models.trend_shape_clusters(spark.createDataFrame(rows, TERM_YEARS), k=2).collect()}
    assert len(got) == 12
    assert len({got[f"R{i}"]["cluster"] for i in range(6)}) == 1
    assert len({got[f"S{i}"]["cluster"] for i in range(6)}) == 1
    assert got["R0"]["cluster"] != got["S0"]["cluster"]
    assert got["S0"]["peak_fy"] == 2014 and got["R0"]["peak_fy"] == 2017


def test_tagger_learns_phrases_and_scores_f1(spark):
    # Made-up abstracts: "glial tumor" always carries C1, "mouse model" carries C2 half the time.
    train = [(i, "A study of glial tumor growth" if i % 2 else "A mouse model of glial tumor") for i in range(1, 21)]
    labels = [(i, "C1", "Glial Tumor") for i in range(1, 21)] + [(i, "C2", "Mice") for i in range(2, 21, 4)]
    texts = spark.createDataFrame(train, "application_id bigint, abstract_text string")
    label_df = spark.createDataFrame(labels, "application_id bigint, cui string, term string")
    vocab = spark.createDataFrame([("mouse model", "C2", "Mice")], "phrase string, cui string, term string")
    dictionary = models.phrase_dictionary(vocab, label_df)
    matches = models.phrase_matches(texts, dictionary)
    model, priors = models.fit_concept_tagger(matches, label_df)
    p = {(r["phrase"], r["cui"]): r["p"] for r in model.collect()}
    assert p[("glial tumor", "C1")] == pytest.approx(20 / 21) and p[("mouse model", "C2")] == pytest.approx(5 / 11)
    targets = spark.createDataFrame([(100, "Glial tumor in a mouse model"), (101, "Nothing to see")],
                                    "application_id bigint, abstract_text string")
    got = {(r["application_id"], r["cui"]): r["score"] for r in
           models.predict_concepts(targets, model, priors).collect()}
    assert got[(100, "C1")] == 1.0 and got[(100, "C2")] == pytest.approx(5 / 11)
    # With no phrase evidence, concepts come from their priors: C1 is on every training award, C2 on 5 of 20.
    assert got[(101, "C1")] == 1.0 and got[(101, "C2")] == pytest.approx(0.25)
    truth = spark.createDataFrame([(100, "C1"), (100, "C2"), (101, "C3")], "application_id bigint, cui string")
    predicted = spark.createDataFrame([(100, "C1", 0.9), (100, "C2", 0.4), (101, "C1", 0.6)],
                                      "application_id bigint, cui string, score double")
    # At 0.5: predicted {100/C1, 101/C1}, true positives 1 -> precision 1/2, recall 1/3, F1 0.4.
    assert models.micro_f1(predicted, truth) == pytest.approx(0.4)


def test_topics_separate_two_themes_and_skip_texts_without_words(spark):
    # Made-up abstracts on two themes.
    themes = ["enzyme protein folding kinetics structure", "survey school teacher reading literacy"]
    rows = [(i, " ".join(themes[i % 2].split()[j % 5] for j in range(i, i + 4))) for i in range(40)] + [(99, " .;")]
    texts = spark.createDataFrame(rows, "application_id bigint, abstract_text string")
    got = {r["application_id"]: r for r in models.abstract_topic_clusters(texts, k=2).collect()}
    assert sorted(got) == list(range(40))
    assert len({got[i]["topic"] for i in range(0, 40, 2)}) == 1 and got[0]["topic"] != got[1]["topic"]
    assert set(got[0]["top_words"]) == set(themes[0].split())


def test_tagger_texts_are_loaded_once(spark, sf0001):
    train_texts, labels, targets = runs._tagger_inputs(runs.Derived(spark, sf0001))
    assert train_texts.inputFiles() == targets.inputFiles() == []
    assert train_texts.count() == labels.select("application_id").distinct().count() > 0 < targets.count()
