"""Co-occurrence, components, PageRank, vocabulary tagging and near duplicates against brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from grantlens.plans import graph, text_match
from grantlens.plans.tags import TAG_COLUMNS


def _tags(spark, pairs):
    rows = [(a, c, c.lower(), "1", "", "", "", "") for a, c in pairs]
    return spark.createDataFrame(rows, ", ".join(
        f"{c} bigint" if c == "application_id" else f"{c} string" for c in TAG_COLUMNS))


@pytest.fixture(scope="module")
def random_tags():
    rnd = random.Random(3)
    cuis = [f"C{i}" for i in range(12)]
    pairs = []
    for award in range(200):
        k = rnd.randint(0, 6)
        chosen = set(rnd.sample(cuis, k)) | ({"C0"} if rnd.random() < 0.9 else set())
        pairs += [(award, c) for c in chosen]
    pairs += [(500, "")]
    return pairs


def _brute_pairs(pairs, min_awards):
    per = defaultdict(set)
    for a, c in pairs:
        if c:
            per[a].add(c)
    cnt = Counter()
    for cs in per.values():
        for x, y in itertools.combinations(sorted(cs), 2):
            cnt[(x, y)] += 1
    return {k: v for k, v in cnt.items() if v >= min_awards}


def test_cooccurrence(spark, random_tags):
    got = {(r["cui_a"], r["cui_b"]): r["awards"] for r in graph.term_cooccurrence(_tags(spark, random_tags), 15).collect()}
    assert got == _brute_pairs(random_tags, 15)


def test_components(spark):
    edges = spark.createDataFrame([("a", "b", 9), ("b", "c", 9), ("x", "y", 9), ("d", "c", 9)],
                                  "cui_a string, cui_b string, awards long")
    got = {r["cui"]: (r["component"], r["size"]) for r in graph.connected_components(edges).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "x": ("x", 2), "y": ("x", 2)}


def test_pagerank_matches_power_iteration(spark, random_tags):
    pairs = _brute_pairs(random_tags, 15)
    edges = spark.createDataFrame([(a, b, n) for (a, b), n in pairs.items()], "cui_a string, cui_b string, awards long")
    got = {r["cui"]: r["rank"] for r in graph.pagerank(edges).collect()}
    nodes = sorted({x for p in pairs for x in p})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), n in pairs.items():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = n
    t = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        r = 0.15 / len(nodes) + 0.85 * t.T @ r
    assert sum(got.values()) == pytest.approx(1.0)
    for n in nodes:
        assert got[n] == pytest.approx(r[idx[n]], abs=1e-9)


def _toks(s):
    return re.findall(r"[^\W_]+", s.lower())


def test_vocabulary_tagging(spark):
    # Made-up abstracts and phrase list.
    texts = [(1, "Brain tumor cells; brain-tumor growth. PUBLIC HEALTH RELEVANCE: mice"),
             (2, "Nothing relevant here"), (3, "mice mice MICE"), (4, None), (5, "brain brain brain")]
    vocab = [("brain tumor", "C1", "Brain Tumor"), (" Brain  Tumor ", "C1", "brain tumour"),
             ("mice", "C2", "Mice"), ("mice", "C3", "Murine"), ("brain brain", "C4", "Echo"), ("!!", "C5", "x"),
             ("public health", "C6", "Boilerplate"), ("mice", None, "Ignored")]
    abstracts = spark.createDataFrame(texts, "application_id bigint, abstract_text string")
    vocabulary = spark.createDataFrame(vocab, "phrase string, cui string, term string")
    got = {(r["application_id"], r["cui"]): (r["term"], r["score"])
           for r in text_match.tag_abstracts_with_vocabulary(abstracts, vocabulary).collect()}
    assert got == {(1, "C1"): ("brain tumour", "2"), (1, "C2"): ("Mice", "1"), (1, "C3"): ("Murine", "1"),
                   (3, "C2"): ("Mice", "3"), (3, "C3"): ("Murine", "3"), (5, "C4"): ("Echo", "2")}


def test_phrases_of_any_length_are_found_wherever_they_stand(spark):
    # Few different words, so that phrases overlap, repeat a word and stand at both ends of a text.
    rnd = random.Random(8)
    texts = {i: [rnd.choice("aaabbcd") for _ in range(rnd.randint(0, 30))] for i in range(60)}
    phrases = {tuple(rnd.choice("abcde") for _ in range(n)) for n in (1, 2, 3, 5) for _ in range(12)}
    want = Counter((i, " ".join(p)) for i, t in texts.items() for p in phrases for at in range(len(t))
                   if tuple(t[at:at + len(p)]) == p)
    docs = spark.createDataFrame(list(texts.items()), "application_id long, toks array<string>")
    listed = spark.createDataFrame([(" ".join(p),) for p in phrases], "phrase string")
    got = Counter(map(tuple, text_match.phrase_occurrences(docs, listed).collect()))
    assert got == want and any(" " in p for _, p in want)
    assert text_match.phrase_occurrences(docs, listed.limit(0)).count() == 0


def test_near_duplicates_against_exact_jaccard(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rnd.choice(words) for _ in range(60)) for _ in range(6)]
    docs = []
    for i, text in enumerate(base):
        docs.append((i * 10, text))
        docs.append((i * 10 + 1, text))                       # exact copy
        docs.append((i * 10 + 2, text + " extra words here"))  # near copy
        docs.append((i * 10 + 3, " ".join(text.split()[:30])))  # half
    docs.append((999, "too short"))
    df = spark.createDataFrame(docs, "application_id bigint, abstract_text string")
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in text_match.near_duplicate_abstracts(df).collect()}

    def sh(t):
        tk = _toks(t)
        return {" ".join(tk[i:i + 3]) for i in range(len(tk) - 2)}

    sets = {i: sh(t) for i, t in docs if len(_toks(t)) >= 3}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            assert (a, b) in got
        if (a, b) in got:
            assert j >= 0.7 and abs(got[(a, b)] - j) <= 0.1


def test_graph_queries_on_an_empty_graph(spark):
    edges = spark.createDataFrame([], "cui_a string, cui_b string, awards long")
    assert graph.pagerank(edges).count() == 0
    assert graph.connected_components(edges).count() == 0


def test_near_duplicate_links_stay_linear_in_copies(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(i, text) for i in range(10, 40)] + [(5, text + " more"), (6, "quite another text here"), (7, None)]
    links = text_match.near_duplicate_links(spark.createDataFrame(rows, "application_id long, abstract_text string"))
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in links.collect()}
    assert set(got) == {(10, i) for i in range(11, 40)} | {(5, 10)}
    assert got[10, 11] == 1 and got[5, 10] == 58 / 59


def test_phrase_lookup_filters_texts_before_they_are_shuffled(spark, capsys):
    docs = spark.createDataFrame([(1, "x y x z w".split()), (2, "y x z z".split()), (3, ["q"])], "application_id long, toks array<string>")
    phrases = spark.createDataFrame([("x y",), ("x z",), ("y x z",), ("z",), ("q r",)], "phrase string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = text_match.phrase_occurrences(docs, phrases)
        found.explain()
        got = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [(1, "x y"), (1, "x z"), (1, "y x z"), (1, "z"), (2, "x z"), (2, "y x z"), (2, "z"), (2, "z")]
    plan = capsys.readouterr().out.splitlines()
    at = next(i for i, line in enumerate(plan) if "Generate posexplode(toks" in line)
    assert next(step for line in reversed(plan[:at]) for step in ("BroadcastHashJoin", "Exchange hash") if step in line) == "BroadcastHashJoin"


def test_only_texts_with_a_candidate_are_compared(spark, capsys):
    words = [f"w{i}" for i in range(60)]
    texts = [(1, " ".join(words)), (2, " ".join(words + ["end"])), (3, " ".join(reversed(words))), (4, " ".join(words))]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        similar = text_match.matched_texts(spark.createDataFrame(texts, "application_id long, abstract_text string"), 0.8)[1]
        similar.explain()
        assert [r["similarity"] for r in similar.collect()] == [pytest.approx(58 / 59)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in capsys.readouterr().out
