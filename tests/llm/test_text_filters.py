"""Language identification, line templates, URL rules and licence scan on small made-up rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from grantlens.llm import language, license_scan, line_templates, url_filter

# Made-up sentences of two languages that differ in their common letter groups.
WORDS = {"en": "the of and that with which thing there other would should about".split(),
         "de": "der die und nicht werden zwischen schön über einer auch noch mögen".split()}


def test_languages_are_told_apart_on_held_out_texts(spark):
    rand = random.Random(4)
    rows = [(i, " ".join(rand.choices(WORDS[lang], k=rand.randrange(5, 40))), lang)
            for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id < 80"))
    assert profiles.languages == ["de", "en"]
    got = {r["doc_id"]: r for r in language.identify_languages(docs.where("doc_id >= 80"), profiles).collect()}
    assert len(got) == 40 and all(got[i]["lang_pred"] == lang and 0 < got[i]["score"] <= 1 for i, _, lang in rows[80:])


def test_texts_without_letters_are_undetermined(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 + 3!", None), (4, "the thing", "en")],
                                 "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(docs, profiles).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[4] == ("en", 1.0)
    none = language.learn_profiles(docs.limit(0))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, none).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: None}


def plain_ranks(texts, size):
    """The most frequent n-grams of the words of ``texts``, from first to last."""
    words = [f" {w} " for t in texts for w in re.findall(r"[^\W\d_]+", t.lower())]
    grams = Counter(w[i:i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1) if w[i:i + n] != " ")
    return sorted(grams, key=lambda g: (-grams[g], len(g), g))[:size]


def test_languages_match_plain_out_of_place_distances(spark):
    # Made-up texts of few letters, so that counts and distances often tie; every row stands there twice.
    rand = random.Random(6)
    texts = [" ".join("".join(rand.choices(letters, k=rand.randrange(1, 5))) for _ in range(rand.randrange(1, 9)))
             for letters in ("abc", "bcd", "cdé") * 12]
    rows = [(i, t, ("xx", "yy", "zz")[i % 3]) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'clash' AS lang_pred", "0 AS id")
    profiles = {lang: plain_ranks([t for _, t, own in rows if own == lang], language.PROFILE_SIZE) for lang in ("xx", "yy", "zz")}

    def nearest(text):
        own = plain_ranks([text], language.PROFILE_SIZE)
        away = {lang: sum(abs(ranks.index(g) - i) if g in ranks else language.PROFILE_SIZE for i, g in enumerate(own))
                for lang, ranks in profiles.items()}
        return min(away, key=lambda lang: (away[lang], lang))

    for layout in (1, 7):
        found = language.identify_languages(docs, language.learn_profiles(docs.repartition(layout)))
        assert sorted((r["doc_id"], r["lang_pred"]) for r in found.collect()) == sorted((i, nearest(t)) for i, t, _ in rows)


def test_gram_counts_of_long_texts_add_up(monkeypatch):
    monkeypatch.setattr(language, "PART", 50)
    codes, counts = language.gram_counts("word " * 40)
    assert counts[codes == ord("w")].tolist() == [40]


def test_recurring_templates_go_and_own_lines_stay(spark):
    rows = [(i, f"Own sentence number {'abcdefghij'[i]} is here\nPosted on day {i} by the editor of this site\n\nend{i}x {i}")
            for i in range(10)]
    rows += [(20, None), (21, ""), (22, "Posted on day nine by the editor of this site")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS line", "1 AS doc")
    got = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs, min_docs=5, min_constant=0.9).collect()}
    assert "Posted on" not in got[3]["text"] and got[3]["n_lines"] == 4
    assert got[20]["text"] is None and got[20]["n_lines"] == 0
    assert got[21]["text"] == "" and got[21]["n_dropped"] == 0
    assert got[22]["text"].startswith("Posted on day nine")
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_copies_of_a_text_lose_only_lines_that_other_texts_share(spark):
    own, shared = "Nobody else has written this very line today", "Subscribe now to our weekly letter for readers"
    rows = [(i // 2, f"{own}\n{shared}") for i in range(12)] + [(50 + i, f"{'abcde'[i]} text\n{shared}") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [r for r in line_templates.drop_recurring_lines(docs, min_docs=5).collect()]
    assert len(got) == 16 and {r["text"] for r in got if r["doc_id"] < 50} == {own}
    assert all(r["text"].endswith(" text") for r in got if r["doc_id"] >= 50)


@pytest.mark.parametrize("size", [300, 1000, 5000])
def test_a_template_recurs_at_every_size(spark, size):
    # Made-up notices with two fields of 50 values each, among as many lines of another template with the same start.
    values = [a + b for a in "abcdefghij" for b in "vwxyz"]
    rand = random.Random(size)
    rows = [(i, f"This page was {kind} by {rand.choice(values)} for {rand.choice(values)} {end}\n{chr(0x4e00 + i)}")
            for i in range(size) for kind, end in [[("written", "last year"), ("paid", "and others")][i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = line_templates.drop_recurring_lines(docs, min_constant=0.8).collect()
    assert len(got) == size and {r["n_dropped"] for r in got} == {1}


def test_the_first_text_keeps_a_long_passage_and_later_ones_lose_it(spark):
    passage, shorter = (" ".join(f"w{chr(0x4e00 + i)}" for i in range(n)) for n in (51, 50))
    form = "Dear reader of " + " ".join(f"v{chr(0x4e00 + i)}" for i in range(60))
    rows = [(i, f"{'abcd'[i]} text\n{passage}\n{shorter}") for i in (3, 1, 2)] + [(1, f"b text\n{passage}\n{shorter}")]
    rows += [(10 + i, form + f" {'abcdefghijkl'[i]}") for i in range(12)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_dropped"]) for r in got) == [
        (1, 0), (1, 0), (2, 1), (3, 1), (10, 0), *((i, 1) for i in range(11, 22))]
    assert all(r["text"].endswith(" text\n" + shorter) for r in got if r["doc_id"] in (2, 3))


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]


def test_given_rules_and_learned_tokens_judge_urls(spark):
    urls = ["http://A.Example.ORG/es/1?x=/fr/", "https://example.org/en/", "http://notexample.org/es/2", "http://org", None,
            "no scheme", "ftp://x.com/de/1", "http://u.net/es/9", "http://u.net/en/9", "http://a.org?q=://b.com/de/"]
    urls += [f"http://example.org/es/{i}" for i in range(20)] + [f"http://s{i}.org/en/{i}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "0 AS host", "0 AS rule")
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, RULES, min_support=0.1).collect()}
    assert len(got) == len(urls)
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("example.org", "/en/", "org/", "allow")
    assert got[2][2:] == ("org/", "allow")
    assert got[3] == ("org", "", None, "allow") and got[4] == got[5] == ("", "", None, "allow")
    assert got[6][2:] == ("com/de/", "block")
    assert got[7][2:] == (None, "block") and got[8][2:] == (None, "allow")
    assert got[9][:2] == ("a.org", "")
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_learned_verdicts_match_plain_rule_mining(spark):
    # Made-up URLs: those of org and com have verdicts by rule, those of net follow what the rules' URLs share.
    rand = random.Random(3)
    every = list(itertools.product(("org", "com", "net"), "pqrs", "tuv", "kl"))
    parts = rand.sample(every, 55)
    rules = [("org", "/", "allow"), ("org", "/p", "block"), ("com", "/", "block"), ("com", "/q", "allow")]
    given = {p: next((v for h, path, v in reversed(rules) if p[0] == h and f"/{p[1]}".startswith(path)), None) for p in parts}
    items = {p: frozenset(zip(range(4), p)) for p in parts}
    told = [(items[p], v) for p, v in given.items() if v]

    def mined(own):
        best = (0, 0, url_filter.DEFAULT_VERDICT)
        for tokens in (set(c) for n in range(1, 5) for c in itertools.combinations(own, n)):
            having = [v for i, v in told if tokens <= i]
            for verdict in set(having):
                share, support = having.count(verdict) / len(having), having.count(verdict) / len(told)
                if share >= 0.6 and support >= 0.1:
                    best = max(best, (share, support, verdict))
        return best[2]

    pages = spark.createDataFrame([(i, f"http://{p[0]}/{p[1]}/{p[2]}?{p[3]}=1") for i, p in enumerate(parts)] * 2,
                                  "page_id long, url string")
    got = url_filter.judge_urls(pages, rules, min_support=0.1, min_confidence=0.6).collect()
    want = [(i, given[p] or mined(items[p])) for i, p in enumerate(parts)] * 2
    assert sorted((r["page_id"], r["verdict"]) for r in got) == sorted(want)
    assert {mined(items[p]) for p in parts if p[0] == "net"} == {"allow", "block"}


def test_licences_by_notice_and_by_nearest_folder(spark):
    prose = "Some words about research that nobody licensed in any way at all"
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/x.txt", prose), (3, "a/b/c/y.txt", prose),
            (4, "a/b/COPYING", "Licensed under the Apache License, Version 2.0."), (5, "z/x.txt", prose),
            (6, "a/n.txt", prose + "\nThis work is licensed under the GNU General Public License, version 3.\n" + prose),
            (7, "a/null.txt", None), (8, None, prose), (9, "ab/x.txt", "")]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string").selectExpr("*", "'clash' AS license")
    got = {r["doc_id"]: (r["license"], r["origin"]) for r in license_scan.scan_licenses(files).collect()}
    assert got == {1: ("MIT", "notice"), 2: ("MIT", "directory"), 3: ("Apache-2.0", "directory"),
                   4: ("Apache-2.0", "notice"), 5: (None, None), 6: ("GPL-3.0", "notice"), 7: ("MIT", "directory"),
                   8: (None, None), 9: (None, None)}
    assert license_scan.scan_licenses(files.limit(0)).count() == 0


def test_wrapped_notices_and_notices_inside_a_paragraph_are_found(spark):
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    prose = "Some words about research that nobody licensed in any way at all."
    rows = [(1, f"import os\n{header}\nprint(os.name)"), (2, "This tool is small and fast. Released under the MIT License."),
            (3, f"{prose} {prose}\n{prose}"), (4, f"{prose} Released under\nthe MIT License. {prose}")]
    files = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "concat('x/', doc_id) AS path")
    got = {r["doc_id"]: r["license"] for r in license_scan.scan_licenses(files).collect()}
    assert got == {1: "GPL-3.0", 2: "MIT", 3: None, 4: "MIT"}


@pytest.mark.parametrize("notice", [w for _, w in license_scan.known_notices()][:4])
def test_every_notice_needs_a_word_of_its_own(notice):
    _, vectors, needed = license_scan.notice_vectors([("X", notice)], 1000, {"the": 900}, 0.7)
    assert needed and needed <= {word for _, _, word, _ in vectors}
