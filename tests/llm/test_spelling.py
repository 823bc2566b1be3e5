"""Spelling variants against plain comparison of all pairs; words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from grantlens.llm import spelling
from grantlens.llm.spelling import count_words, spelling_forms


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:]


def plain_forms(counts, ratio=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, counts[w], len(near[w]), form[w] and counts[form[w]]


def test_forms_match_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "GROUP", 5)
    rng = random.Random(5)
    counts = {"aaaaaaa": 5, "aaaaaaaa": 60, "aaaaaaaaa": 700, "abababab": 3, "babababa": 3, "ÿÿÿÿÿÿÿ×": 2}
    for letters in ("ab", "abcdé", "thandofon"):
        for _ in range(60):
            word = "".join(rng.choice(letters) for _ in range(rng.randrange(7, 12)))
            counts[word] = rng.choice([2, 2, 3, 40, 40, 500, 6000])
            for _ in range(4):
                at = rng.randrange(len(word) + 1)
                variant = word[:at] + rng.choice([rng.choice(letters), ""]) + word[at + rng.randrange(2):]
                if len(variant) >= 7:
                    counts.setdefault(variant, rng.choice([2, 4, 30, 450]))
    words = spark.createDataFrame([(n, w) for w, n in counts.items()], "n long, word string").repartition(4)
    assert sorted(map(tuple, spelling_forms(words).collect())) == sorted(plain_forms(counts))
    assert spelling_forms(words.limit(0)).count() == 0


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 3)
    texts = ["Colouring the COLOURING, naïveté!", None, "", "naïveté colouring5colouring", "short words only", "ÉTUDIER étudier",
             "ÉTUDIER x̄ 漢字 averylongwordthatisrepeated", "averylongwordthatisrepeated " * 200_000, "naïveté"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]{7,}", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    assert dict(count_words(docs).collect()) == {w: n for w, n in want.items() if n > 1}
    assert count_words(docs.limit(0)).count() == 0
