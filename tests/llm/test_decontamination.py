"""Test passages in documents, against plain search; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from grantlens.llm import decontamination
from grantlens.llm.decontamination import FmIndex, find_test_passages, suffix_order
from grantlens.llm.queries import contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, window):
    """What the operator returns, by comparing every stretch of every text."""
    asked = [(item, words(text)) for item, text in items]
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, test in asked:
            for i in range(max(1, len(test) - window + 1) if test else 0):
                phrase = test[i:i + window]
                for at in range(len(own) - len(phrase) + 1):
                    if own[at:at + len(phrase)] == phrase:
                        hit.update(range(at, at + len(phrase)))
                        found.add(item)
        yield doc, len(own), sorted(hit), sorted(str(i) for i in found - {None})


def test_suffixes_are_sorted_and_phrases_located():
    rng = random.Random(3)
    for size in (2, 3, 9):
        text = np.array([rng.randrange(size) for _ in range(400)] + [1] * 40 + [0])
        zeros = np.cumsum(text == 0)
        keys = [[(x > 0, x or zeros[p]) for p, x in enumerate(text[i:], i)] for i in range(len(text))]
        assert suffix_order(text).tolist() == sorted(range(len(text)), key=keys.__getitem__)
        index = FmIndex(text, size)
        phrases = np.array([[0] * (4 - n) + [rng.randrange(1, size) for _ in range(n)] for n in (1, 2, 3, 4) * 10])
        found, low, high = index.search(phrases)
        got = {int(f): sorted(index.locate(np.arange(a, b)).tolist()) for f, a, b in zip(found, low, high)}
        for i, phrase in enumerate(phrases):
            sought = [x for x in phrase if x]
            want = [p for p in range(len(text)) if text[p:p + len(sought)].tolist() == sought]
            assert got.get(i, []) == want


@pytest.mark.parametrize("shard,block", [(2_000_000, 200_000), (60, 12)])
def test_same_passages_as_plain_search(spark, monkeypatch, shard, block):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    rng = random.Random(7)
    some = lambda n: " ".join(rng.choice(["Red", "blue", "É7", "ça", "x1", "green"]) for _ in range(n))
    items = [(i, some(9)) for i in range(6)] + [(2, some(7)), (None, some(6)), (20, "one-off RED"), (21, None),
                                                (22, " .!"), (23, "red"), (3, "unseen words only here")]
    docs = [(i, some(rng.randrange(60))) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "?!"), (50, "a ONE, off red b"), (50, "a ONE, off red b"), (None, items[0][1]),
             (60, items[0][1].upper() + "　" + some(3)), (61, f"{items[1][1]}. {items[1][1]}")]
    tables = (spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, items string").repartition(3),
              spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int"))
    rows = find_test_passages(*tables, window=5).collect()
    got = [(r["doc_id"], r["n_words"], [w for s in r["spans"] for w in range(s["first_word"], s["end_word"])], r["items"])
           for r in rows]
    assert sorted(got, key=repr) == sorted(plain_search(docs, items, 5), key=repr)
    texts = {i: t for i, t in docs if i is not None and i != 50}
    for r in rows:
        for s in r["spans"] if r["doc_id"] in texts else []:
            text = texts[r["doc_id"]]
            assert words(text[s["start"]:s["end"]]) == words(text)[s["first_word"]:s["end_word"]]
            assert not re.match(r"\W|.*\W$", text[s["start"]:s["end"]], re.S)


def test_a_very_long_text_and_empty_tables(spark):
    passage = "this made up passage has ten words and no more"
    long_text = "filler words " * 400_000 + passage + " tail" * 300_000
    docs = spark.createDataFrame([(1, long_text)], "doc_id long, text string")
    items = spark.createDataFrame([(9, passage), (10, "filler words filler words filler words filler words filler words")],
                                  "item_id long, text string")
    row, = find_test_passages(docs, items).collect()
    assert row["n_words"] == 1_100_010 and row["items"] == ["10", "9"]
    assert [(s["first_word"], s["end_word"]) for s in row["spans"]] == [(0, 800_010)]
    assert find_test_passages(docs.limit(0), items).count() == 0
    assert find_test_passages(docs, items.limit(0)).first()["spans"] == []


def test_figures_and_digests_per_document(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Before, {passage.upper()}. After"), (2, "clean words only"), (3, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    items = [(10, passage), (9, passage[4:]), (7, "never seen")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, contaminated_documents(spark, str(tmp_path)).collect())) == [
        (1, 13, 11, 2, digest("10,9"), True), (2, 3, 0, 0, digest(""), False), (3, 0, 0, 0, digest(""), False)]
