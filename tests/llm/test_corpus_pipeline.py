"""The corpus pipeline's stages on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string"
RAND = random.Random(8)
LONG = " ".join(RAND.choices([f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"], k=600))
OTHER = " ".join(RAND.choices([f"term{c}" for c in "abcdefghijklmnopqrstuvwxyz"], k=600))


def kept(spark, stage, rows):
    docs = spark.createDataFrame([(*r, None, "s") for r in rows], DOCS)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=repr)


def test_only_texts_without_letters_go(spark):
    rows = [(1, "some words"), (1, "123"), (2, None), (None, "more words"), (None, ""), (3, "x"), (3, "x")]
    assert kept(spark, corpus_pipeline.identified_language, rows) == sorted(
        [(1, "some words"), (None, "more words"), (3, "x"), (3, "x")], key=repr)


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a"), (5, "A"), (5, "a"), (5, "b"), (7, "b"), (5, "c"), (None, "c"), (None, "d"), (None, "d"), (9, None), (8, "")]
    found = kept(spark, corpus_pipeline.exact_copies_removed, rows)
    assert sorted(((i, (t or "").lower()) for i, t in found), key=repr) == sorted(
        [(5, "a"), (7, "b"), (5, "c"), (None, "d"), (9, "")], key=repr)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    near = LONG + " end"
    rows = [(1, LONG), (2, near), (2, OTHER), (3, LONG), (3, LONG), (None, "quite another text"), (4, None), (5, " ")]
    found = kept(spark, corpus_pipeline.near_copies_removed, rows)
    texts = [t for _, t in found]
    assert len(found) == 4 and (2, OTHER) in found and (None, "quite another text") in found
    assert sum(t in (LONG, near) for t in texts) == 1 and sum(t in (None, " ") for t in texts) == 1


def test_all_stages(spark, tmp_path):
    rows = [(1, LONG, "en", "s"), (2, LONG, "en", "s"), (3, OTHER, None, None), (4, "...", "en", "s")]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == {2, 3}
    assert all(sum(r["length"] for r in pieces if r["doc_id"] == i) == r["doc_tokens"]
               for i in (2, 3) for r in pieces if r["doc_id"] == i)
