"""Removal of lines that repeat across documents up to their variable fields.

Lines are parsed by a tree of fixed depth, as log templates are: first by their number
of words, then by their leading words, where a word with a digit counts as variable. In
a leaf, the words of a line are ranked by how many documents have them at that position.
Wherever that number falls clearly from one word to the next, the words so far are a
template and the rest variable fields. Only shares count, so a template stays whole
however often the values of its fields occur. Lines with a template that recurs in enough
documents go. Longer passages go where an earlier document has them.
Copies of one text count as one document, so being copied alone empties no text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.operators.key_filter import collected_bits, marked, may_hold
from grantlens.llm.storage import checkpointed, stored

VARIABLE = "<*>"
#: A word in less than this share of the documents of the next more common one can be a field's value.
CONSTANT_SHARE = 0.8
HAS_DIGIT = re.compile(r"\d").search


def masked(words: list[str]) -> list[str]:
    """``words`` with the variable mark in place of those that hold a digit."""
    return [VARIABLE if HAS_DIGIT(w) else w for w in words]


def leaf_of(words: list[str], depth: int) -> int:
    """The leaf of a line: a hash of its word count and its first ``depth`` masked words."""
    return _hash(f"{len(words)} {' '.join(masked(words[:depth]))}")


def _hash(text: str) -> int:
    from xxhash import xxh64_intdigest
    value = xxh64_intdigest(text.encode())
    return value - (1 << 64) if value >> 63 else value


def _longs(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, dtype=np.int64))


def line_leaves(docs: DataFrame, depth: int, passage_words: int) -> DataFrame:
    """``(doc, line, leaf, passage)`` for every line with a word; lines count from 0.

    ``passage`` hashes all words of a line with more than ``passage_words``; others have null.
    """
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, i, leaf_of(words, depth), _hash(" ".join(words)) if len(words) > passage_words else None)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for i, words in enumerate(map(str.split, text.split("\n"))) if words]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([*map(_longs, columns[:3]), pa.array(columns[3], pa.int64())],
                                             ["doc", "line", "leaf", "passage"])

    return docs.select("doc", "text").mapInArrow(parsed, "doc long, line long, leaf long, passage long")


def line_fields(docs: DataFrame, depth: int, leaves: DataFrame) -> DataFrame:
    """``(doc, line, leaf, fields)`` for the lines in one of ``leaves``; ``fields`` hashes each
    masked word with its position and leaf."""
    bits = collected_bits(leaves, "leaf")

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for line, words in enumerate(map(str.split, text.split("\n"))):
                    if words and may_hold(bits, leaf := leaf_of(words, depth)):
                        rows.append((doc, line, leaf, [_hash(f"{leaf} {i} {w}") for i, w in enumerate(masked(words))]))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([*map(_longs, columns[:3]), pa.array(columns[3], pa.list_(pa.int64()))],
                                             ["doc", "line", "leaf", "fields"])

    found = docs.select("doc", "text").mapInArrow(parsed, "doc long, line long, leaf long, fields array<long>")
    return found.join(leaves, "leaf", "left_semi")


def _in_many_docs(rows: DataFrame, keys: list[str], min_docs: int) -> DataFrame:
    """The ``keys`` that occur in at least ``min_docs`` documents of ``rows``, and in how many as ``docs``.

    Written as a table of its own, so that a join with it is broadcast if it is small and
    can otherwise split a very common key.
    """
    return stored(rows.select(*keys, "doc").distinct().groupBy(*keys).agg(F.count("*").alias("docs"))
                  .where(F.col("docs") >= min_docs), "recurring")


def later_passages(passages: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc, line)`` of the ``passages`` that are not in the first document of their ``passage``.

    The first document is the one whose text has the smallest ``id``.
    """
    ids = docs.groupBy("doc").agg(F.min("id").alias("id"))
    placed = stored(passages.distinct().join(ids, "doc"), "passages")
    first = stored(placed.groupBy("passage").agg(F.min(F.struct("id", "doc")).alias("first"))
                   .select("passage", F.col("first.doc").alias("first")), "first-passages")
    return placed.join(first, "passage").where(F.col("doc") != F.col("first")).select("doc", "line")


def recurring_lines(docs: DataFrame, min_docs: int, depth: int, min_constant: float, passage_words: int) -> DataFrame:
    """``(doc, line)`` of the lines with a template that occurs in at least ``min_docs`` documents.

    Lines of more than ``passage_words`` words recur from the second document on if all
    their words do, and are left out in the first document.

    Rows with the same ``doc`` have the same text; each is parsed, and all count once.
    """
    leaves = checkpointed(line_leaves(docs, depth, passage_words))
    lines = stored(line_fields(docs, depth, _in_many_docs(leaves, ["leaf"], min_docs))
                   .withColumn("row", F.monotonically_increasing_id()), "line-fields")
    fields = lines.select("row", "doc", "line", "leaf", F.size("fields").alias("words"), F.explode("fields").alias("field"))
    commonest = Window.partitionBy("row").orderBy(F.desc("docs"))
    recurring = _in_many_docs(fields, ["field"], min_docs)
    templates = checkpointed(
        marked(fields, "field", recurring, "open").where("open").join(recurring, "field")
        .select("doc", "line", "leaf", "words", "docs", F.lead("docs", 1, 0).over(commonest).alias("next"),
                F.bit_xor("field").over(commonest).alias("template"), F.count("*").over(commonest).alias("constant"))
        .where((F.col("next") < F.col("docs") * CONSTANT_SHARE) & (F.col("constant") >= F.col("words") * min_constant))
        .select("doc", "line", "leaf", "template", "words"))
    keys = ["leaf", "template"]
    found = templates.join(_in_many_docs(templates, keys, min_docs), keys, "left_semi")
    passages = leaves.where("passage IS NOT NULL").select("doc", "line", "passage")
    repeated = passages.join(_in_many_docs(passages, ["passage"], 2), "passage", "left_semi").unionByName(
        found.where(F.col("words") > passage_words).select("doc", "line", F.xxhash64(*keys).alias("passage")))
    return (found.where(F.col("words") <= passage_words).select("doc", "line")
            .unionByName(later_passages(repeated, docs)))


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10, depth: int = 3, min_constant: float = 0.5,
                         passage_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, the ``text`` without recurring lines, ``n_lines`` and ``n_dropped``.

    A line goes when a template of it, with at least ``min_constant`` of its words constant,
    occurs in ``min_docs`` different texts or more. Lines end at a line feed; blank lines stay.
    Of a line with more than ``passage_words`` words, the text with the smallest id keeps its
    own; the others lose theirs, from the second text on if the words are all the same.

    * a null text stays null with no lines; an empty text has one blank line
    * rows that repeat a text count as one document, lose the same lines and are returned each
    * an empty table gives an empty result; other columns of ``docs`` are ignored
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("doc"))
    found = recurring_lines(rows.where("text IS NOT NULL"), min_docs, depth, min_constant, passage_words)
    # A table of its own, so that the join can split the rows of a text with very many copies.
    dropped = stored(found.groupBy("doc").agg(F.collect_set("line").alias("dropped")), "dropped-lines")
    # Texts that lose nothing aren't shuffled. The lists grow with the documents, so they are never broadcast.
    rows = marked(rows, "doc", dropped, "open")
    rows = (rows.where("open").join(dropped.hint("merge"), "doc", "left")
            .unionByName(rows.where("NOT open").withColumn("dropped", F.lit(None).cast("array<long>"))))
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("dropped", i.cast("long"))), "\n")
    return rows.select(
        F.col("id").alias(id_col), F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
