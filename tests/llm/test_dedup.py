"""Exact, SimHash and embedding deduplication against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from grantlens.llm import embedding_dedup, exact_dedup, simhash
from grantlens.llm.components import connected_components

DOCS = "doc_id long, text string, run string, digest int"


def components(nodes, linked):
    """Smallest reachable node by plain search."""
    root = {}
    for start in sorted(nodes):
        queue = [start]
        while queue:
            at = queue.pop()
            if at not in root:
                root[at] = start
                queue += [n for n in nodes if n not in root and linked(at, n)]
    return root


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_duplicates_match_grouping(spark, keep, best):
    texts = ["Same text", "same TEXT", "Éa", "éa", "", None, "x" * 100_000, "same text "]
    rows = [(i, texts[i % len(texts)], "clash", 1) for i in range(60)] + [(3, texts[3], "clash", 1)]
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[ascii_lower(text)].append(i)
    want = sorted((i, best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for i in ids)
    got = exact_dedup.exact_duplicates(docs, keep=keep, fan_in=2)
    assert sorted(map(tuple, got.collect())) == want


def test_a_null_id_never_wins(spark):
    docs = spark.createDataFrame([(None, "a"), (5, "a"), (None, "b")], "doc_id long, text string")
    got = {(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {(None, 5, 2), (5, 5, 2), (None, None, 1)}


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(3, 2), (5, 5), (None, 1)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = ({i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 240)]} | {2: 2, 3: 2})
    assert {r["node"]: r["root"] for r in got.collect()} == want


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rand = random.Random(3)
    words = [f"Word{i}" for i in range(400)]
    base = [rand.choices(words, k=300) for _ in range(4)]
    texts = [None, "", " \n\t", "one", "one two", "ONE  two", "no break"]
    for text in base:
        for _ in range(25):
            copy = list(text)
            copy[rand.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    want = components(prints, lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 3)
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["fp"] % 2 ** 64 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_tiled_buckets_lose_no_link(spark):
    rand = random.Random(5)
    prints = {i: sum(1 << b for b in rand.sample(range(64), rand.randrange(3))) for i in range(300)}
    signed = [(i, p - 2 ** 64 if p >> 63 else p) for i, p in prints.items()]
    nodes = spark.createDataFrame(signed, "node long, fp long")
    links = simhash.fingerprint_links(nodes, 3, tile=16)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    want = components(prints, lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 3)
    assert {i: roots.get(i, i) for i in prints} == want


@pytest.mark.parametrize("tile", [8, 1024])
def test_embeddings_match_all_pairs(spark, tile):
    rand = np.random.default_rng(2)
    centres = rand.normal(size=(6, 16))
    vectors = [(centres[i % 6] + rand.normal(scale=0.25, size=16)).tolist() for i in range(90)]
    rows = [(i, v, i % 2, "clash") for i, v in enumerate(vectors)] + [(200 + i, vectors[0], 0, "clash") for i in range(5)]
    odd = [(300, None, 0, ""), (301, [0.0] * 16, 0, ""), (302, [float("nan")] * 16, 0, ""), (303, vectors[0], None, ""),
           (304, [None] + vectors[0][1:], 0, ""), (305, [1.0], 0, ""), (306, [float("inf")] * 16, 0, "")]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, *_ in rows}
    label = {i: l for i, _, l, _ in rows}
    linked = lambda a, b: a != b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93
    root = components(unit, linked) | {r[0]: r[0] for r in odd}
    want = {i: (sum(linked(i, j) for j in unit) if i in unit else 0, root[i], root[i] == i) for i in root}
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, node string")
    got = embedding_dedup.near_duplicate_vectors(docs, tile=tile).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == want
    assert any(n for n, _, _ in want.values())


def test_rows_with_a_repeated_vector_id_all_stay(spark):
    rows = [(1, [1.0, 0.0], "a"), (1, None, "a"), (1, [1.0, 0.0], None), (2, [1.0, 0.0], "a"), (None, [1.0, 0.0], "a")]
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string"))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, [
        (1, 1, 1, True), (1, 0, 1, True), (1, 0, 1, True), (2, 1, 1, False), (None, 0, None, None)]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicate_vectors(vectors).count() == 0
