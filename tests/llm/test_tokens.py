"""Token counts, packing and the BPE round trip against the tokenizer libraries, on made-up texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from grantlens.llm import byte_bpe, packing, token_counts
from grantlens.llm.tokens import SPLIT_PATTERN, TextEncoder

ODD = [None, "", " ", "  two  blanks \n here", "tab\t x", "日本語 text", "naïve café !", "a" * 5000, "\n\n \n", "it's 1999's",
       "<|endoftext|>", "🙂🙂 smile"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    rand = random.Random(1)
    return ODD + [" ".join(rand.choices(["the", "grant", "of", "award,", "x1\n", "étude"], k=rand.randrange(1, 4000)))
                  for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")


@pytest.fixture(scope="module")
def ids(folder, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_histogram_answers_totals_and_quantiles(docs, ids, folder):
    lengths = sorted(map(len, ids))
    path = os.path.join(folder, "byte_bpe_50k.json")
    found = token_counts.length_histogram(docs, path)
    for r in found.collect():
        n = r["n_tokens"]
        above = [x for x in lengths if x >= n]
        assert (r["docs"], r["docs_at_least"], r["tokens_at_least"]) == (lengths.count(n), len(above), sum(above))
        assert r["tokens_cut"] == sum(min(x, n) for x in lengths)
        assert r["share_up_to"] == pytest.approx(sum(x <= n for x in lengths) / len(lengths))
    assert token_counts.tokens_at_limit(found, 777) == sum(min(x, 777) for x in lengths)
    assert token_counts.length_quantile(found, 0.5) == lengths[(len(lengths) + 1) // 2 - 1]
    assert token_counts.length_histogram(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("room", [64, 2048])
def test_packing_keeps_every_token_once(docs, ids, folder, room):
    pieces = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), max_tokens=room).collect()
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc, expected in enumerate(ids):
        parts = sorted(by_doc[doc], key=lambda p: p["start"])
        assert [p["start"] for p in parts] == np.cumsum([0, *(p["length"] for p in parts)])[:-1].tolist()
        assert np.frombuffer(b"".join(p["ids"] for p in parts), "<u4").tolist() == expected + [1]
        assert {p["doc_tokens"] for p in parts} == {len(expected) + 1}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= room and end & (end - 1) == 0


def test_a_text_is_encoded_in_one_call(folder):
    encoder = TextEncoder(os.path.join(folder, "byte_bpe_50k.json"))
    plain, seen = encoder.plain, []
    encoder.plain = lambda text: seen.append(text) or plain(text)
    text = " ".join(f"word{i}" for i in range(1000))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text)
    assert seen == [text]


def test_patterns_need_few_sequences():
    demand = {60: 100, 40: 100, 30: 50, 20: 100, 128: 10}
    patterns = packing.cutting_patterns(demand, 128)
    for size, wanted in demand.items():
        assert sum(times * counts.get(size, 0) for counts, times in patterns) == pytest.approx(wanted)
    # Ten sequences are full with one document; the others can hold 120 at best, in steps of ten.
    least = 10 + sum(s * n for s, n in demand.items() if s < 128) / 120
    assert sum(times for _, times in patterns) <= 1.002 * least
    assert packing.cutting_patterns({}, 128) == []


def test_round_trip_equals_the_rank_library(docs, texts, folder):
    import tiktoken
    path = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    encoded = byte_bpe.encode_documents(docs, path)
    for r in encoded.collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == plain.encode_ordinary(text)
        for token, start, end in zip(r["ids"], r["starts"], r["ends"]):
            assert plain.decode_single_token_bytes(token) in text[start:end].encode()
    for r in byte_bpe.decode_documents(encoded, path).collect():
        assert r["text"] == (texts[r["doc_id"]] or "") and bytes(r["decoded"]).decode() == r["text"]


def test_distinct_words_are_encoded_in_few_calls(folder):
    bpe = byte_bpe.ByteBpe(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    texts = ["first " + " ".join(f"w{i}ö\n" for i in range(n)) + " " * (n % 2) for n in (0, 999, 3000)] + ["", " ", "a  b"]
    library, calls = bpe._ids, []
    expected = [library(t).tolist() for t in texts]
    bpe._ids = lambda text: calls.append(text) or library(text)
    assert [ids.tolist() for ids in bpe.encode_all(texts)] == expected
    assert len(calls) <= len(texts) + 3


def test_a_cut_inside_a_character_shows_a_replacement(spark, folder):
    path = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.byte_bpe(path)
    split = next(c for c in map(chr, range(0x10000, 0x10400)) if len(bpe.encode(c)) > 1)
    first = bpe.encode(split).tolist()[:1]
    cut = spark.createDataFrame([(1, first), (2, None)], "doc_id long, ids array<int>")
    got = {r["doc_id"]: r["text"] for r in byte_bpe.decode_documents(cut, path).collect()}
    assert "�" in got[1] and got[2] == ""
