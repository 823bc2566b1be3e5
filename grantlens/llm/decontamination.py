"""Test passages found in training documents with an FM-index per shard of documents.

Each task joins the words of many documents to one text of numbers, sorts its suffixes and
keeps their preceding words in a wavelet tree. All phrases of the test items are searched in
it at once, from their last word back to the first, and every occurrence is located from
sampled positions. Words that no item has end every match, so only stretches of test words
long enough to hold a phrase are indexed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A word of a text as it stands, before A-Z are lower-cased.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Per byte: a blank for what ends a word, small letters for A-Z, all others unchanged.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of a text that are split into words at once.
PIECE = 1 << 20
#: Words of documents that are indexed together, and words of items that are searched in one pass.
SHARD_WORDS, BLOCK_WORDS = 2_000_000, 200_000
#: Distance of the text positions that are kept for locating, and occurrences located at once.
SAMPLING, LOCATED = 8, 1 << 20
SPANS = "array<struct<first_word: long, end_word: long, start: long, end: long>>"


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of ``text``, in lists of limited size."""
    text, start = text.translate(WORD_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``text`` in sorted order; each 0 differs from all others, and one ends the text.

    Sorted by prefixes of doubling length; only suffixes that are still tied go on.
    """
    ends = text == 0
    rank = text.astype(np.int64) + np.count_nonzero(ends)
    rank[ends] = np.arange(np.count_nonzero(ends))
    tied, at = np.argsort(rank, kind="stable"), np.arange(len(text))
    groups = rank[tied]
    rank[tied] = np.maximum.accumulate(np.where(np.diff(groups, prepend=-1) > 0, at, 0))
    single = np.diff(groups, prepend=-1, append=groups[-1] + 1) > 0
    tied, length = tied[~(single[1:] & single[:-1])], 1
    while len(tied):
        key = rank[tied] * len(text) + rank[tied + length]
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        first, at = key // len(text), np.arange(len(tied))
        new = np.diff(key, prepend=-1) > 0
        rank[tied] = (first + np.maximum.accumulate(np.where(new, at, 0))
                      - np.maximum.accumulate(np.where(np.diff(first, prepend=-1) > 0, at, 0)))
        tied, length = tied[~(new & np.append(new[1:], True))], length * 2
    order = np.empty(len(text), dtype=np.int64)
    order[rank] = np.arange(len(text))
    return order


class BitRanks:
    """A bit sequence that counts the set bits before any position."""

    def __init__(self, bits: np.ndarray):
        self.bytes = np.packbits(np.append(bits, False))
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64)])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.bytes[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        left = self.bytes[at >> 3].astype(np.int64) >> (8 - (at & 7))
        return self.before[at >> 3] + np.bitwise_count(left)


class FmIndex:
    """Finds phrases in a text of numbers; 0 ends a stretch and the text, and is in no phrase."""

    def __init__(self, text: np.ndarray, size: int):
        order = suffix_order(text)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        begins = (np.arange(len(text)) % SAMPLING == 0) | (np.roll(text, 1) == 0)
        self.sampled, self.positions = BitRanks(begins[order]), order[begins[order]]
        before, self.levels = text[order - 1], []
        for bit in reversed(range(int(size).bit_length())):
            ones = (before >> bit & 1).astype(bool)
            self.levels.append((bit, BitRanks(ones), np.count_nonzero(~ones)))
            before = np.concatenate([before[~ones], before[ones]])
        self.first = self._down(np.arange(size), np.zeros(size, dtype=np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            set_before = ones.rank(at)
            at = np.where(symbols >> bit & 1, zeros + set_before, at - set_before)
        return at

    def extended(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The rows that follow all suffixes which ``symbols`` followed by a suffix before ``rows`` make."""
        return self.smaller[symbols] + self._down(symbols, rows) - self.first[symbols]

    def preceding(self, rows: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that begin one place earlier."""
        symbols, at = np.zeros(len(rows), dtype=np.int64), rows
        for bit, ones, zeros in self.levels:
            is_set, set_before = ones[at], ones.rank(at)
            symbols |= is_set.astype(np.int64) << bit
            at = np.where(is_set, zeros + set_before, at - set_before)
        return self.smaller[symbols] + at - self.first[symbols]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Indexes of the ``phrases`` that occur, with the first row and the one after the last of each.

        A phrase is a row whose last place holds its last word; shorter ones begin with zeros.
        """
        found = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.smaller[-1])
        for place in reversed(range(phrases.shape[1])):
            symbols = phrases[found, place]
            more = symbols > 0
            low = np.where(more, self.extended(symbols, low), low)
            high = np.where(more, self.extended(symbols, high), high)
            left = low < high
            found, low, high = found[left], low[left], high[left]
        return found, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in ``rows``: steps back to the next sampled one, and its position."""
        positions, steps, open_ = np.zeros(len(rows), dtype=np.int64), 0, np.arange(len(rows))
        while len(open_):
            known = self.sampled[rows]
            positions[open_[known]] = self.positions[self.sampled.rank(rows[known])] + steps
            open_, rows, steps = open_[~known], self.preceding(rows[~known]), steps + 1
        return positions


@dataclass
class TestPhrases:
    """The phrases of some test items, with their words numbered from 1."""

    numbers: dict[bytes, int]
    phrases: np.ndarray    # one a row, shorter ones begin with zeros
    owners: np.ndarray     # items of all phrases, phrase by phrase
    ends: np.ndarray       # where the items of each phrase end
    names: list[str | None]

    @classmethod
    def of(cls, items: list[tuple[str | None, list[bytes]]], window: int) -> TestPhrases:
        numbers, owners = {}, {}
        for item, (_, words) in enumerate(items):
            ids = [numbers.setdefault(w, len(numbers) + 1) for w in words]
            for i in range(max(1, len(ids) - window + 1)):
                phrase = ids[i:i + window]
                owners.setdefault((0,) * (window - len(phrase)) + tuple(phrase), {})[item] = True
        return cls(numbers, np.array(list(owners), dtype=np.int64).reshape(-1, window),
                   np.array([i for found in owners.values() for i in found], dtype=np.int64),
                   np.cumsum([len(found) for found in owners.values()]), [name for name, _ in items])

    def numbered(self, text: bytes) -> np.ndarray:
        """The numbers of the words of ``text``, 0 for words of no item, and a 0 at its end."""
        parts = [np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words)) for words in words_of(text)]
        return np.concatenate([*parts, np.zeros(1, dtype=np.int32)])

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which places of ``words`` lie in an occurrence, as starts and ends of merged spans, and
        ``(place, phrase)`` of the occurrences."""
        lengths = np.count_nonzero(self.phrases, axis=1)
        edges = np.flatnonzero(np.diff(words > 0, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        enough = ends - starts >= lengths.min(initial=self.phrases.shape[1])
        kept = np.zeros(len(words) + 1, dtype=np.int8)
        kept[starts[enough]] += 1
        kept[ends[enough] + 1] -= 1
        where = np.flatnonzero(np.cumsum(kept[:-1], dtype=np.int8))
        if not len(where):
            return where, where, where, where
        index = FmIndex(words[where], len(self.numbers) + 1)
        found, low, high = index.search(self.phrases)
        totals, change, pairs = np.cumsum(high - low), np.zeros(len(words) + 1, dtype=np.int32), []
        for start in range(0, int(totals[-1]) if len(totals) else 0, LOCATED):
            each = np.arange(start, min(start + LOCATED, totals[-1]))
            which = np.searchsorted(totals, each, side="right")
            place = where[index.locate(high[which] - totals[which] + each)]
            np.add.at(change, place, 1)
            np.add.at(change, place + lengths[found[which]], -1)
            pairs.append((place, found[which]))
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
        places, phrases = map(np.concatenate, zip(*pairs)) if pairs else (where[:0], where[:0])
        return edges[::2], edges[1::2], places, phrases

    def owners_of(self, phrases: np.ndarray) -> set[str]:
        """The names of the items that have one of ``phrases``."""
        found = {i for p in phrases for i in self.owners[self.ends[p - 1] if p else 0:self.ends[p]]}
        return {self.names[i] for i in found} - {None}


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _with_characters(text: bytes, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans of words with the characters that they cover."""
    borders = {first: 0 for first, _ in spans} | {end - 1: 0 for _, end in spans}
    starts = {}
    for i, word in enumerate(WORD.finditer(text.decode())):
        if i in borders:
            starts[i], borders[i] = word.span()
    return [{"first_word": a, "end_word": b, "start": starts[a], "end": borders[b - 1]} for a, b in spans]


def search_shard(tests: TestPhrases, rows: list[dict], numbered: list[np.ndarray]) -> None:
    """Add the passages of ``tests`` to the ``spans`` and ``items`` of ``rows``, whose words are ``numbered``."""
    begins = np.cumsum([0, *map(len, numbered)])
    starts, ends, places, phrases = tests.search(np.concatenate(numbered))
    hit = np.searchsorted(begins, starts, side="right") - 1
    order = np.argsort(places, kind="stable")
    places, phrases = places[order], phrases[order]
    for doc in np.unique(hit):
        row, begin = rows[doc], int(begins[doc])
        here = slice(*np.searchsorted(hit, [doc, doc + 1]))
        own = list(zip((starts[here] - begin).tolist(), (ends[here] - begin).tolist()))
        known = [(s["first_word"], s["end_word"]) for s in row["spans"]]
        row["spans"] = _with_characters(row["text"], _merged(known + own))
        here = slice(*np.searchsorted(places, begins[doc:doc + 2]))
        row["items"] = sorted(tests.owners_of(np.unique(phrases[here])).union(row["items"]))


def _searched(rows: DataFrame, tests: TestPhrases, last: bool) -> DataFrame:
    """``rows`` with the passages of ``tests`` added to what they have; the ``last`` pass drops the texts."""
    names = ["id", "text", "n_words", "spans", "items"]
    schema = pa.schema([("id", pa.int64()), ("text", pa.binary()), ("n_words", pa.int64()),
                        ("spans", pa.list_(pa.struct([(n, pa.int64()) for n in ("first_word", "end_word", "start", "end")]))),
                        ("items", pa.list_(pa.string()))])

    def finished(shard: list[dict], numbered: list[np.ndarray]) -> pa.RecordBatch:
        search_shard(tests, shard, numbered)
        if last:
            for row in shard:
                row["text"] = None
        return pa.RecordBatch.from_pylist(shard, schema)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, numbered, size = [], [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            words = tests.numbered(row["text"] or b"")
            row["n_words"] = len(words) - 1
            shard.append(row)
            numbered.append(words)
            size += len(words)
            if size >= SHARD_WORDS:
                yield finished(shard, numbered)
                shard, numbered, size = [], [], 0
        if shard:
            yield finished(shard, numbered)

    return rows.select(*names).mapInArrow(searched, f"id long, text binary, n_words long, spans {SPANS}, items array<string>")


def test_blocks(items: DataFrame, window: int) -> Iterator[TestPhrases]:
    """The phrases of ``(id, text)`` rows in blocks of about ``BLOCK_WORDS`` words."""
    block, size = [], 0
    for name, text in items.toLocalIterator():
        words = [w for part in words_of(bytes(text)) for w in part]
        if words:
            block.append((name, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield TestPhrases.of(block, window)
            block, size = [], 0
    if block:
        yield TestPhrases.of(block, window)


def find_test_passages(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``n_words``, the ``spans`` to remove and the ``items`` found.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. A
    span covers overlapping or adjoining occurrences of ``window`` consecutive words of an
    item, given in words and in characters (ends exclusive). An item of fewer words is
    searched as a whole. ``items`` lists the sorted ids, as text, of the items with an
    occurrence.

    The items are the query set: they pass through the driver in blocks of about
    ``BLOCK_WORDS`` words, and every block is searched in all documents without a shuffle.

    * null and empty texts have no words; items without words are never found
    * an item with a null id marks spans but isn't listed; rows that repeat an item's id count as one item
    * repeated rows of ``docs`` are searched each; no documents or no items give no spans
    * other columns are ignored
    * a task holds about ``SHARD_WORDS`` words, or one text if that is longer, at up to 100 bytes a word
    """
    asked = items.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_col).cast("string"), F.col(item_text_col).cast("binary"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"),
                       F.lit(0).cast("long").alias("n_words"), F.expr(f"cast(array() AS {SPANS})").alias("spans"),
                       F.expr("cast(array() AS array<string>)").alias("items"))
    blocks = list(test_blocks(asked, window)) or [TestPhrases.of([], window)]
    found = reduce(lambda done, tests: _searched(done, tests, tests is blocks[-1]), blocks, rows)
    return found.select(F.col("id").alias(id_col), "n_words", "spans", "items")
