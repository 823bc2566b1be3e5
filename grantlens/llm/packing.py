"""Packing documents into fixed-length training sequences by cutting-stock patterns.

Documents longer than a sequence give full sequences first. The rest lengths form a
histogram, for which a linear program finds the patterns (sets of lengths that share a
sequence) needing the fewest sequences; a knapsack over the dual prices generates its
columns. The program depends on the histogram only, so its size does not grow with the
corpus. Every task then applies the patterns, in rounded numbers, to its own documents
ranked by length, and cuts the few left over to fill what is still free.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.storage import stored
from grantlens.llm.tokens import ID_BYTES, text_encoder

#: Width of a length class in tokens.
GRAIN = 16
#: Tokens that a task packs at once; bounds its memory.
WINDOW_TOKENS = 2_000_000
#: Rows of token ids that pass between Python and Spark at once.
ROWS_AT_ONCE = 500
#: The program ends when its optimum is proven to be this close.
GAP = 1e-3
PIECE_SCHEMA = ("id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of the document at ``row``."""
    row: int
    start: int
    length: int


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """The multiset of ``sizes`` within ``room`` with the highest total price (unbounded knapsack)."""
    value, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.flatnonzero(sizes <= space)
        value[space] = value[space - 1]
        if len(fits):
            gains = value[space - sizes[fits]] + prices[fits]
            best = int(gains.argmax())
            if gains[best] > value[space] + 1e-12:
                value[space], choice[space] = gains[best], fits[best]
    counts, space = np.zeros(len(sizes)), room
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            counts[choice[space]] += 1
            space -= sizes[choice[space]]
    return counts


def cutting_patterns(demand: dict[int, int], room: int, gap: float = GAP) -> list[tuple[dict[int, int], float]]:
    """Patterns ``({size: count}, times)`` that cover ``demand`` (documents per size) in the
    fewest sequences of ``room``, by column generation; ``times`` is fractional."""
    sizes = np.array(sorted(s for s, n in demand.items() if n), dtype=int)
    if not len(sizes):
        return []
    wanted = np.array([demand[s] for s in sizes], dtype=float)
    basis = np.diag((room // sizes).astype(float))
    while True:
        times = np.linalg.solve(basis, wanted)
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = best_pattern(prices, sizes, room)
        if prices @ column <= 1 + gap:
            break
        change = np.linalg.solve(basis, column)
        usable = change > 1e-9
        ratio = np.where(usable, np.maximum(times, 0) / np.where(usable, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    return [({int(sizes[i]): int(round(c)) for i, c in enumerate(basis[:, p]) if c > 0.5}, float(times[p]))
            for p in np.argsort(-times) if times[p] > 1e-9]


def pack_window(lengths: list[int], patterns: list[tuple[dict[int, int], float]], share: float, room: int,
                grain: int = GRAIN) -> list[list[Piece]]:
    """Sequences of pieces covering documents of the given ``lengths`` exactly once.

    ``share`` is the part of the corpus that the window holds. All sequences are ``room``
    long but those of the last piece of text, which get powers of two as lengths.
    """
    sequences, classes = [], defaultdict(list)
    for row in sorted(range(len(lengths)), key=lengths.__getitem__):
        full, rest = divmod(lengths[row], room)
        sequences += [[Piece(row, i * room, room)] for i in range(full)]
        if rest:
            classes[-(-rest // grain)].append(Piece(row, full * room, rest))
    shared = []
    for counts, times in patterns:
        fits = min(len(classes[size]) // n for size, n in counts.items())
        for _ in range(min(fits, round(times * share))):
            shared.append([classes[size].pop() for size, n in counts.items() for _ in range(n)])
    spare = deque(p for size in sorted(classes, reverse=True) for p in classes[size])

    def take(free: int) -> list[Piece]:
        """Cut up to ``free`` tokens off the spare documents."""
        taken = []
        while free and spare:
            piece = spare.popleft()
            if piece.length > free:
                spare.appendleft(Piece(piece.row, piece.start + free, piece.length - free))
                piece = piece._replace(length=free)
            taken.append(piece)
            free -= piece.length
        return taken

    at = 0
    while at < len(shared):
        free = room - sum(p.length for p in shared[at])
        if not free:
            at += 1
        elif spare:
            shared[at] += take(free)
        else:
            spare.extend(shared.pop())
    sequences += shared
    left = sum(p.length for p in spare)
    while left:
        size = min(room, 1 << (left.bit_length() - 1)) if left < room else room
        sequences.append(take(size))
        left -= size
    return sequences


def encoded(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, ids)`` per row: token ids as little-endian unsigned 32-bit integers, ``end_id`` last."""
    end = end_id.to_bytes(ID_BYTES, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                ids = [encoder.encode(t or "") + end for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "id long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole texts into sequences of at most ``max_tokens``; one row per piece of a document.

    Columns: the id, ``start`` (the document's tokens before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens`` (with the closing
    ``end_id``), ``sequence_id`` and ``offset`` within the sequence. Every token is in
    exactly one piece. ``max_tokens`` is a power of two; sequences are that long, or a
    smaller power of two where a task's last tokens end, so nothing is padded.

    * null and empty texts consist of ``end_id`` alone
    * rows that repeat an id, or have none, are packed as documents of their own
    * an empty table gives an empty result; other columns of ``docs`` are ignored
    """
    if max_tokens < GRAIN or max_tokens & (max_tokens - 1):
        raise ValueError(f"max_tokens must be a power of two and at least {GRAIN}")
    texts = stored(encoded(docs, tokenizer_path, end_id, id_col, text_col), "token-ids")
    rest = (F.octet_length("ids") / ID_BYTES).cast("long") % max_tokens
    histogram = texts.groupBy(F.ceil(rest / GRAIN).cast("int").alias("size")).count().collect()
    total = sum(r["count"] for r in histogram)
    patterns = cutting_patterns({r["size"]: r["count"] for r in histogram if r["size"]}, max_tokens // GRAIN)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for names, ids in _windows(batches):
            lengths = [len(i) // ID_BYTES for i in ids]
            sequences = pack_window(lengths, patterns, len(ids) / total, max_tokens)
            rows = []
            for pieces in sequences:
                offset = 0
                for row, start, length in pieces:
                    part = ids[row][start * ID_BYTES:(start + length) * ID_BYTES]
                    rows.append((names[row], start, length, part, lengths[row], number, offset))
                    offset += length
                number += 1
            for first in range(0, len(rows), ROWS_AT_ONCE):
                columns = zip(*rows[first:first + ROWS_AT_ONCE])
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 [c.split()[0] for c in PIECE_SCHEMA.split(", ")])

    return texts.mapInArrow(packed, PIECE_SCHEMA).withColumnRenamed("id", id_col)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and encoded texts in portions of about ``WINDOW_TOKENS``."""
    names, ids, held = [], [], 0
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            names.append(name)
            ids.append(text)
            held += len(text) // ID_BYTES
            if held >= WINDOW_TOKENS:
                yield names, ids
                names, ids, held = [], [], 0
    if ids:
        yield names, ids
