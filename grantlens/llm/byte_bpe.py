"""Byte-level BPE encoding and decoding with a rank file, through the tokenizers library.

A rank file lists byte strings by merge rank. The library's BPE model works on characters,
so every byte is mapped to a visible character and the merges are derived from the ranks.
Tokens are byte strings and may begin or end inside a character; offsets count characters
all the same, and decoding joins bytes before it reads characters.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.tokens import SPLIT_PATTERN, byte_alphabet

#: A blank before other white space; only then can a piece hold a blank that ends a word.
LOOSE_BLANK = re.compile(r" \s")
#: Bytes of text whose distinct words are encoded together, and words passed to the library in one call.
TEXT_AT_ONCE, WORDS_AT_ONCE = 8_000_000, 10_000
#: Rows of token ids that pass between Python and Spark at once.
ROWS_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def derived_merges(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """Every pair of tokens that joins to a token, in the order of the joined token's rank."""
    merges = []
    for token in sorted(ranks, key=ranks.__getitem__):
        pairs = [(token[:i], token[i:]) for i in range(1, len(token))]
        merges += [(a, b) for a, b in pairs if a in ranks and b in ranks]
    return merges


class ByteBpe:
    """Encodes with a rank file and decodes again."""

    def __init__(self, path: str):
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers
        ranks = read_ranks(path)
        visible = {b: c for c, b in byte_alphabet().items()}
        shown = lambda token: "".join(map(visible.__getitem__, token))
        self.tokenizer = Tokenizer(models.BPE({shown(t): i for t, i in ranks.items()},
                                              [(shown(a), shown(b)) for a, b in derived_merges(ranks)],
                                              ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), behavior="isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        size = max(ranks.values()) + 1
        self.bytes = [b""] * size
        for token, i in ranks.items():
            self.bytes[i] = token
        self.tokens = pa.array(self.bytes, pa.binary())
        inside = lambda byte: byte & 0xC0 == 0x80
        self.begun = np.array([sum(not inside(b) for b in t) for t in self.bytes])
        self.split = np.array([bool(t) and inside(t[0]) for t in self.bytes])
        self.blank = np.array([t[:1] == b" " for t in self.bytes])

    def _ids(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.frombuffer(array("I", found[0].ids), dtype="<u4")

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text, for which each distinct word is encoded once.

        A piece starts at every blank before a word, so a word's ids are the same in every
        text. The part before the first blank is encoded by itself, and so are whole texts
        with a blank before other white space.
        """
        texts = ["", *texts]  # so that the first distinct word is the empty one, after a closing blank
        loose = [LOOSE_BLANK.search(t) is not None for t in texts]
        heads = [self._ids(t if whole else t.split(" ", 1)[0]) for t, whole in zip(texts, loose)]
        words = pc.split_pattern(pa.array(["" if whole else t for t, whole in zip(texts, loose)], pa.string()), " ")
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        ids = np.concatenate([self._ids(" "), *(self._ids(" " + " ".join(some))
                                                for some in batched(distinct[1:], WORDS_AT_ONCE))])
        ends = len(ids) + np.cumsum([0, *map(len, heads)])
        parts = pa.ListArray.from_arrays(pa.array(np.concatenate([np.flatnonzero(self.blank[ids]), ends]), pa.int32()),
                                         pa.array(np.concatenate([ids, *heads])))
        first = words.offsets.to_numpy()
        codes = coded.indices.to_numpy().copy()
        codes[first[:-1]] = len(distinct) + np.arange(len(texts))
        found = parts.take(pa.array(codes))
        return np.split(found.values.to_numpy(), found.offsets.to_numpy()[first[1:-1]])[1:]

    def offsets(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token and the one after its last; parts of a split character all cover it."""
        ends = np.cumsum(self.begun[ids])
        return ends - self.begun[ids] - self.split[ids], ends

    def decode_all(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for; none for a null list."""
        tokens = self.tokens.take(ids.flatten())
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
        _, offsets, data = tokens.buffers()
        at = np.frombuffer(offsets, np.int32)[tokens.offset:][ends] if len(tokens) else ends.astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(at), data])


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a rank file, loaded once per worker process."""
    return ByteBpe(path)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(np.int32)))


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of ``batch`` with about ``TEXT_AT_ONCE`` bytes in the second column together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_AT_ONCE, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def _readable(decoded: pa.BinaryArray) -> pa.StringArray:
    """``decoded`` as text, with U+FFFD for bytes that are no character."""
    try:
        return decoded.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([d.decode("utf-8", "replace") for d in decoded.to_pylist()], pa.string())


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, token ``ids``, and the character offsets ``starts`` and ``ends`` of every token.

    No special tokens are added or recognised. A null or empty text has no tokens;
    repeated rows are encoded alike; an empty table gives an empty result; other columns
    of ``docs`` are ignored.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_path)
        for batch in batches:
            for portion in _portions(batch):
                found = bpe.encode_all([t or "" for t in portion.column(1).to_pylist()])
                for first in range(0, portion.num_rows, ROWS_AT_ONCE):
                    ids = found[first:first + ROWS_AT_ONCE]
                    starts, ends = zip(*map(bpe.offsets, ids))
                    yield pa.RecordBatch.from_arrays(
                        [portion.column(0).slice(first, ROWS_AT_ONCE), _lists(ids), _lists(starts), _lists(ends)],
                        ["id", "ids", "starts", "ends"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encoded, "id long, ids array<int>, starts array<int>, ends array<int>")
            .withColumnRenamed("id", id_col))


def decode_documents(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Per row: the id, its ``ids``, the ``decoded`` bytes and their ``text``.

    Where the ids end or begin inside a character, ``text`` shows U+FFFD for its bytes
    and ``decoded`` keeps them. Null ids decode to nothing.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_path)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                found = bpe.decode_all(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), found, _readable(found)],
                                                 ["id", "ids", "decoded", "text"])

    return (encoded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids"))
            .mapInArrow(decoded, "id long, ids array<int>, decoded binary, text string").withColumnRenamed("id", id_col))
