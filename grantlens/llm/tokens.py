"""Byte-level BPE token ids of whole texts, for operators that count or cut tokens."""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

#: Pieces into which byte-level BPE splits a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
ID_BYTES = 4


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the others take the characters from
    U+0100 on, in order.
    """
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts with a byte-level BPE vocabulary.

    Whole texts go to the library at once. Natural text has so many rare words that
    remembering the ids of words costs more than it saves.
    """

    def __init__(self, path: str):
        import tiktoken
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        special = {t["content"] for t in saved["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in saved["model"]["vocab"].items()
                 if token not in special}
        self.plain = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers, without special tokens."""
        return array("I", self.plain(text)).tobytes()


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file (JSON), loaded once per worker process."""
    return TextEncoder(path)
