"""Text expressions: abstract cleaning, tokenisation and shell-style patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boilerplate removed from abstracts before tagging, one pattern after another in this
# order. Matching is literal and case-sensitive; the first two take an optional colon.
BOILERPLATE_PATTERNS = [
    "PUBLIC HEALTH RELEVANCE:?",
    "DESCRIPTION provided by applicant:?",
    "Description: Applicant's Description",
    "Primary Objective",
    "Secondary Objectives",
]

# A token is a maximal run of Unicode letters or digits.
TOKEN_RE = r"[\p{L}\p{N}]+"


def clean_abstract(c: Column, patterns: list[str] | None = None) -> Column:
    """Delete every occurrence of each boilerplate pattern, in order; nothing else changes."""
    out = c
    for pattern in BOILERPLATE_PATTERNS if patterns is None else patterns:
        out = F.regexp_replace(out, pattern, "")
    return out


def single_line(c: Column) -> Column:
    """Replace each line break (``\\r\\n``, ``\\n`` or ``\\r``) by one space."""
    return F.regexp_replace(c, r"\r\n|\n|\r", " ")


def tokens(c: Column) -> Column:
    """Lower-cased tokens of a text, in order."""
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_RE), 0)


def normalized_phrase(c: Column) -> Column:
    """Tokens joined by one space: the comparison form of vocabulary phrases."""
    return F.array_join(tokens(c), " ")


def batch_file_name(batch_id: Column) -> Column:
    """``batch-NNNN.txt`` with the id zero-padded to at least four digits (never truncated)."""
    return F.format_string("batch-%04d.txt", batch_id)


def glob_to_regex(pattern: str) -> str:
    """Translate a shell-style pattern to an anchored Java regex.

    ``*`` matches any run, ``?`` one character and ``[...]`` a class (``[!...]``
    negates). Matching is case-sensitive and covers the whole name.
    """
    out = []
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        i += 1
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = i
            if j < n and pattern[j] in "!^":
                j += 1
            if j < n and pattern[j] == "]":
                j += 1
            while j < n and pattern[j] != "]":
                j += 1
            if j >= n:
                out.append(r"\[")
            else:
                body = pattern[i:j]
                i = j + 1
                negate = body[:1] in ("!", "^")
                if negate:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("[", r"\[").replace("&&", r"&\&")
                out.append("[" + ("^" if negate else "") + body + "]")
        else:
            out.append(re.escape(ch) if not ch.isalnum() else ch)
    return "(?s)^" + "".join(out) + "$"


def with_tokens(df, text_col: str, out: str = "toks", *keep: str, clean: bool = False):
    """``df`` projected to ``keep`` columns plus the tokens of ``text_col`` as ``out``.

    The tokens come out of a generator (a one-element ``explode``), so the optimizer
    cannot inline the tokenizer into expressions that read the tokens many times, such
    as per-position lambdas over the token array.
    """
    text = F.col(text_col)
    if clean:
        text = clean_abstract(text)
    return df.select(*keep, F.explode(F.array(tokens(text))).alias(out))
