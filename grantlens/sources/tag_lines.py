"""Parse the tagger's headerless, pipe-delimited result lines.

Fields are split on ``|`` outside quotes. A field that starts with ``"`` is quoted:
it runs to the next ``"`` not followed by another ``"``, may hold ``|``, a doubled
``""`` inside stands for one ``"`` and the enclosing quotes are removed; text after
the closing quote up to the next ``|`` is kept. A ``"`` anywhere else is ordinary.
An unterminated quoted field runs to the end of the line. Lines with fewer than
eight fields are dropped; extra fields are ignored; empty fields stay ``''``.

Splitting runs in the JVM with one regex find-all per line, so parsing stays in
whole-stage code generation rather than Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Positional field order of a result line.
TAG_FIELDS = ["application_id", "term", "cui", "score", "type", "misc", "location", "path"]

# One match per field of a line with a pipe put in front: the pipe, then either a quoted
# field (with any tail up to the next pipe) or a plain run of non-pipe characters.
_FIELD_RE = r'\|("(?:[^"]++|"")*+"?[^|]*+|[^|]*+)'
_QUOTED_RE = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'


def _unquote(raw: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(raw, _QUOTED_RE, 1), '""', '"')
    tail = F.regexp_extract(raw, _QUOTED_RE, 2)
    return F.when(raw.startswith('"'), F.concat(inner, tail)).otherwise(raw)


def split_fields(line: Column) -> Column:
    """Array of the unquoted fields of a line."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(_FIELD_RE), 1), _unquote)


def parse_tag_lines(tag_lines: DataFrame) -> DataFrame:
    """``(batch_id, line_no, line)`` to typed tag rows; short lines are dropped.

    A first field that is not a decimal integer fails the job.
    """
    # The split is produced by a generator (a one-element explode) so that the field-count
    # filter and filters inferred from later joins stay above it: pushed through a plain
    # projection they would inline, and re-run, the split once per predicate.
    fields = tag_lines.select("batch_id", "line_no", F.explode(F.array(split_fields(F.col("line")))).alias("f"))
    valid = fields.filter(F.size("f") >= len(TAG_FIELDS))
    app = F.col("f")[0]
    # The field-count guard is repeated inside the expression: the optimizer may evaluate
    # pushed-down conditions on application_id before the row filter above.
    app_id = (F.when(F.size("f") < len(TAG_FIELDS), F.lit(None).cast("bigint"))
              .when(app.rlike(r"^[+-]?[0-9]+\z"), app.cast("bigint"))
              .otherwise(F.raise_error(F.concat(F.lit("bad application_id in tag line: '"), app, F.lit("'")))))
    return valid.select(
        "batch_id", "line_no", app_id.alias("application_id"),
        *[F.col("f")[TAG_FIELDS.index(name)].alias(name)
          for name in ("cui", "term", "score", "type", "misc", "location", "path")],
    )
