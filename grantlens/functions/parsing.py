"""Typing rules for raw export text, as JVM-side column expressions.

Every parser takes a raw string column and returns the typed value. ``''`` and
NULL give NULL; any other text outside the accepted forms raises through
``raise_error`` so the whole job fails, as a strict load must. The ``is_valid_*``
companions return a boolean instead, for reports that list bad values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of boolean flags in the award export.
TRUE_FORMS = ["Y", "t", "T", "true", "True", "TRUE", "1"]
FALSE_FORMS = ["N", "f", "F", "false", "False", "FALSE", "0"]

# \z, not $: a dollar sign would also match before a final line break.
INT_RE = r"^[+-]?[0-9]+\z"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
MDY_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
ISO_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(T00:00:00)?\z"

# The white space Python's str.strip() removes: every code point whose isspace() is true
# (ASCII space and controls, the information separators, NEL, no-break and other Unicode
# spaces), derived from that rule.
WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())


def blank_to_null(c: Column) -> Column:
    """Exactly ``''`` becomes NULL; nothing is trimmed."""
    return F.nullif(c, F.lit(""))


def _fail(kind: str, name: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"bad {kind} in {name}: '"), value, F.lit("'")))


def _date_value(v: Column) -> Column:
    """Date from M/d/yyyy or yyyy-MM-dd[T00:00:00]; NULL when the text is not a real date.

    The regexes fix the accepted shapes; the date parser then rejects impossible dates.
    """
    return (F.when(v.rlike(MDY_RE), F.try_to_date(v, "M/d/yyyy"))
            .when(v.rlike(ISO_RE), F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd")))


def is_valid_int(c: Column) -> Column:
    v = blank_to_null(c)
    return v.isNull() | (v.rlike(INT_RE) & v.try_cast("int").isNotNull())


def parse_int(c: Column, name: str, null_forms: tuple[str, ...] = ()) -> Column:
    """Decimal integer text to int; ``null_forms`` (such as ``WC``) also mean NULL."""
    v = blank_to_null(c)
    if null_forms:
        v = F.when(v.isin(*null_forms), F.lit(None).cast("string")).otherwise(v)
    return F.when(v.isNull(), F.lit(None).cast("int")).when(
        v.rlike(INT_RE), v.cast("int")).otherwise(_fail("integer", name, v))


def is_valid_flag(c: Column) -> Column:
    v = blank_to_null(c)
    return v.isNull() | v.isin(*TRUE_FORMS) | v.isin(*FALSE_FORMS)


def parse_flag(c: Column, name: str) -> Column:
    v = blank_to_null(c)
    return (F.when(v.isNull(), F.lit(None).cast("boolean"))
            .when(v.isin(*TRUE_FORMS), F.lit(True))
            .when(v.isin(*FALSE_FORMS), F.lit(False))
            .otherwise(_fail("flag", name, v)))


def is_valid_date(c: Column) -> Column:
    v = blank_to_null(c)
    return v.isNull() | _date_value(v).isNotNull()


def parse_date(c: Column, name: str) -> Column:
    v = blank_to_null(c)
    return F.when(v.isNull(), F.lit(None).cast("date")).otherwise(F.coalesce(_date_value(v), _fail("date", name, v)))


def is_valid_decimal(c: Column, precision: int = 30, scale: int = 2) -> Column:
    v = blank_to_null(c)
    return v.isNull() | (v.rlike(DECIMAL_RE) & v.try_cast(f"decimal({precision},{scale})").isNotNull())


def parse_decimal(c: Column, name: str, precision: int = 30, scale: int = 2) -> Column:
    v = blank_to_null(c)
    return F.when(v.isNull(), F.lit(None).cast(f"decimal({precision},{scale})")).when(
        v.rlike(DECIMAL_RE), v.cast(f"decimal({precision},{scale})")).otherwise(_fail("decimal", name, v))


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.btrim(c, F.lit(WHITESPACE))


def split_delimited(c: Column, delimiter: str = ";") -> Column:
    """Lower-case, split on the delimiter, strip each item, drop empty items.

    Order and repeats are kept and ``''`` gives an empty array. NULL gives NULL;
    :func:`parse_list` turns that into an error.
    """
    parts = F.split(F.lower(c), F.lit(delimiter), -1)
    return F.filter(F.transform(parts, strip_unicode), lambda x: x != "")


def parse_list(c: Column, name: str, delimiter: str = ";") -> Column:
    return F.when(c.isNull(), _fail("list", name, F.lit("NULL"))).otherwise(split_delimited(c, delimiter))
