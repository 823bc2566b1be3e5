"""Filtered, sorted and paged searches over the award and trend tables.

Each search returns one page with a 1-based ``position`` column; see
:mod:`grantlens.operators.paging` for the order and page rules and
:func:`grantlens.operators.paging.page_json` for the ``{"results": [...]}`` form.
Unused filters are left out of the plan entirely (an empty IN-list matches nothing).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.operators.paging import paginate, sort_columns
from grantlens.plans.loading import AWARD_FIELDS


def query_awards(awards: DataFrame, tags: DataFrame, year: Sequence[int] = (), activity: str = "R01",
                 application_type: int = 1, term: Sequence[str] = (), sort: str | None = None,
                 page: int = 1, per_page: int = 20) -> DataFrame:
    """Awards by fiscal years, activity, application type and concept labels.

    ``activity=''`` and ``application_type=0`` turn those filters off. With labels,
    an award qualifies through any tag whose ``term`` is in the list and appears
    once (a semi join, so pages are full and disjoint).
    """
    df = awards
    if year:
        df = df.filter(F.col("fy").isin(list(year)))
    if activity:
        df = df.filter(F.col("activity") == activity)
    if application_type:
        df = df.filter(F.col("application_type") == int(application_type))
    if term:
        hits = tags.filter(F.col("term").isin(list(term))).select("application_id")
        df = df.join(hits, "application_id", "left_semi")
    df = df.select(*AWARD_FIELDS)
    return paginate(df, sort_columns(sort, AWARD_FIELDS, ["application_id"]), page, per_page)


def _like_word(word: str) -> str:
    """ILIKE pattern for one search word; ``%`` and ``_`` stay wildcards.

    A backslash before an ordinary character is dropped (Spark rejects it as an escape).
    """
    out, i = [], 0
    while i < len(word):
        ch = word[i]
        if ch == "\\" and i + 1 < len(word):
            nxt = word[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        out.append("\\\\" if ch == "\\" else ch)
        i += 1
    return "%" + "".join(out) + "%"


def match_all_words(column: str, text: str | None):
    """Condition: every white-space separated word is a case-insensitive substring; None if blank."""
    words = (text or "").split()
    if not words:
        return None
    cond = None
    for w in words:
        c = F.col(column).ilike(_like_word(w))
        cond = c if cond is None else cond & c
    return cond


def query_terms(term_counts: DataFrame, term: str, sort: str | None = "term", page: int = 1,
                per_page: int = 20) -> DataFrame:
    """Concept totals whose label contains every word of ``term`` (case-insensitive)."""
    df = term_counts.select("cui", "term", "count", "prop")
    cond = match_all_words("term", term)
    if cond is not None:
        df = df.filter(cond)
    return paginate(df, sort_columns(sort, df.columns, ["cui"]), page, per_page)


def query_term_years(term_years: DataFrame, year: Sequence[int] = (), term: Sequence[str] = (),
                     sort: str | None = None, page: int = 1, per_page: int = 20) -> DataFrame:
    """The yearly count and share series of chosen labels and years."""
    df = term_years.select("fy", "cui", "term", "count", "prop")
    if year:
        df = df.filter(F.col("fy").isin(list(year)))
    if term:
        df = df.filter(F.col("term").isin(list(term)))
    return paginate(df, sort_columns(sort, df.columns, ["fy", "cui"]), page, per_page)


def query_dispersion(disp: DataFrame, term: Sequence[str] = (), sort: str | None = None, page: int = 1,
                     per_page: int = 20) -> DataFrame:
    """Concepts by label, or ranked by the volatility of their yearly share."""
    df = disp.select("cui", "term", "stddev", "avg", "disp")
    if term:
        df = df.filter(F.col("term").isin(list(term)))
    return paginate(df, sort_columns(sort, df.columns, ["cui"]), page, per_page)


def award_term_search(awards: DataFrame, tags: DataFrame, term: Sequence[str]) -> DataFrame:
    """Every award tagged with one of the labels ``term``, with the labels that matched.

    Labels match exactly; an empty list keeps all tagged awards and labels.
    """
    hits = tags.filter(F.col("term").isin(*term)) if term else tags
    found = hits.groupBy("application_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    return awards.select("application_id", "fy").join(found, "application_id")


def term_series(term_years: DataFrame) -> DataFrame:
    """``(term, results, body)``: the yearly series of every label as one JSON document.

    A label's rows are at most its concepts times the fiscal years.
    """
    row = F.struct("fy", "cui", "term", "count", "prop")
    return term_years.groupBy("term").agg(F.sort_array(F.collect_list(row)).alias("rows")).select(
        "term", F.size("rows").cast("bigint").alias("results"), F.to_json(F.struct(F.col("rows").alias("results"))).alias("body"))
