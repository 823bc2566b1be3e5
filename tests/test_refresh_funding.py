"""Award refresh, funding views, label search and strict input forms, with results worked out by hand."""

from __future__ import annotations

import io
import zipfile
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from grantlens.functions import parsing
from grantlens.plans import batching, funding, loading, search, text_match
from grantlens.sources.archives import scan_archives
from grantlens.sources.tag_lines import parse_tag_lines


@pytest.mark.parametrize("parse,good,bad", [
    (parsing.parse_int, "2010", "2010\n"), (parsing.parse_decimal, "225000", "225000\n"),
    (parsing.parse_date, "2010-07-01", "2010-07-01\n"), (parsing.parse_date, "7/1/2010", "7/1/2010\n")])
def test_a_final_line_break_is_no_value(spark, parse, good, bad):
    assert spark.createDataFrame([(good,)], "v string").select(parse(F.col("v"), "v")).first()[0] is not None
    with pytest.raises(PySparkException):
        spark.createDataFrame([(bad,)], "v string").select(parse(F.col("v"), "v")).collect()


def test_an_unterminated_quote_takes_the_last_pipe(spark):
    # Made-up tagger lines: seven fields, then eight.
    lines = [(1, 1, '1|t|C|s|t|m|"x|'), (1, 2, '1|t|C|s|t|m|"x|"|p')]
    found = parse_tag_lines(spark.createDataFrame(lines, "batch_id long, line_no long, line string")).collect()
    assert [(r["line_no"], r["location"], r["path"]) for r in found] == [(2, "x|", "p")]


def test_scan_keeps_positions_and_missing_columns(spark):
    # A made-up archive: mixed-case header, a blank line, a quoted line break, a short record.
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as file:
        file.writestr("m.csv", 'FY,Application_ID,other\r\n2010,7,"x"\r\n\r\n"a\r\n""b""",8\r\n'.encode("latin-1"))
    archives = spark.createDataFrame([("/d/a.zip", bytearray(content.getvalue()))], "path string, content binary")
    got = sorted(map(tuple, scan_archives(archives, ["fy", "org_name"]).collect()))
    assert got == [("a.zip", "m.csv", 1, 7, "2010", None), ("a.zip", "m.csv", 2, 8, 'a\n"b"', None)]


def test_award_changes(spark):
    schema = ", ".join(f"{c} {'long' if c == 'application_id' else 'string'}" for c in loading.AWARD_FIELDS)
    row = lambda key, **values: tuple(key if c == "application_id" else values.get(c) for c in loading.AWARD_FIELDS)
    old = spark.createDataFrame([row(1, fy="2010"), row(2, fy="2010", org_city="A")], schema)
    new = spark.createDataFrame([row(1, fy="2010"), row(2, fy="2011"), row(3)], schema)
    got = {r["application_id"]: (r["action"], r["changed"]) for r in loading.award_changes(old, new).collect()}
    assert got == {1: ("unchanged", []), 2: ("changed", ["fy", "org_city"]), 3: ("inserted", [])}


def test_cofunding_counts_awards_once_and_amounts_each_time(spark):
    awards = spark.createDataFrame(
        [(1, 2010, "QA", ["qa:5\\", "qb:10", "qb:10", "bad", "x:y:1"]), (2, 2010, "QA", ["qb:1\\"]), (3, None, None, ["qa:2"])],
        "application_id long, fy int, administering_ic string, funding_ics array<string>")
    got = {tuple(r) for r in funding.cofunding_by_institute(awards).collect()}
    assert got == {(2010, "QA", "qa", 1, Decimal(5)), (2010, "QA", "qb", 2, Decimal(21)), (None, None, "qa", 1, Decimal(2))}


def test_label_search_and_series(spark):
    awards = spark.createDataFrame([(1, 2010), (2, None)], "application_id long, fy int")
    tags = spark.createDataFrame([(1, "B"), (1, "A"), (1, "A"), (2, "a"), (3, "A")], "application_id long, term string")
    assert [tuple(r) for r in search.award_term_search(awards, tags, ["A", "B"]).collect()] == [(1, 2010, ["A", "B"])]
    assert search.award_term_search(awards, tags, []).count() == 2
    years = spark.createDataFrame([(2011, "C1", "A", 2, 0.1), (2010, "C2", "A", 1, 0.5)],
                                  "fy int, cui string, term string, count long, prop double")
    assert search.term_series(years).first()["body"] == (
        '{"results":[{"fy":2010,"cui":"C2","term":"A","count":1,"prop":0.5},'
        '{"fy":2011,"cui":"C1","term":"A","count":2,"prop":0.1}]}')


def test_tagger_agreement(spark):
    schema = "application_id long, cui string"
    matched = spark.createDataFrame([(1, "A"), (2, "A"), (1, "B"), (1, "")], schema)
    given = spark.createDataFrame([(1, "A"), (3, "A"), (1, "C")], schema)
    got = {tuple(r) for r in text_match.tagger_agreement(matched, given).collect()}
    assert got == {("A", 1, 1, 1, 0.5, 0.5), ("B", 0, 1, 0, 0.0, None), ("C", 0, 0, 1, None, 0.0)}


def test_revised_lines(spark):
    schema = "application_id long, abstract_text string"
    processed = spark.createDataFrame([(i, 10 + i) for i in range(1, 8)], "application_id long, batch_id long")
    old = spark.createDataFrame([(1, "a\nb"), (2, "a"), (3, None), (5, "a"), (6, "a"), (8, "a")], schema)
    new = spark.createDataFrame([(1, "a\rb"), (2, "A"), (3, "c"), (4, "d"), (5, ""), (6, None), (8, "b")], schema)
    got = {tuple(r) for r in batching.revised_lines(processed, old, new).collect()}
    assert got == {(2, 12, "2|A"), (3, 13, "3|c"), (4, 14, "4|d")}
