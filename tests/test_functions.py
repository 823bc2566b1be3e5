"""Scalar expressions: typing rules, cleaning, file names and patterns."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from grantlens.functions import parsing as P
from grantlens.functions.text import batch_file_name, clean_abstract, glob_to_regex, normalized_phrase, single_line
from grantlens.sources.tag_lines import parse_tag_lines


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_delimited(spark):
    got = _one(spark, [" Cancer; ;BRAIN;cancer;", "", "a;\tb ;C"], P.split_delimited)
    assert got == [["cancer", "brain", "cancer"], [], ["a", "b", "c"]]


def test_blank_to_null(spark):
    assert _one(spark, ["", " ", None], P.blank_to_null) == [None, " ", None]


def test_support_year(spark):
    assert _one(spark, ["WC", "3", ""], lambda c: P.parse_int(c, "support_year", ("WC",))) == [None, 3, None]
    with pytest.raises(Exception, match="bad integer"):
        _one(spark, ["wc"], lambda c: P.parse_int(c, "support_year", ("WC",)))


def test_flags(spark):
    assert _one(spark, ["Y", "N", None, "t", "FALSE", "1"], lambda c: P.parse_flag(c, "f")) == [
        True, False, None, True, False, True]
    with pytest.raises(Exception, match="bad flag"):
        _one(spark, ["yes"], lambda c: P.parse_flag(c, "f"))


def test_dates(spark):
    got = _one(spark, ["7/1/2010", "07/01/2010", "2010-07-01T00:00:00", "2010-07-01", ""],
               lambda c: P.parse_date(c, "d"))
    assert got == [dt.date(2010, 7, 1)] * 4 + [None]
    assert _one(spark, ["2/30/2010", "2010-07-01T12:00:00", "x"], P.is_valid_date) == [False, False, False]
    with pytest.raises(Exception, match="bad date"):
        _one(spark, ["13/1/2010"], lambda c: P.parse_date(c, "d"))


def test_decimals(spark):
    got = _one(spark, ["225000", "225000.00", "", ".5"], lambda c: P.parse_decimal(c, "c"))
    assert [None if g is None else float(g) for g in got] == [225000.0, 225000.0, None, 0.5]
    with pytest.raises(Exception, match="bad decimal"):
        _one(spark, ["12,5"], lambda c: P.parse_decimal(c, "c"))


@pytest.mark.parametrize("text,expected", [
    ("PUBLIC HEALTH RELEVANCE: x", " x"),
    ("DESCRIPTION provided by applicant: x", " x"),
    ("DESCRIPTION (provided by applicant): x", "DESCRIPTION (provided by applicant): x"),
    ("Description: Applicant's Description x", " x"),
    ("Primary Objectives and Secondary Objectives", "s and "),
])
def test_clean_abstract(spark, text, expected):
    assert _one(spark, [text], clean_abstract) == [expected]


def test_single_line_and_file_name(spark):
    assert _one(spark, ["a\r\nb\nc\rd|e"], single_line) == ["a b c d|e"]
    assert _one(spark, [4, 12345], batch_file_name, "bigint") == ["batch-0004.txt", "batch-12345.txt"]


def test_normalized_phrase(spark):
    assert _one(spark, ["  Brain-Tumor, Cells ", "µ-Opioid"], normalized_phrase) == ["brain tumor cells", "µ opioid"]


@pytest.mark.parametrize("pattern,name,hit", [
    ("*.zip", "prj_fy2010.zip", True), ("*.zip", "notes.txt", False), ("*.zip", "a.ZIP", False),
    ("prj_fy20??.zip", "prj_fy2010.zip", True), ("prj_fy20??.zip", "prj_fy201.zip", False),
    ("[ap]*", "abs.zip", True), ("[!ap]*", "abs.zip", False), ("a+b.zip", "a+b.zip", True),
])
def test_glob(pattern, name, hit):
    assert bool(re.match(glob_to_regex(pattern).replace("(?s)", ""), name)) is hit


def test_tag_line_fields(spark):
    # Made-up tagger lines covering short, exact, long, quoted and stray-quote cases.
    lines = ["1|Neoplasms|C1|1000|MH|||", "2|too short", "3|Unmapped||10|MH|m|l|p", "4|Mice|C3|500|CT|m|l|p|extra",
             '5|"a|b"|C5|20|MH|m|l|p', '6|"a|b"|C6|20|MH|m|l', '7|5" disk|C7|20|MH|m|l|p', "",
             '8|"x""y"z|C8|1|a|b|c|d']
    df = spark.createDataFrame([(1, i + 1, s) for i, s in enumerate(lines)], "batch_id long, line_no long, line string")
    rows = {r["application_id"]: r for r in parse_tag_lines(df).collect()}
    assert sorted(rows) == [1, 3, 4, 5, 7, 8]
    assert (rows[1]["misc"], rows[1]["location"], rows[1]["path"]) == ("", "", "")
    assert rows[3]["cui"] == "" and rows[4]["path"] == "p"
    assert rows[5]["term"] == "a|b" and rows[7]["term"] == '5" disk' and rows[8]["term"] == 'x"yz'
    bad = spark.createDataFrame([(1, 1, "x1|t|c|s|t|m|l|p")], "batch_id long, line_no long, line string")
    with pytest.raises(Exception, match="bad application_id"):
        parse_tag_lines(bad).collect()
