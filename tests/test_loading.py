"""Upserts, typing failures, restated awards and tag-file replacement (made-up rows)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from grantlens.plans import loading, tags
from grantlens.plans.loading import AWARD_FIELDS

RAW_COLS = AWARD_FIELDS + ["archive", "member", "row_no"]


def _raw(spark, rows):
    """Raw award rows from dicts; unspecified export fields are ''."""
    full = []
    for r in rows:
        base = {c: "" for c in AWARD_FIELDS[1:]}
        base.update(r)
        full.append(tuple(base.get(c) for c in RAW_COLS))
    schema = ", ".join(f"{c} bigint" if c in ("application_id", "row_no") else f"{c} string" for c in RAW_COLS)
    return spark.createDataFrame(full, schema)


def test_last_row_in_reading_order_wins(spark):
    rows = [
        dict(application_id=1, fy="2010", activity="R01", archive="prj_fy2010.zip", member="a.csv", row_no=2),
        dict(application_id=1, fy="2011", activity="", archive="prj_upd_w01.zip", member="a.csv", row_no=1),
        dict(application_id=1, fy="2009", activity="R21", archive="prj_fy2010.zip", member="b.csv", row_no=9),
        dict(application_id=2, fy="2012", project_terms=" Humans; ;MICE;humans;", support_year="WC",
             arra_funded="Y", total_cost="225000", budget_start="07/01/2012", archive="prj_fy2012.zip",
             member="a.csv", row_no=1),
        dict(application_id=2, fy="2012", project_terms=" Humans; ;MICE;humans;", support_year="WC",
             arra_funded="Y", total_cost="225000", budget_start="07/01/2012", archive="prj_fy2012.zip",
             member="a.csv", row_no=1),
    ]
    got = {r["application_id"]: r for r in loading.load_awards(_raw(spark, rows)).collect()}
    assert got[1]["fy"] == 2011 and got[1]["activity"] is None
    assert got[2]["project_terms"] == ["humans", "mice", "humans"] and got[2]["support_year"] is None
    assert got[2]["arra_funded"] is True and float(got[2]["total_cost"]) == 225000.0
    assert got[2]["budget_start"] == dt.date(2012, 7, 1) and got[2]["nih_spending_cats"] == []


@pytest.mark.parametrize("field,value", [("fy", "20x0"), ("arra_funded", "yes"), ("budget_end", "2/30/2010"),
                                         ("total_cost", "1,000"), ("funding_ics", None)])
def test_a_bad_value_anywhere_fails_the_load(spark, field, value):
    rows = [dict(application_id=1, archive="a.zip", member="m.csv", row_no=1, **{field: value}),
            dict(application_id=1, archive="b.zip", member="m.csv", row_no=1)]
    with pytest.raises(Exception, match="bad"):
        loading.load_awards(_raw(spark, rows)).collect()
    bad = loading.validate_award_rows(_raw(spark, rows)).collect()
    assert [(r["archive"], r["column_name"], r["value"]) for r in bad] == [("a.zip", field, value)]


def test_award_updates(spark):
    rows = [dict(application_id=1, fy="2010", org_name="A", archive="a.zip", member="m.csv", row_no=1),
            dict(application_id=1, fy="2010", org_name="A", archive="a.zip", member="m.csv", row_no=5),
            dict(application_id=1, fy="2011", org_name=None, archive="z.zip", member="m.csv", row_no=1),
            dict(application_id=2, fy="2010", archive="a.zip", member="m.csv", row_no=2)]
    got = loading.award_updates(_raw(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["n_rows"], r["versions"], r["first_archive"], r["last_archive"]) == (3, 2, "a.zip", "z.zip")
    assert r["changed"] == ["fy", "org_name"]


def test_abstracts_keep_text_unchanged(spark):
    rows = [(1, "old", "a.zip", "m", 1), (1, None, "b.zip", "m", 1), (2, "  Text\r\nwith | pipe ", "a.zip", "m", 1)]
    df = spark.createDataFrame(rows, "application_id bigint, abstract_text string, archive string, member string, "
                                     "row_no bigint")
    got = {r["application_id"]: r["abstract_text"] for r in loading.load_abstracts(df).collect()}
    assert got == {1: None, 2: "  Text\r\nwith | pipe "}


def _lines(spark, rows):
    return spark.createDataFrame(rows, "batch_id bigint, line_no bigint, line string")


def test_later_files_replace_all_tags_of_the_awards_they_name(spark):
    # Made-up result lines of two files that both name award 1.
    lines = _lines(spark, [(1, 1, "1|A|C1|1||||"), (1, 2, "1|B|C2|1||||"), (1, 3, "2|B|C2|1||||"),
                           (2, 1, "1|C|C3|9||||"), (2, 2, "short")])
    files = spark.createDataFrame([(1, "batch-0001.txt"), (2, "batch-0002.txt"), (3, "batch-0003.txt")],
                                  "batch_id bigint, file_name string")
    got = sorted((r["application_id"], r["cui"]) for r in tags.load_term_files(lines, files).collect())
    assert got == [(1, "C3"), (2, "C2")]
    batches = spark.createDataFrame([(1, True, False, "p"), (2, True, None, "p"), (3, True, False, None),
                                     (4, False, False, None)], "id bigint, submitted boolean, done boolean, path string")
    done = {r["id"]: r["done"] for r in tags.mark_done(batches, files).collect()}
    assert done == {1: True, 2: True, 3: True, 4: False}


def test_repeated_tag_in_one_file_fails(spark):
    lines = _lines(spark, [(1, 1, "1|A|C1|1||||"), (1, 2, "1|a|C1|2||||")])
    files = spark.createDataFrame([(1, "f")], "batch_id bigint, file_name string")
    with pytest.raises(Exception, match="repeated tag"):
        tags.load_term_files(lines, files).collect()


def test_pending_results_only_touch_awaiting_batches(spark):
    lines = _lines(spark, [(1, 1, "1|A|C1|1||||"), (2, 1, "1|B|C2|1||||"), (3, 1, "3|C|C3|1||||")])
    files = spark.createDataFrame([(1, "f1"), (2, "f2"), (3, "f3")], "batch_id bigint, file_name string")
    batches = spark.createDataFrame([(1, True, False, "/j/1"), (2, True, True, "/j/2"), (3, True, None, None),
                                     (4, None, None, "/j/4")], "id bigint, submitted boolean, done boolean, path string")
    start = spark.createDataFrame([(1, "C9", "Old", "1", "", "", "", ""), (5, "C5", "Keep", "1", "", "", "", "")],
                                  ", ".join(f"{c} bigint" if c == "application_id" else f"{c} string"
                                            for c in tags.TAG_COLUMNS))
    new_tags, new_batches = tags.load_pending_results(start, lines, files, batches)
    assert sorted((r["application_id"], r["cui"]) for r in new_tags.collect()) == [(1, "C1"), (5, "C5")]
    assert {r["id"]: r["done"] for r in new_batches.collect()} == {1: True, 2: True, 3: False, 4: False}
    assert new_batches.filter(F.col("id") == 4).first()["submitted"] is None
