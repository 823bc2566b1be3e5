"""A 16-award case worked out by hand (all rows are made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grantlens.operators.paging import page_json
from grantlens.plans import batching, search, tags, trends

AWARDS = [
    # application_id, fy, activity, application_type
    (1, 2010, "R01", 1), (2, 2010, "R01", 1), (3, 2011, "R01", 1), (4, 2011, "R01", 1), (5, 2011, "R01", 1),
    (6, 2011, "R01", 1), (7, 2012, "R01", 1), (8, 2013, "R01", 1), (9, 2011, "R21", 1), (10, 2011, "R01", 2),
    (11, 2012, "R01", 1), (12, 2012, "R01", 1), (13, 2012, "R01", 1), (14, 2013, "R01", 1), (15, 2013, "R01", 1),
    (16, 2013, "R01", 1),
]
ABSTRACTS = {1: "x", 2: "x", 3: "x", 4: "x", 5: "x", 6: "x", 7: "x", 8: "x", 9: "x", 10: "x", 11: "", 12: None,
             13: "x", 14: " ", 15: "x", 16: "x"}
ITEMS = [(i, 1) for i in range(1, 8)] + [(8, 2), (16, 3)]
BATCHES = [(1, True, True, "/jobs/1"), (2, True, False, "/jobs/2"), (3, False, False, None)]
TAGS = [(1, "C1", "Neoplasms"), (1, "C2", "Brain Neoplasms"), (2, "C1", "Neoplasms"), (3, "C1", "Tumors"),
        (4, "C3", "Mice"), (5, "C3", "Mice"), (5, "", "Unmapped"), (7, "C3", "Mice"), (8, "C3", "Mice"),
        (99, "C4", "Orphan")]


@pytest.fixture(scope="module")
def golden(spark):
    awards = spark.createDataFrame(AWARDS, "application_id bigint, fy int, activity string, application_type int")
    for name, dtype in [("administering_ic", "string"), ("total_cost", "decimal(30,2)")]:
        awards = awards.withColumn(name, F.lit(None).cast(dtype))
    abstracts = spark.createDataFrame(list(ABSTRACTS.items()), "application_id bigint, abstract_text string")
    items = spark.createDataFrame(ITEMS, "application_id bigint, batch_id bigint")
    batches = spark.createDataFrame(BATCHES, "id bigint, submitted boolean, done boolean, path string")
    tag_rows = [(a, c, t, "1", "MH", "", "", "") for a, c, t in TAGS]
    tag_df = spark.createDataFrame(tag_rows, ", ".join(f"{c} string" if c != "application_id" else f"{c} bigint"
                                                      for c in tags.TAG_COLUMNS))
    no_files = spark.createDataFrame([], "batch_id bigint, file_name string")
    return dict(awards=awards, abstracts=abstracts, items=items, batches=batches, tags=tag_df, files=no_files)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_count_year(golden):
    processed = trends.processed_awards(golden["awards"], golden["items"], golden["batches"], golden["files"])
    years = trends.count_year(processed)
    assert _rows(years, "fy", "count") == [(2010, 2), (2011, 4), (2012, 1)]


def test_count_term_and_term_year_and_dispersion(golden):
    processed = trends.processed_awards(golden["awards"], golden["items"], golden["batches"], golden["files"])
    years = trends.count_year(processed)
    ct = trends.count_term(golden["tags"], years)
    got = {r["cui"]: (r["term"], r["count"], round(r["prop"], 9)) for r in ct.collect()}
    assert got == {"C1": ("Tumors", 3, round(3 / 7, 9)), "C2": ("Brain Neoplasms", 1, round(1 / 7, 9)),
                   "C3": ("Mice", 4, round(4 / 7, 9)), "C4": ("Orphan", 1, round(1 / 7, 9))}
    cty = trends.count_term_year(golden["tags"], golden["awards"], years)
    assert _rows(cty, "fy", "cui", "term", "count", "prop") == [
        (2010, "C1", "Neoplasms", 2, 1.0), (2010, "C2", "Brain Neoplasms", 1, 0.5), (2011, "C1", "Tumors", 1, 0.25),
        (2011, "C3", "Mice", 2, 0.5), (2012, "C3", "Mice", 1, 1.0)]
    disp = {r["cui"]: r for r in trends.dispersion(cty).collect()}
    assert disp["C1"]["stddev"] == pytest.approx(0.530330086) and disp["C1"]["avg"] == pytest.approx(0.625)
    assert disp["C1"]["disp"] == pytest.approx(0.848528137)
    assert disp["C2"]["stddev"] is None and disp["C2"]["disp"] is None and disp["C2"]["avg"] == 0.5
    assert disp["C3"]["disp"] == pytest.approx(0.471404521)
    q4 = search.query_dispersion(trends.dispersion(cty), sort="-disp")
    assert [r["cui"] for r in q4.collect()] == ["C2", "C1", "C3"]
    q2 = search.query_terms(ct, "NEO")
    assert [r["cui"] for r in q2.collect()] == ["C2"]


def test_eligible_and_batches(golden):
    eligible = batching.eligible_awards(golden["awards"], golden["abstracts"], golden["items"])
    assert _rows(eligible, "application_id") == [(13,), (14,), (15,)]
    assignment = batching.assign_batches(eligible, golden["batches"], size=2)
    assert _rows(assignment, "application_id", "batch_id") == [(13, 4), (14, 4), (15, 5)]
    registry = golden["batches"].unionByName(batching.new_batches(assignment))
    items = golden["items"].unionByName(assignment)
    again = batching.eligible_awards(golden["awards"], golden["abstracts"], items)
    assert again.count() == 0
    assert registry.count() == 5
    assert [r["id"] for r in batching.select_batches_to_submit(registry).collect()] == [3, 4, 5]
    assert [r["id"] for r in batching.select_batches_to_submit(golden["batches"]).collect()] == [3]
    assert [r["id"] for r in tags.awaiting_results(golden["batches"]).collect()] == [2]


def test_award_search_by_labels_is_distinct(golden):
    from grantlens.plans.loading import AWARD_FIELDS, AWARD_COLUMNS
    kinds = dict(AWARD_COLUMNS)
    types = {"text": "string", "int": "int", "flag": "boolean", "date": "date", "decimal": "decimal(30,2)",
             "list": "array<string>", "key": "bigint"}
    full = golden["awards"]
    for name in AWARD_FIELDS:
        if name not in full.columns:
            full = full.withColumn(name, F.lit(None).cast(types[kinds[name]]))
    page = search.query_awards(full, golden["tags"], term=["Neoplasms", "Brain Neoplasms"])
    assert [(r["position"], r["application_id"]) for r in page.collect()] == [(1, 1), (2, 2)]
    js = page_json(page.select("position", "application_id", "support_year")).first()["json"]
    assert js == '{"results":[{"position":1,"application_id":1,"support_year":null},' \
                 '{"position":2,"application_id":2,"support_year":null}]}'


def test_replace_terms(golden, spark):
    from grantlens.operators.latest import replace_groups
    new = spark.createDataFrame([(1, "C3", "Mice", "1", "MH", "", "", "")], golden["tags"].schema)
    out = replace_groups(golden["tags"], new, "application_id")
    assert _rows(out.filter("application_id = 1"), "cui") == [("C3",)]
    assert out.filter("application_id != 1").count() == golden["tags"].filter("application_id != 1").count()


def test_record_submissions(golden, spark):
    sent = spark.createDataFrame([(3, "/jobs/3")], "id bigint, path string")
    out = {r["id"]: (r["submitted"], r["done"], r["path"]) for r in
           batching.record_submissions(golden["batches"], sent).collect()}
    assert out == {1: (True, True, "/jobs/1"), 2: (True, False, "/jobs/2"), 3: (True, False, "/jobs/3")}
    unknown = spark.createDataFrame([(42, "/jobs/42")], "id bigint, path string")
    with pytest.raises(Exception, match="unknown batch id"):
        batching.record_submissions(golden["batches"], unknown).collect()
