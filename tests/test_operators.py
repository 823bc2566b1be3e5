"""Paging, consecutive ranks, catalog extraction and refresh decisions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from grantlens.operators.paging import _stretch_around, paginate, sort_columns
from grantlens.operators.ranking import consecutive_rank
from grantlens.plans.catalog import refresh_archives


def test_page_three_of_45_rows_with_the_page_floor(spark):
    df = spark.range(1, 46).withColumnRenamed("id", "k")
    page = paginate(df, sort_columns(None, ["k"], ["k"]), page=3, per_page=5)
    assert [(r["position"], r["k"]) for r in page.collect()] == [(41 + i, 41 + i) for i in range(5)]
    with pytest.raises(ValueError):
        paginate(df, sort_columns(None, ["k"], ["k"]), page=0)


def test_pages_are_disjoint_and_cover_the_result(spark):
    df = spark.range(0, 95).select((F.col("id") % 7).alias("v"), F.col("id").alias("k"))
    order = sort_columns("-v", ["v", "k"], ["k"])
    seen = []
    for p in range(1, 6):
        seen += [r["k"] for r in paginate(df, order, page=p).collect()]
    assert sorted(seen) == list(range(95)) and len(seen) == 95


@pytest.mark.parametrize("sort", ["v", "-w"])
def test_deep_pages_equal_slices_of_the_sorted_table(spark, sort):
    # Half of the rows have one value of v, and some have none.
    df = spark.range(0, 4000).select(
        F.when(F.col("id") % 7 != 0, F.col("id") % 2 * (F.col("id") % 90)).alias("v"),
        F.when(F.col("id") % 5 != 0, F.concat(F.lit("w"), F.col("id") % 1000)).alias("w"),
        F.when(F.col("id") != 1234, F.col("id") * 7919 % 4001).alias("k")).repartition(6)
    order = sort_columns(sort, ["v", "w", "k"], ["k"])
    rows = [tuple(r) for r in df.orderBy(*[o.column for o in order]).collect()]
    for page in (21, 40):
        got = [tuple(r) for r in paginate(df, order, page=page, per_page=100, deep=150).collect()]
        assert got == [(i + 1, *rows[i]) for i in range((page - 1) * 100, min(page * 100, 4000))]
    assert paginate(df, order, page=41, per_page=100, deep=150).count() == 0


def test_a_deep_page_sorts_a_small_stretch(spark):
    df = spark.range(0, 200_000).select((F.col("id") * 7919 % 200_003).alias("k"))
    near, ahead = _stretch_around(df, sort_columns(None, ["k"], ["k"]), 120_000, 20, 2_000)
    assert ahead < near.count() <= 2_000


def test_null_order_in_sorts(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 1.0)], "k int, v double")
    asc = [r["k"] for r in paginate(df, sort_columns("v", ["k", "v"], ["k"])).collect()]
    desc = [r["k"] for r in paginate(df, sort_columns("--v", ["k", "v"], ["k"])).collect()]
    assert asc == [3, 1, 2] and desc == [2, 1, 3]
    with pytest.raises(ValueError):
        sort_columns("nope", ["k", "v"], ["k"])


def test_consecutive_rank_matches_sorting(spark):
    ids = [5, 17, 3, 99, 42, 8, 1000, 7, 64, 12, 31, 2]
    df = spark.createDataFrame([(i,) for i in ids], "application_id bigint").repartition(4)
    got = {r["application_id"]: r["rank"] for r in consecutive_rank(df, "application_id").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(ids))}


# Made-up catalog page in the export listing layout.
PAGE = """<table>
<tr class="head"><td>Year</td><td>CSV</td><td>Updated</td></tr>
<tr class="row_bg"><td>2010</td><td><a href="csv/a2010.zip">CSV</a></td><td>7/1/2016</td></tr>
<tr class="odd row_bg"><td>2011</td><td><a href="../a2011.zip">CSV</a></td><td> 07/02/2016 </td></tr>
<tr class="row_bgx"><td>2012</td><td><a href="x.zip">CSV</a></td><td>7/3/2016</td></tr>
<tr class="row_bg"><td>2013</td><td><a href="b.zip?v=2&amp;x=1">CSV</a> <a href="b.xml">XML</a></td><td>7/4/2016
</td></tr>
</table>"""


def test_upsert_inserts_and_overwrites_but_never_deletes(spark):
    from grantlens.operators.latest import latest_per_key, upsert
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    new_rows = spark.createDataFrame([(2, "B", 1), (2, "BB", 2), (4, "d", 1)], "k int, v string, pos int")
    new = latest_per_key(new_rows, ["k"], ["pos"]).drop("pos")
    got = sorted(tuple(r) for r in upsert(old, new, ["k"]).collect())
    assert got == [(1, "a"), (2, "BB"), (3, "c"), (4, "d")]
    again = sorted(tuple(r) for r in upsert(upsert(old, new, ["k"]), new, ["k"]).collect())
    assert again == got
