"""Jobs that continue from saved state, run as registered; archives and changed values are made up."""

from __future__ import annotations

import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from grantlens import runs
from grantlens.operators.buckets import BucketedTable
from grantlens.plans import loading, trends
from grantlens.plans.rounds import TaggingLoop, TaggingState


def test_an_upsert_writes_only_the_buckets_it_touches(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "id")
    assert table.read() is None
    table.replace(spark.range(1000).withColumn("v", F.lit("old")), "1")
    table.upsert(spark.createDataFrame([(i, "new") for i in range(995, 1005)], "id long, v string"), "2")
    rows = {r["id"]: r["v"] for r in table.read().collect()}
    assert rows == {i: "new" if i >= 995 else "old" for i in range(1005)}
    assert 1 <= len(list((tmp_path / "t" / "version=2").glob("bucket=*"))) <= 10
    table.upsert(spark.createDataFrame([], "id long, v string"), "3")
    table.replace(spark.createDataFrame([(5, "only")], "id long, v string"), "4")
    assert [tuple(r) for r in table.read().collect()] == [(5, "only")]


def test_rounds_continue_from_the_state_before(spark, tmp_path):
    folder = str(tmp_path)
    awards = spark.createDataFrame([(i, 2010, "R01", 1) for i in range(1, 8)],
                                   "application_id long, fy int, activity string, application_type int")
    texts = spark.createDataFrame([(i, "text") for i in range(1, 10)], "application_id long, abstract_text string")
    spark.createDataFrame([(1, True, True, "p")], "id long, submitted boolean, done boolean, path string").write.parquet(f"{folder}/b")
    spark.createDataFrame([(1, 1)], "application_id long, batch_id long").write.parquet(f"{folder}/i")
    lines = spark.createDataFrame([(2, 1, "2|A|C1|1||||"), (4, 1, "6|B|C2|1||||")], "batch_id long, line_no long, line string")
    loop = TaggingLoop(spark, awards, texts)
    first = loop.round(TaggingState(f"{folder}/b", f"{folder}/i"), f"{folder}/1", lines, lines.where("batch_id = 2"), size=2)
    assert first.submitted == (2, 3, 4)
    assert {r["id"]: (r["done"], r["items"]) for r in loop.overview(first).collect()} == {
        1: (True, 1), 2: (True, 2), 3: (False, 2), 4: (False, 2)}

    # The next job has one more award and one more result file, and reads what the first left.
    more = awards.unionByName(spark.createDataFrame([(9, 2011, "R01", 1)], awards.schema))
    loop = TaggingLoop(spark, more, texts)
    second = loop.round(TaggingState.newest(spark, f"{folder}/1/state"), f"{folder}/2", lines, lines, size=2)
    assert second.submitted == (5,)
    assert sorted(map(tuple, loop.items(second).collect())) == [(1, 1), (2, 2), (3, 2), (4, 3), (5, 3), (6, 4), (7, 4), (9, 5)]
    assert {r["id"]: r["done"] for r in loop.overview(second).collect()} == {1: True, 2: True, 3: False, 4: True, 5: False}
    assert sorted((r["application_id"], r["cui"]) for r in loop.tags(second).collect()) == [(2, "C1"), (6, "C2")]
    assert TaggingState.newest(spark, f"{folder}/none/*/state") is None


def test_a_loop_searches_its_awards_once(spark, tmp_path):
    folder = str(tmp_path)
    reads = spark.sparkContext.accumulator(0)
    texts = spark.createDataFrame([(i, "text") for i in range(1, 8)], "application_id long, abstract_text string")

    def counted(parts):
        for part in parts:
            reads.add(part.num_rows)
            yield part

    awards = spark.range(1, 8).selectExpr("id AS application_id", "2010 AS fy", "'R01' AS activity", "1 AS application_type")
    awards = awards.mapInArrow(counted, awards.schema)
    spark.createDataFrame([], "id long, submitted boolean, done boolean, path string").write.parquet(f"{folder}/b")
    spark.createDataFrame([], "application_id long, batch_id long").write.parquet(f"{folder}/i")
    none = spark.createDataFrame([], "batch_id long, line_no long, line string")
    loop = TaggingLoop(spark, awards, texts)
    state = loop.round(TaggingState(f"{folder}/b", f"{folder}/i"), f"{folder}/1", none, none, size=1)
    once = reads.value
    assert once >= 7 and state.submitted == (1, 2, 3)
    for n, submitted in ((2, (4, 5, 6)), (3, (7,)), (4, ())):
        state = loop.round(state, f"{folder}/{n}", none, none, size=1)
        assert state.submitted == submitted
    assert reads.value == once and loop.items(state).count() == 7


def test_the_queue_is_cleared_in_rounds(spark, sf0001):
    before = {r["id"]: bool(r["submitted"] or r["done"]) for r in spark.read.parquet(f"{sf0001}/batches.parquet").collect()}
    eligible = runs.eligible_awards(spark, sf0001).count()
    size = max(1, eligible // 4)
    got = runs.clear_tagging_queue(spark, sf0001, size=size, queue=f"test-{id(spark)}").collect()
    new = [r for r in got if r["id"] not in before]
    assert len(new) == -(-eligible // size) and sum(r["items"] for r in new) == eligible
    assert all(r["submitted"] or r["done"] for r in got)
    queued = sorted(r["id"] for r in got if not before.get(r["id"], False))
    assert {r["id"]: r["round"] for r in got} == {i: None for i in before} | {i: n // 3 + 1 for n, i in enumerate(queued)}
    again = runs.clear_tagging_queue(spark, sf0001, size=size, queue=f"test-{id(spark)}").collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)


def _archive(fields, rows):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as file:
        lines = [",".join(fields)] + [",".join('"' + str(r.get(f, "")).replace('"', '""') + '"' for f in fields) for r in rows]
        file.writestr("m.csv", "\n".join(lines).encode("latin-1", "replace"))
    return bytearray(content.getvalue())


@pytest.fixture
def with_early_archive(spark, sf0001, tmp_path):
    """The small tables with one archive whose name sorts before all others: one award moved, one new."""
    rows = spark.read.parquet(f"{sf0001}/award_rows.parquet")
    last = loading.latest_per_key(rows, ["application_id"], ["archive", "member", "row_no"]).orderBy("application_id").first()
    moved = last.asDict() | {"org_city": "ELSEWHERE"}
    content = _archive(["application_id", *loading.EXPORT_FIELDS], [moved, moved | {"application_id": 999_999_999}])
    for name in ("award_rows", "abstract_rows", "batches", "batch_items", "tag_lines", "result_files"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    spark.createDataFrame([("/data/exports/awards/aaa_refresh.zip", content)], "path string, content binary").coalesce(1).write.parquet(
        str(tmp_path / "export_archives.parquet"))
    return str(tmp_path), last["application_id"]


def test_new_archives_win_whatever_their_name(spark, with_early_archive):
    folder, award = with_early_archive
    got = {r["application_id"]: (r["action"], r["changed"]) for r in runs.refresh_awards(spark, folder).collect()}
    assert got == {award: ("changed", ["org_city"]), 999_999_999: ("inserted", [])}
    table = BucketedTable(spark, runs.Derived(spark, folder).table_path("award_by_key"), "application_id").read()
    assert {r["org_city"] for r in table.where(F.col("application_id").isin(award, 999_999_999)).collect()} == {"ELSEWHERE"}
    assert table.count() == runs.load_awards(spark, folder).count() + 1


def test_update_reports_the_shares_that_changed(spark, with_early_archive):
    folder, _ = with_early_archive
    got = {(r["fy"], r["cui"]): (r["old_count"], r["new_count"], r["old_prop"], r["new_prop"])
           for r in runs.update_trends(spark, folder).collect()}
    d = runs.Derived(spark, folder)
    table = lambda name: {(r["fy"], r["cui"]): (r["count"], r["prop"]) for r in d.latest(name).collect()}
    new = table("count_term_year")
    done = {r["id"] for r in d.raw.batches.collect() if r["done"]}
    files = d.raw.result_files.where(F.col("batch_id").isin(done))
    tags = runs.tags.load_term_files(d.raw.tag_lines, files)
    processed = d.awards.join(d.raw.batch_items.where(F.col("batch_id").isin(done)), "application_id")
    old = {(r["fy"], r["cui"]): (r["count"], r["prop"])
           for r in trends.count_term_year(tags, d.awards, trends.count_year(processed)).collect()}
    none = (None, None)
    want = {k: (*old.get(k, none), *new.get(k, none)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert got == {k: (a, c, b, e) for k, (a, b, c, e) in want.items()} and got
    state = runs.last_tagging_state(spark, folder)
    assert state is not None and state.submitted


def test_searches_write_their_json_page(spark, sf0001):
    page = [r.asDict() for r in runs.query_terms(spark, sf0001, term="a", sort="-count").collect()]
    body = json.loads(runs.Derived(spark, sf0001).latest("term_page").first()["json"])
    assert body["results"] == sorted(page, key=lambda r: r["position"])
