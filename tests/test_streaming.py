"""Streams resume from their checkpoint without losing or repeating arrivals (made-up rows)."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from grantlens.plans import loading
from grantlens.streaming import awards as award_stream
from grantlens.streaming import counts as count_stream
from grantlens.streaming import tags as tag_stream

RAW_COLS = loading.AWARD_FIELDS + ["archive", "member", "row_no"]


def _award_rows(spark, rows):
    full = []
    for app, fy, archive, row_no in rows:
        base = {c: "" for c in loading.AWARD_FIELDS[1:]}
        base.update(application_id=app, fy=fy, archive=archive, member="m.csv", row_no=row_no)
        full.append(tuple(base[c] for c in RAW_COLS))
    schema = ", ".join(f"{c} bigint" if c in ("application_id", "row_no") else f"{c} string" for c in RAW_COLS)
    return spark.createDataFrame(full, schema)


def test_award_stream_resumes(spark):
    run = tempfile.mkdtemp(prefix="grantlens-stream-")
    first = _award_rows(spark, [(1, "2010", "a.zip", 1), (2, "2010", "a.zip", 2)])
    second = _award_rows(spark, [(1, "2012", "b.zip", 1), (3, "2011", "b.zip", 2)])
    late = _award_rows(spark, [(2, "2009", "a.zip", 1)])  # earlier in reading order, arrives last
    first.write.parquet(f"{run}/landing/part=1")
    src = f"{run}/landing/part=1"
    award_stream.upsert_award_stream(spark, src, f"{run}/award", f"{run}/ckpt")
    assert {r["application_id"]: r["fy"] for r in award_stream.current_awards(spark, f"{run}/award").collect()} == {
        1: 2010, 2: 2010}
    second.write.mode("append").parquet(src)
    late.write.mode("append").parquet(src)
    award_stream.upsert_award_stream(spark, src, f"{run}/award", f"{run}/ckpt")
    got = {r["application_id"]: r["fy"] for r in award_stream.current_awards(spark, f"{run}/award").collect()}
    everything = first.unionByName(second).unionByName(late)
    assert got == {r["application_id"]: r["fy"] for r in loading.load_awards(everything).collect()}
    assert got == {1: 2012, 2: 2010, 3: 2011}


def test_term_counts_never_double_count(spark):
    run = tempfile.mkdtemp(prefix="grantlens-stream-")
    src = f"{run}/landing"
    # Made-up tagger lines; the same (award, concept) pair appears in several lines and files.
    lines = [[(1, 1, "1|A|C1|1||||"), (1, 2, "2|A|C1|1||||")], [(2, 1, "1|A|C1|5||||"), (2, 2, "1|B|C2|1||||")],
             [(3, 1, "3|x||1||||"), (3, 2, "bad")]]
    for part in lines[:2]:
        spark.createDataFrame(part, "batch_id bigint, line_no bigint, line string").write.mode("append").parquet(src)
    count_stream.term_count_stream(spark, src, f"{run}/counts", f"{run}/ckpt")
    spark.createDataFrame(lines[2], "batch_id bigint, line_no bigint, line string").write.mode("append").parquet(src)
    count_stream.term_count_stream(spark, src, f"{run}/counts", f"{run}/ckpt")
    got = {r["cui"]: r["awards"] for r in count_stream.current_term_counts(spark, f"{run}/counts").collect()}
    assert got == {"C1": 2, "C2": 1}


def _result_file(spark, folder, batch, day, lines):
    """A made-up result file, fetched on ``day``; one without lines has a single row."""
    at = dt.datetime(2019, 1, day)
    rows = [(batch, at, i, line) for i, line in enumerate(lines, 1)] or [(batch, at, None, None)]
    schema = "batch_id bigint, fetched_at timestamp, line_no bigint, line string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_tag_state_follows_arrivals_through_a_stop(spark):
    run = tempfile.mkdtemp(prefix="grantlens-stream-")
    src = f"{run}/landing"
    awards = spark.createDataFrame([(1, 2010), (2, 2010), (3, 2011), (4, 2011)], "application_id bigint, fy int")
    items = spark.createDataFrame([(1, 7), (2, 7), (3, 3), (4, 5)], "application_id bigint, batch_id bigint")
    batches = spark.createDataFrame([(3, True, False, "p"), (5, True, True, "p"), (7, True, None, "p"), (9, True, None, "p"),
                                     (10, False, False, None)], "id bigint, submitted boolean, done boolean, path string")

    def load():
        tag_stream.tag_file_stream(spark, src, f"{run}/state", f"{run}/ckpt", awards, items, batches)
        tags = sorted((r["application_id"], r["cui"], r["path"]) for r in tag_stream.current_tags(spark, f"{run}/ckpt").collect())
        shares = {(r["fy"], r["cui"]): (r["term"], r["count"], r["prop"])
                  for r in tag_stream.current_count_term_year(spark, f"{run}/state").collect()}
        return tags, shares

    _result_file(spark, src, 7, 2, ["1|A|C1|1||||x", "1|B|C2|1||||", "2|a|C1|1||||", "99|A|C1|1||||", "short", "2|no id||1||||"])
    tags, shares = load()
    assert tags == [(1, "C1", "x"), (1, "C2", ""), (2, "", ""), (2, "C1", ""), (99, "C1", "")]
    assert shares == {(2010, "C1"): ("a", 2, 1.0), (2010, "C2"): ("B", 1, 0.5)}

    # Replaces award 2's tags; an older file arrives too late for award 1; one has no lines.
    _result_file(spark, src, 3, 3, ["2|B|C2|1||||", "3|A|C1|1||||"])
    _result_file(spark, src, 9, 1, ["1|Z|C9|1||||"])
    _result_file(spark, src, 5, 4, [])
    tags, shares = load()
    assert tags == [(1, "C1", "x"), (1, "C2", ""), (2, "C2", ""), (3, "C1", ""), (99, "C1", "")]
    assert shares == {(2010, "C1"): ("A", 1, 0.5), (2010, "C2"): ("B", 2, 1.0), (2011, "C1"): ("A", 1, 0.5)}
    done = {r["id"]: r["done"] for r in tag_stream.current_batches(spark, batches, f"{run}/state").collect()}
    assert done == {3: True, 5: True, 7: True, 9: True, 10: False}

    _result_file(spark, src, 10, 5, ["4|A|C1|1||||", "4|B|C1|1||||"])
    with pytest.raises(Exception, match="repeated tag in one result file"):
        load()
    assert sorted(r["application_id"] for r in tag_stream.current_tags(spark, f"{run}/ckpt").collect()) == [1, 1, 2, 3, 99]


def test_awards_with_neighbouring_ids_share_a_state_key(spark):
    run = tempfile.mkdtemp(prefix="grantlens-stream-")
    src, far = f"{run}/landing", 1 << 40
    awards = spark.range(1, 2001).selectExpr("id AS application_id", "CAST(2000 + id % 10 AS INT) AS fy").union(
        spark.createDataFrame([(far, 2001), (far + 1, None)], "application_id bigint, fy int"))
    items = awards.where(f"application_id <> {far + 1}").selectExpr("application_id", "1L AS batch_id")
    batches = spark.createDataFrame([(1, True, False, "p")], "id bigint, submitted boolean, done boolean, path string")
    _result_file(spark, src, 1, 2, ["1|A|C1|1||||", "1991|B|C1|1||||", f"{far}|A|C1|1||||", f"{far + 1}|A|C1|1||||"])
    tag_stream.tag_file_stream(spark, src, f"{run}/state", f"{run}/ckpt", awards, items, batches)
    assert [tuple(r) for r in tag_stream.current_count_term_year(spark, f"{run}/state").collect()] == [
        (2001, "C1", "B", 3, 3 / 201)]
    assert sorted(r["application_id"] for r in tag_stream.current_tags(spark, f"{run}/ckpt").collect()) == [1, 1991, far, far + 1]
    years = spark.read.format("statestore").option("stateVarName", "years").load(f"{run}/ckpt")
    assert sorted(len(r["value"]["ids"]) for r in years.collect()) == [1, 2000]


def test_a_retried_epoch_is_read_once(spark):
    from grantlens.streaming.deltas import read_deltas, write_delta
    run = tempfile.mkdtemp(prefix="grantlens-stream-")
    rows = spark.createDataFrame([(1, "x")], "k int, v string")
    write_delta(rows, run, 0)
    write_delta(rows, run, 1)
    write_delta(rows, run, 1)  # a second complete attempt of epoch 1
    assert sorted(tuple(r) for r in read_deltas(spark, run).collect()) == [(1, "x", 0), (1, "x", 1)]
