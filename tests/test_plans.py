"""Plan shape of the core jobs, read with EXPLAIN, and independence from the partition count."""

from __future__ import annotations

import re

import pytest

from grantlens.plans import loading, search, tags, trends
from grantlens.sources.raw import RawInputs


def _plan(spark, df, name: str) -> str:
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").first()[0]


@pytest.fixture(scope="module")
def core(spark, sf001):
    raw = RawInputs(spark, sf001)
    awards = loading.load_awards(raw.award_rows)
    tag_table = tags.load_term_files(raw.tag_lines, tags.registered_files(raw.result_files, raw.batches))
    processed = trends.processed_awards(awards, raw.batch_items, raw.batches, raw.result_files)
    years = trends.count_year(processed)
    term_years = trends.count_term_year(tag_table, awards, years)
    return dict(raw=raw, awards=awards, tags=tag_table, years=years, term_years=term_years)


def test_no_python_and_no_global_window(spark, core):
    for name in ("years", "term_years"):
        plan = _plan(spark, core[name], f"plan_{name}")
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        for spec in re.findall(r"windowspecdefinition\(([^)]*)", plan):
            assert not spec.startswith("specifiedwindowframe"), spec
        assert "SinglePartition" not in plan


def test_scans_are_pruned(spark, core):
    plan = _plan(spark, core["years"], "plan_years_scan")
    award_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "fy:string" in line]
    assert award_scan and all("project_terms" not in line for line in award_scan)
    page = search.query_term_years(core["term_years"], term=["Humans"], sort="-prop")
    assert "TakeOrderedAndProject" in _plan(spark, page, "plan_page")


def test_results_do_not_depend_on_partition_count(spark, core):
    def rows():
        return sorted(tuple(r) for r in core["term_years"].collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many and len(few) > 0


def test_upsert_thins_keys_before_the_shuffle(spark, core):
    plan = _plan(spark, core["awards"], "plan_awards")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_tag_lines_are_split_once(spark, core):
    core["tags"].createOrReplaceTempView("plan_tags")
    physical = spark.sql("EXPLAIN SELECT * FROM plan_tags").first()[0]
    assert physical.count("regexp_extract_all(") == 1
