"""The typed tables and trend aggregates agree with their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from grantlens import runs
from grantlens.plans import loading, tags, trends
from tests.conftest import assert_same_rows, duck

CASES = [
    ("load_awards", loading.AWARD_TABLE_SQL),
    ("load_abstracts", loading.ABSTRACT_TABLE_SQL),
    ("parse_tag_lines", tags.PARSED_TAG_LINES_SQL),
    ("load_term_files", tags.TAG_TABLE_SQL),
    ("tags_with_year", tags.TAGS_WITH_YEAR_SQL),
    ("processed_awards", trends.PROCESSED_AWARDS_SQL),
    ("count_year", trends.COUNT_YEAR_SQL),
    ("count_term", trends.COUNT_TERM_SQL),
    ("count_term_year", trends.COUNT_TERM_YEAR_SQL),
    ("dispersion", trends.DISPERSION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(runs, name)(spark, sf001)
    assert_same_rows(df, duck(sf001), sql)


def test_count_year_sums_to_processed(spark, sf001):
    years = runs.count_year(spark, sf001)
    processed = runs.processed_awards(spark, sf001)
    assert sum(r["count"] for r in years.collect()) == processed.count()
