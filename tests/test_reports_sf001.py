"""Report queries on the sf0.01 tables: approximations within their bounds, exact facts hold."""

from __future__ import annotations

import math

from grantlens import runs
from grantlens.plans import loading, tags, trends
from tests.conftest import duck

_AWARD_TAGS = f"WITH award AS ({loading.AWARD_TABLE_SQL}), tags AS ({tags.TAG_TABLE_SQL}) "


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(_AWARD_TAGS + """
        SELECT a.fy, count(DISTINCT t.cui) FROM tags t JOIN award a USING (application_id)
        WHERE t.cui <> '' AND a.fy IS NOT NULL GROUP BY a.fy""").fetchall())
    got = {r["fy"]: r["distinct_concepts"] for r in runs.approx_distinct_concepts_per_year(spark, sf001).collect()}
    assert set(got) == set(exact)
    for fy, n in exact.items():
        assert abs(got[fy] - n) <= 0.05 * n


def test_cost_quantiles_rank_bounds(spark, sf001):
    con = duck(sf001)
    costs = {}
    for fy, cost in con.execute(f"WITH award AS ({loading.AWARD_TABLE_SQL}) SELECT fy, total_cost FROM award "
                                "WHERE fy IS NOT NULL AND total_cost IS NOT NULL").fetchall():
        costs.setdefault(fy, []).append(cost)
    got = {r["fy"]: r for r in runs.approx_cost_quantiles(spark, sf001).collect()}
    assert set(got) == set(costs)
    for fy, values in costs.items():
        n = len(values)
        assert got[fy]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[fy][col]
            assert v in values
            at_most = sum(1 for x in values if x <= v)
            assert math.floor((q - 0.01) * n) <= at_most <= math.ceil((q + 0.01) * n)


def test_heavy_hitters(spark, sf001):
    counts = dict(duck(sf001).execute(_AWARD_TAGS + "SELECT cui, count(*) FROM tags WHERE cui <> '' GROUP BY cui")
                  .fetchall())
    total = sum(counts.values())
    got = {r["cui"]: r["estimate"] for r in runs.approx_top_concepts(spark, sf001).collect()}
    for cui, c in counts.items():
        if c >= 0.01 * total:
            assert cui in got
        if c < 0.005 * total:
            assert cui not in got
    for cui, est in got.items():
        assert abs(est - counts[cui]) <= 0.001 * total


def test_clean_tables_have_no_key_violations(spark, sf001):
    assert runs.key_violations(spark, sf001).count() == 0


def test_funnel_stages_narrow(spark, sf001):
    rows = runs.processing_funnel_by_year(spark, sf001).collect()
    total = sum(r["awards"] for r in rows)
    assert total == runs.load_awards(spark, sf001).count()
    for r in rows:
        assert r["awards"] >= r["r01_new"] >= r["eligible"] >= 0
        assert r["awards"] >= r["batched"] >= r["processed"] >= 0
    assert sum(r["processed"] for r in rows) == runs.processed_awards(spark, sf001).count()


def test_build_aggregates_counts(spark, sf001):
    got = {r["table_name"]: r["row_count"] for r in runs.build_aggregates(spark, sf001).collect()}
    con = duck(sf001)
    for name, sql in (("count_year", trends.COUNT_YEAR_SQL), ("count_term", trends.COUNT_TERM_SQL),
                      ("count_term_year", trends.COUNT_TERM_YEAR_SQL), ("dispersion", trends.DISPERSION_SQL)):
        assert got[name] == con.execute(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]


def _exact_near_duplicates(con):
    """All abstract pairs with Jaccard >= 0.7 over 3-word shingles, by an inverted index."""
    import itertools
    import re
    from collections import defaultdict

    sets = {}
    for app, text in con.execute(loading.ABSTRACT_TABLE_SQL).fetchall():
        toks = re.findall(r"[^\W_]+", text.lower()) if text is not None else []
        if len(toks) >= 3:
            sets[app] = frozenset(" ".join(toks[i:i + 3]) for i in range(len(toks) - 2))
    index = defaultdict(list)
    for app, s in sets.items():
        for x in s:
            index[x].append(app)
    common = {x for x, ids in index.items() if len(ids) >= 200}
    pairs = set()
    for x, ids in index.items():
        if x not in common:
            pairs.update(itertools.combinations(sorted(ids), 2))
    only_common = sorted(a for a, s in sets.items() if s <= common)
    pairs.update(itertools.combinations(only_common, 2))
    out = {}
    for a, b in pairs:
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.7:
            out[(a, b)] = j
    return sets, out


def test_near_duplicates_against_brute_force(spark, sf001):
    sets, exact = _exact_near_duplicates(duck(sf001))
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in runs.near_duplicate_abstracts(spark, sf001).collect()}
    assert {p for p, j in exact.items() if j >= 0.9} <= set(got)
    for (a, b), sim in got.items():
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert j >= 0.7 and abs(sim - j) <= 0.1
