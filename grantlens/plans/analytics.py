"""Reports over the trend tables, the award table and the tags.

All are aggregations or windows over small derived tables (concepts x years) or
hash aggregations with partial (map-side) aggregation over the large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions.parsing import strip_unicode
from grantlens.plans.loading import _STRIP_SQL, ABSTRACT_TABLE_SQL, AWARD_TABLE_SQL
from grantlens.plans.tags import TAG_TABLE_SQL, valid_concepts
from grantlens.plans.trends import COUNT_TERM_YEAR_BODY_SQL, COUNT_YEAR_BODY_SQL, PROCESSED_AWARDS_BODY_SQL


# Trend-table reports -------------------------------------------------------------------

def term_trend_slope(term_years: DataFrame) -> DataFrame:
    """Least-squares slope of each concept's yearly share (concepts seen in two or more years)."""
    return (term_years.groupBy("cui").agg(
        F.max("term").alias("term"), F.count(F.lit(1)).alias("n_years"), F.min("fy").alias("first_fy"),
        F.max("fy").alias("last_fy"), F.regr_slope(F.col("prop"), F.col("fy").cast("double")).alias("slope"))
        .filter(F.col("n_years") >= 2))


def top_terms_per_year(term_years: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` concepts with the most tagged awards in each year (ties by cui)."""
    w = Window.partitionBy("fy").orderBy(F.col("count").desc(), F.col("cui").asc())
    ranked = term_years.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= int(k)).select(
        "fy", F.col("rank").cast("int"), "cui", "term", "count", "prop")


def term_year_change(term_years: DataFrame) -> DataFrame:
    """Each concept-year with the previous year in which the concept has data, and the change."""
    w = Window.partitionBy("cui").orderBy("fy")
    return term_years.select(
        "fy", "cui", "term", "prop", F.lag("fy").over(w).alias("prev_fy"), F.lag("prop").over(w).alias("prev_prop"),
    ).withColumn("change", F.col("prop") - F.col("prev_prop"))


def term_lifespan(term_years: DataFrame) -> DataFrame:
    """First and last year, number of years, and the peak year (earliest on ties) per concept."""
    peak = F.max_by(F.struct("fy", "prop"), F.struct(F.col("prop"), -F.col("fy")))
    return term_years.groupBy("cui").agg(
        F.max("term").alias("term"), F.min("fy").alias("first_fy"), F.max("fy").alias("last_fy"),
        F.count(F.lit(1)).alias("n_years"), peak.alias("_peak"),
    ).select("cui", "term", "first_fy", "last_fy", "n_years", F.col("_peak.fy").alias("peak_fy"),
             F.col("_peak.prop").alias("peak_prop"))


def emerging_terms(term_years: DataFrame, recent: int = 2, min_count: int = 5) -> DataFrame:
    """Concepts first seen in the last ``recent`` years with at least ``min_count`` tagged awards."""
    latest = term_years.select(F.max("fy")).scalar()
    per = term_years.groupBy("cui").agg(F.max("term").alias("term"), F.min("fy").alias("first_fy"),
                                        F.sum("count").alias("total_count"))
    return per.filter((F.col("first_fy") > latest - F.lit(int(recent))) & (F.col("total_count") >= int(min_count))
                      ).select("cui", "term", "first_fy", "total_count")


# Money and categories -----------------------------------------------------------------

def _money(c: str) -> F.Column:
    return F.sum(F.col(c)).cast("decimal(38,2)")


def funding_by_term_year(tags: DataFrame, awards: DataFrame) -> DataFrame:
    """Per (fy, cui): label, tagged awards and the exact sum of their total cost."""
    joined = valid_concepts(tags).select("application_id", "cui", "term").join(
        awards.select("application_id", "fy", "total_cost"), "application_id")
    return joined.groupBy("fy", "cui").agg(F.max("term").alias("term"), F.count(F.lit(1)).alias("awards"),
                                           _money("total_cost").alias("total_cost"))


def funding_by_institute_year(awards: DataFrame) -> DataFrame:
    """Per (fy, administering_ic): awards, awards with a cost, and exact cost sums."""
    return awards.groupBy("fy", "administering_ic").agg(
        F.count(F.lit(1)).alias("awards"), F.count("total_cost").alias("with_cost"),
        _money("total_cost").alias("total_cost"), _money("total_cost_sub_project").alias("sub_project_cost"))


def _items_per_year(awards: DataFrame, list_col: str, item_col: str) -> DataFrame:
    """Per (fy, item): awards listing it (once each) and their share of the year's awards."""
    per_year = awards.groupBy("fy").agg(F.count(F.lit(1)).alias("_year_awards"))
    items = awards.select("fy", F.explode(F.array_distinct(F.col(list_col))).alias(item_col))
    counts = items.groupBy("fy", item_col).agg(F.count(F.lit(1)).alias("awards"))
    joined = counts.join(per_year, counts["fy"].eqNullSafe(per_year["fy"])).select(
        counts["fy"], item_col, "awards", (F.col("awards") / F.col("_year_awards")).alias("share"))
    return joined


def spending_category_trends(awards: DataFrame) -> DataFrame:
    """Yearly number and share of awards in each spending category."""
    return _items_per_year(awards, "nih_spending_cats", "category")


def project_term_year_counts(awards: DataFrame) -> DataFrame:
    """Yearly number and share of awards listing each of the export's own project terms."""
    return _items_per_year(awards, "project_terms", "project_term")


def top_organizations(awards: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` organisations with the most award money (ties by name), ranked."""
    per = awards.filter(F.col("org_name").isNotNull()).groupBy("org_name").agg(
        F.count(F.lit(1)).alias("awards"),
        F.coalesce(_money("total_cost"), F.lit(0).cast("decimal(38,2)")).alias("total_cost"))
    order = [F.col("total_cost").desc(), F.col("org_name").asc()]
    top = per.orderBy(*order).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "org_name", "awards", "total_cost")


def project_core() -> Column:
    """The project of an award: ``5R01QA012345-07`` gives ``R01QA012345``."""
    return F.substring_index(F.expr("substring(full_project_num, 2)"), "-", 1)


def continuing_projects(awards: DataFrame) -> DataFrame:
    """Per project core (``5R01QA012345-07`` gives ``R01QA012345``): awards, year span and cost."""
    return awards.filter(F.col("full_project_num").isNotNull()).groupBy(project_core().alias("core")).agg(
        F.count(F.lit(1)).alias("awards"), F.min("fy").alias("first_fy"), F.max("fy").alias("last_fy"),
        F.count_distinct("fy").alias("n_years"), _money("total_cost").alias("total_cost"))


def term_counts_by_institute(tags: DataFrame, processed: DataFrame, awards: DataFrame) -> DataFrame:
    """Per (administering_ic, cui): processed awards carrying the concept and their share."""
    proc = processed.select("application_id").join(awards.select("application_id", "administering_ic"),
                                                    "application_id")
    totals = proc.groupBy("administering_ic").agg(F.count(F.lit(1)).alias("_total"))
    counts = (valid_concepts(tags).select("application_id", "cui").join(proc, "application_id")
              .groupBy("administering_ic", "cui").agg(F.count(F.lit(1)).alias("awards")))
    joined = counts.join(totals, counts["administering_ic"].eqNullSafe(totals["administering_ic"]))
    return joined.select(counts["administering_ic"], "cui", "awards",
                         (F.col("awards") / F.col("_total")).alias("share"))


# Labels -------------------------------------------------------------------------------

def label_variants(tags: DataFrame) -> DataFrame:
    """Concepts tagged with more than one distinct label, and the label the trend tables show."""
    per = valid_concepts(tags).groupBy("cui").agg(F.sort_array(F.collect_set("term")).alias("labels"))
    return per.filter(F.size("labels") > 1).select(
        "cui", F.size("labels").cast("bigint").alias("n_labels"), F.element_at("labels", -1).alias("chosen"),
        "labels")


def shared_labels(tags: DataFrame) -> DataFrame:
    """Labels used by more than one concept."""
    per = valid_concepts(tags).groupBy("term").agg(F.sort_array(F.collect_set("cui")).alias("cuis"))
    return per.filter(F.size("cuis") > 1).select("term", F.size("cuis").cast("bigint").alias("n_cuis"), "cuis")


def project_terms_tag_overlap(processed: DataFrame, awards: DataFrame, tags: DataFrame) -> DataFrame:
    """Per processed award: own project terms vs. lower-cased tagger labels, and their Jaccard index."""
    tagged = valid_concepts(tags).groupBy("application_id").agg(
        F.collect_set(F.lower("term")).alias("tagged"))
    base = processed.select("application_id").join(
        awards.select("application_id", F.array_distinct("project_terms").alias("own")), "application_id")
    joined = base.join(tagged, "application_id", "left").withColumn(
        "tagged", F.coalesce(F.col("tagged"), F.array().cast("array<string>")))
    union = F.size(F.array_union(F.coalesce("own", F.array().cast("array<string>")), "tagged"))
    both = F.size(F.array_intersect(F.coalesce("own", F.array().cast("array<string>")), "tagged"))
    return joined.select(
        "application_id", F.size(F.coalesce("own", F.array().cast("array<string>"))).cast("bigint").alias("n_own"),
        F.size("tagged").cast("bigint").alias("n_tagged"), both.cast("bigint").alias("n_both"),
        F.when(union > 0, both / union).alias("jaccard"))


# Abstract duplicates ------------------------------------------------------------------

def duplicate_abstracts(abstracts: DataFrame) -> DataFrame:
    """Awards whose stripped abstract equals another award's, with group id and size.

    Texts are grouped by a SHA-256 digest of the stripped text, so the shuffle carries
    32 bytes per abstract; a very common text is absorbed by partial aggregation, and
    the join back is split by adaptive skew handling.
    """
    stripped = strip_unicode(F.col("abstract_text"))
    keyed = abstracts.filter(F.col("abstract_text").isNotNull() & (stripped != "")).select(
        "application_id", F.sha2(stripped, 256).alias("_k"))
    groups = keyed.groupBy("_k").agg(F.min("application_id").alias("group_id"),
                                     F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") > 1)
    return keyed.join(groups, "_k").select("application_id", "group_id", "group_size")


# Approximate summaries ----------------------------------------------------------------

def approx_distinct_concepts_per_year(tags_year: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct concepts per fiscal year (1% relative std. dev.)."""
    rows = tags_year.filter((F.col("cui") != "") & F.col("fy").isNotNull())
    return rows.groupBy("fy").agg(F.approx_count_distinct("cui", rsd).cast("double").alias("distinct_concepts"))


def approx_cost_quantiles(awards: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per fiscal year: exact count and approximate 50th, 90th and 99th percentile of total cost."""
    rows = awards.filter(F.col("fy").isNotNull() & F.col("total_cost").isNotNull())
    q = F.percentile_approx("total_cost", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("fy").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "fy", "n", *[F.col("_q")[i].cast("decimal(30,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def approx_top_concepts(tags: DataFrame, share: float = 0.01) -> DataFrame:
    """Concepts on at least ``share`` of all tags, with their counts.

    Counting per concept is a hash aggregation whose map-side partial counts shrink
    the shuffle to (partitions x concepts), so the counts are exact at no extra cost.
    """
    rows = valid_concepts(tags)
    total = rows.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = rows.groupBy("cui").agg(F.count(F.lit(1)).cast("double").alias("estimate"))
    return counts.filter(F.col("estimate") >= total * F.lit(float(share)))


# Reference SQL (DuckDB, over the raw tables as views) -----------------------------------

_CTES = f"""WITH award AS ({AWARD_TABLE_SQL}), tags AS ({TAG_TABLE_SQL}),
processed AS ({PROCESSED_AWARDS_BODY_SQL}), count_year AS ({COUNT_YEAR_BODY_SQL}),
count_term_year AS ({COUNT_TERM_YEAR_BODY_SQL})
"""

TERM_TREND_SLOPE_SQL = _CTES + """
SELECT cui, max(term) AS term, count(*) AS n_years, min(fy) AS first_fy, max(fy) AS last_fy,
       regr_slope(prop, CAST(fy AS DOUBLE)) AS slope
FROM count_term_year GROUP BY cui HAVING count(*) >= 2
"""
TOP_TERMS_PER_YEAR_SQL = _CTES + """
SELECT fy, CAST(rank AS INTEGER) AS rank, cui, term, count, prop FROM (
  SELECT *, row_number() OVER (PARTITION BY fy ORDER BY count DESC, cui) AS rank FROM count_term_year
) WHERE rank <= 10
"""
TERM_YEAR_CHANGE_SQL = _CTES + """
SELECT fy, cui, term, prop, lag(fy) OVER w AS prev_fy, lag(prop) OVER w AS prev_prop,
       prop - lag(prop) OVER w AS change
FROM count_term_year WINDOW w AS (PARTITION BY cui ORDER BY fy)
"""
TERM_LIFESPAN_SQL = _CTES + """
SELECT cui, max(term) AS term, min(fy) AS first_fy, max(fy) AS last_fy, count(*) AS n_years,
       arg_max(fy, [prop, -fy]) AS peak_fy, max(prop) AS peak_prop
FROM count_term_year GROUP BY cui
"""
EMERGING_TERMS_SQL = _CTES + """
SELECT cui, max(term) AS term, min(fy) AS first_fy, CAST(sum(count) AS BIGINT) AS total_count
FROM count_term_year GROUP BY cui
HAVING min(fy) > (SELECT max(fy) FROM count_term_year) - 2 AND sum(count) >= 5
"""
FUNDING_BY_TERM_YEAR_SQL = _CTES + """
SELECT a.fy, t.cui, max(t.term) AS term, count(*) AS awards, CAST(sum(a.total_cost) AS DECIMAL(38,2)) AS total_cost
FROM tags t JOIN award a USING (application_id) WHERE t.cui <> '' GROUP BY a.fy, t.cui
"""
FUNDING_BY_INSTITUTE_YEAR_SQL = _CTES + """
SELECT fy, administering_ic, count(*) AS awards, count(total_cost) AS with_cost,
       CAST(sum(total_cost) AS DECIMAL(38,2)) AS total_cost,
       CAST(sum(total_cost_sub_project) AS DECIMAL(38,2)) AS sub_project_cost
FROM award GROUP BY fy, administering_ic
"""
_ITEMS_PER_YEAR = """
SELECT i.fy, i.item AS {item}, count(*) AS awards, count(*) / CAST(y.n AS DOUBLE) AS share
FROM (SELECT DISTINCT application_id, fy, unnest({col}) AS item FROM award) i
JOIN (SELECT fy, count(*) AS n FROM award GROUP BY fy) y ON i.fy IS NOT DISTINCT FROM y.fy
GROUP BY i.fy, i.item, y.n
"""
SPENDING_CATEGORY_TRENDS_SQL = _CTES + _ITEMS_PER_YEAR.format(item="category", col="nih_spending_cats")
PROJECT_TERM_YEAR_COUNTS_SQL = _CTES + _ITEMS_PER_YEAR.format(item="project_term", col="project_terms")
TOP_ORGANIZATIONS_SQL = _CTES + """
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, org_name) AS INTEGER) AS rank, org_name, awards, total_cost
FROM (SELECT org_name, count(*) AS awards, CAST(coalesce(sum(total_cost), 0) AS DECIMAL(38,2)) AS total_cost
      FROM award WHERE org_name IS NOT NULL GROUP BY org_name)
ORDER BY rank LIMIT 20
"""
CONTINUING_PROJECTS_SQL = _CTES + """
SELECT split_part(substr(full_project_num, 2), '-', 1) AS core, count(*) AS awards, min(fy) AS first_fy,
       max(fy) AS last_fy, count(DISTINCT fy) AS n_years, CAST(sum(total_cost) AS DECIMAL(38,2)) AS total_cost
FROM award WHERE full_project_num IS NOT NULL GROUP BY 1
"""
TERM_COUNTS_BY_INSTITUTE_SQL = _CTES + """
SELECT p.administering_ic, t.cui, count(*) AS awards, count(*) / CAST(n.n AS DOUBLE) AS share
FROM tags t
JOIN (SELECT p.application_id, a.administering_ic FROM processed p JOIN award a USING (application_id)) p
  USING (application_id)
JOIN (SELECT a.administering_ic, count(*) AS n FROM processed p JOIN award a USING (application_id) GROUP BY 1) n
  ON n.administering_ic IS NOT DISTINCT FROM p.administering_ic
WHERE t.cui <> '' GROUP BY p.administering_ic, t.cui, n.n
"""
LABEL_VARIANTS_SQL = _CTES + """
SELECT cui, count(DISTINCT term) AS n_labels, max(term) AS chosen, list_sort(list(DISTINCT term)) AS labels
FROM tags WHERE cui <> '' GROUP BY cui HAVING count(DISTINCT term) > 1
"""
SHARED_LABELS_SQL = _CTES + """
SELECT term, count(DISTINCT cui) AS n_cuis, list_sort(list(DISTINCT cui)) AS cuis
FROM tags WHERE cui <> '' GROUP BY term HAVING count(DISTINCT cui) > 1
"""
PROJECT_TERMS_TAG_OVERLAP_SQL = _CTES + """
SELECT application_id, len(own) AS n_own, len(tagged) AS n_tagged,
       len(list_intersect(own, tagged)) AS n_both,
       CASE WHEN len(list_distinct(list_concat(own, tagged))) > 0
            THEN len(list_intersect(own, tagged)) / len(list_distinct(list_concat(own, tagged))) END AS jaccard
FROM (
  SELECT p.application_id, list_distinct(a.project_terms) AS own,
         coalesce((SELECT list(DISTINCT lower(t.term)) FROM tags t
                   WHERE t.application_id = p.application_id AND t.cui <> ''), []) AS tagged
  FROM processed p JOIN award a USING (application_id)
)
"""
DUPLICATE_ABSTRACTS_SQL = f"""
WITH abstract AS ({ABSTRACT_TABLE_SQL}),
kept AS (SELECT application_id, {_STRIP_SQL.format(x="abstract_text")} AS body FROM abstract
         WHERE abstract_text IS NOT NULL)
SELECT application_id, min(application_id) OVER (PARTITION BY body) AS group_id,
       count(*) OVER (PARTITION BY body) AS group_size
FROM kept WHERE body <> '' QUALIFY count(*) OVER (PARTITION BY body) > 1
"""
