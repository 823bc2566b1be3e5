"""The four derived trend tables and the population behind them.

* ``processed_awards``: awards whose tagging batch is done, the denominator population.
* ``count_year``: processed awards per fiscal year.
* ``count_term``: per concept, its label, tagged awards and share of all processed awards.
* ``count_term_year``: per year and concept, label, tagged awards and share of the
  year's processed awards (the flagship table).
* ``dispersion``: per concept, sample standard deviation, mean and coefficient of
  variation of its yearly shares.

Labels are ``max(term)`` in binary (code point) order. Counts aggregate before any
join to the small yearly totals, and partial aggregation absorbs very common
concepts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.plans.loading import AWARD_TABLE_SQL
from grantlens.plans.tags import TAG_TABLE_SQL, done_batches, valid_concepts


def processed_awards(awards: DataFrame, batch_items: DataFrame, batches: DataFrame,
                     result_files: DataFrame) -> DataFrame:
    """``(application_id, fy, batch_id)`` of every award whose batch is done."""
    done = done_batches(batches, result_files).select(F.col("id").alias("batch_id"))
    items = batch_items.select("application_id", "batch_id").join(done, "batch_id", "left_semi")
    return awards.select("application_id", "fy").join(items, "application_id").select(
        "application_id", "fy", "batch_id")


def count_year(processed: DataFrame) -> DataFrame:
    """Processed awards per fiscal year; a processed award without a year fails the job.

    The check reads the group's count, so no filter pushed from a later join can move it
    below the aggregation, where it would see awards that are not processed.
    """
    counts = processed.groupBy("fy").agg(F.count(F.lit(1)).alias("count"))
    bad = F.col("fy").isNull() & (F.col("count") > 0)
    fail = F.raise_error(F.concat(F.lit("processed awards without fiscal year: "), F.col("count").cast("string")))
    # Both columns carry the check, so a reader of either one (a join on fy, a sum of
    # count) enforces it.
    return counts.select(F.when(bad, fail).otherwise(F.col("fy")).alias("fy"),
                         F.when(bad, fail).otherwise(F.col("count")).alias("count"))


def count_term(tags: DataFrame, years: DataFrame) -> DataFrame:
    """Per concept over all tags (orphans included): greatest label, count, share of all processed."""
    total = years.select(F.sum("count").cast("double")).scalar()
    counts = valid_concepts(tags).groupBy("cui").agg(F.max("term").alias("term"),
                                                     F.count(F.lit(1)).alias("count"))
    return counts.select("cui", "term", "count", (F.col("count") / total).alias("prop"))


def count_term_year(tags: DataFrame, awards: DataFrame, years: DataFrame) -> DataFrame:
    """Per (fy, cui) with processed awards that year: greatest label, count and share."""
    tagged = valid_concepts(tags).select("application_id", "cui", "term").join(
        awards.select("application_id", "fy"), "application_id")
    counts = tagged.groupBy("fy", "cui").agg(F.max("term").alias("term"), F.count(F.lit(1)).alias("count"))
    return counts.join(years.select("fy", F.col("count").alias("_total")), "fy").select(
        "fy", "cui", "term", "count", (F.col("count") / F.col("_total")).alias("prop"))


def dispersion(term_years: DataFrame) -> DataFrame:
    """Per concept: stddev_samp and mean of its yearly shares and their ratio."""
    stats = term_years.groupBy("cui").agg(
        F.max("term").alias("term"), F.stddev_samp("prop").alias("stddev"), F.avg("prop").alias("avg"))
    return stats.select("cui", "term", "stddev", "avg", (F.col("stddev") / F.col("avg")).alias("disp"))


def state_shares(tags: DataFrame, awards: DataFrame, batch_items: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``count_year`` and ``count_term_year`` of a state in which only the registry says what is done."""
    no_files = batches.where("false").select(F.col("id").alias("batch_id"))
    years = count_year(processed_awards(awards, batch_items, batches, no_files))
    return years, count_term_year(tags, awards, years)


def changed_shares(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of two ``count_term_year`` tables whose count or share differ, or that only one has."""
    sides = [df.select("fy", "cui", *[F.col(c).alias(f"{side}_{c}") for c in ("term", "count", "prop")])
             for side, df in (("old", old), ("new", new))]
    same = F.col("old_count").eqNullSafe(F.col("new_count")) & F.col("old_prop").eqNullSafe(F.col("new_prop"))
    return sides[0].join(sides[1], ["fy", "cui"], "full").where(~same).select(
        "fy", "cui", F.coalesce("new_term", "old_term").alias("term"), "old_count", "new_count", "old_prop", "new_prop")


# Reference SQL (DuckDB, over the raw tables as views).
_CTES = f"WITH award AS ({AWARD_TABLE_SQL}), tags AS ({TAG_TABLE_SQL})\n"
_PROCESSED = """
SELECT a.application_id, a.fy, i.batch_id
FROM award a JOIN batch_items i USING (application_id) JOIN batches b ON b.id = i.batch_id
WHERE coalesce(b.done, false) OR b.id IN (SELECT batch_id FROM result_files)
"""
_COUNT_YEAR = f"SELECT fy, CAST(count(*) AS BIGINT) AS count FROM ({_PROCESSED}) GROUP BY fy"
_COUNT_TERM_YEAR = f"""
SELECT t.fy, t.cui, t.term, t.count, t.count / CAST(y.count AS DOUBLE) AS prop
FROM (SELECT a.fy, g.cui, max(g.term) AS term, CAST(count(*) AS BIGINT) AS count
      FROM tags g JOIN award a USING (application_id) WHERE g.cui <> '' GROUP BY a.fy, g.cui) t
JOIN ({_COUNT_YEAR}) y ON y.fy = t.fy
"""
PROCESSED_AWARDS_BODY_SQL = _PROCESSED
COUNT_YEAR_BODY_SQL = _COUNT_YEAR
COUNT_TERM_YEAR_BODY_SQL = _COUNT_TERM_YEAR
PROCESSED_AWARDS_SQL = _CTES + _PROCESSED
COUNT_YEAR_SQL = _CTES + _COUNT_YEAR
COUNT_TERM_SQL = _CTES + f"""
SELECT cui, max(term) AS term, CAST(count(*) AS BIGINT) AS count,
       count(*) / (SELECT CAST(sum(count) AS DOUBLE) FROM ({_COUNT_YEAR})) AS prop
FROM tags WHERE cui <> '' GROUP BY cui
"""
COUNT_TERM_YEAR_SQL = _CTES + _COUNT_TERM_YEAR
DISPERSION_SQL = _CTES + f"""
SELECT cui, max(term) AS term, stddev_samp(prop) AS stddev, avg(prop) AS avg,
       stddev_samp(prop) / avg(prop) AS disp
FROM ({_COUNT_TERM_YEAR}) GROUP BY cui
"""
BUILD_AGGREGATES_SQL = _CTES + f"""
SELECT 'count_year' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({_COUNT_YEAR})
UNION ALL SELECT 'count_term', count(*) FROM (SELECT DISTINCT cui FROM tags WHERE cui <> '')
UNION ALL SELECT 'count_term_year', count(*) FROM ({_COUNT_TERM_YEAR})
UNION ALL SELECT 'dispersion', count(*) FROM (SELECT DISTINCT cui FROM ({_COUNT_TERM_YEAR}))
"""
