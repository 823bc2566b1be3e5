"""Data-quality reports: key and reference violations, orphans, vocabulary conflicts, funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.text import normalized_phrase
from grantlens.plans.loading import ABSTRACT_TABLE_SQL, AWARD_TABLE_SQL
from grantlens.plans.tags import PARSED_TAG_LINES_SQL, TAG_TABLE_SQL, valid_concepts
from grantlens.plans.trends import PROCESSED_AWARDS_BODY_SQL


def key_violations(batch_items: DataFrame, batches: DataFrame, parsed: DataFrame, result_files: DataFrame,
                   processed: DataFrame) -> DataFrame:
    """``(check_name, subject, n)`` for every violation that would fail the tag load or rebuild.

    ``parsed`` is every valid tag row (all files); ``processed`` the processed awards.
    """
    ids = batches.select(F.col("id").alias("batch_id"))
    dangling = (batch_items.join(ids, "batch_id", "left_anti")
                .select(F.lit("dangling_batch").alias("check_name"),
                        F.col("application_id").cast("string").alias("subject"), F.lit(1).cast("bigint").alias("n")))
    dup = (parsed.groupBy("batch_id", "application_id", "cui").agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") > 1)
           .select(F.lit("duplicate_tag").alias("check_name"),
                   F.concat_ws("|", F.col("batch_id").cast("string"), F.col("application_id").cast("string"),
                               F.col("cui")).alias("subject"), "n"))
    unknown = (result_files.select("batch_id").join(ids, "batch_id", "left_anti")
               .select(F.lit("unknown_result_batch").alias("check_name"),
                       F.col("batch_id").cast("string").alias("subject"), F.lit(1).cast("bigint").alias("n")))
    null_fy = (processed.filter(F.col("fy").isNull())
               .select(F.lit("null_fy_processed").alias("check_name"),
                       F.col("application_id").cast("string").alias("subject"), F.lit(1).cast("bigint").alias("n")))
    return dangling.unionByName(dup).unionByName(unknown).unionByName(null_fy)


def orphan_records(abstract_rows: DataFrame, award_rows: DataFrame, tags: DataFrame, result_files: DataFrame,
                   batches: DataFrame, batch_items: DataFrame) -> DataFrame:
    """``(kind, id)`` for records that name awards or batches that do not exist."""
    award_ids = award_rows.select("application_id")
    batch_ids = batches.select(F.col("id").alias("batch_id"))

    def kind(df: DataFrame, name: str, col: str) -> DataFrame:
        return df.select(F.lit(name).alias("kind"), F.col(col).cast("bigint").alias("id"))

    parts = [
        kind(abstract_rows.select("application_id").distinct().join(award_ids, "application_id", "left_anti"),
             "abstract_without_award", "application_id"),
        kind(tags.select("application_id").distinct().join(award_ids, "application_id", "left_anti"),
             "tag_without_award", "application_id"),
        kind(batch_items.join(award_ids, "application_id", "left_anti"), "item_without_award", "application_id"),
        kind(batch_items.join(batch_ids, "batch_id", "left_anti"), "item_without_batch", "application_id"),
        kind(result_files.join(batch_ids, "batch_id", "left_anti"), "file_without_batch", "batch_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def vocabulary_conflicts(vocabulary: DataFrame) -> DataFrame:
    """Normalised phrases held by several vocabulary rows, with their concepts."""
    norm = vocabulary.select(normalized_phrase(F.col("phrase")).alias("phrase"), "cui").filter(F.col("phrase") != "")
    grouped = norm.groupBy("phrase").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.sort_array(F.collect_set("cui")).alias("cuis"))
    return grouped.filter(F.col("n_rows") > 1).select(
        "phrase", "n_rows", "cuis", (F.size("cuis") > 1).alias("ambiguous"))


def processing_funnel_by_year(awards: DataFrame, eligible: DataFrame, batch_items: DataFrame,
                              processed: DataFrame, tags: DataFrame) -> DataFrame:
    """Per fiscal year, awards reaching each stage: loaded, R01 new, eligible, batched, processed, tagged."""
    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("application_id").distinct().select("application_id", F.lit(1).alias(name))

    base = awards.select("application_id", "fy", (
        (F.col("activity") == "R01") & (F.col("application_type") == 1)).alias("_r01"))
    for df, name in ((eligible, "_eligible"), (batch_items, "_batched"), (processed, "_processed"),
                     (valid_concepts(tags), "_tagged")):
        base = base.join(flag(df, name), "application_id", "left")

    def n(c):
        return F.count(F.when(c, F.lit(1))).cast("bigint")

    return base.groupBy("fy").agg(
        F.count(F.lit(1)).alias("awards"), n(F.coalesce(F.col("_r01"), F.lit(False))).alias("r01_new"),
        n(F.col("_eligible").isNotNull()).alias("eligible"), n(F.col("_batched").isNotNull()).alias("batched"),
        n(F.col("_processed").isNotNull()).alias("processed"), n(F.col("_tagged").isNotNull()).alias("tagged"))


# Reference SQL (DuckDB, over the raw tables as views).
_NORMALIZED_PHRASE_SQL = r"array_to_string(regexp_extract_all(lower(phrase), '[\p{L}\p{N}]+'), ' ')"

VOCABULARY_CONFLICTS_SQL = f"""
SELECT phrase, count(*) AS n_rows, list_sort(list(DISTINCT cui) FILTER (WHERE cui IS NOT NULL)) AS cuis,
       count(DISTINCT cui) > 1 AS ambiguous
FROM (SELECT {_NORMALIZED_PHRASE_SQL} AS phrase, cui FROM vocabulary) WHERE phrase <> ''
GROUP BY phrase HAVING count(*) > 1
"""
ORPHAN_RECORDS_SQL = f"""
WITH tags AS ({TAG_TABLE_SQL})
SELECT DISTINCT * FROM (
  SELECT 'abstract_without_award' AS kind, application_id AS id FROM abstract_rows
   WHERE application_id NOT IN (SELECT application_id FROM award_rows)
  UNION ALL SELECT 'tag_without_award', application_id FROM tags
   WHERE application_id NOT IN (SELECT application_id FROM award_rows)
  UNION ALL SELECT 'item_without_award', application_id FROM batch_items
   WHERE application_id NOT IN (SELECT application_id FROM award_rows)
  UNION ALL SELECT 'item_without_batch', application_id FROM batch_items
   WHERE batch_id IS NULL OR batch_id NOT IN (SELECT id FROM batches)
  UNION ALL SELECT 'file_without_batch', batch_id FROM result_files WHERE batch_id NOT IN (SELECT id FROM batches)
)
"""
PROCESSING_FUNNEL_BY_YEAR_SQL = f"""
WITH award AS ({AWARD_TABLE_SQL}), abstract AS ({ABSTRACT_TABLE_SQL}), tags AS ({TAG_TABLE_SQL}),
processed AS ({PROCESSED_AWARDS_BODY_SQL}),
eligible AS (
  SELECT a.application_id FROM award a JOIN abstract b USING (application_id)
  WHERE a.activity = 'R01' AND a.application_type = 1 AND b.abstract_text IS NOT NULL AND b.abstract_text <> ''
    AND a.application_id NOT IN (SELECT application_id FROM batch_items))
SELECT a.fy, count(*) AS awards,
       count(*) FILTER (WHERE a.activity = 'R01' AND a.application_type = 1) AS r01_new,
       count(*) FILTER (WHERE a.application_id IN (SELECT application_id FROM eligible)) AS eligible,
       count(*) FILTER (WHERE a.application_id IN (SELECT application_id FROM batch_items)) AS batched,
       count(*) FILTER (WHERE a.application_id IN (SELECT application_id FROM processed)) AS processed,
       count(*) FILTER (WHERE a.application_id IN (SELECT application_id FROM tags WHERE cui <> '')) AS tagged
FROM award a GROUP BY a.fy
"""
KEY_VIOLATIONS_SQL = f"""
WITH award AS ({AWARD_TABLE_SQL}), parsed AS ({PARSED_TAG_LINES_SQL}), processed AS ({PROCESSED_AWARDS_BODY_SQL})
SELECT 'dangling_batch' AS check_name, CAST(application_id AS VARCHAR) AS subject, CAST(1 AS BIGINT) AS n
FROM batch_items WHERE batch_id IS NULL OR batch_id NOT IN (SELECT id FROM batches)
UNION ALL
SELECT 'duplicate_tag', concat_ws('|', batch_id, application_id, cui), count(*) FROM parsed
GROUP BY batch_id, application_id, cui HAVING count(*) > 1
UNION ALL
SELECT 'unknown_result_batch', CAST(batch_id AS VARCHAR), 1 FROM result_files WHERE batch_id NOT IN (SELECT id FROM batches)
UNION ALL
SELECT 'null_fy_processed', CAST(application_id AS VARCHAR), 1 FROM processed WHERE fy IS NULL
"""
