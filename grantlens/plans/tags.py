"""The award-concept tag table built from the tagger's result files.

Result files are applied in ascending ``batch_id``; applying one replaces every
earlier tag of the awards it names. The end state is computed in one pass: per
``application_id`` keep the rows of the greatest batch whose file names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.operators.latest import last_source_wins
from grantlens.plans.loading import AWARD_TABLE_SQL
from grantlens.sources.tag_lines import parse_tag_lines

TAG_COLUMNS = ["application_id", "cui", "term", "score", "type", "misc", "location", "path"]


def file_rows(tag_lines: DataFrame, result_files: DataFrame) -> DataFrame:
    """Valid parsed rows of the result files that were fetched."""
    parsed = parse_tag_lines(tag_lines)
    return parsed.join(result_files.select("batch_id"), "batch_id", "left_semi")


def registered_files(result_files: DataFrame, batches: DataFrame) -> DataFrame:
    """Result files, raising on any whose batch is missing from the registry."""
    known = batches.select(F.col("id").alias("batch_id"), F.lit(True).alias("_known"))
    checked = result_files.join(known, "batch_id", "left")
    batch_id = F.when(F.col("_known").isNull(), F.raise_error(F.concat(
        F.lit("result file of unknown batch: "), F.col("batch_id").cast("string")))).otherwise(F.col("batch_id"))
    return checked.withColumn("batch_id", batch_id).drop("_known")


def unknown_result_batches(result_files: DataFrame, batches: DataFrame) -> DataFrame:
    """Result files whose batch is not in the registry."""
    return result_files.select("batch_id").join(
        batches.select(F.col("id").alias("batch_id")), "batch_id", "left_anti")


def load_term_files(tag_lines: DataFrame, result_files: DataFrame) -> DataFrame:
    """The tag table after applying every result file in ascending batch order.

    A repeated ``(application_id, cui)`` inside one file raises while the rows are
    produced, so the table can never be written with a broken key. The duplicate
    check shares the ``application_id`` shuffle of the replacement step.
    """
    rows = file_rows(tag_lines, result_files)
    winners = last_source_wins(rows, "application_id", "batch_id")
    dup = F.count(F.lit(1)).over(Window.partitionBy("application_id", "batch_id", "cui"))
    checked = winners.withColumn(
        "cui",
        F.when(dup > 1, F.raise_error(F.concat(
            F.lit("repeated tag in one result file: "), F.col("batch_id").cast("string"), F.lit("|"),
            F.col("application_id").cast("string"), F.lit("|"), F.col("cui")))).otherwise(F.col("cui")),
    )
    return checked.select(*TAG_COLUMNS)


def valid_concepts(tags: DataFrame) -> DataFrame:
    """Tags with a concept id; unmapped text has ``cui = ''``."""
    return tags.filter(F.col("cui") != "")


def tags_with_year(tags: DataFrame, awards: DataFrame) -> DataFrame:
    """Each tag of an existing award with that award's fiscal year; orphan tags drop out.

    Both sides arrive hash-partitioned on ``application_id`` (their last-row windows
    shuffle on it), so the join adds no exchange of its own.
    """
    return tags.join(awards.select("application_id", "fy"), "application_id").select(
        "application_id", "cui", "term", "score", "fy")


def done_batches(batches: DataFrame, result_files: DataFrame) -> DataFrame:
    """Ids of batches that are done, or will be once their result file is loaded."""
    has_file = result_files.select(F.col("batch_id").alias("id"), F.lit(True).alias("_has_file"))
    return (batches.select("id", "done").join(has_file, "id", "left")
            .filter(F.coalesce(F.col("done"), F.lit(False)) | F.col("_has_file").isNotNull())
            .select("id"))


def mark_done(batches: DataFrame, result_files: DataFrame) -> DataFrame:
    """The registry after a load: every batch with a result file is done; others unchanged."""
    has_file = result_files.select(F.col("batch_id").alias("id"), F.lit(True).alias("_has_file"))
    return (batches.join(has_file, "id", "left")
            .withColumn("done", F.when(F.col("_has_file").isNotNull(), F.lit(True)).otherwise(F.col("done")))
            .select("id", "submitted", "done", "path"))


def awaiting_results(batches: DataFrame) -> DataFrame:
    """Submitted batches whose results are not loaded yet and that have a job path."""
    return batches.filter(
        F.coalesce(F.col("submitted"), F.lit(False)) & ~F.coalesce(F.col("done"), F.lit(False))
        & F.col("path").isNotNull())


def load_pending_results(tags: DataFrame, tag_lines: DataFrame, result_files: DataFrame,
                         batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load the result files of awaiting batches into ``tags`` and mark those batches done.

    Returns ``(new_tags, new_batches)``. Batches that are not awaiting never change,
    even when a result file exists for them.
    """
    awaiting = awaiting_results(batches).select(F.col("id").alias("batch_id"))
    files = result_files.join(awaiting, "batch_id", "left_semi")
    loaded = load_term_files(tag_lines, files)
    new_tags = tags.join(loaded.select("application_id").distinct(), "application_id", "left_anti").unionByName(
        loaded)
    loaded_ids = files.select(F.col("batch_id").alias("id"), F.lit(True).alias("_loaded"))
    new_batches = (batches.join(loaded_ids, "id", "left")
                   .withColumn("done", F.col("_loaded").isNotNull() | F.coalesce(F.col("done"), F.lit(False)))
                   .select("id", "submitted", "done", "path"))
    return new_tags, new_batches


# Reference SQL (DuckDB, over the raw tables as views). A leading '|' makes every
# field match start with its separator.
_FIELD_SQL = r"""\|("(?:[^"]|"")*"?[^|]*|[^|]*)"""
_QUOTED_SQL = r"""^"((?:[^"]|"")*)"?(.*)$"""

PARSED_TAG_LINES_SQL = f"""
SELECT batch_id, line_no, CAST(f[1] AS BIGINT) AS application_id, f[3] AS cui, f[2] AS term,
       f[4] AS score, f[5] AS type, f[6] AS misc, f[7] AS location, f[8] AS path
FROM (
  SELECT batch_id, line_no,
         list_transform(regexp_extract_all('|' || line, '{_FIELD_SQL}', 1),
           lambda x: CASE WHEN starts_with(x, '"')
                          THEN replace(regexp_extract(x, '{_QUOTED_SQL}', 1), '""', '"')
                               || regexp_extract(x, '{_QUOTED_SQL}', 2)
                          ELSE x END) AS f
  FROM tag_lines
) WHERE len(f) >= 8
"""

TAG_TABLE_SQL = f"""
SELECT application_id, cui, term, score, type, misc, location, path FROM (
  SELECT p.*, max(batch_id) OVER (PARTITION BY application_id) AS top_batch
  FROM ({PARSED_TAG_LINES_SQL}) p
  WHERE batch_id IN (SELECT batch_id FROM result_files)
) WHERE batch_id = top_batch
"""

TAGS_WITH_YEAR_SQL = f"""
WITH award AS ({AWARD_TABLE_SQL}), tags AS ({TAG_TABLE_SQL})
SELECT t.application_id, t.cui, t.term, t.score, a.fy FROM tags t JOIN award a USING (application_id)
"""

PENDING_RESULTS_BATCHES_SQL = """
SELECT id, submitted,
       coalesce(done, false) OR (coalesce(submitted, false) AND NOT coalesce(done, false) AND path IS NOT NULL
                                 AND id IN (SELECT batch_id FROM result_files)) AS done,
       path
FROM batches
"""
ARRIVAL_ORDER_TAGS_SQL = f"""
SELECT application_id, cui, term, score, type, misc, location, path FROM (
  SELECT p.*, f.fetched_at,
         max((f.fetched_at, p.batch_id)) OVER (PARTITION BY p.application_id) AS top_arrival
  FROM ({PARSED_TAG_LINES_SQL}) p JOIN result_files f USING (batch_id)
) WHERE (fetched_at, batch_id) = top_arrival
"""
DISTINCT_AWARDS_PER_CONCEPT_SQL = f"""
SELECT cui, count(DISTINCT application_id) AS awards FROM ({PARSED_TAG_LINES_SQL}) WHERE cui <> '' GROUP BY cui
"""
