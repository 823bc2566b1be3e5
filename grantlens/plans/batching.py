"""The tagging loop: pick eligible awards, batch them, export batch files, track progress.

A batch moves from *new* to *submitted* (with the tagger's job path) to *done* once
its result file is loaded. An award belongs to at most one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.text import BOILERPLATE_PATTERNS, batch_file_name, clean_abstract, single_line
from grantlens.operators.ranking import consecutive_rank
from grantlens.plans.loading import ABSTRACT_TABLE_SQL, AWARD_TABLE_SQL
from grantlens.plans.tags import PARSED_TAG_LINES_SQL
from grantlens.sources.tag_lines import parse_tag_lines

DEFAULT_BATCH_SIZE = 2500
DEFAULT_SUBMIT_LIMIT = 3


def _flag(c: str):
    """NULL flags count as false."""
    return F.coalesce(F.col(c), F.lit(False))


def eligible_awards(awards: DataFrame, abstracts: DataFrame, batch_items: DataFrame,
                    activity: str = "R01", application_type: int = 1) -> DataFrame:
    """New R01 applications with a non-empty abstract that are in no batch yet.

    The abstract is compared as stored: NULL and ``''`` fail, white space passes.
    """
    with_text = abstracts.filter(F.col("abstract_text").isNotNull() & (F.col("abstract_text") != "")).select(
        "application_id")
    return (awards.filter((F.col("activity") == activity) & (F.col("application_type") == application_type))
            .select("application_id", "fy")
            .join(with_text, "application_id", "left_semi")
            .join(batch_items.select("application_id"), "application_id", "left_anti"))


def assign_batches(eligible: DataFrame, batches: DataFrame, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """``(application_id, batch_id)``: ranks in ascending id fill new batches of ``size``.

    New ids continue after the greatest existing batch id (or start at 1), so existing
    batches are never topped up and only the last new batch can be short.
    """
    if int(size) < 1:
        raise ValueError("size must be a positive integer")
    top = batches.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    ranked = consecutive_rank(eligible.select("application_id"), "application_id", "rank")
    batch_id = top + F.lit(1) + F.expr(f"(rank - 1) div {int(size)}")
    return ranked.select("application_id", batch_id.alias("batch_id"))


def new_batches(assignment: DataFrame) -> DataFrame:
    """Registry rows for the batches of an assignment: not submitted, not done, no path."""
    return assignment.select("batch_id").distinct().select(
        F.col("batch_id").alias("id"), F.lit(False).alias("submitted"), F.lit(False).alias("done"),
        F.lit(None).cast("string").alias("path"))


def clean_abstracts(abstracts: DataFrame, patterns: list[str] | None = None) -> DataFrame:
    """Abstracts with the boilerplate phrases removed (NULL texts dropped)."""
    return abstracts.filter(F.col("abstract_text").isNotNull()).select(
        "application_id", clean_abstract(F.col("abstract_text"), patterns).alias("clean_text"))


def input_lines(abstracts: DataFrame) -> DataFrame:
    """``(application_id, line)`` of every abstract with a text, as the tagger reads it.

    The line is ``<id>|<cleaned text>`` with line breaks replaced by spaces; pipes stay.
    """
    return clean_abstracts(abstracts).select("application_id", F.concat(
        F.col("application_id").cast("string"), F.lit("|"), single_line(F.col("clean_text"))).alias("line"))


def batch_lines(items: DataFrame, lines: DataFrame) -> DataFrame:
    """The input ``lines`` of ``(application_id, batch_id)`` items, with their batch's file name."""
    return items.select("application_id", "batch_id").join(lines, "application_id").select(
        batch_file_name(F.col("batch_id")).alias("file_name"), "batch_id", "application_id", "line")


def export_lines(items: DataFrame, abstracts: DataFrame) -> DataFrame:
    """One tagger input line per ``(application_id, batch_id)`` item with an abstract."""
    return batch_lines(items, input_lines(abstracts))


def revised_lines(processed: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """``(application_id, old_batch_id, line)`` of tagged awards whose input line a newer abstract changes.

    ``old`` and ``new`` are abstract tables. An award without an old text counts as
    changed; one whose new text is missing or empty has nothing to tag and is left out.
    """
    before = input_lines(old).withColumnRenamed("line", "_old_line")
    after = input_lines(new.filter(F.col("abstract_text") != ""))
    return (processed.select("application_id", F.col("batch_id").alias("old_batch_id"))
            .join(after, "application_id").join(before, "application_id", "left")
            .filter(~F.col("line").eqNullSafe(F.col("_old_line")))
            .select("application_id", "old_batch_id", "line"))


def export_batch_files(batch_items: DataFrame, batches: DataFrame, abstracts: DataFrame) -> DataFrame:
    """Input lines of every batch that is not done, for resubmission."""
    open_batches = batches.filter(~_flag("done")).select(F.col("id").alias("batch_id"))
    items = batch_items.join(open_batches, "batch_id", "left_semi")
    return export_lines(items, abstracts)


def write_batch_files(lines: DataFrame, out_dir: str) -> None:
    """Write one text file per batch: ``<out_dir>/file_name=batch-NNNN.txt/part-*.txt``.

    ``out_dir`` must not exist yet. Batches hold at most ``size`` lines, so one task per
    batch is bounded.
    """
    (lines.select("file_name", "line").repartition("file_name")
     .write.mode("errorifexists").partitionBy("file_name").text(out_dir))


def select_batches_to_submit(batches: DataFrame, limit: int = DEFAULT_SUBMIT_LIMIT) -> DataFrame:
    """The ``limit`` lowest ids among batches neither submitted nor done."""
    return (batches.filter(~_flag("submitted") & ~_flag("done")).select("id")
            .orderBy("id").limit(int(limit)))


def record_submissions(batches: DataFrame, submitted: DataFrame) -> DataFrame:
    """Set ``submitted`` and the job path for ``(id, path)`` rows; an unknown id raises."""
    known = batches.select("id", F.lit(True).alias("_known"))
    checked = submitted.join(known, "id", "left").withColumn(
        "id", F.when(F.col("_known").isNull(), F.raise_error(F.concat(
            F.lit("unknown batch id: "), F.col("id").cast("string")))).otherwise(F.col("id")))
    updates = checked.select("id", F.col("path").alias("_new_path"), F.lit(True).alias("_sub"))
    out = batches.join(updates, "id", "left")
    return out.select(
        "id", F.when(F.col("_sub").isNotNull(), F.lit(True)).otherwise(F.col("submitted")).alias("submitted"),
        "done", F.when(F.col("_sub").isNotNull(), F.col("_new_path")).otherwise(F.col("path")).alias("path"))


def batch_progress(batches: DataFrame, batch_items: DataFrame, award_rows: DataFrame, result_files: DataFrame,
                   tag_lines: DataFrame) -> DataFrame:
    """Per batch: state, items, items with an award row, result file, lines, valid rows, tagged awards."""
    award_ids = award_rows.select("application_id")
    items = batch_items.groupBy("batch_id").agg(F.count(F.lit(1)).alias("items"))
    with_award = (batch_items.join(award_ids, "application_id", "left_semi")
                  .groupBy("batch_id").agg(F.count(F.lit(1)).alias("with_award")))
    lines = tag_lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    parsed = parse_tag_lines(tag_lines).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_distinct(F.when(F.col("cui") != "", F.col("application_id"))).alias("tagged_awards"))
    files = result_files.select("batch_id", F.lit(True).alias("has_file"))
    state = (F.when(_flag("done"), F.lit("done")).when(_flag("submitted"), F.lit("submitted"))
             .otherwise(F.lit("new")))
    out = batches.select(F.col("id").alias("batch_id"), state.alias("state"))
    for part in (items, with_award, files, lines, parsed):
        out = out.join(part, "batch_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.col("batch_id").alias("id"), "state",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("items", "with_award")],
        F.coalesce(F.col("has_file"), F.lit(False)).alias("has_file"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("lines", "valid_rows", "tagged_awards")],
    )


# Reference SQL (DuckDB, over the raw tables as views).
_CTES = f"WITH award AS ({AWARD_TABLE_SQL}), abstract AS ({ABSTRACT_TABLE_SQL})\n"
_ELIGIBLE = """
SELECT a.application_id, a.fy FROM award a JOIN abstract b USING (application_id)
WHERE a.activity = 'R01' AND a.application_type = 1 AND b.abstract_text IS NOT NULL AND b.abstract_text <> ''
  AND a.application_id NOT IN (SELECT application_id FROM batch_items)
"""
ELIGIBLE_AWARDS_SQL = _CTES + _ELIGIBLE
ASSIGN_BATCHES_SQL = _CTES + f"""
SELECT application_id,
       CAST((SELECT coalesce(max(id), 0) FROM batches) + 1
            + (row_number() OVER (ORDER BY application_id) - 1) // 2500 AS BIGINT) AS batch_id
FROM ({_ELIGIBLE})
"""
_CLEAN = "abstract_text"
for _pattern in BOILERPLATE_PATTERNS:
    _CLEAN = "regexp_replace({}, '{}', '', 'g')".format(_CLEAN, _pattern.replace("'", "''"))
CLEAN_ABSTRACTS_SQL = _CTES + f"SELECT application_id, {_CLEAN} AS clean_text FROM abstract WHERE abstract_text IS NOT NULL"
EXPORT_BATCH_FILES_SQL = _CTES + f"""
SELECT 'batch-' || lpad(CAST(i.batch_id AS VARCHAR), CAST(greatest(4, length(CAST(i.batch_id AS VARCHAR))) AS INTEGER), '0') || '.txt'
         AS file_name, i.batch_id, i.application_id,
       CAST(i.application_id AS VARCHAR) || '|' || regexp_replace({_CLEAN}, '\\r\\n|\\n|\\r', ' ', 'g') AS line
FROM batch_items i JOIN batches b ON b.id = i.batch_id JOIN abstract a USING (application_id)
WHERE NOT coalesce(b.done, false) AND a.abstract_text IS NOT NULL
"""
SELECT_BATCHES_TO_SUBMIT_SQL = """
SELECT id FROM batches WHERE NOT coalesce(submitted, false) AND NOT coalesce(done, false) ORDER BY id LIMIT 3
"""
BATCHES_AWAITING_RESULTS_SQL = """
SELECT id, path FROM batches WHERE coalesce(submitted, false) AND NOT coalesce(done, false) AND path IS NOT NULL
"""
BATCH_PROGRESS_SQL = f"""
WITH parsed AS ({PARSED_TAG_LINES_SQL})
SELECT b.id,
       CASE WHEN coalesce(b.done, false) THEN 'done' WHEN coalesce(b.submitted, false) THEN 'submitted' ELSE 'new' END
         AS state,
       (SELECT count(*) FROM batch_items i WHERE i.batch_id = b.id) AS items,
       (SELECT count(*) FROM batch_items i WHERE i.batch_id = b.id
          AND i.application_id IN (SELECT application_id FROM award_rows)) AS with_award,
       b.id IN (SELECT batch_id FROM result_files) AS has_file,
       (SELECT count(*) FROM tag_lines t WHERE t.batch_id = b.id) AS lines,
       (SELECT count(*) FROM parsed p WHERE p.batch_id = b.id) AS valid_rows,
       (SELECT count(DISTINCT application_id) FROM parsed p WHERE p.batch_id = b.id AND p.cui <> '') AS tagged_awards
FROM batches b
"""
ASSIGN_AND_EXPORT_BATCHES_SQL = _CTES + f"""
SELECT 'batch-' || lpad(CAST(n.batch_id AS VARCHAR), CAST(greatest(4, length(CAST(n.batch_id AS VARCHAR))) AS INTEGER),
                        '0') || '.txt' AS file_name,
       n.batch_id, n.application_id,
       CAST(n.application_id AS VARCHAR) || '|' || regexp_replace({_CLEAN}, '\\r\\n|\\n|\\r', ' ', 'g') AS line
FROM (SELECT application_id,
             CAST((SELECT coalesce(max(id), 0) FROM batches) + 1
                  + (row_number() OVER (ORDER BY application_id) - 1) // 2500 AS BIGINT) AS batch_id
      FROM ({_ELIGIBLE})) n
JOIN abstract a USING (application_id)
"""
