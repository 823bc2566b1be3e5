"""Jobs and queries as functions of ``(spark, data_dir)``.

``data_dir`` holds the raw tables (see :mod:`grantlens.sources.raw`). Each function
builds its plan from the raw tables, so its work grows with them. Jobs that write
tables write a new version folder under :func:`grantlens.session.warehouse_dir`
(inside the session's ``spark.checkpoint.dir``), never deleting earlier versions, and
return what they wrote, read back.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import replace
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions.parsing import strip_unicode
from grantlens.operators.buckets import BucketedTable
from grantlens.operators.checks import require_empty
from grantlens.operators.latest import upsert
from grantlens.operators.paging import page_json
from grantlens.plans import (analytics, batching, catalog, funding, graph, loading, models, quality, search, tags, text_match,
                             trends)
from grantlens.plans.rounds import TaggingLoop, TaggingState
from grantlens.sources import catalog as catalog_source
from grantlens.sources.archives import scan_archives
from grantlens.session import warehouse_dir
from grantlens.sources.raw import RawInputs


class Derived:
    """The typed and derived tables of one input folder, built lazily and shared in a run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = RawInputs(spark, data_dir)
        # Sortable and unique: tables written in this run go to new version folders.
        self.run_id = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]

    @cached_property
    def awards(self) -> DataFrame:
        return loading.load_awards(self.raw.award_rows)

    @cached_property
    def abstracts(self) -> DataFrame:
        return loading.load_abstracts(self.raw.abstract_rows)

    @cached_property
    def result_files(self) -> DataFrame:
        return tags.registered_files(self.raw.result_files, self.raw.batches)

    @cached_property
    def tags(self) -> DataFrame:
        return tags.load_term_files(self.raw.tag_lines, self.result_files)

    @cached_property
    def eligible(self) -> DataFrame:
        return batching.eligible_awards(self.awards, self.abstracts, self.raw.batch_items)

    @cached_property
    def processed(self) -> DataFrame:
        return trends.processed_awards(self.awards, self.raw.batch_items, self.raw.batches, self.raw.result_files)

    @cached_property
    def years(self) -> DataFrame:
        return trends.count_year(self.processed)

    @cached_property
    def term_counts(self) -> DataFrame:
        return trends.count_term(self.tags, self.years)

    @cached_property
    def term_years(self) -> DataFrame:
        return trends.count_term_year(self.tags, self.awards, self.years)

    @cached_property
    def disp(self) -> DataFrame:
        return trends.dispersion(self.term_years)

    def fresh_awards(self) -> DataFrame:
        """Award rows of the downloaded archives, typed; the last row of each award."""
        archives = self.raw.export_archives.filter(F.contains("path", F.lit("/awards/")))
        return loading.load_awards(scan_archives(archives, loading.EXPORT_FIELDS))

    def fresh_abstracts(self) -> DataFrame:
        """Abstracts of the downloaded archives; the last row of each award."""
        archives = self.raw.export_archives.filter(F.contains("path", F.lit("/abstracts/")))
        return loading.load_abstracts(scan_archives(archives, ["abstract_text"]))

    def raw_state(self) -> TaggingState:
        """The tagging state that the input tables describe, with no tags loaded."""
        folder = self.data_dir.rstrip("/")
        return TaggingState(f"{folder}/batches.parquet", f"{folder}/batch_items.parquet")

    def shared_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """``(award years, concept tags, year totals)`` checkpointed once for jobs that write
        several tables, so the tag parse and the award upsert are not recomputed per table."""
        award_years = self.awards.select("application_id", "fy").checkpoint(eager=True)
        concept_tags = tags.valid_concepts(self.tags).select("application_id", "cui", "term").checkpoint(eager=True)
        processed = trends.processed_awards(award_years, self.raw.batch_items, self.raw.batches,
                                            self.raw.result_files)
        return award_years, concept_tags, trends.count_year(processed)

    def table_path(self, name: str) -> str:
        return f"{warehouse_dir(self.spark, self.data_dir)}/{name}"

    def version_path(self, name: str) -> str:
        """This run's version folder of table ``name``; readers take the newest version."""
        return f"{self.table_path(name)}/run={self.run_id}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and return it read back.

        Earlier versions are left in place (nothing is deleted); the new one replaces
        them for readers of :meth:`latest`.
        """
        path = self.version_path(name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def latest(self, name: str) -> DataFrame | None:
        """The newest version of table ``name`` written by an earlier run, or None."""
        try:
            versions = self.spark.read.parquet(self.table_path(name))
        except AnalysisException:
            return None
        newest = versions.filter(F.col("run") != self.run_id).select(F.max("run")).first()[0]
        return None if newest is None else versions.filter(F.col("run") == newest).drop("run")


# Loading -----------------------------------------------------------------------------

def load_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, validate and upsert raw award rows; writes the ``award`` table."""
    d = Derived(spark, data_dir)
    return d.write(d.awards, "award")


def load_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw abstract rows (text unchanged); writes the ``abstract`` table."""
    d = Derived(spark, data_dir)
    return d.write(d.abstracts, "abstract")


def validate_award_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw award value that breaks the typing rules; writes a quarantine table."""
    d = Derived(spark, data_dir)
    return d.write(loading.validate_award_rows(d.raw.award_rows), "award_quarantine")


def award_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards restated by several rows, with their version count and changed fields."""
    return loading.award_updates(Derived(spark, data_dir).raw.award_rows)


def award_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the downloaded export archives, awards and abstracts alike, with its position."""
    return scan_archives(Derived(spark, data_dir).raw.export_archives, [*loading.EXPORT_FIELDS, "abstract_text"])


def refresh_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply downloaded archives to the award table; says what happened to each award they name.

    New rows win whatever their archive is called. They are typed, and so checked, before
    anything is written. The table (``award_by_key``) is split by key: the new rows rewrite
    only the parts that hold their awards. A rerun leaves the same rows.
    """
    d = Derived(spark, data_dir)
    fresh = d.fresh_awards().checkpoint(eager=True)
    table = BucketedTable(spark, d.table_path("award_by_key"), "application_id")
    table.replace(d.awards, f"{d.run_id}-0")
    changes = loading.award_changes(table.read(), fresh).checkpoint(eager=True)
    table.upsert(fresh, f"{d.run_id}-1")
    return changes


# Tags ---------------------------------------------------------------------------------

def parse_tag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the tagger's result lines; short lines dropped."""
    from grantlens.sources.tag_lines import parse_tag_lines as parse
    return parse(Derived(spark, data_dir).raw.tag_lines)


def load_term_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all result files to the tag table and mark their batches done.

    Each line is parsed once. A repeated ``(application_id, cui)`` in one file stops the
    write, which then leaves no table. Tags are written before the batch registry, so a
    rerun after a stop ends in the same state.
    """
    d = Derived(spark, data_dir)
    require_empty(tags.unknown_result_batches(d.raw.result_files, d.raw.batches), "result files of unknown batches")
    written = d.write(d.tags, "award_term")
    d.write(tags.mark_done(d.raw.batches, d.raw.result_files), "batch")
    return written


def load_pending_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load result files of batches awaiting results; returns the updated batch registry.

    The starting tag table is the one written by an earlier load, or empty.
    """
    d = Derived(spark, data_dir)
    start = d.latest("award_term")
    if start is None:
        start = spark.createDataFrame([], d.tags.schema)
    new_tags, new_batches = tags.load_pending_results(start, d.raw.tag_lines, d.raw.result_files, d.raw.batches)
    d.write(new_tags, "award_term")
    return d.write(new_batches, "batch")


def tags_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current tag of an existing award with the award's fiscal year."""
    d = Derived(spark, data_dir)
    return tags.tags_with_year(d.tags, d.awards)


# Trend tables -------------------------------------------------------------------------

def processed_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards whose tagging batch is done: the denominator population of all shares."""
    return Derived(spark, data_dir).processed


def count_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed awards per fiscal year; writes ``count_year``."""
    d = Derived(spark, data_dir)
    return d.write(d.years, "count_year")


def count_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept totals and their share of all processed awards; writes ``count_term``."""
    d = Derived(spark, data_dir)
    _, concept_tags, years = d.shared_inputs()
    years = d.write(years, "count_year")
    return d.write(trends.count_term(concept_tags, years), "count_term")


def count_term_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and concept: label, tagged awards and share; writes ``count_term_year``."""
    d = Derived(spark, data_dir)
    award_years, concept_tags, years = d.shared_inputs()
    years = d.write(years, "count_year")
    return d.write(trends.count_term_year(concept_tags, award_years, years), "count_term_year")


def dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility of each concept's yearly share; writes ``dispersion``."""
    d = Derived(spark, data_dir)
    award_years, concept_tags, years = d.shared_inputs()
    years = d.write(years, "count_year")
    term_years = d.write(trends.count_term_year(concept_tags, award_years, years), "count_term_year")
    return d.write(trends.dispersion(term_years), "dispersion")


def build_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four trend tables in dependency order; one row per table with its row count.

    The year totals are computed first, so a processed award without a fiscal year
    fails the job before any table is written. Later tables read the ones just written.
    """
    d = Derived(spark, data_dir)
    award_years, concept_tags, years_df = d.shared_inputs()
    years_df = years_df.checkpoint(eager=True)
    years = d.write(years_df, "count_year")
    term_counts = d.write(trends.count_term(concept_tags, years), "count_term")
    term_years = d.write(trends.count_term_year(concept_tags, award_years, years), "count_term_year")
    disp = d.write(trends.dispersion(term_years), "dispersion")
    rows = [(name, df.count()) for name, df in
            (("count_year", years), ("count_term", term_counts), ("count_term_year", term_years),
             ("dispersion", disp))]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# Searches -----------------------------------------------------------------------------

def _with_json(d: Derived, page: DataFrame, name: str) -> DataFrame:
    """``page``, whose JSON form is written as the table ``name``."""
    page = page.checkpoint(eager=True)
    d.write(page_json(page), name)
    return page


def query_awards(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Award search page (defaults: activity R01, application type 1, page 1 of 20)."""
    d = Derived(spark, data_dir)
    return _with_json(d, search.query_awards(d.awards, d.tags, **params), "award_page")


def query_terms(spark: SparkSession, data_dir: str, term: str = "", **params) -> DataFrame:
    """Concept totals by words of their label (blank text keeps every concept)."""
    d = Derived(spark, data_dir)
    return _with_json(d, search.query_terms(d.term_counts, term, **params), "term_page")


def query_term_years(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The yearly count and share series of chosen labels and years (no filter by default)."""
    d = Derived(spark, data_dir)
    return _with_json(d, search.query_term_years(d.term_years, **params), "term_year_page")


def query_dispersion(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Concepts by label, or ranked by the volatility of their yearly share."""
    d = Derived(spark, data_dir)
    return _with_json(d, search.query_dispersion(d.disp, **params), "dispersion_page")


def award_term_search(spark: SparkSession, data_dir: str, term: tuple[str, ...] = ("Humans", "Research Subjects")
                      ) -> DataFrame:
    """All awards tagged with one of the labels, with the labels that matched."""
    d = Derived(spark, data_dir)
    return search.award_term_search(d.awards, d.tags, term)


def publish_term_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly series of every label as JSON, written in files sorted by label for single lookups."""
    d = Derived(spark, data_dir)
    return d.write(search.term_series(d.term_years).repartitionByRange("term").sortWithinPartitions("term"), "term_series")


def trend_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the yearly share series of two common concepts, highest share first."""
    return query_term_years(spark, data_dir, term=["Humans", "Research Subjects"], sort="-prop")



# Tagging loop -------------------------------------------------------------------------

def eligible_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards to send for tagging: new R01 applications with an abstract and no batch."""
    return Derived(spark, data_dir).eligible


def assign_batches(spark: SparkSession, data_dir: str, size: int = batching.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Put eligible awards into new batches; writes the extended registry and items.

    The written registry and items, fed back as input, make a second run add nothing.
    """
    d = Derived(spark, data_dir)
    assignment = d.write(batching.assign_batches(d.eligible, d.raw.batches, size), "batch_assignment")
    d.write(d.raw.batches.unionByName(batching.new_batches(assignment)), "batch")
    d.write(d.raw.batch_items.select("application_id", "batch_id").unionByName(assignment), "batch_item")
    return assignment


def assign_and_export_batches(spark: SparkSession, data_dir: str,
                              size: int = batching.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Assign eligible awards to new batches and write one tagger input file per new batch."""
    d = Derived(spark, data_dir)
    assignment = assign_batches(spark, data_dir, size)
    lines = d.write(batching.export_lines(assignment, d.abstracts), "batch_lines")
    batching.write_batch_files(lines, d.version_path("batch_files"))
    return lines


def clean_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstracts with boilerplate phrases removed, ready for the tagger."""
    return batching.clean_abstracts(Derived(spark, data_dir).abstracts)


def export_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the input files of batches that are not done; returns their lines."""
    d = Derived(spark, data_dir)
    lines = d.write(batching.export_batch_files(d.raw.batch_items, d.raw.batches, d.abstracts), "resubmit_lines")
    batching.write_batch_files(lines, d.version_path("resubmit_files"))
    return lines


def select_batches_to_submit(spark: SparkSession, data_dir: str, limit: int = batching.DEFAULT_SUBMIT_LIMIT
                             ) -> DataFrame:
    """The next few new batches to send to the tagger."""
    return batching.select_batches_to_submit(Derived(spark, data_dir).raw.batches, limit)


def tagging_round(spark: SparkSession, data_dir: str, start: TaggingState | None = None,
                  size: int = batching.DEFAULT_BATCH_SIZE) -> DataFrame:
    """One round of the tagging loop: assign, submit and load, each from the state before it.

    The first round starts from the input tables, a later one from ``start``: see
    :func:`last_tagging_state`. Writes the input files of new batches and the state reached.
    """
    d = Derived(spark, data_dir)
    loop = TaggingLoop(spark, d.awards, d.abstracts)
    return loop.overview(loop.round(start or d.raw_state(), d.version_path("tagging_round"), d.raw.tag_lines,
                                    d.raw.result_files, size))


def last_tagging_state(spark: SparkSession, data_dir: str) -> TaggingState | None:
    """The state that the newest complete tagging round left, or None before the first."""
    return TaggingState.newest(spark, f"{Derived(spark, data_dir).table_path('tagging_round')}/*/state")


def clear_tagging_queue(spark: SparkSession, data_dir: str, size: int = batching.DEFAULT_BATCH_SIZE,
                        queue: str | None = None) -> DataFrame:
    """Run tagging rounds, each from the state the last one saved, until no batch is left to submit.

    Says of every batch in which round it was submitted. Each round is saved under the name
    ``queue``; called again with it after a stop, the job goes on from the last saved round.
    """
    d = Derived(spark, data_dir)
    awards = d.awards.select("application_id", "fy", "activity", "application_type").checkpoint(eager=True)
    loop = TaggingLoop(spark, awards, d.abstracts)
    folder = f"{d.table_path('tagging_queue')}/queue={queue or d.run_id}"
    rounds = []
    while not rounds or rounds[-1].submitted:
        at = f"{folder}/round={len(rounds) + 1}"
        # A stopped round may have left files in its folder, so each try has one of its own.
        rounds.append(TaggingState.newest(spark, f"{at}/*/state") or loop.round(
            rounds[-1] if rounds else d.raw_state(), f"{at}/try={d.run_id}", d.raw.tag_lines, d.raw.result_files, size))
    submitted = [(i, n) for n, state in enumerate(rounds, 1) for i in state.submitted]
    return loop.overview(rounds[-1]).join(spark.createDataFrame(submitted, "id bigint, round int"), "id", "left")


def update_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in new archives, run a tagging round, rebuild the trend tables; returns the yearly shares that changed.

    Everything new is checked before anything is written. Writes the award and abstract
    tables, the state of the tagging loop and the four trend tables. The state before has the
    tags of batches that the registry calls done.
    """
    d = Derived(spark, data_dir)
    fresh, fresh_texts = d.fresh_awards().checkpoint(eager=True), d.fresh_abstracts().checkpoint(eager=True)
    old_awards = d.awards.checkpoint(eager=True)
    done = d.raw.batches.where("done").select(F.col("id").alias("batch_id"))
    old_tags = tags.load_term_files(d.raw.tag_lines, d.result_files.join(done, "batch_id", "left_semi")).checkpoint(eager=True)
    before = trends.state_shares(old_tags, old_awards, d.raw.batch_items, d.raw.batches)[1].checkpoint(eager=True)

    awards = d.write(upsert(old_awards, fresh, ["application_id"]), "award")
    abstracts = d.write(upsert(d.abstracts, fresh_texts, ["application_id"]), "abstract")
    loop = TaggingLoop(spark, awards, abstracts)
    d.write(old_tags, "award_term")
    start = replace(d.raw_state(), tags=d.version_path("award_term"))
    state = loop.round(start, d.version_path("tagging_round"), d.raw.tag_lines, d.raw.result_files)
    years, shares = trends.state_shares(loop.tags(state), awards, loop.items(state), loop.registry(state))
    years = d.write(years, "count_year")
    d.write(trends.count_term(loop.tags(state), years), "count_term")
    term_years = d.write(shares, "count_term_year")
    d.write(trends.dispersion(term_years), "dispersion")
    return trends.changed_shares(before, term_years)


def retag_revised_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send tagged awards to the tagger again where downloaded archives revise their abstract.

    Writes the updated ``abstract`` table, the registry with the new batches, their
    awards (``retag_assignment``) and their input files. Tags and batch items stay as
    they are, so the awards count as processed until new results are loaded.
    """
    d = Derived(spark, data_dir)
    fresh = d.fresh_abstracts().checkpoint(eager=True)
    revised = batching.revised_lines(d.processed, d.abstracts, fresh).checkpoint(eager=True)
    d.write(upsert(d.abstracts, fresh, ["application_id"]), "abstract")
    assignment = d.write(batching.assign_batches(revised, d.raw.batches), "retag_assignment")
    batching.write_batch_files(batching.batch_lines(assignment, revised), d.version_path("retag_files"))
    d.write(d.raw.batches.select("id", "submitted", "done", "path").unionByName(batching.new_batches(assignment)), "batch")
    return revised.join(assignment, "application_id").select("application_id", "old_batch_id", "batch_id", "line")


def batches_awaiting_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted batches whose results are not loaded, with their job path."""
    return tags.awaiting_results(Derived(spark, data_dir).raw.batches).select("id", "path")


def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """State, size and tagging yield of every batch."""
    r = Derived(spark, data_dir).raw
    return batching.batch_progress(r.batches, r.batch_items, r.award_rows, r.result_files, r.tag_lines)


# Catalog ------------------------------------------------------------------------------

def extract_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive links and update dates from the export catalog pages."""
    return catalog_source.extract_catalog_entries(Derived(spark, data_dir).raw.catalog_pages)


def refresh_archives(spark: SparkSession, data_dir: str, skip_fresh: bool = False) -> DataFrame:
    """Catalog entries with their local copy and whether to fetch them."""
    r = Derived(spark, data_dir).raw
    return catalog.refresh_archives(catalog_source.extract_catalog_entries(r.catalog_pages), r.archive_files,
                                    skip_fresh)


def archive_listing(spark: SparkSession, data_dir: str, pattern: str = "*.zip") -> DataFrame:
    """Local archives matching a file-name pattern."""
    return catalog_source.archive_listing(Derived(spark, data_dir).raw.archive_files, pattern)


# Quality ------------------------------------------------------------------------------

def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations that would fail the tag load or the aggregate rebuild."""
    from grantlens.sources.tag_lines import parse_tag_lines as parse
    d = Derived(spark, data_dir)
    processed = trends.processed_awards(d.awards, d.raw.batch_items, d.raw.batches, d.raw.result_files)
    return quality.key_violations(d.raw.batch_items, d.raw.batches, parse(d.raw.tag_lines), d.raw.result_files,
                                  processed)


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records naming awards or batches that do not exist."""
    d = Derived(spark, data_dir)
    r = d.raw
    tag_table = tags.load_term_files(r.tag_lines, r.result_files)
    return quality.orphan_records(r.abstract_rows, r.award_rows, tag_table, r.result_files, r.batches,
                                  r.batch_items)


def vocabulary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and ambiguous phrases of the vocabulary."""
    return quality.vocabulary_conflicts(Derived(spark, data_dir).raw.vocabulary)


def processing_funnel_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal year, awards reaching each stage from loading to tagging."""
    d = Derived(spark, data_dir)
    return quality.processing_funnel_by_year(d.awards, d.eligible, d.raw.batch_items, d.processed, d.tags)


# Reports ------------------------------------------------------------------------------

def term_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising and falling concepts: slope of the yearly share."""
    return analytics.term_trend_slope(Derived(spark, data_dir).term_years)


def top_terms_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most frequent concepts of each year."""
    return analytics.top_terms_per_year(Derived(spark, data_dir).term_years, k)


def term_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each concept's share against its previous year with data."""
    return analytics.term_year_change(Derived(spark, data_dir).term_years)


def term_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last and peak year of each concept."""
    return analytics.term_lifespan(Derived(spark, data_dir).term_years)


def emerging_terms(spark: SparkSession, data_dir: str, recent: int = 2, min_count: int = 5) -> DataFrame:
    """Concepts first seen in the latest years that already reach a minimum count."""
    return analytics.emerging_terms(Derived(spark, data_dir).term_years, recent, min_count)


def funding_by_term_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money behind each concept per fiscal year."""
    d = Derived(spark, data_dir)
    return analytics.funding_by_term_year(d.tags, d.awards)


def funding_by_institute_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards and money per administering institute and fiscal year."""
    return analytics.funding_by_institute_year(Derived(spark, data_dir).awards)


def spending_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly number and share of awards per spending category."""
    return analytics.spending_category_trends(Derived(spark, data_dir).awards)


def project_term_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly number and share of awards per project term of the export."""
    return analytics.project_term_year_counts(Derived(spark, data_dir).awards)


def top_organizations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Organisations receiving the most award money."""
    return analytics.top_organizations(Derived(spark, data_dir).awards, k)


def continuing_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards, year span and cost per research project across continuing years."""
    return analytics.continuing_projects(Derived(spark, data_dir).awards)


def cofunding_by_institute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which institutes pay for awards that others administer, per fiscal year."""
    return funding.cofunding_by_institute(Derived(spark, data_dir).awards)


def project_funding_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole projects, their continuation and cost per concept."""
    d = Derived(spark, data_dir)
    return funding.project_funding_by_term(d.awards, analytics.continuing_projects(d.awards), analytics.project_core(),
                                           d.tags)


def term_counts_by_institute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concepts carried by each institute's processed awards."""
    d = Derived(spark, data_dir)
    return analytics.term_counts_by_institute(d.tags, d.processed, d.awards)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concepts labelled in more than one way."""
    return analytics.label_variants(Derived(spark, data_dir).tags)


def shared_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels used by several concepts."""
    return analytics.shared_labels(Derived(spark, data_dir).tags)


def project_terms_tag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own project terms of processed awards against their tagger labels."""
    d = Derived(spark, data_dir)
    return analytics.project_terms_tag_overlap(d.processed, d.awards, d.tags)


def duplicate_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards sharing an identical abstract."""
    return analytics.duplicate_abstracts(Derived(spark, data_dir).abstracts)


def approx_distinct_concepts_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct concepts per fiscal year."""
    d = Derived(spark, data_dir)
    return analytics.approx_distinct_concepts_per_year(tags.tags_with_year(d.tags, d.awards))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of total cost per fiscal year."""
    return analytics.approx_cost_quantiles(Derived(spark, data_dir).awards)


def approx_top_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concepts on at least one percent of all tags."""
    return analytics.approx_top_concepts(Derived(spark, data_dir).tags)


# Graph and text -----------------------------------------------------------------------

def term_cooccurrence(spark: SparkSession, data_dir: str, min_awards: int = 5) -> DataFrame:
    """Concept pairs carried together by at least ``min_awards`` awards."""
    return graph.term_cooccurrence(Derived(spark, data_dir).tags, min_awards)


def concept_components(spark: SparkSession, data_dir: str, min_awards: int = 20) -> DataFrame:
    """Connected clusters of concepts that share at least ``min_awards`` awards."""
    return graph.connected_components(graph.term_cooccurrence(Derived(spark, data_dir).tags, min_awards))


def concept_rank(spark: SparkSession, data_dir: str, min_awards: int = 5) -> DataFrame:
    """PageRank of concepts in the co-occurrence graph weighted by shared awards."""
    return graph.pagerank(graph.term_cooccurrence(Derived(spark, data_dir).tags, min_awards))


def tag_abstracts_with_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag rows from vocabulary phrase matches in the latest abstracts."""
    d = Derived(spark, data_dir)
    return text_match.tag_abstracts_with_vocabulary(d.abstracts, d.raw.vocabulary)


def evaluate_vocabulary_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per concept, how phrase matching agrees with the outside tagger on processed awards."""
    d = Derived(spark, data_dir)
    texts = d.abstracts.filter(F.col("abstract_text").isNotNull())
    given = tags.valid_concepts(d.tags).select("application_id", "cui").distinct()
    awards = (d.processed.select("application_id").join(texts, "application_id", "left_semi")
              .join(given, "application_id", "left_semi").checkpoint(eager=True))
    matched = text_match.tag_abstracts_with_vocabulary(texts.join(awards, "application_id", "left_semi"), d.raw.vocabulary)
    return text_match.tagger_agreement(matched, given.join(awards, "application_id", "left_semi"))


def near_duplicate_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of awards with nearly identical abstracts."""
    return text_match.near_duplicate_abstracts(Derived(spark, data_dir).abstracts)


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearly identical abstracts as links between texts and from each text to its copies."""
    return text_match.near_duplicate_links(Derived(spark, data_dir).abstracts)


# Models -------------------------------------------------------------------------------

def term_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-year share forecast of every concept."""
    return models.term_share_forecast(Derived(spark, data_dir).term_years)


def trend_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concepts grouped by the shape of their yearly share curves."""
    d = Derived(spark, data_dir)
    return models.trend_shape_clusters(d.write(d.term_years, "count_term_year"))


def abstract_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstracts grouped into topics learned from their words."""
    return models.abstract_topic_clusters(Derived(spark, data_dir).abstracts)


def _tagger_inputs(d: Derived) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Training texts, their concept labels, and the texts to tag."""
    texts = d.abstracts.filter(F.col("abstract_text").isNotNull())
    labels = tags.valid_concepts(d.tags).select("application_id", "cui", "term")
    train_ids = (d.processed.select("application_id").join(texts, "application_id", "left_semi")
                 .join(labels, "application_id", "left_semi"))
    # Both sets of texts are read several times; without a checkpoint, each time would shuffle all abstracts.
    train_texts = texts.join(train_ids, "application_id", "left_semi").checkpoint(eager=True)
    done = tags.done_batches(d.raw.batches, d.raw.result_files).select(F.col("id").alias("batch_id"))
    waiting = d.raw.batch_items.join(done, "batch_id", "left_anti").select("application_id")
    target_ids = d.eligible.select("application_id").unionByName(waiting).distinct()
    targets = texts.filter(strip_unicode(F.col("abstract_text")) != "").join(target_ids, "application_id", "left_semi")
    return (train_texts, labels.join(train_texts.select("application_id"), "application_id", "left_semi"),
            targets.checkpoint(eager=True))


def concept_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted concepts for awards the outside tagger has not tagged; writes the held-out F1.

    A fifth of the training awards, chosen by a hash of their id, is held out: a model
    fitted on the rest predicts them and their micro-F1 is written to the
    ``concept_tagger_eval`` table. The served predictions come from a model fitted on
    all training awards. Phrase matches of the training texts are computed once.
    """
    d = Derived(spark, data_dir)
    train_texts, labels, targets = _tagger_inputs(d)
    labels = labels.checkpoint(eager=True)
    dictionary = models.phrase_dictionary(d.raw.vocabulary, labels).checkpoint(eager=True)
    matches = models.phrase_matches(train_texts, dictionary).checkpoint(eager=True)
    held = F.pmod(F.xxhash64("application_id", F.lit("held-out")), F.lit(5)) == 0
    fit_labels, test_labels = labels.filter(~held), labels.filter(held)
    fit_phrases = models.phrase_dictionary(d.raw.vocabulary, fit_labels).select("phrase")
    fit_matches = matches.filter(~held).join(fit_phrases, "phrase", "left_semi")
    model, priors = models.fit_concept_tagger(fit_matches, fit_labels)
    test_awards = test_labels.select("application_id").distinct()
    predicted = models.predict_from_matches(test_awards, matches.filter(held), model, priors)
    d.write(spark.createDataFrame([(float(models.micro_f1(predicted, test_labels)),)], "micro_f1 double"),
            "concept_tagger_eval")
    model, priors = models.fit_concept_tagger(matches, labels)
    return models.predict_concepts(targets, model, priors)
