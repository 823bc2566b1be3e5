"""The tagging loop as steps from one saved state to the next.

A state names the tables that hold the batch registry, the batch items and the tags. A step
writes the tables it changes and passes the others on, so nothing unchanged is copied. States
are themselves saved as tables of one row, written last: a step that stops halfway leaves the
state before it in force.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.plans import batching, tags

STATE = "batches string, items string, tags string, submitted array<bigint>"


@dataclass(frozen=True)
class TaggingState:
    """Paths of the tables, and the batches that the last step submitted. No tags path: no tags yet."""

    batches: str
    items: str
    tags: str | None = None
    submitted: tuple[int, ...] = ()

    @classmethod
    def newest(cls, spark: SparkSession, pattern: str) -> TaggingState | None:
        """The last state, by folder name, of those that ``pattern`` matches; None if there is none."""
        try:
            saved = spark.read.schema(STATE).parquet(pattern)
        except AnalysisException:
            return None
        row = saved.orderBy(F.input_file_name().desc()).first()
        return row and cls(row["batches"], row["items"], row["tags"], tuple(row["submitted"]))

    def save(self, spark: SparkSession, path: str) -> None:
        row = asdict(self) | {"submitted": list(self.submitted)}
        spark.createDataFrame([row], STATE).coalesce(1).write.mode("errorifexists").parquet(path)


@dataclass(frozen=True)
class TaggingLoop:
    """Steps of the loop over one set of awards and abstracts. Every step takes a state and a new folder."""

    spark: SparkSession
    awards: DataFrame
    abstracts: DataFrame
    #: Items tables after which no award of this loop is left to assign, so that none is searched for one again.
    assigned: set[str] = field(default_factory=set, compare=False, repr=False)

    def _table(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def registry(self, state: TaggingState) -> DataFrame:
        return self._table(state.batches).select("id", "submitted", "done", "path")

    def items(self, state: TaggingState) -> DataFrame:
        return self._table(state.items).select("application_id", "batch_id")

    def tags(self, state: TaggingState) -> DataFrame:
        return self._table(state.tags) if state.tags else self.spark.createDataFrame(
            [], "application_id bigint, " + ", ".join(f"{c} string" for c in tags.TAG_COLUMNS[1:]))

    def _write(self, df: DataFrame, path: str) -> str:
        df.write.mode("errorifexists").parquet(path)
        return path

    def assign(self, state: TaggingState, folder: str, size: int = batching.DEFAULT_BATCH_SIZE) -> TaggingState:
        """Put awards that are in no batch yet into new ones, and write the tagger's input files."""
        if state.items in self.assigned:
            return replace(state, submitted=())
        eligible = batching.eligible_awards(self.awards, self.abstracts, self.items(state))
        assignment = self._table(self._write(batching.assign_batches(eligible, self.registry(state), size), f"{folder}/assignment"))
        if assignment.isEmpty():
            self.assigned.add(state.items)
            return replace(state, submitted=())
        batching.write_batch_files(batching.export_lines(assignment, self.abstracts), f"{folder}/batch_files")
        state = replace(
            state, items=self._write(self.items(state).unionByName(assignment), f"{folder}/items"), submitted=(),
            batches=self._write(self.registry(state).unionByName(batching.new_batches(assignment)), f"{folder}/assigned"))
        self.assigned.add(state.items)
        return state

    def submit(self, state: TaggingState, folder: str, limit: int = batching.DEFAULT_SUBMIT_LIMIT) -> TaggingState:
        """Record the next few batches as submitted. ``/jobs/<id>`` stands for the job path that a tagger would answer."""
        picked = tuple(r["id"] for r in batching.select_batches_to_submit(self.registry(state), limit).collect())
        if not picked:
            return replace(state, submitted=())
        paths = self.spark.createDataFrame([(i, f"/jobs/{i}") for i in picked], "id bigint, path string")
        registry = batching.record_submissions(self.registry(state), paths)
        return replace(state, batches=self._write(registry, f"{folder}/submitted"), submitted=picked)

    def load(self, state: TaggingState, folder: str, tag_lines: DataFrame, result_files: DataFrame) -> TaggingState:
        """Load the results of awaiting batches, tags first, and mark those batches done."""
        registry = self.registry(state)
        awaiting = tags.awaiting_results(registry).select(F.col("id").alias("batch_id"))
        if result_files.join(awaiting, "batch_id", "left_semi").isEmpty():
            return state
        new_tags, registry = tags.load_pending_results(self.tags(state), tag_lines, result_files, registry)
        return replace(state, tags=self._write(new_tags, f"{folder}/tags"), batches=self._write(registry, f"{folder}/loaded"))

    def round(self, state: TaggingState, folder: str, tag_lines: DataFrame, result_files: DataFrame,
              size: int = batching.DEFAULT_BATCH_SIZE) -> TaggingState:
        """Assign, submit and load; the state reached is saved in ``<folder>/state``."""
        state = self.load(self.submit(self.assign(state, folder, size), folder), folder, tag_lines, result_files)
        state.save(self.spark, f"{folder}/state")
        return state

    def overview(self, state: TaggingState) -> DataFrame:
        """The registry with the number of items of each batch."""
        sizes = self.items(state).groupBy(F.col("batch_id").alias("id")).agg(F.count(F.lit(1)).alias("items"))
        return self.registry(state).join(sizes, "id", "left").select(
            "id", "submitted", F.coalesce("done", F.lit(False)).alias("done"), "path",
            F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))
