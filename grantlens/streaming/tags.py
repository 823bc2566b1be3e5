"""Load tagger result files as they arrive, and keep the yearly concept shares current.

Stream rows are result-file lines ``(batch_id, fetched_at, line_no, line)``; lines count
from 1, and a file with no lines arrives as one row with a NULL line. Arrival order is
``(fetched_at, batch_id)``: a file replaces every earlier tag of the awards it names.

The tag table is keyed streaming state: an award's tags, with the arrival that brought
them, lie under its id. Awards with neighbouring ids share a key, as each key costs Python
and the state store far more than an award does. A micro-batch reads and writes the tags of
the awards that its files name and no others. What it changes goes on to two small tables,
of which it writes new versions:

* ``term_counts``: ``(fy, cui, term, n)``, tags per label (labels are kept so that the
  greatest label stays exact when rows go away), and
* ``year_counts``: ``(fy, count)``, awards of batches that are done.

Batches are state as well, so a batch that is done already is never counted again.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from grantlens.plans.tags import TAG_COLUMNS
from grantlens.plans.trends import count_year
from grantlens.sources.tag_lines import parse_tag_lines
from grantlens.streaming.deltas import read_deltas, read_version, run_to_end, write_delta

VALUES = TAG_COLUMNS[1:]
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGES = "fy int, batch_id bigint, cui string, term string, n int"
BLOCK_BITS = 14


class TagReplacement(StatefulProcessor):
    """Keeps each award's tags from the file that arrived last, and which batches are done.

    The key is ``('awards', block)`` for the tags of a block of awards and ``('batch', id)``
    for files. Rows that come out are tags gained and lost (``n``, per year, concept and
    label), and batches newly done.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        fields = ", ".join(f"{c}: string" for c in VALUES)
        self.tags = handle.getMapState("tags", "application_id bigint",
                                       f"arrived bigint, batch_id bigint, tags array<struct<{fields}>>")
        self.years = handle.getValueState("years", "ids array<bigint>, years array<int>")
        self.done = handle.getValueState("done", "done boolean")

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues: object) -> None:
        if key[0] == "batch":
            self.done.update((True,))
        else:
            self.years.update(tuple(initialState[c][0].tolist() for c in ("ids", "years")))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        if key[0] == "batch":
            if not self.done.get():
                self.done.update((True,))
                yield _changes([(None, key[1], None, None, 1)])
            return
        awards = defaultdict(lambda: defaultdict(dict))
        for part in rows:
            columns = [part[c].tolist() for c in ("application_id", "arrived", "source", *VALUES)]
            for award, arrived, batch, cui, *rest in zip(*columns):
                tags = awards[award][arrived, batch]
                if cui in tags:
                    raise ValueError(f"repeated tag in one result file: {batch}|{award}|{cui}")
                tags[cui] = (cui, *rest)
        years = dict(zip(*(self.years.get() or ((), ()))))
        changes = Counter()
        for award, files in awards.items():
            last = max(files)
            old = self.tags.getValue((award,))
            if old and (old[0], old[1]) > last:
                continue
            self.tags.updateValue((award,), (*last, list(files[last].values())))
            fy = years.get(award)
            changes.subtract((fy, cui, term) for cui, term, *_ in (old[2] if old else ()))
            changes.update((fy, cui, term) for cui, term, *_ in files[last].values())
        yield _changes([(fy, None, cui, term, n) for (fy, cui, term), n in changes.items() if n])

    def close(self) -> None:
        pass


def _changes(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["fy", "batch_id", "cui", "term", "n"], dtype=object)


def _award_key() -> list[Column]:
    return [F.lit("awards").alias("kind"), F.shiftright("application_id", BLOCK_BITS).alias("key")]


def _batch_key(batch: str) -> list[Column]:
    return [F.lit("batch").alias("kind"), F.col(batch).alias("key")]


def keyed_rows(lines: DataFrame) -> DataFrame:
    """Tags of ``lines`` under their block of awards, and one row per file under its batch."""
    arrived = F.coalesce(F.unix_micros("fetched_at"), F.lit(-(1 << 63))).alias("arrived")
    # The parser hands the file's id on as it is, so it can carry the arrival along.
    parsed = parse_tag_lines(lines.where("line IS NOT NULL").select(
        F.struct(arrived, "batch_id").alias("batch_id"), "line_no", "line"))
    tags = parsed.select(*_award_key(), "application_id", F.col("batch_id.arrived").alias("arrived"),
                         F.col("batch_id.batch_id").alias("source"), *VALUES)
    # Whole numbers stay exact in pandas only in columns without NULL.
    files = lines.where("line IS NULL OR line_no = 1").select(
        *_batch_key("batch_id"), *[F.lit(0).cast("bigint").alias(c) for c in ("application_id", "arrived", "source")])
    return tags.unionByName(files, allowMissingColumns=True)


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state where single keys can be read and written."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before) if before else spark.conf.unset(PROVIDER)


def _add_up(old: DataFrame | None, new: DataFrame, keys: list[str], count: str) -> DataFrame:
    rows = new if old is None else old.select(*keys, count).unionByName(new.select(*keys, count))
    return rows.groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count)).where(F.col(count) != 0)


def tag_file_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, awards: DataFrame | None = None,
                    batch_items: DataFrame | None = None, batches: DataFrame | None = None,
                    files_per_trigger: int = 1) -> None:
    """Apply arriving result files to the tag state; with ``awards``, also maintain the counts.

    Award years and the registry's done batches enter the state when the stream first
    starts. A repeated ``(application_id, cui)`` within one file stops the stream and leaves
    the state as it was. After a stop, the stream resumes from ``checkpoint``.
    """
    schema = spark.read.parquet(source_dir).schema
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    known = per_batch = None
    if awards is not None:
        done = batches.where("done").select(F.col("id").alias("batch_id"))
        years = (awards.where("fy IS NOT NULL").groupBy(*_award_key())
                 .agg(F.collect_list(F.struct("application_id", "fy")).alias("a"))
                 .select("kind", "key", F.col("a.application_id").alias("ids"), F.col("a.fy").alias("years")))
        known = years.unionByName(done.select(*_batch_key("batch_id")), allowMissingColumns=True).groupBy("kind", "key")
        # Batches times years: small beside the awards, which no micro-batch reads again.
        per_batch = (batch_items.join(awards.select("application_id", "fy"), "application_id")
                     .groupBy("batch_id", "fy").agg(F.count(F.lit(1)).alias("count")).checkpoint(eager=True))
        if read_version(spark, f"{table_dir}/year_counts") is None:
            start = count_year(batch_items.join(done, "batch_id", "left_semi").join(awards, "application_id"))
            write_delta(start, f"{table_dir}/year_counts", -1)

    def apply(batch: DataFrame, epoch: int) -> None:
        changes = batch.checkpoint(eager=True)
        finished = changes.where("batch_id IS NOT NULL").select("batch_id")
        if per_batch is not None:
            new = changes.where("cui <> ''").groupBy("fy", "cui", "term").agg(F.sum("n").alias("n"))
            terms = _add_up(read_version(spark, f"{table_dir}/term_counts", epoch), new, ["fy", "cui", "term"], "n")
            years = per_batch.join(finished, "batch_id").select(
                F.when(F.col("fy").isNull(), F.raise_error(F.lit("processed awards without fiscal year")))
                .otherwise(F.col("fy")).alias("fy"), "count")
            write_delta(terms, f"{table_dir}/term_counts", epoch)
            write_delta(_add_up(read_version(spark, f"{table_dir}/year_counts", epoch), years, ["fy"], "count"),
                        f"{table_dir}/year_counts", epoch)
        write_delta(finished, f"{table_dir}/done", epoch)

    with keyed_state(spark):
        changed = keyed_rows(lines).groupBy("kind", "key").transformWithStateInPandas(
            TagReplacement(), CHANGES, "Update", "none", initialState=known)
        run_to_end(changed.writeStream.outputMode("update").foreachBatch(apply), checkpoint)


def current_tags(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The tag table as of the last micro-batch, read from the stream's state."""
    state = spark.read.format("statestore").option("stateVarName", "tags").load(checkpoint)
    return state.select("user_map_key.application_id", F.explode("user_map_value.tags").alias("tag")).select(
        "application_id", "tag.*")


def current_batches(spark: SparkSession, batches: DataFrame, table_dir: str) -> DataFrame:
    """The registry with every batch whose file arrived marked done."""
    done = read_deltas(spark, f"{table_dir}/done", "batch_id bigint").select(
        F.col("batch_id").alias("id"), F.lit(True).alias("_arrived")).distinct()
    return batches.join(done, "id", "left").select(
        "id", "submitted", F.when(F.col("_arrived").isNotNull(), F.lit(True)).otherwise(F.col("done")).alias("done"),
        "path")


def current_count_term_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """``count_term_year`` as of the last micro-batch, from the maintained counts."""
    counts = read_version(spark, f"{table_dir}/term_counts")
    years = read_version(spark, f"{table_dir}/year_counts")
    if counts is None or years is None:
        return spark.createDataFrame([], "fy int, cui string, term string, count bigint, prop double")
    per = counts.filter(F.col("fy").isNotNull()).groupBy("fy", "cui").agg(
        F.max("term").alias("term"), F.sum("n").cast("bigint").alias("count"))
    return per.join(years.select("fy", F.col("count").alias("_total")), "fy").select(
        "fy", "cui", "term", "count", (F.col("count") / F.col("_total")).alias("prop"))
