"""Near-duplicate embeddings by PCA-ordered, tiled comparison.

Unit vectors are turned onto the principal axes of the whole table, so their leading
components hold most of every product. Tiles of vectors with the same label are compared
on those components first; the product of the suffix norms bounds what the others can
add, and rows and columns that cannot reach the threshold are left out of the next step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.components import connected_components
from grantlens.llm.sorted_runs import sorted_runs
from grantlens.llm.storage import checkpointed

#: Vectors of a label that are compared with each other in one step.
TILE = 1024
#: Shares of the dimensions after which hopeless pairs are left out.
STEPS = (0.25, 0.5, 1.0)
#: Rounding that the bound allows for.
SLACK = 1e-9


def _unit_vectors(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector, and those vectors at length one."""
    values = batch.column("vector").to_pylist()
    whole = np.array([v is not None and len(v) == size and None not in v for v in values], dtype=bool)
    vectors = np.array([v for v, ok in zip(values, whole) if ok], dtype=np.float64).reshape(-1, size)
    largest = np.abs(vectors).max(axis=1, initial=0)
    usable = np.isfinite(largest) & (largest > 0)
    whole[whole] = usable
    vectors = vectors[usable] / largest[usable, None]
    return whole, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(rows: DataFrame, size: int) -> np.ndarray:
    """Orthogonal axes of all vectors, the one with the largest products first."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            vectors = _unit_vectors(batch, size)[1]
            total += vectors.T @ vectors
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "sum"])

    total = np.zeros(size * size)
    for cell, value in rows.mapInArrow(moments, "cell long, sum double").groupBy("cell").sum("sum").collect():
        total[cell] = value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean matrix of the pairs whose product reaches ``threshold``."""
    rows, cols, done = np.arange(len(left)), np.arange(len(right)), 0
    products = np.zeros((len(left), len(right)))
    for step in STEPS:
        upto = max(done + 1, round(step * left.shape[1]))
        products += left[rows, done:upto] @ right[cols, done:upto].T
        rest = np.outer(np.linalg.norm(left[rows, upto:], axis=1), np.linalg.norm(right[cols, upto:], axis=1))
        able = products + rest >= threshold - SLACK
        keep_rows, keep_cols = able.any(axis=1), able.any(axis=0)
        rows, cols, products, done = rows[keep_rows], cols[keep_cols], products[keep_rows][:, keep_cols], upto
        if not len(rows) or done == left.shape[1]:
            break
    linked = np.zeros((len(left), len(right)), dtype=bool)
    linked[np.ix_(rows, cols)] = products >= threshold
    return linked


def group_roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and the columns of a link matrix, a row of the group each belongs to; -1 without links."""
    rows, cols = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        if rows[start] >= 0:
            continue
        rows[start], front = start, np.array([start])
        while len(front):
            new_cols = np.flatnonzero(linked[front].any(axis=0) & (cols < 0))
            cols[new_cols] = start
            front = np.flatnonzero(linked[:, new_cols].any(axis=1) & (rows < 0))
            rows[front] = start
    return rows, cols


def _compare_tile(run: pa.Table, size: int, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(nodes, links found here, a node of the same group)`` for the linked nodes of two tiles, or of one with itself."""
    low, high = run.column("low")[0].as_py(), run.column("high")[0].as_py()
    own, nodes, copies = (run.column(c).to_numpy() for c in ("own", "node", "copies"))
    vectors = np.frombuffer(b"".join(run.column("vector").to_pylist()), dtype="<f8").reshape(-1, size)
    left, right = own == low, own == high
    linked = linked_pairs(vectors[left], vectors[right], threshold)
    if low == high:
        np.fill_diagonal(linked, False)
    rows, cols = group_roots(linked)
    for side, roots, counts in ((left, rows, linked @ copies[right]), (right, cols, linked.T @ copies[left])):
        has = roots >= 0
        counts = counts if low != high or roots is rows else np.zeros_like(counts)
        yield nodes[side][has], counts[has], nodes[left][roots[has]]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label", tile: int = TILE) -> DataFrame:
    """One row per input row: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their labels are equal and their cosine is at least
    ``threshold``. ``n_links`` counts the others linked directly, ``component_id`` is the
    smallest id reachable and ``kept`` marks the row that has it. Identical vectors are
    compared once and counted as often as they occur; only counts and one link per
    vector leave a comparison, never all pairs.

    * null labels, and vectors that are null, zero, of another length than most, or hold
      null or non-finite components, link with nothing
    * rows that repeat an id are vectors of their own with that id, each judged by its own
      vector and label; a null id takes no part
    * an empty table gives an empty result; other columns are ignored
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).alias("vector"))
    usable = "id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0"
    able = rows.where(usable)
    sizes = able.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return _named(rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("root")), id_col)
    size = sizes["size"]
    axes = principal_axes(able.select("vector"), size)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, units = _unit_vectors(batch, size)
            turned_rows = np.full(len(whole), None, dtype=object)
            turned_rows[whole] = [v.tobytes() for v in units @ axes]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(turned_rows, pa.binary())],
                                             ["id", "label", "vector"])

    able_vector = F.when(F.expr(usable), F.col("vector")).alias("vector")
    turned_rows = checkpointed(rows.select("id", "label", able_vector).mapInArrow(
        turned, "id long, label string, vector binary"))
    points = turned_rows.where("vector IS NOT NULL")
    nodes = checkpointed(points.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    labels = nodes.groupBy("label").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"),
                                        F.min("node").alias("group"))
    tiled = (nodes.join(labels, "label").withColumn("own", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own",
                     "node", "copies", "vector"))
    keys = ["group", "low", "high"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in sorted_runs(batches, keys):
            for columns in _compare_tile(run, size, threshold):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "found", "near"])

    links = checkpointed(tiled.repartition(*keys).sortWithinPartitions(*keys)
                         .mapInArrow(compared, "node long, found long, near long"))
    roots = connected_components(links, "node", "near")
    counted = links.groupBy("node").agg(F.sum("found").alias("found"))
    judged = (nodes.join(counted, "node", "left").join(roots, "node", "left")
              .select("label", "vector", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "node").alias("root")))
    linked = points.join(judged, ["label", "vector"]).select("id", "n_links", "root")
    rest = turned_rows.where("vector IS NULL")
    return _named(linked.unionByName(rest.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("root"))),
                  id_col)


def _named(found: DataFrame, id_col: str) -> DataFrame:
    return found.select(F.col("id").alias(id_col), "n_links", F.col("root").alias("component_id"),
                        (F.col("id") == F.col("root")).alias("kept"))
