"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits. Cut into ``max_distance + 2`` blocks, two fingerprints that
differ in at most ``max_distance`` bits agree on at least two whole blocks, so joining
on every pair of blocks finds all close pairs. Equal fingerprints are one node. Within a
bucket only a spanning forest of the verified links is emitted, so a large group of near
copies gives a linear number of links and loses no connection.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.components import connected_components
from grantlens.llm.sorted_runs import sorted_runs
from grantlens.llm.storage import checkpointed

SEED = 42
BITS = 64
#: Fingerprints of one bucket that are compared in one piece; larger buckets are tiled.
TILE = 1024
#: Shingle hashes whose bits are counted at once.
CHUNK = 1 << 15


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: words split at ASCII white space, A-Z lower-cased.

    A bit is set when more than half of the XXH64 hashes of the word shingles, repeats
    included, have it. A text shorter than a shingle is one shingle; no word gives 0.
    """
    from xxhash import xxh64_intdigest
    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(g), SEED) for g in grams], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start:start + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fp)`` per row; ``fp`` holds the 64 bits as a signed long. A null text counts as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t or b"", shingle) for t in batch.column(1).to_pylist()]
            fps = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], ["id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "id long, fp long")


def block_masks(max_distance: int) -> list[int]:
    """The masks of all pairs of blocks, as signed longs."""
    edges = np.linspace(0, BITS, max_distance + 3).round().astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def spanning_links(fps: np.ndarray, nodes: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links joining what is connected among ``fps`` at ``max_distance`` bits, one less than the members of each group."""
    links = []
    rest = np.arange(len(fps))
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            close = np.bitwise_count(fps[rest] ^ fps[at]) <= max_distance
            found = rest[close]
            links += [(int(nodes[at]), int(nodes[i])) for i in found]
            queue += found.tolist()
            rest = rest[~close]
    return links


def fingerprint_links(nodes: DataFrame, max_distance: int = 3, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` connecting the ``node`` values whose ``fp`` are within ``max_distance`` bits.

    A bucket with more than ``tile`` fingerprints is dealt into tiles, and every pair of
    tiles is compared in its own group, so no task holds an unbounded bucket.
    """
    values = [F.struct(F.lit(i).alias("block"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("value"))
              for i, m in enumerate(block_masks(max_distance))]
    keyed = nodes.select("node", "fp", F.inline(F.array(*values)))
    sizes = keyed.groupBy("block", "value").agg(F.count("*").alias("size")).where("size > 1")
    tiles = F.ceil(F.col("size") / tile).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    tiled = (keyed.join(sizes, ["block", "value"]).withColumn("tiles", tiles).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("block", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "fp", "node"))
    keys = ["block", "value", "low", "high"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for run in sorted_runs(batches, keys):
            if run.num_rows > 1:
                found += spanning_links(run.column("fp").to_numpy().view(np.uint64), run.column("node").to_numpy(),
                                        max_distance)
            if len(found) > 100_000:
                yield _link_batch(found)
                found = []
        yield _link_batch(found)

    return tiled.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(linked, "a long, b long")


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """One row per input row: its id, ``fp`` and ``component_id``, the smallest id it reaches by links.

    Rows link when their fingerprints differ in at most ``max_distance`` bits; the id is
    an integer.

    * null, empty and white-space texts have fingerprint 0 and link like any other
    * a null id shares the component of rows with its fingerprint; alone it has none (null)
    * rows that repeat an id share its component; an empty table gives an empty result
    * other columns of ``docs`` are ignored
    """
    rows = checkpointed(fingerprints(docs, id_col, text_col, shingle))
    nodes = checkpointed(rows.groupBy("fp").agg(F.min("id").alias("node")))
    roots = connected_components(fingerprint_links(nodes.where("node IS NOT NULL"), max_distance))
    named = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return rows.join(named, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
