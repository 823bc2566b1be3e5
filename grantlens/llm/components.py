"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every node of ``links``; ``root`` is the smallest node it reaches.

    Each round orders the nodes anew by a hash and maps every node to the first of itself
    and its neighbours, and on to the first of theirs. Links between what is left go on, so
    chains shrink by a constant factor and stars vanish in a round or two. Minima combine
    before the shuffle, and joins have a node at most once on one side, so adaptive
    execution can split a node with very many links. Rounds are written as tables: Spark
    then plans by real sizes, where estimates through many joins would multiply.

    Links with a null end or to the node itself are ignored; no links give an empty result.
    """
    links = stored(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                   .where("a < b").distinct(), "links")
    roots, turn = links.select(F.col("a").alias("node"), F.col("a").alias("root")).where("false"), 0
    while not links.isEmpty():
        placed = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("place"), F.col(c).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = stored(both.groupBy("a").agg(F.min(placed("b")).alias("first"))
                      .select(F.col("a").alias("node"), F.least(placed("a"), F.col("first"))["node"].alias("up")), "nearest")
        top = near.select(F.col("node").alias("up"), F.col("up").alias("top"))
        jump = stored(near.join(top, "up").select("node", "top"), "jumps")
        ends = [jump.select(F.col("node").alias(c), F.col("top").alias(f"{c}_top")) for c in ("a", "b")]
        links = stored(links.join(ends[0], "a").join(ends[1], "b")
                       .select(F.least("a_top", "b_top").alias("a"), F.greatest("a_top", "b_top").alias("b"))
                       .where("a < b").distinct(), "links")
        step = jump.select(F.col("node").alias("root"), F.col("top").alias("next"))
        roots = stored(roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")) if turn
                       else jump.withColumnRenamed("top", "root"), "roots")
        turn += 1
    smallest = roots.groupBy("root").agg(F.min("node").alias("smallest"))
    return roots.join(smallest, "root").select("node", F.col("smallest").alias("root"))
