"""The concept co-occurrence graph: pair counts, connected components and PageRank.

Pairs come from a self-join of the tag table on ``application_id``, restricted first
to concepts that alone reach ``min_awards`` (a pair can never be on more awards than
either of its concepts), so rare concepts never enter the join. The join key is the
award, whose tag set is bounded by the table's ``(application_id, cui)`` key; very
common concepts are not join keys, and partial aggregation absorbs their pairs.

Iterative algorithms run as DataFrame loops over the (small) vertex set, with a
checkpoint every few rounds to cut lineage and a convergence test as the only
action per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.plans.tags import TAG_TABLE_SQL, valid_concepts
from grantlens.session import checkpoint_dir


def term_cooccurrence(tags: DataFrame, min_awards: int = 5) -> DataFrame:
    """``(cui_a, cui_b, awards)`` for concept pairs on at least ``min_awards`` awards, ``cui_a < cui_b``."""
    t = valid_concepts(tags).select("application_id", "cui")
    frequent = t.groupBy("cui").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= int(min_awards))
    t = t.join(frequent.select("cui"), "cui", "left_semi")
    a = t.select("application_id", F.col("cui").alias("cui_a"))
    b = t.select("application_id", F.col("cui").alias("cui_b"))
    pairs = a.join(b, "application_id").filter(F.col("cui_a") < F.col("cui_b"))
    return (pairs.groupBy("cui_a", "cui_b").agg(F.count(F.lit(1)).alias("awards"))
            .filter(F.col("awards") >= int(min_awards)))


def _both_directions(edges: DataFrame, weight: str | None = None) -> DataFrame:
    cols = [weight] if weight else []
    fwd = edges.select(F.col("cui_a").alias("src"), F.col("cui_b").alias("dst"), *cols)
    back = edges.select(F.col("cui_b").alias("src"), F.col("cui_a").alias("dst"), *cols)
    return fwd.unionByName(back)


def connected_components(edges: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """``(cui, component, size)``: component is the least cui reachable from the vertex.

    Min-label propagation: each round a vertex takes the least label among itself and
    its neighbours; the loop ends when no label changes (at most the graph diameter).
    """
    checkpoint_dir(edges.sparkSession)
    arcs = _both_directions(edges.checkpoint(eager=True)).checkpoint(eager=True)
    labels = arcs.select(F.col("src").alias("cui")).distinct().withColumn("component", F.col("cui"))
    labels = labels.checkpoint(eager=True)
    rounds = 0
    while True:
        offered = arcs.join(labels.withColumnRenamed("cui", "src"), "src").select(
            F.col("dst").alias("cui"), "component")
        nxt = labels.unionByName(offered).groupBy("cui").agg(F.min("component").alias("component"))
        rounds += 1
        if rounds % checkpoint_every == 0:
            nxt = nxt.checkpoint(eager=True)
        changed = nxt.join(labels.withColumnRenamed("component", "_old"), "cui").filter(
            F.col("component") != F.col("_old")).limit(1).count()
        labels = nxt
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("cui", "component", "size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, check_every: int = 10) -> DataFrame:
    """``(cui, rank)``: weighted PageRank on the undirected graph; ranks sum to 1.

    Every vertex has at least one edge, so no rank leaks. A round is one aggregation:
    the contributions along each arc plus a zero row per vertex, summed per vertex.
    Every ``check_every`` rounds the ranks are checkpointed and the loop stops once the
    L1 change of the rank vector over a round falls below ``tol``.
    """
    checkpoint_dir(edges.sparkSession)
    arcs = _both_directions(edges.checkpoint(eager=True), "awards")
    out_weight = arcs.groupBy("src").agg(F.sum("awards").alias("_w"))
    trans = arcs.join(out_weight, "src").select("src", "dst", (F.col("awards") / F.col("_w")).alias("p"))
    trans = trans.checkpoint(eager=True)
    vertices = out_weight.select(F.col("src").alias("cui")).checkpoint(eager=True)
    n = vertices.count()
    if n == 0:
        return vertices.withColumn("rank", F.lit(None).cast("double"))
    zero = vertices.select("cui", F.lit(0.0).alias("_c"))

    def step(ranks: DataFrame) -> DataFrame:
        flow = trans.join(ranks.withColumnRenamed("cui", "src"), "src").select(
            F.col("dst").alias("cui"), (F.col("rank") * F.col("p")).alias("_c"))
        return flow.unionByName(zero).groupBy("cui").agg(
            (F.lit((1.0 - damping) / n) + F.lit(damping) * F.sum("_c")).alias("rank"))

    ranks = vertices.withColumn("rank", F.lit(1.0 / n))
    while True:
        for _ in range(check_every - 1):
            ranks = step(ranks)
        before = ranks.checkpoint(eager=True)
        ranks = step(before).checkpoint(eager=True)
        delta = ranks.join(before.withColumnRenamed("rank", "_old"), "cui").select(
            F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        if delta is None or delta < tol:
            return ranks


# Reference SQL (DuckDB, over the raw tables as views).
TERM_COOCCURRENCE_SQL = f"""
WITH tags AS ({TAG_TABLE_SQL}), t AS (SELECT DISTINCT application_id, cui FROM tags WHERE cui <> '')
SELECT a.cui AS cui_a, b.cui AS cui_b, count(*) AS awards
FROM t a JOIN t b ON a.application_id = b.application_id AND a.cui < b.cui
GROUP BY a.cui, b.cui HAVING count(*) >= 5
"""
CONCEPT_COMPONENTS_SQL = f"""
WITH RECURSIVE tags AS ({TAG_TABLE_SQL}),
t AS (SELECT DISTINCT application_id, cui FROM tags WHERE cui <> ''),
pairs AS (SELECT a.cui AS x, b.cui AS y FROM t a JOIN t b ON a.application_id = b.application_id AND a.cui < b.cui
          GROUP BY a.cui, b.cui HAVING count(*) >= 20),
arcs AS (SELECT x AS src, y AS dst FROM pairs UNION SELECT y, x FROM pairs),
reach(cui, other) AS (SELECT DISTINCT src, src FROM arcs
                      UNION SELECT r.cui, a.dst FROM reach r JOIN arcs a ON a.src = r.other),
comp AS (SELECT cui, min(other) AS component FROM reach GROUP BY cui)
SELECT cui, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
CONCEPT_RANK_SQL = f"""
WITH RECURSIVE pairs AS ({TERM_COOCCURRENCE_SQL}),
arcs AS (SELECT cui_a AS src, cui_b AS dst, awards FROM pairs UNION ALL SELECT cui_b, cui_a, awards FROM pairs),
trans AS (SELECT src, dst, awards / sum(awards) OVER (PARTITION BY src) AS p FROM arcs),
n AS (SELECT count(DISTINCT src) AS v FROM arcs),
pr(it, cui, rank) AS (
  SELECT 0, src, 1.0 / (SELECT v FROM n) FROM (SELECT DISTINCT src FROM arcs)
  UNION ALL
  SELECT pr.it + 1, t.dst, 0.15 / (SELECT v FROM n) + 0.85 * sum(pr.rank * t.p)
  FROM pr JOIN trans t ON t.src = pr.cui WHERE pr.it < 200 GROUP BY pr.it, t.dst)
SELECT cui, rank FROM pr WHERE it = 200
"""
