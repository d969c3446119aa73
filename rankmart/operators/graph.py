"""Iterative graph algorithms, run as Spark joins and aggregations.

Every round joins the edges with the current node values and aggregates them by node; a hub with a
large share of all edges is reduced per task before the shuffle. Results of a round are written
under the session's checkpoint folder and read back, which cuts the lineage and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.session import work_path

log = logging.getLogger(__name__)


def _persist(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    path = f"{root}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected graph given as pairs of nodes of any orderable type.

    Output ``(node, component)``, one row per node that has an edge to another node; the component
    is its smallest node. Two steps alternate until nothing changes: every node links its larger
    neighbours to its smallest one, then every node links its smaller neighbours and itself to its
    smallest one. Components of any shape shrink to stars in about log(n) rounds. A hub is reduced
    per task before the shuffle, and its join can be split by adaptive execution.
    """
    spark = edges.sparkSession
    root = work_path(spark, "components")
    pair = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a != b").select(*pair).distinct()
    links = _persist(spark, links, root, "e0")
    before, step = None, 0
    while True:
        step += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = _persist(spark, small.where("a != b").distinct(), root, f"e{step}")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        log.info("components round %d: %d links", step, now[0])
        if now == before:
            break
        before = now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component")))


def bipartite_components(edges: DataFrame, left: str = "disease_id", right: str = "target_id") -> DataFrame:
    """Connected components of an undirected bipartite graph given as (left, right) edges.

    Output ``(node_kind, node_id, component_id, component_size)`` with kind 'disease' for the
    left side and 'target' for the right; component_id is the smallest node ID (code-point
    order) in the component.
    """

    def node(column: str, kind: str):
        return F.struct(F.col(column).alias("id"), F.lit(kind).alias("kind"))

    found = connected_components(edges.select(node(left, "disease").alias("l"), node(right, "target").alias("r")), "l", "r")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes, "component").select(
        F.col("node.kind").alias("node_kind"), F.col("node.id").alias("node_id"), F.col("component.id").alias("component_id"), "component_size"
    )


def bipartite_pagerank(
    edges: DataFrame,
    left: str = "disease_id",
    right: str = "target_id",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-10,
    sweeps_per_round: int = 5,
) -> DataFrame:
    """Weighted PageRank of an undirected bipartite graph: the stationary p with sum 1 of
    p(v) = (1 - d) / N + d * sum_u p(u) w(u, v) / W(u), W(u) the total weight at u.

    Every neighbour of a disease is a target and vice versa, so each sweep updates the targets
    from the diseases and then the diseases from the fresh targets (Gauss-Seidel): the same
    fixed point, reached in about half the edge passes of updating both sides from the previous
    step. Iteration starts from the weighted-degree distribution and stops when a sweep's L1
    change is below ``tol``; ``sweeps_per_round`` sweeps are planned together between writes.
    Every node has an edge, so no mass is lost. Output ``(node_kind, node_id, pagerank)``.
    """
    spark = edges.sparkSession
    root = work_path(spark, "pagerank")
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r"), F.col(weight).alias("w"))
    wl = e.groupBy("l").agg(F.sum("w").alias("wl"))
    wr = e.groupBy("r").agg(F.sum("w").alias("wr"))
    # Transition weights in both directions, computed once.
    trans = _persist(
        spark,
        e.join(wl, "l").join(wr, "r").select("l", "r", (F.col("w") / F.col("wl")).alias("l2r"), (F.col("w") / F.col("wr")).alias("r2l")),
        root,
        "edges",
    )
    sides = _persist(
        spark,
        wl.select(F.lit("disease").alias("kind"), F.col("l").alias("id"), F.col("wl").alias("wsum")).unionByName(
            wr.select(F.lit("target").alias("kind"), F.col("r").alias("id"), F.col("wr").alias("wsum"))
        ),
        root,
        "nodes",
    )
    sizes = sides.agg(F.count(F.lit(1)).alias("n"), F.sum("wsum").alias("total")).first()
    n, total = sizes["n"], sizes["total"]
    base = (1.0 - damping) / n
    ranks = _persist(spark, sides.select("kind", "id", (F.col("wsum") / F.lit(total)).alias("p")), root, "p0")

    def spread(values: DataFrame, src: str, dst: str, share: str) -> DataFrame:
        vec = values.select(F.col("id").alias(src), "p")
        flow = trans.join(vec, src).groupBy(dst).agg(F.sum(F.col("p") * F.col(share)).alias("s"))
        return flow.select(F.col(dst).alias("id"), (F.lit(base) + F.lit(damping) * F.col("s")).alias("p"))

    def sweep(pl: DataFrame) -> tuple[DataFrame, DataFrame]:
        pr = spread(pl, "l", "r", "l2r")
        return spread(pr, "r", "l", "r2l"), pr

    round_no = 0
    while True:
        round_no += 1
        pl = ranks.where(F.col("kind") == "disease").select("id", "p")
        pr = ranks.where(F.col("kind") == "target").select("id", "p")
        for _ in range(sweeps_per_round):
            prev_l, prev_r = pl, pr
            pl, pr = sweep(pl)
        # The last sweep's inputs are shared subtrees, so their exchanges are reused for the change.
        dl = pl.join(prev_l.withColumnRenamed("p", "q"), "id").select(F.lit("disease").alias("kind"), "id", "p", F.abs(F.col("p") - F.col("q")).alias("d"))
        dr = pr.join(prev_r.withColumnRenamed("p", "q"), "id").select(F.lit("target").alias("kind"), "id", "p", F.abs(F.col("p") - F.col("q")).alias("d"))
        written = _persist(spark, dl.unionByName(dr), root, f"p{round_no}")
        delta = written.agg(F.sum("d")).first()[0] or 0.0
        log.info("pagerank round %d (%d sweeps): L1 change %.3g", round_no, sweeps_per_round, delta)
        ranks = written.select("kind", "id", "p")
        if delta < tol:
            break
    return ranks.select(F.col("kind").alias("node_kind"), F.col("id").alias("node_id"), F.col("p").alias("pagerank"))
