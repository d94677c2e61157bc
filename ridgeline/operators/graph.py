"""Iterative graph algorithms written as DataFrame joins and aggregates.

Both run a driver-side loop, but every step is a distributed Spark job over
edge and node tables; the driver only sees a few numbers per step (the
convergence measures). Intermediate results are periodically written to the
checkpoint folder and read back, which keeps plans short and lets a step be
retried after a lost executor without recomputing all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.joins import BROADCAST_ROW_LIMIT
from ridgeline.session import scratch_path, session_conf
from ridgeline.sources.tables import materialize


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10, max_iterations: int = 2000,
             checkpoint_every: int = 10) -> DataFrame:
    """Weighted PageRank with dangling-node mass spread evenly.

    Nodes are all ids found at either end of an edge. For node v:
    ``r(v) = (1-d)/n + d * (sum_a r(a) w(a,v)/W(a) + sum_dangling r(a)/n)``.
    Iterates until the L1 change between two iterations is below ``tol``.
    Returns columns ``node`` and ``rank`` (summing to 1).

    The whole iteration is one join of the rank vector with an extended edge
    table and one aggregate per target:

    * every node has a weight-0 self edge, which carries its previous rank
      (for the convergence test);
    * dangling nodes send their whole rank to a virtual node (key null),
      which passes it on evenly to every node in the next iteration. The
      dangling mass therefore arrives one iteration late, which leaves the
      fixed point unchanged and needs no global sum on the driver.

    Iterations chain lazily and are written to the checkpoint folder every
    ``checkpoint_every`` steps, where the convergence measure is read.
    The rank vector (one row per node) is broadcast when its size allows.
    """
    spark = edges.sparkSession
    e = (edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
         .groupBy("src", "dst").agg(F.sum("w").alias("w")))
    out_w = e.groupBy("src").agg(F.sum("w").alias("w_out"))
    base = scratch_path(spark, "pagerank")
    node_ids = materialize(
        e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct(),
        f"{base}/nodes")
    n = node_ids.count()
    if n == 0:
        return node_ids.select("node", F.lit(0.0).alias("rank"))
    has_out = out_w.where(F.col("w_out") > 0).select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    nodes = node_ids.join(has_out, "node", "left").select("node", F.col("has_out").isNull().alias("dangling"))
    virtual = F.lit(None).cast(node_ids.schema["node"].dataType)
    ext = (e.join(out_w, "src").where(F.col("w_out") > 0)
           .select("src", "dst", (F.col("w") / F.col("w_out")).alias("p"), F.lit(False).alias("self"))
           .union(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"),
                               F.lit(True).alias("self")))
           .union(nodes.where("dangling").select(F.col("node").alias("src"), virtual.alias("dst"),
                                                 F.lit(1.0).alias("p"), F.lit(False).alias("self")))
           .union(nodes.select(virtual.alias("src"), F.col("node").alias("dst"), F.lit(1.0 / n).alias("p"),
                               F.lit(False).alias("self"))))
    ext = materialize(ext, f"{base}/edges").cache()
    edge_rows = ext.count()
    small = n + 1 <= BROADCAST_ROW_LIMIT
    # Iterations move little data each: size their shuffles by the edge table
    # (about a million edges per partition) and skip adaptive re-planning.
    parts = max(1, -(-edge_rows // 1_000_000))
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(parts)}):
        result = _pagerank_iterations(spark, ext, nodes, n, small, damping, tol, max_iterations, checkpoint_every,
                                      base, virtual)
    ext.unpersist()
    return result


def _pagerank_iterations(spark, ext, nodes, n, small, damping, tol, max_iterations, checkpoint_every, base,
                         virtual):
    start = nodes.select(F.col("node").alias("src"), F.lit(1.0 / n).alias("rank"))
    mass0 = nodes.where("dangling").agg((F.count(F.lit(1)) / n).alias("rank")).select(virtual.alias("src"), "rank")
    ranks = materialize(start.union(mass0), f"{base}/ranks-start")

    def step(r: DataFrame) -> DataFrame:
        rv = F.broadcast(r) if small else r
        g = (ext.join(rv, ext["src"].eqNullSafe(rv["src"])).drop(rv["src"])
             .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c"),
                                 F.max(F.when(F.col("self"), F.col("rank"))).alias("prev")))
        rank = F.when(F.col("dst").isNull(), F.col("c")).otherwise((1 - damping) / n + damping * F.col("c"))
        return g.select(F.col("dst").alias("src"), rank.alias("rank"), "prev")

    done = 0
    while done < max_iterations:
        for _ in range(checkpoint_every):
            ranks = step(ranks.select("src", "rank"))
        done += checkpoint_every
        ranks = materialize(ranks, f"{base}/ranks-{done}")
        delta = ranks.where(F.col("src").isNotNull()).agg(F.sum(F.abs(F.col("rank") - F.col("prev")))).first()[0]
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not settle in {max_iterations} iterations")
    return ranks.where(F.col("src").isNotNull()).select(F.col("src").alias("node"), "rank")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", nodes: DataFrame | None = None,
                         max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which finish
    in a logarithmic number of rounds on any graph, unlike plain min-label
    propagation whose rounds grow with the graph's diameter. Works for any
    orderable node type (strings compare in code-point order). Isolated
    nodes passed in ``nodes`` (column ``node``) label themselves.
    Returns columns ``node`` and ``component``.

    One node may hold most edges. Its minimum comes from an aggregate with
    partial sums, and the minima are stored before edges are joined to them:
    Spark then sees their true size, and either copies them to the edges,
    which stay where they are, or splits the hot node's edges over tasks.
    """
    spark = edges.sparkSession
    base = scratch_path(spark, "components")
    u, v = F.col("u"), F.col("v")
    e = (edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where(u.isNotNull() & v.isNotNull() & (u != v))
         .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    e = materialize(e, f"{base}/edges")

    # Every edge runs from its smaller end u to its larger end v.
    for i in range(max_rounds):
        # Large star: larger neighbours of u move to the smallest node around u.
        around = e.select("u", "v").union(e.select(v, u)).groupBy("u").agg(F.min("v").alias("least"))
        around = materialize(around, f"{base}/around-{i}")
        moved = e.select("u", "v").join(around, "u").select(
            F.least("u", "least").alias("u"), "v", (F.col("least") < u).alias("moved"))
        # Small star: v and its smaller neighbours move to the smallest of them.
        below = materialize(moved.groupBy("v").agg(F.min("u").alias("least")), f"{base}/below-{i}")
        moved = moved.join(below, "v").select(
            F.col("least").alias("u"), F.when(u != F.col("least"), u).otherwise(v).alias("v"),
            (F.col("moved") | (u != F.col("least"))).alias("moved"))
        e = materialize(moved.groupBy("u", "v").agg(F.max("moved").alias("moved")), f"{base}/edges-{i}")
        if e.where("moved").isEmpty():
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    # Now each component is a star around its smallest node.
    labels = (e.select(v.alias("node"), u.alias("component"))
              .union(e.select(u.alias("node"), u.alias("component")).distinct()))
    if nodes is not None:
        labels = (nodes.select("node").distinct().join(labels, "node", "left")
                  .select("node", F.coalesce("component", "node").alias("component")))
    return labels
