"""Iterative graph algorithms on DataFrames: connected components and PageRank.

Each round is a join and a grouped aggregate over the edge list; the driver only
reads one number per round to decide whether to stop.  Every round's state is
checkpointed to the shared folder (``spark.checkpoint.dir``), which cuts the lineage so
that a lost executor recomputes one round at most.  A loop that reaches its limit of
rounds unsettled raises an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinegrid.session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(v, component) with component = the smallest vertex id of its component.

    ``vertices`` has one column ``v``; ``edges`` has ``src`` and ``dst`` (undirected).
    Labels are propagated as minima along edges, with pointer jumping (a vertex also
    takes the label of its label) so long chains converge in logarithmic rounds.
    """
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.where(F.col("src") != F.col("dst")).distinct()
    und = _checkpoint(und)
    labels = _checkpoint(vertices.select("v").distinct().withColumn("component", F.col("v")))
    for rnd in range(max_rounds):
        via_edges = (und.join(labels.withColumnRenamed("v", "src"), "src")
                     .select(F.col("dst").alias("v"), "component"))
        cand = labels.unionByName(via_edges).groupBy("v").agg(F.min("component").alias("component"))
        # pointer jumping: adopt the label of the current label
        hop = cand.join(cand.select(F.col("v").alias("component"), F.col("component").alias("_c2")),
                        "component", "left")
        new = hop.select("v", F.least(F.col("component"), F.coalesce(F.col("_c2"), F.col("component")))
                         .alias("component"))
        new = _checkpoint(new)
        changed = (new.join(labels.withColumnRenamed("component", "_old"), "v")
                   .where(F.col("component") != F.col("_old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 1000) -> DataFrame:
    """(node, score): PageRank with teleport 1 - damping and dangling mass spread evenly.

    ``edges`` has (src, dst, w); weights of repeated edges should be summed already.
    Stops when the summed absolute change of a round falls below ``tol``.
    """
    n_nodes = nodes.select("node").distinct()
    n = n_nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    trans = _checkpoint(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p")))
    has_out = out_w.select(F.col("src").alias("node")).withColumn("_out", F.lit(True))
    rank = _checkpoint(n_nodes.withColumn("score", F.lit(1.0 / n)).join(has_out, "node", "left"))
    for rnd in range(max_rounds):
        dangling = rank.where(F.col("_out").isNull()).agg(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
        flow = (trans.join(rank.select(F.col("node").alias("src"), "score"), "src")
                .groupBy("dst").agg(F.sum(F.col("score") * F.col("p")).alias("_in")))
        new = (rank.select("node", "_out", F.col("score").alias("_prev"))
               .join(flow.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "_out", "_prev",
                       (F.lit((1.0 - damping) / n)
                        + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + dangling / F.lit(float(n))))
                       .alias("score")))
        new = _checkpoint(new)
        delta = new.agg(F.sum(F.abs(F.col("score") - F.col("_prev")))).first()[0]
        rank = new.drop("_prev")
        if delta is None or delta < tol:
            return rank.select("node", "score")
    raise RuntimeError(f"scores did not settle in {max_rounds} rounds")
