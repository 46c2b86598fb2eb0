"""Guest movement between restaurants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinegrid.operators.graph import pagerank
from dinegrid.operators.sequence import indexed, with_previous


def covisit_edges(reservations: DataFrame) -> DataFrame:
    """(src, dst, w): how often a guest's next booking after one at src was at dst.

    Consecutive bookings per user come from a global (userId, reservTime, id) order,
    so a user with a huge history is spread over many tasks.
    """
    r = reservations.select("id", "userId", "restaurantId", "reservTime")
    ix = with_previous(indexed(r, ["userId", "reservTime", "id"]), "userId", ["restaurantId"])
    moves = ix.where(F.col("prev_restaurantId").isNotNull())
    return moves.groupBy(F.col("prev_restaurantId").alias("src"), F.col("restaurantId").alias("dst")) \
        .agg(F.count(F.lit(1)).cast("double").alias("w"))


def covisit_rank(reservations: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of restaurants over the covisit graph: (restaurantId, score), summing to 1."""
    nodes = reservations.select(F.col("restaurantId").alias("node")).distinct()
    ranks = pagerank(nodes, covisit_edges(reservations), damping=damping, tol=tol)
    return ranks.select(F.col("node").alias("restaurantId"), "score")
