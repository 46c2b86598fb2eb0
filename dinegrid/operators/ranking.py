"""Per-group ranking and paging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, partition: list[str], order: list[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (``row_number``).

    ``n`` is a literal so Catalyst plans a per-partition group limit before the
    shuffle: each map task forwards at most ``n`` rows per group, which keeps a hot
    group from flooding a single task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


# Depths up to which groups are ranked together; deeper ones are ranked apart.
DEPTHS = (64, 4096)


def top_to_depth(df: DataFrame, partition: list[str], order: list[Column], depth: str) -> DataFrame:
    """Rows ranked 1..``depth`` within each group, where ``depth`` is a column that is constant in a group.

    Groups are ranked in a few classes of depth, each with its own literal limit before
    the shuffle, so one very deep page makes no other group send more rows.
    """
    ranked, low = [], 0
    for high in (*DEPTHS, None):
        asked = F.col(depth) > low if high is None else F.col(depth).between(low + 1, high)
        part = df.where(asked)
        if high is None:
            part = part.withColumn("rank", F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))
        else:
            part = top_per_group(part, partition, order, high)
        ranked.append(part.where(F.col("rank") <= F.col(depth)))
        low = high
    return ranked[0].unionByName(ranked[1]).unionByName(ranked[2])


def page_bounds(rank: Column, offset: Column, limit: Column) -> Column:
    """``LIMIT offset, limit`` as a predicate on a 1-based rank."""
    return (rank > offset) & (rank - offset <= limit)
