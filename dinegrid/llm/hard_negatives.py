"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Scores are exact integer inner products.  Anchors meet all rows in blocks of bounded
size, where tiles of both are multiplied by Strassen's recursion: seven products of half
the size in place of eight, at the price of integer additions.  Every tile adds to heaps
of the best few rows, and heaps merge.  The first round finds each anchor's positives;
their scores set the windows in which the second round looks for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinegrid.llm.storage import written
from dinegrid.operators.ranking import top_per_group

SCALE = 256
#: Rows of a block, and rows of each side that are multiplied at a time.
BLOCK_ROWS = 32768
TILE = (256, 2048)
#: Blocks that all rows are dealt over at least, if there are rows enough.
SPREAD, SPREAD_ROWS = 64, 1024
#: Sides up to this length are multiplied directly.
LEAF = 32


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two small integer matrices, in floating point where that is exact."""
    top = [max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) for x in (a, b)]
    if top[0] * top[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """a @ b for int64 matrices by Strassen's recursion; odd sides are padded with zeros.

    Exact whenever the results fit 64 bits, as sums that overflow on the way wrap back.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        return _direct(a, b)
    if m % 2 or k % 2 or n % 2:
        return multiply(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))), leaf)[:m, :n]
    (a11, a12), (a21, a22) = (np.hsplit(x, 2) for x in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(x, 2) for x in np.vsplit(b, 2))
    p1, p2, p3 = multiply(a11 + a22, b11 + b22, leaf), multiply(a21 + a22, b11, leaf), multiply(a11, b12 - b22, leaf)
    p4, p5 = multiply(a22, b21 - b11, leaf), multiply(a11 + a12, b22, leaf)
    p6, p7 = multiply(a21 - a11, b11 + b12, leaf), multiply(a12 - a22, b21 + b22, leaf)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


def _matrix(vectors: pa.Array) -> np.ndarray:
    """floor(256 x) of every component; shorter vectors are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(size), int(size.max(initial=1))), np.int64)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = np.floor(SCALE * flat)
    return out


def _best(scores: np.ndarray, fits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``most`` highest fitting scores of each row; ties go to the first column."""
    rows, columns = np.nonzero(fits)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < most], columns[place < most]


def _table(lists: list[list[int]], fill: int) -> np.ndarray:
    """One row for each list, filled up to the longest."""
    out = np.full((len(lists), max(map(len, lists))), fill, np.int64)
    for row, values in zip(out, lists):
        row[:len(values)] = values
    return out


def _heaps(who: pa.Table, others: pa.Table, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, slot, id, score) of rows that were among the best ``most`` when they were met."""
    others = others.sort_by("id")  # of equal scores the smaller id comes first
    ids, labels, vectors = others["id"].to_numpy(), others["label"].to_numpy(), _matrix(others["vector"])
    mine, least = _matrix(who["vector"]), np.iinfo(np.int64).min
    width = max(vectors.shape[1], mine.shape[1])
    vectors, mine = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, mine))
    for a in range(0, len(who), TILE[0]):
        part = who.slice(a, TILE[0])
        anchor, label = part["id"].to_numpy()[:, None], part["label"].to_numpy()[:, None]
        open_ = part["low"].null_count > 0
        low, high = ([[0]] * len(part),) * 2 if open_ else (part[c].to_pylist() for c in ("low", "high"))
        low, high = _table(low, 1), _table(high, 0)  # a window from 1 to 0 takes nothing
        heaps = np.full((low.shape[1], len(part), most), least)
        for b in range(0, len(ids), TILE[1]):
            to = slice(b, b + TILE[1])
            scores = multiply(mine[a:a + TILE[0]], np.ascontiguousarray(vectors[to].T))
            same = label == labels[None, to]
            for slot, heap in enumerate(heaps):
                fits = same & (anchor != ids[None, to]) if open_ else ~same & (scores >= low[:, slot, None]) & (scores <= high[:, slot, None])
                row, column = _best(scores, fits & (scores > heap[:, :1]), most)
                if len(row):
                    yield anchor[row, 0], np.full(len(row), slot), ids[to][column], scores[row, column]
                    new = np.full_like(heap, least)
                    new[row, np.arange(len(row)) - np.searchsorted(row, row)] = scores[row, column]
                    heap[:] = np.sort(np.concatenate([heap, new], 1), 1)[:, most:]


def _meet(anchors: DataFrame, rows: DataFrame, most: int) -> DataFrame:
    """(anchor, slot, id, score, rank): the best ``most`` of ``rows`` for each anchor and window.

    ``anchors`` have lists ``low`` and ``high``.  Where these are null, other rows of the same
    label are wanted, else rows of other labels whose score lies in the window.
    """
    n_anchors, n_rows = anchors.count(), rows.count()
    across = max(1, -(-n_anchors // BLOCK_ROWS))
    along = max(1, -(-n_rows // BLOCK_ROWS), min(SPREAD, n_rows // SPREAD_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("i", F.pmod(F.xxhash64("id"), F.lit(across)).cast("int")).withColumn("j", every(along))
    # By place, so that rows of one id or one vector are dealt over all blocks as well.
    right = rows.withColumn("j", F.pmod(F.monotonically_increasing_id(), F.lit(along)).cast("int")).withColumn("i", every(across))

    def best(who: pa.Table, others: pa.Table) -> pa.Table:
        found = list(_heaps(who, others, most)) if len(who) and len(others) else []
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=["anchor", "slot", "id", "score"])

    met = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(best, "anchor long, slot long, id long, score long")
    return top_per_group(met, ["anchor", "slot"], [F.desc("score"), F.asc("id")], most)


def _share(score: Column, percent: int, up: bool) -> Column:
    """``percent`` / 100 of a score, rounded down or up, without passing 64 bits."""
    whole, rest = F.call_function("div", score, F.lit(100)), score % 100
    part = (rest * percent) / 100
    return whole * percent + (F.ceil(part) if up else F.floor(part))


def mine_negatives(rows: DataFrame, is_anchor: Column, row_id: str = "vec_id", label: str = "label", vector: str = "embedding",
                   positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components become floor(256 x), and a score is the inner product of two rows; shorter
    vectors count as filled up with zeros, and scores have to fit 64 bits.  An anchor's positives
    are its best ``positives`` other rows of the same label, and each gets the best
    ``negatives`` rows of other labels whose score is within ``window`` percent of its own.
    Ties go to the smaller id.  Rows with a null id or label, or without a vector of finite
    numbers, take no part.  Ids are whole numbers; of anchors that repeat an id one counts, other
    repeated rows count each.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = written(rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & finite)
                     .select(F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    others = usable.drop("is_anchor")
    none = F.lit(None).cast("array<long>")
    anchors = written(usable.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*"))
    found = written(_meet(anchors.select("*", none.alias("low"), none.alias("high")), others, positives))
    limits = F.struct("rank", _share(F.col("score"), window[0], True).alias("low"), _share(F.col("score"), window[1], False).alias("high"))
    spans = found.groupBy("anchor").agg(F.array_sort(F.collect_list(limits)).alias("p")).select(F.col("anchor").alias("id"), "p.low", "p.high")
    hard = _meet(anchors.join(spans, "id"), others, negatives)
    return hard.select("anchor", (F.col("slot") + 1).alias("_place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        found.select("anchor", F.col("rank").alias("_place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor", "_place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
