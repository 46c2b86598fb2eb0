"""Exact cosine-similarity joins between embedding tables, in cells.

Both sides are packed into cells, rows that hold some thousand vectors each, and stored.  A
cross join of the cells then compares every vector with every other.  Tasks read the stored
cells again instead of getting copies of them, so what is shuffled and stored grows with the
tables and not with the pairs.  A task goes through two cells in tiles and bounds each
similarity from the first half of the vectors and the length of the rest; only pairs that
this leaves open are scored in full, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinegrid.session import checkpoint_root

#: Most vectors of a block, the cells that one task takes from a table.
BLOCK_ROWS = 1 << 19
#: Blocks that a table is dealt over for the sake of many tasks, if each gets SPREAD_ROWS.
SPREAD, SPREAD_ROWS = 8, 2048
#: Vectors that fill a cell.
CELL_ROWS = 1 << 15
#: Rows of a tile on either side, and pairs scored in full at a time.
TILE_LEFT, TILE_RIGHT, SCORED = 512, 4096, 1 << 15


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows), min(SPREAD, math.ceil(n / SPREAD_ROWS)))


def _cells(rows: DataFrame, key: str, blocks: int, group: str | None = None) -> DataFrame:
    """(n, cell, lo, hi): ``rows`` packed into numbered cells, by ``key`` in each, with the range of ``group``."""
    def packed(table: pa.Table) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table.sort_by(key))
        ends = pc.min_max(table[group]).as_py() if group else {"min": "", "max": ""}
        return pa.RecordBatch.from_pydict({"cell": pa.array([sink.getvalue().to_pybytes()], pa.binary()), "lo": [ends["min"]], "hi": [ends["max"]]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held, n = [*held, batch], n + len(batch)
            if n >= CELL_ROWS:
                yield packed(pa.Table.from_batches(held))
                held, n = [], 0
        if n:
            yield packed(pa.Table.from_batches(held))

    dealt = rows.repartition(blocks, key)
    dealt = dealt.sortWithinPartitions(group) if group else dealt
    checkpoint_root(rows.sparkSession)
    cells = dealt.mapInArrow(pack, "cell binary, lo string, hi string")
    return cells.withColumn("n", F.monotonically_increasing_id()).checkpoint(eager=True)


def _unpacked(cell: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(cell.as_buffer()).read_all().combine_chunks()


def _rows(vectors: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows of one matrix, in their own precision."""
    flat = pa.concat_arrays([c.flatten() for c in vectors.chunks]).to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    """The rows in double precision at length 1; zero vectors stay zero."""
    mat = rows.astype(np.float64)
    norms = np.linalg.norm(mat, axis=1)
    return np.divide(mat, norms[:, None], out=np.zeros_like(mat), where=norms[:, None] > 0)


def _bounds(rows: np.ndarray) -> np.ndarray:
    """Half of each unit vector and the length of the rest: their products are no less than those of the vectors."""
    half = (rows.shape[1] + 1) // 2
    out = np.empty((len(rows), half + 1), np.float32)
    for i in range(0, len(rows), TILE_RIGHT):
        unit = _unit(rows[i:i + TILE_RIGHT])
        out[i:i + TILE_RIGHT, :half], out[i:i + TILE_RIGHT, half] = unit[:, :half], np.linalg.norm(unit[:, half:], axis=1)
    return out


def _similar(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row of a, row of b, similarity) of all pairs at or above the threshold, some at a time."""
    most_b = _bounds(b)
    least = np.float32(threshold / 100 - 1e-5)  # single precision is closer than that
    for i in range(0, len(a), TILE_LEFT):
        most_a = _bounds(a[i:i + TILE_LEFT])
        for j in range(0, len(b), TILE_RIGHT):
            open_ = np.flatnonzero(most_a @ most_b[j:j + TILE_RIGHT].T >= least)
            width = min(TILE_RIGHT, len(b) - j)
            for k in range(0, len(open_), SCORED):
                x, y = np.divmod(open_[k:k + SCORED], width)
                x, y = x + i, y + j
                value = 100.0 * np.einsum("ij,ij->i", _unit(a[x]), _unit(b[y]))
                hit = value >= threshold
                yield x[hit], y[hit], value[hit]


def best_matches(probes: DataFrame, gallery: DataFrame, *, probe_id: str, entry_id: str,
                 threshold: float, block_rows: int = BLOCK_ROWS, at: Column | None = None,
                 since: Column | None = None, until: Column | None = None) -> DataFrame:
    """For each probe, the entry with the highest similarity >= threshold (ties to the
    smaller entry id): (probe_id, entry_id, similarity), probes without one omitted.

    similarity = 100 x cosine, computed in double precision; zero vectors never match.
    ``probe_id`` must be a BIGINT column and ``entry_id`` a string column.  With ``at``, a
    number for each probe, only entries with since < at < until can match it.
    """
    never = F.lit(np.iinfo(np.int64).max)
    at, since, until = (F.lit(0) if at is None else at), (F.lit(-1) if since is None else F.coalesce(since, F.lit(-1))), (never if until is None else F.coalesce(until, never))
    left = _cells(probes.select(F.col(probe_id).alias("pid"), F.col("embedding").alias("emb"), at.cast("long").alias("at")),
                  "pid", _blocks(probes.count(), block_rows))
    right = _cells(gallery.select(F.col(entry_id).alias("eid"), F.col("embedding").alias("emb"), since.cast("long").alias("since"), until.cast("long").alias("until")),
                   "eid", _blocks(gallery.count(), block_rows))

    def best(left: pa.Table, right: pa.Table) -> pa.RecordBatch:
        best, which = np.full(len(left), -np.inf), np.zeros(len(left), np.int64)
        when, since, until = left["at"].to_numpy(), right["since"].to_numpy(), right["until"].to_numpy()
        for x, y, value in _similar(_rows(left["emb"]), _rows(right["emb"]), threshold):
            valid = (when[x] > since[y]) & (when[x] < until[y])
            x, y, value = x[valid], y[valid], value[valid]
            order = np.lexsort((y, -value, x))
            x, y, value = x[order], y[order], value[order]
            first = np.diff(x, prepend=-1) != 0
            x, y, value = x[first], y[first], value[first]
            # Cells are in order of their ids: the first of equals has the smallest.
            better = (value > best[x]) | ((value == best[x]) & (y < which[x]))
            best[x[better]], which[x[better]] = value[better], y[better]
        found = np.flatnonzero(best > -np.inf)
        taken = [table[c].combine_chunks().take(pa.array(at)) for table, c, at in ((left, "pid", found), (right, "eid", which[found]))]
        return pa.RecordBatch.from_arrays([*taken, pa.array(best[found])], names=["pid", "eid", "similarity"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1)):
                yield best(_unpacked(a), _unpacked(b))

    # Without the hint, Spark may send one side to every task by way of the driver.
    met = left.select(F.col("cell").alias("a")).crossJoin(right.select(F.col("cell").alias("b")).hint("shuffle_replicate_nl"))
    per_block = met.mapInArrow(score, "pid long, eid string, similarity double")
    # One winner per probe: the highest similarity, ties to the smaller entry id.
    top = per_block.groupBy("pid").agg(
        F.min_by(F.struct("eid", "similarity"), F.struct(-F.col("similarity"), F.col("eid"))).alias("_w"))
    top = top.select("pid", F.col("_w.eid").alias("eid"), F.col("_w.similarity").alias("similarity"))
    # The matches usually feed several branches of a job: compute the products once.
    return top.select(F.col("pid").alias(probe_id), F.col("eid").alias(entry_id), "similarity") \
        .checkpoint(eager=True)


def similar_pairs(entries: DataFrame, *, entry_id: str, threshold: float, group: str | None = None,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All unordered pairs of entries (within ``group`` if given) with similarity >= threshold.

    Returns (group, id1, id2, similarity) with id1 < id2.  Every two cells meet once, unless
    their groups show that they have nothing in common.
    """
    grp = group or "_grp"
    e = entries.where(F.col(group).isNotNull()) if group else entries.withColumn(grp, F.lit(""))
    e = e.select(F.col(grp).cast("string").alias("grp"), F.col(entry_id).alias("eid"), F.col("embedding").alias("emb"))
    cells = _cells(e, "eid", _blocks(e.count(), block_rows), group="grp")

    def pairs(left: pa.Table, right: pa.Table, one: bool) -> Iterator[pa.RecordBatch]:
        (ids_l, of_l), (ids_r, of_r) = ([t[c].to_numpy() for c in ("eid", "grp")] for t in (left, right))
        for x, y, value in _similar(_rows(left["emb"]), _rows(right["emb"]), threshold):
            lo, hi = ids_l[x], ids_r[y]
            keep = (of_l[x] == of_r[y]) & (lo < hi if one else lo != hi)
            lo, hi, value = lo[keep], hi[keep], value[keep]
            yield pa.RecordBatch.from_arrays([pa.array(of_l[x][keep], pa.string()), pa.array(np.where(lo < hi, lo, hi), pa.string()),
                                              pa.array(np.where(lo < hi, hi, lo), pa.string()), pa.array(value)], names=["grp", "id1", "id2", "similarity"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, one in zip(*batch.columns):
                yield from pairs(_unpacked(a), _unpacked(b), one.as_py())

    a, b = cells.alias("a"), cells.alias("b").hint("shuffle_replicate_nl")
    met = a.join(b, (F.col("a.n") <= F.col("b.n")) & (F.col("a.lo") <= F.col("b.hi")) & (F.col("b.lo") <= F.col("a.hi")))
    found = (met.select(F.col("a.cell").alias("a"), F.col("b.cell").alias("b"), (F.col("a.n") == F.col("b.n")).alias("one"))
             .mapInArrow(score, "grp string, id1 string, id2 string, similarity double"))
    return found.withColumnRenamed("grp", grp) if group else found.drop("grp")
