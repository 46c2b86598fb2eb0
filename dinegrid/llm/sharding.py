"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a hash of their group (equal texts stay side by side) and then of
their id.  The driver looks for the keys that split the bytes evenly: each pass sums the
exact bytes between evenly spaced probes across all partitions, and the next pass
divides only the intervals that hold an unsettled splitter.  When every splitter meets
its tolerance, rows move once, straight to their place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from dinegrid.llm.columns import field, unwrapped, wrapped

KEY_BITS = 63
STEPS = (12, 24, 36, 48, 63, 75, 87, 99, 111, 126)
TOLERANCE = 0.01


def _prefix(bits: int) -> tuple[Column, Column]:
    """The leading bits of the two-part key, as two columns."""
    if bits <= KEY_BITS:
        return F.shiftrightunsigned("_k1", KEY_BITS - bits), F.lit(0).cast("long")
    return F.col("_k1"), F.shiftrightunsigned("_k2", 2 * KEY_BITS - bits)


def _key(bits: int, hi: int, lo: int) -> int:
    """The smallest whole key with these leading bits."""
    return hi << (2 * KEY_BITS - bits) if bits <= KEY_BITS else (hi << KEY_BITS) | (lo << (2 * KEY_BITS - bits))


def find_splitters(keyed: DataFrame, size: str, parts: int, slack: list[float]) -> list[int]:
    """Keys that cut the summed ``size`` into ``parts`` equal pieces.

    ``slack`` is the allowed error of each of the parts - 1 cuts, as a share of a piece.
    Each pass returns at most 4096 sums per unsettled cut to the driver.
    """
    whole, cuts = None, {}
    open_at: dict[tuple[int, int], tuple[int, list[int]]] = {}  # interval: bytes below it, its unsettled cuts
    last = 0
    for bits in STEPS:
        rows = keyed
        if whole is not None:
            hi, lo = _prefix(last)
            rows = rows.where(reduce(lambda a, b: a | b, [(hi == h) & (lo == x) for h, x in open_at]))
        hi, lo = _prefix(bits)
        sums = [(r[0], r[1], r[2]) for r in rows.groupBy(hi.alias("h"), lo.alias("l")).agg(F.sum(size).alias("s")).collect()]
        sums.sort()
        if whole is None:
            whole = sum(s for _, _, s in sums)
            open_at = {(0, 0): (0, list(range(1, parts)))}
        piece, nxt = max(whole, 1) / parts, {}
        parent = lambda h, x: (0, 0) if not last else (h >> (bits - last), 0) if bits <= KEY_BITS else (h, 0) if last <= KEY_BITS else (h, x >> (bits - last))
        inside: dict[tuple[int, int], list] = {}
        for h, x, s in sums:
            inside.setdefault(parent(h, x), []).append((h, x, s))
        for at, (below, wanted) in open_at.items():
            cells = inside.get(at, [])
            i = 0
            for cut in wanted:
                goal = cut * piece
                while i < len(cells) and below + cells[i][2] < goal:
                    below, i = below + cells[i][2], i + 1
                if i == len(cells):
                    cuts[cut] = _key(bits, cells[-1][0], cells[-1][1]) + (1 << (2 * KEY_BITS - bits)) if cells else 0
                    continue
                h, x, s = cells[i]
                near_low = goal - below <= below + s - goal
                if min(goal - below, below + s - goal) <= slack[cut - 1] * piece or bits == STEPS[-1]:
                    cuts[cut] = _key(bits, h, x) + (0 if near_low else 1 << (2 * KEY_BITS - bits))
                else:
                    nxt.setdefault((h, x), (below, []))[1].append(cut)
        open_at, last = nxt, bits
        if not open_at:
            break
    return [cuts[c] for c in range(1, parts)]


def _above(splitters: list[int]) -> Column:
    """How many splitters a row's key has reached, by binary search in nested conditions."""
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        a, b = min(splitters[mid] >> KEY_BITS, (1 << 63) - 1), splitters[mid] & ((1 << KEY_BITS) - 1)
        reached = (F.col("_k1") > a) | ((F.col("_k1") == a) & (F.col("_k2") >= b))
        return F.when(reached, search(mid + 1, hi)).otherwise(search(lo, mid))
    return search(0, len(splitters))


def shard_rows(rows: DataFrame, shards: int, size: str, group: list[str], ids: list[str], tolerance: float = TOLERANCE) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot``, its gapless place in the shard.

    ``size`` (bytes, null counts 0) is balanced across shards to within about
    ``tolerance`` of a shard.  Rows equal in ``group`` share a shard unless the cut that
    passes through them can't be moved to their edge within the tolerance.  Rows equal in
    ``group`` and ``ids`` can't be told apart and always stay together.
    The new columns replace input columns of their names.
    """
    keyed = wrapped(rows).withColumns({
        "_size": F.coalesce(field(size), F.lit(0)).cast("long"),
        "_k1": F.shiftrightunsigned(F.xxhash64(*map(field, group)), 1), "_k2": F.shiftrightunsigned(F.xxhash64(*map(field, ids)), 1),
    })
    per = max(1, -(-int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards))
    parts = per * shards  # a shard is sorted by several tasks
    slack = [tolerance / 2 * per if cut % per == 0 else 0.5 for cut in range(1, parts)]
    splitters = find_splitters(keyed.select("_k1", "_k2", "_size"), "_size", parts, slack)
    for i in range(1, len(splitters)):  # loosely placed inner cuts may pass each other
        splitters[i] = max(splitters[i], splitters[i - 1])
    keyed = keyed.withColumn("_part", _above(splitters))
    # One row per part: where it begins in its shard.
    counts = keyed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(F.floor(F.col("_part") / per)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin"))
    placed = keyed.repartitionById(parts, F.col("_part"))
    place = Window.partitionBy("_part").orderBy("_k1", "_k2", *map(field, ids))
    numbered = placed.withColumn("_row", F.row_number().over(place)).join(F.broadcast(begins), "_part")
    return unwrapped(numbered, rows.columns, {"shard": F.floor(F.col("_part") / per).cast("int"), "slot": F.col("_begin") + F.col("_row") - 1})
