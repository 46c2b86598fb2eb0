"""Words of many texts at once, as NumPy arrays.

A word is a maximal run of bytes other than ASCII white space.  Texts arrive as Arrow
columns; their bytes are read in place, and every word gets a 64-bit hash from prefix
sums, so no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Two odd multipliers, one for each independent hash.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
CHUNK_BYTES = 1 << 20
POWER_BITS = 16


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit changes about half the output bits."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@lru_cache
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i modulo 2^64 for i < 2^16, and for multiples of 2^16; two small tables give any power."""
    out = []
    for b in (base, pow(base, 1 << POWER_BITS, 1 << 64)):
        p = np.full(1 << POWER_BITS, b, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def span_hash(values: np.ndarray, first: np.ndarray, last: np.ndarray, lane: int = 0) -> np.ndarray:
    """A hash of values[first:last] for every pair of positions."""
    low, high = _powers(BASES[lane])
    sums = np.zeros(len(values) + 1, np.uint64)
    for at in range(0, len(values), len(low)):
        part = values[at:at + len(low)]
        np.multiply(part, low[:len(part)] * high[at >> POWER_BITS], out=sums[at + 1:at + 1 + len(part)])
    np.cumsum(sums, out=sums)
    low, high = _powers(pow(BASES[lane], -1, 1 << 64))
    return mix((sums[last] - sums[first]) * low[first & (len(low) - 1)] * high[first >> POWER_BITS])


class Words:
    """The words of a run of texts: byte positions, hashes and where each text's words begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        solid = ~SPACE[data]
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        np.logical_not(solid[:-1], out=before[1:])
        np.logical_not(solid[1:], out=after[:-1])
        filled = offsets[1:] > offsets[:-1]
        before[offsets[:-1][filled]] = True
        after[offsets[1:][filled] - 1] = True
        self.start = np.flatnonzero(solid & before)
        self.end = np.flatnonzero(solid & after) + 1
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, lane: int = 0) -> np.ndarray:
        table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASES[1 - lane]))
        return span_hash(table[self.data], self.start, self.end, lane)

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """All words with one space after each, and where each begins (one more entry for the end)."""
        size = self.end - self.start + 1
        at = np.concatenate([[0], np.cumsum(size)])
        out = np.full(at[-1], 32, np.uint8)
        keep = np.ones(at[-1], bool)
        keep[at[1:] - 1] = False
        out[keep] = self.data[~SPACE[self.data]]
        return out, at


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and len(column) else np.zeros(0, np.uint8)
    return raw, at - at[0] if len(column) else np.zeros(1, np.int64)


def chunks(column: pa.Array, lower: bool = False, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first row, row after the last, words) for runs of texts of about ``most`` bytes."""
    data, offsets = flat(column)
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        piece = data[offsets[at]:offsets[to]]
        yield at, to, Words(LOWER[piece] if lower else piece, offsets[at:to + 1] - offsets[at])
        at = to


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every start, as many as its size."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def shingles(words: Words, firsts: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(segment, hash) of every ``width``-word shingle of word runs [first, first + count).

    A shorter run gives one shingle of all its words, an empty run none.
    """
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = ranges(firsts, n)
    segment = np.repeat(np.arange(len(firsts)), n)
    return segment, span_hash(words.hashes(), at, at + np.minimum(counts, width)[segment])


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted run of values with their summed counts."""
    values, counts = np.concatenate([v for v, _ in runs]), np.concatenate([c for _, c in runs])
    order = np.argsort(values, kind="stable")  # sorted runs are merged, not sorted anew
    values = values[order]
    first = np.flatnonzero(np.diff(values, prepend=-1))
    return values[first], np.add.reduceat(counts[order], first) if len(first) else counts


def bitmap(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """A table of up to 2^bits bits in which the low bits of every hash in ``column`` are set.

    It has 32 bits or more for each hash until it is full-grown.  With more hashes it lets
    more others through, but never loses one.
    """
    bits = min(bits, max(12, (32 * hashes.count()).bit_length()))
    spot = F.col(column).bitwiseAND((1 << bits) - 1)
    table = hashes.groupBy(F.shiftright(spot, 6).cast("int").alias("w")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), spot.bitwiseAND(63).cast("int"))).alias("b")).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[table["w"].to_numpy()] = table["b"].to_numpy()
    return out


def in_bitmap(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes have their bit set."""
    at = hashes.astype(np.int64) & (64 * len(table) - 1)
    return (table[at >> 6] >> (at & 63) & 1).astype(bool)
