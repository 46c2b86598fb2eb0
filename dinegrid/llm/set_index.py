"""Sets of word shingles, indexed for exact similarity joins.

Two sets with a Jaccard similarity of at least t share one of the first
n - ceil(t n) + 1 members of either, if all sets use the same order of members.  With
rare members first, only sets that have text in common meet in a list.  The functions
here build that index for whole documents or for single lines, fetch the full sets that
a join has to compare, and compare them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinegrid.llm.exact_dedup import FINGERPRINT_BITS, repeated_fingerprints
from dinegrid.llm.storage import saved, written
from dinegrid.llm.wordhash import Words, bitmap, chunks, in_bitmap, mix, ranges, span_hash

#: Cells of the tables that words and shingles are counted in: 1 MB each, whatever the input.
CELL_BITS = 18
#: Cells that a task sends in one row.
CELLS_SENT = 1 << 13
BITMAP_BITS = 26


class Kind(NamedTuple):
    """What a set is made of: shingles of ``width`` words, of a document or of each line."""

    width: int
    lines: bool
    lower: bool
    percent: int  # least similarity
    sketch: int  # 64-bit words of each set's sketch


class Sets(NamedTuple):
    """Members of the sets of a run of texts, rare ones first; set k has members[first[k]:first[k + 1]]."""

    row: np.ndarray
    line: np.ndarray
    first: np.ndarray
    members: np.ndarray


def _segments(words: Words, lines: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, line, first word, words) of each document or line that has a word."""
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    if not lines:
        has = np.flatnonzero(counts)
        return has, np.zeros(len(has), np.int64), words.first[has], counts[has]
    breaks = np.flatnonzero(words.data == 10)
    before = np.searchsorted(breaks, words.start)
    first = np.flatnonzero(np.diff(before + text, prepend=-1))
    line = before[first] - np.searchsorted(breaks, words.offsets[text[first]])
    return text[first], line, first, np.diff(np.append(first, len(words)))


def _shingles(words: Words, first: np.ndarray, count: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(set, first word, size, hash) of every shingle; a set of fewer words has one, of all of them."""
    n = np.maximum(count - width + 1, 1)
    at = ranges(first, n)
    owner = np.repeat(np.arange(len(first)), n)
    size = np.minimum(count, width)[owner]
    return owner, at, size, span_hash(words.hashes(), at, at + size)


def count_cells(docs: DataFrame, text: str, kind: Kind) -> Broadcast:
    """How often words and shingles fall into each cell, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << CELL_BITS), np.int64)
        for batch in batches:
            for _, _, words in chunks(batch.column(0), kind.lower):
                if len(words):
                    _, _, first, n = _segments(words, kind.lines)
                    for row, hashes in enumerate((words.hashes(), _shingles(words, first, n, kind.width)[3])):
                        total[row] += np.bincount((hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=1 << CELL_BITS)
        parts = total.reshape(-1, CELLS_SENT)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts)), pa.int32()), pa.array([zstandard.compress(p.tobytes(), 1) for p in parts], pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(zstandard.decompress(counts), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["part", "counts"])

    schema = "part int, counts binary"
    table = docs.select(text).mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toArrow()
    cells = np.zeros((2 << CELL_BITS) // CELLS_SENT * CELLS_SENT, np.float32).reshape(-1, CELLS_SENT)
    for part, counts in zip(table["part"].to_pylist(), table["counts"].to_pylist()):
        cells[part] = np.frombuffer(counts, np.int64)
    return docs.sparkSession.sparkContext.broadcast(cells.reshape(2, -1))


def _rank(words: Words, at: np.ndarray, size: np.ndarray, hashes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """A number that rises with how common a shingle is.

    Shingles of rare words are rare unless the whole shingle is a common phrase, which
    shows as a count far above what its cell would have by chance.
    """
    word, phrase = cells
    total = max(1.0, float(word.sum()))
    share = np.log2((word[(words.hashes() >> np.uint64(64 - CELL_BITS)).astype(np.int64)] + 1) / total)
    sums = np.concatenate([[0.0], np.cumsum(share, dtype=np.float64)])
    chance = sums[at + size] - sums[at] + np.log2(total)
    mean = float(phrase.mean())
    excess = phrase[(hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)] - (mean + 6 * np.sqrt(mean) + 1)
    # Rounded, so that equal shingles get equal ranks whatever text surrounds them.
    return (16 * np.round(np.clip(np.maximum(chance, np.log2(np.maximum(excess, 1e-9))), -200, 60) + 201, 1)).astype(np.uint64)


def make_sets(words: Words, kind: Kind, cells: np.ndarray | None = None) -> Sets:
    row, line, first, count = _segments(words, kind.lines)
    if not len(row):
        return Sets(row, line, np.zeros(1, np.int64), np.zeros(0, np.uint64))
    owner, at, size, hashes = _shingles(words, first, count, kind.width)
    order = owner.astype(np.uint64) << np.uint64(32)
    if cells is not None:
        order |= _rank(words, at, size, hashes, cells)
    by = np.lexsort((hashes, order))
    owner, hashes = owner[by], hashes[by]
    new = np.ones(len(by), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    owner, hashes = owner[new], hashes[new]
    return Sets(row, line, np.searchsorted(owner, np.arange(len(row) + 1)), hashes)


def identities(sets: Sets) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that equal sets have in common."""
    if not len(sets.row):
        return (np.zeros(0, np.int64),) * 2
    return tuple(np.add.reduceat(mix(sets.members ^ np.uint64(salt)), sets.first[:-1]).view(np.int64) for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F))


def _sketches(sets: Sets, size: int) -> pa.Array:
    """For each set, bits that say whether an odd number of its members fall there.

    Members that two sets share cancel out, so their sketches differ in no more bits than
    the sets differ in members.
    """
    out = np.zeros((len(sets.row), size), np.int64)
    if len(sets.row):
        spot = sets.members & np.uint64(64 * size - 1)
        bit = np.uint64(1) << (spot & np.uint64(63))
        for k in range(size):
            out[:, k] = np.bitwise_xor.reduceat(np.where(spot >> np.uint64(6) == k, bit, np.uint64(0)), sets.first[:-1]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * size, pa.int32()), pa.array(out.ravel()))


def _profiles(sets: Sets) -> pa.Array:
    """Sketches as long as their sets need: one or two bits for each member, a power of two of them."""
    n = np.diff(sets.first)
    bits = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64))
    begin = np.concatenate([[0], np.cumsum(bits)])
    spot = np.repeat(begin[:-1], n) + (sets.members & np.repeat(bits - 1, n).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(spot, minlength=begin[-1]) & 1).astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer((begin // 8).astype(np.int32)), pa.py_buffer(odd)])


def index_sets(docs: DataFrame, key: list[str], text: str, kind: Kind) -> DataFrame:
    """Key columns, line, n (members), id1, id2 (equal for equal sets), ``prefix``, ``sketch`` and, for documents, ``profile``."""
    cells = count_cells(docs, text, kind)
    fields = [docs.schema[k] for k in key]
    names = [*key, "line", "n", "id1", "id2", "prefix", "sketch", *([] if kind.lines else ["profile"])]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, words in chunks(batch.column(len(key)), kind.lower):
                sets = make_sets(words, kind, cells.value)
                n = np.diff(sets.first)
                prefix = n + (-kind.percent * n) // 100 + 1
                keys = [batch.column(k).take(pa.array(sets.row + at)) for k in range(len(key))]
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(prefix)]), pa.int32()),
                                                 pa.array(sets.members[ranges(sets.first[:-1], prefix)].view(np.int64)))
                columns = [*keys, pa.array(sets.line, pa.int32()), pa.array(n, pa.int32()), *map(pa.array, identities(sets)), lists, _sketches(sets, kind.sketch)]
                yield pa.RecordBatch.from_arrays(columns if kind.lines else [*columns, _profiles(sets)], names=names)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return docs.select(*key, text).mapInArrow(build, f"{schema}, line int, n int, id1 long, id2 long, prefix array<long>, sketch array<long>" + ("" if kind.lines else ", profile binary"))


def lists(distinct: DataFrame, lead: Column) -> DataFrame:
    """(member, set, n, _lead, place, many, lead): index lists of two sets or more.

    ``distinct`` has columns set (a struct), n and prefix, one row per different set.
    ``lead`` chooses each list's leading set: the one whose value is least.
    """
    # Most members stand in one prefix only and can link nothing.  Quotient filters tell which
    # ones repeat for a few bytes each, so the others never reach the shuffle.
    short = FINGERPRINT_BITS
    repeated = written(repeated_fingerprints(distinct.select(F.explode(F.transform("prefix", lambda m: F.shiftrightunsigned(m, 64 - short))).alias("print"))))
    shared = distinct.sparkSession.sparkContext.broadcast(bitmap(repeated, "print", BITMAP_BITS + 1))

    def listed(prefixes: pa.Array) -> pa.Array:
        members, first = prefixes.flatten().to_numpy(), prefixes.offsets.to_numpy()
        first = first - first[0]
        keep = in_bitmap(shared.value, members.view(np.uint64) >> np.uint64(64 - short))
        place = np.arange(len(members)) - np.repeat(first[:-1], np.diff(first))
        at = np.concatenate([[0], np.cumsum(keep)])[first]
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.StructArray.from_arrays([pa.array(place[keep], pa.int32()), pa.array(members[keep])], names=["place", "member"]))

    some = F.arrow_udf(listed, "array<struct<place: int, member: long>>")("prefix")
    postings = distinct.select("set", "n", lead.alias("_lead"), F.explode(some).alias("p")).select("set", "n", "_lead", "p.*").repartition("member")
    heads = postings.groupBy("member").agg(F.count(F.lit(1)).alias("many"), F.min(F.struct("_lead", "set", "n", "place")).alias("lead"))
    # All columns stay, so that both sides of the join read one shuffle.
    return postings.join(heads.where("many > 1"), "member")


def may_match(n1: Column, place1: Column, n2: Column, place2: Column, percent: int) -> Column:
    """Length and position filters for two sets that share the member at these places."""
    most = F.least(place1, place2) + F.least(n1 - place1, n2 - place2)
    return (100 * F.least(n1, n2) >= percent * F.greatest(n1, n2)) & ((100 + percent) * most >= percent * (n1 + n2))


def close(a: Column, b: Column, members: Column, kind: Kind) -> Column:
    """Whether two sets with these sketches, and so many members in all, can be similar."""
    apart = sum((F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))) for k in range(kind.sketch)), F.lit(0))
    return (100 + kind.percent) * apart <= (100 - kind.percent) * members


def open_pairs(pairs: DataFrame, sketches: DataFrame, kind: Kind) -> DataFrame:
    """The ``pairs`` (a, b, n1, n2, ...) whose sketches are close enough for similar sets."""
    side = lambda k: sketches.select(F.col("set").alias(k), F.col("sketch").alias(f"_{k}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(close(F.col("_a"), F.col("_b"), F.col("n1") + F.col("n2"), kind)).drop("_a", "_b")


def near_pairs(pairs: DataFrame, profiles: DataFrame, kind: Kind) -> DataFrame:
    """The ``pairs`` (a, b, n1, n2, ...) whose profiles (set, profile) are close enough for similar sets.

    Profiles tell most sets apart at a fiftieth of the size of their members.
    """
    def near(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for left, right, members in batches:
            out = []
            for a, b, n in zip(left.to_pylist(), right.to_pylist(), members.to_pylist()):
                short, long = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
                while len(long) > len(short):  # as if made with half the bits
                    long = long[:len(long) // 2] ^ long[len(long) // 2:]
                out.append((100 + kind.percent) * int(np.bitwise_count(short ^ long).sum()) <= (100 - kind.percent) * n)
            yield pa.array(out, pa.bool_())

    side = lambda k: profiles.select(F.col("set").alias(k), F.col("profile").alias(f"_{k}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(F.arrow_udf(near, "boolean")("_a", "_b", F.col("n1") + F.col("n2"))).drop("_a", "_b")


def _spots(wanted: DataFrame, spot: Column) -> np.ndarray:
    """A bitmap of fixed size with the bits at ``spot`` set."""
    table = wanted.groupBy((spot / 64).cast("int").alias("w")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int"))).alias("b")).toArrow()
    bits = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bits[table["w"].to_numpy()] = table["b"].to_numpy()
    return bits


def fetch_sets(docs: DataFrame, key: list[str], text: str, kind: Kind, pairs: DataFrame, homes: DataFrame) -> DataFrame:
    """(set, members) for the sets in ``pairs`` (a, b), made again from the texts.

    ``homes`` has the key columns of one row of ``docs`` that holds each set.  Two bitmaps of
    fixed size tell each task which texts to read and which of their sets to make rows of,
    so that other texts cost nothing; the join removes the few that pass by chance.
    """
    spot = F.pmod(F.xxhash64(*key), F.lit(1 << BITMAP_BITS))
    named = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    wanted = saved(named.join(homes, "set").select("set", spot.alias("home")))
    shared = docs.sparkSession.sparkContext.broadcast((_spots(wanted, F.col("home")), _spots(wanted, F.pmod(F.col("set.id1"), F.lit(1 << BITMAP_BITS)))))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        homes, ids = shared.value
        marked = lambda bits, at: np.flatnonzero((bits[at >> 6] >> (at & 63)) & 1)
        for batch in batches:
            texts = batch.column(1).take(pa.array(marked(homes, batch.column(0).to_numpy())))
            for _, _, words in chunks(texts, kind.lower):
                sets = make_sets(words, kind)
                id1, id2 = identities(sets)
                hit = marked(ids, id1 & ((1 << BITMAP_BITS) - 1))
                _, one = np.unique(np.stack([id1[hit], id2[hit]], 1), axis=0, return_index=True) if len(hit) else (None, hit)
                hit = hit[one]
                yield pa.RecordBatch.from_pydict({"id1": pa.array(id1[hit]), "id2": pa.array(id2[hit]), "members": pa.array(
                    [sets.members[sets.first[k]:sets.first[k + 1]].tobytes() for k in hit.tolist()], pa.binary())})

    made = docs.select(spot, text).mapInArrow(make, "id1 long, id2 long, members binary").select(F.struct("id1", "id2").alias("set"), "members")
    return made.join(wanted, "set", "left_semi").groupBy("set").agg(F.first("members").alias("members"))


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b, ...) with ``common``, the number of members that both sets have."""
    def common(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            yield pa.array([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                            for a, b in zip(left.to_pylist(), right.to_pylist())], pa.int32())

    side = lambda k: sets.select(F.col("set").alias(k), F.col("members").alias(f"_{k}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.withColumn("common", F.arrow_udf(common, "int")("_a", "_b")).drop("_a", "_b")
