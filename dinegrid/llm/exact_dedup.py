"""Exact copies of texts, found by counting quotient filters and settled by their bytes.

A first pass keeps 48 bits of every text's hash.  Each task counts its fingerprints in
quotient filters: the high bits (the quotient) say which run a fingerprint belongs to and
only the low bits (the remainder) are stored, in order, so a filter takes a fraction of
the fingerprints' own size.  Filters of the same range merge without loss, as merging two
sorted runs does.  Only texts whose fingerprint has a count above one are read again and
compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinegrid.llm.storage import written
from dinegrid.llm.wordhash import bitmap, in_bitmap, merged

FINGERPRINT_BITS = 48
#: Fingerprints are counted in 2^RANGE_BITS separate ranges, one filter for each.
RANGE_BITS = 10
REMAINDER_BITS = 24
QUOTIENT_BITS = FINGERPRINT_BITS - RANGE_BITS - REMAINDER_BITS
#: Bits of the table that tells tasks which texts to compare: 8 MB, whatever the input.
SPOT_BITS = 26
#: Fingerprints that a task gathers before it writes filters.
GATHERED = 1 << 22


def _packed(flags: np.ndarray) -> bytes:
    return np.packbits(flags, bitorder="little").tobytes()


def build_filter(values: np.ndarray, counts: np.ndarray) -> bytes:
    """A counting quotient filter of one range.

    ``values`` are sorted, different and below 2^(QUOTIENT_BITS + REMAINDER_BITS).  A bit for each quotient says
    whether it has a run, a bit for each remainder whether it ends one.  A third row of bits
    marks remainders with a count above one; these counts follow in order.
    """
    quotient = values >> REMAINDER_BITS
    occupied = np.zeros(1 << QUOTIENT_BITS, bool)
    occupied[quotient] = True
    ends = np.diff(quotient, append=-1) != 0
    rest = (values & ((1 << REMAINDER_BITS) - 1)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :REMAINDER_BITS // 8]
    many = counts > 1
    return b"".join([np.int64(len(values)).tobytes(), _packed(occupied), _packed(ends), _packed(many), rest.tobytes(), counts[many].astype("<i8").tobytes()])


def read_filter(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts that a filter holds."""
    n, at = int(np.frombuffer(data, np.int64, 1)[0]), 8
    rows = []
    for size in (1 << QUOTIENT_BITS, n, n):
        rows.append(np.unpackbits(np.frombuffer(data, np.uint8, -(-size // 8), at), count=size, bitorder="little").astype(bool))
        at += -(-size // 8)
    occupied, ends, many = rows
    width = REMAINDER_BITS // 8
    rest = np.zeros((n, 4), np.uint8)
    rest[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
    counts = np.ones(n, np.int64)
    counts[many] = np.frombuffer(data, "<i8", int(many.sum()), at + n * width)
    run = np.cumsum(ends) - ends
    return (np.flatnonzero(occupied)[run] << REMAINDER_BITS) | rest.view("<u4").ravel().astype(np.int64), counts


def _lowered(texts: pa.Array) -> Iterator[bytes]:
    for text in texts:  # one at a time: a batch may hold very long texts
        yield (text.as_py() or "").encode().lower()  # bytes.lower changes A-Z only


def _fingerprint(text: bytes, hash_bits: int) -> int:
    return xxhash.xxh3_64_intdigest(text) >> (64 - hash_bits)


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """(print): the values of the one column of ``prints`` that occur more than once."""
    span = FINGERPRINT_BITS - RANGE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filters() -> pa.RecordBatch:
            values, counts = merged(held)
            part = values >> span
            at = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(values))
            made = [build_filter(values[a:b] & ((1 << span) - 1), counts[a:b]) for a, b in zip(at[:-1], at[1:])]
            return pa.RecordBatch.from_arrays([pa.array(part[at[:-1]], pa.int32()), pa.array(made, pa.binary())], names=["part", "filter"])

        held, size = [], 0
        for batch in batches:
            values = np.sort(batch.column(0).to_numpy())
            held.append((values, np.ones(len(values), np.int64)))
            size += len(values)
            if size > GATHERED:
                yield filters()
                held, size = [], 0
        if size:
            yield filters()

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def above_one() -> pa.RecordBatch:
            values, counts = merged(held)
            return pa.RecordBatch.from_arrays([pa.array((now << span) | values[counts > 1])], names=["print"])

        now, held = None, []
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if part != now and held:
                    yield above_one()
                    held = []
                now = part
                held.append(read_filter(data.as_py()))
                if len(held) > 64:
                    held = [merged(held)]
        if held:
            yield above_one()

    return (prints.mapInArrow(count, "part int, filter binary").repartition("part").sortWithinPartitions("part")
            .mapInArrow(repeats, "print long"))


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", hash_bits: int = FINGERPRINT_BITS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): one row per row of ``docs``.

    Texts are equal when their bytes are, after lower-casing A-Z; null counts as empty.  Of
    equal texts the row with the largest id stays, a null id only if all are null, and of
    rows that repeat that id one stays.  No other columns are read.  ``text_sha256`` is of
    the lower-cased text.  Fewer ``hash_bits`` only mean more texts to compare.
    """
    def mark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [(_fingerprint(t, hash_bits), hashlib.sha256(t).hexdigest()) for t in _lowered(texts)]
            yield pa.StructArray.from_arrays([pa.array([f for f, _ in found], pa.int64()), pa.array([s for _, s in found], pa.string())], names=["print", "sha"])

    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marks = written(rows.select("doc_id", F.arrow_udf(mark, "print long, sha string")("text").alias("m"))
                    .select("doc_id", "m.*", F.monotonically_increasing_id().alias("row")))
    repeated = written(repeated_fingerprints(marks.select("print")))
    # A table of fixed size says which texts to read again; the few that it lets through by
    # chance form groups of one.
    bits = bitmap(repeated, "print", SPOT_BITS)
    shared = spark.sparkContext.broadcast(bits)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            found = []
            for data in _lowered(batch.column(0)):
                if in_bitmap(bits, np.int64(_fingerprint(data, hash_bits))):
                    found.append(data)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["bytes"])

    # Grouping by the bytes themselves compares them; copies within a task go before the shuffle.
    equal = (rows.select("text").mapInArrow(suspects, "bytes binary").groupBy("bytes").agg(F.count(F.lit(1)).alias("size"))
             .where("size > 1").select(F.sha2("bytes", 256).alias("sha"), "size"))
    order = F.struct(F.col("doc_id").isNotNull(), "doc_id", "row")
    heads = marks.join(repeated, "print", "left_semi").groupBy("sha").agg(F.max(order).alias("head"))
    groups = written(equal.join(heads, "sha").select("sha", "size", F.col("head.doc_id").alias("keep"), F.col("head.row").alias("keep_row")))
    alone = F.col("size").isNull()
    return marks.join(groups, "sha", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep")).alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), F.col("sha").alias("text_sha256"))
