"""Variable-capacity best-fit packing of documents into training sequences.

Several sequence lengths are permitted.  Pieces are placed longest first into the open
sequence that they fill best; where none has room, the length that will cost least per
filled token is opened.  At the end every sequence shrinks to the smallest length that
holds its contents.  Each task packs bounded blocks of its own documents, so no row
moves and no group gathers anywhere.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinegrid.llm.wordhash import chunks

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Tokens' worth of fixed cost that each sequence has besides its length.
OVERHEAD = 16
BLOCK_BYTES = 12 << 20
SCHEMA = ("sequence_id long, capacity int, n_tokens int, doc_ids array<long>, starts array<long>, lengths array<int>, "
          "texts array<string>")


def _least_cost(size: int, rest: list[int], capacities: Sequence[int], overhead: int) -> int:
    """The capacity with the lowest cost per token if the rest (ascending) fills it greedily."""
    best, chosen = float("inf"), capacities[-1]
    for capacity in capacities:
        if capacity < size:
            continue
        used, at = size, len(rest)
        while at and used < capacity:
            at = bisect_right(rest, capacity - used, 0, at)
            if at:
                at -= 1
                used += rest[at]
        if (cost := (capacity + overhead) / used) < best:
            best, chosen = cost, capacity
    return chosen


def best_fit(sizes: Sequence[int], capacities: Sequence[int] = CAPACITIES, overhead: int = OVERHEAD) -> list[tuple[int, list[int]]]:
    """(capacity, item positions) of each sequence; no size may exceed the largest capacity."""
    capacities = sorted(capacities)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    rest = sorted(sizes)
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (free tokens, bin), ascending
    for i in order:
        size = sizes[i]
        rest.pop()
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free, b = _least_cost(size, rest, capacities, overhead), len(bins)
            bins.append([])
        bins[b].append(i)
        if free > size:
            insort(room, (free - size, b))
    used = [sum(sizes[i] for i in b) for b in bins]
    return [(capacities[bisect_left(capacities, u)], b) for u, b in zip(used, bins)]


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacities: Sequence[int] = CAPACITIES,
                   overhead: int = OVERHEAD) -> DataFrame:
    """One row per sequence: its length, and the documents or parts of them that it holds.

    A token is a word, and each document has one more that marks its end.  Documents
    longer than the largest capacity are cut between words.  ``texts`` has the pieces
    with their white space, so a document's pieces in order of ``starts`` (first word) add
    up to its text.  Null and empty texts take one token.  Every row is packed, repeated
    ones as often as they occur.
    """
    capacities = sorted(capacities)
    largest = capacities[-1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serial = TaskContext.get().partitionId() << 33
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, last, words in chunks(batch.column(1), most=BLOCK_BYTES):
                doc, start, length, begin, end = [], [], [], [], []
                for k in range(last - first):
                    w0, w1 = int(words.first[k]), int(words.first[k + 1])
                    total, at = w1 - w0 + 1, 0
                    while at < total:
                        n = min(largest, total - at)
                        doc.append(names[first + k])
                        start.append(at)
                        length.append(n)
                        begin.append(int(words.offsets[k] if at == 0 else words.start[w0 + at] if w0 + at < w1 else words.offsets[k + 1]))
                        at += n
                        end.append(int(words.start[w0 + at] if w0 + at < w1 else words.offsets[k + 1]))
                raw = words.data.tobytes()
                out = {n: [] for n in ("sequence_id", "capacity", "n_tokens", "doc_ids", "starts", "lengths", "texts")}
                for capacity, items in best_fit(length, capacities, overhead):
                    row = (serial, capacity, sum(length[i] for i in items), [doc[i] for i in items], [start[i] for i in items],
                           [length[i] for i in items], [raw[begin[i]:end[i]].decode("utf-8", "replace") for i in items])
                    for column, value in zip(out.values(), row):
                        column.append(value)
                    serial += 1
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds)], names=list(out))

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(pack, SCHEMA)
