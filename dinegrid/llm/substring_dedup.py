"""Removal of word sequences that also occur elsewhere in the corpus.

Every window of ``width`` consecutive words has to be counted across all texts.  Sending
each window on its own would copy the corpus ``width`` times.  Instead, consecutive
windows that share their minimiser (the least hash of the short word groups inside)
travel as one packed string to the minimiser's bucket.  Equal windows have equal
minimisers and so meet in one bucket, where sorting counts them.

A stretch that a task sees more than once is settled there: its windows are repeats
already, and one copy is enough to tell the others.  A bucket therefore gets each stretch
once from each run of texts, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinegrid.llm.columns import field, unwrapped, wrapped
from dinegrid.llm.wordhash import Words, chunks, ranges, span_hash

WIDTH = 35
#: Words in the groups that minimisers are chosen from.
GROUP = 4
#: Buckets for each shuffle partition; one bucket is in memory at a time.
BUCKETS_PER_PARTITION = 16
CHUNK_BYTES = 2 << 20
PARCELS = "bucket int, parcel binary"
#: key1 and key2 identify a text, and words [first, first + count) of it are covered.
COVERED = "key1 long, key2 long, span long"
SHIFT = 31


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _stretches(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, windows, minimiser) of each run of windows that share a minimiser."""
    counts = np.diff(words.first)
    if len(words) < width:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    groups = np.arange(len(words) - GROUP + 1)
    least = _sliding_least(span_hash(words.hashes(), groups, groups + GROUP), width - GROUP + 1)
    text = np.repeat(np.arange(len(counts)), counts)[:len(least)]
    whole = np.arange(len(least)) + width <= words.first[text + 1]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    new |= ~whole
    first = np.flatnonzero(new & whole)
    ends = np.append(np.flatnonzero(new), len(least))
    windows = ends[np.searchsorted(ends, first, "right")] - first
    return text[first], first, windows, least[first]


def _pack(keys: np.ndarray, texts: pa.Array, width: int, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Parcels of stretches, one for each bucket and run of texts."""
    squeeze = zstandard.ZstdCompressor(level=1)
    for row, _, words in chunks(texts, most=CHUNK_BYTES):
        text, first, windows, least = _stretches(words, width)
        if not len(first):
            continue
        last = first + windows + width - 1
        ids = np.stack([span_hash(words.hashes(lane), first, last, lane) for lane in (0, 1)], 1)
        _, one, group, times = np.unique(ids.view("u8,u8").ravel(), return_index=True, return_inverse=True, return_counts=True)
        repeated = times[group] > 1
        # Copies of a stretch are settled; the first also travels, marked as a repeat.
        sent = np.zeros(len(first), bool)
        sent[one] = True
        local = words.first[text]
        head = np.stack([keys[row + text, 0], keys[row + text, 1], first - local, windows, repeated, sent], 1).astype(np.int64)
        raw, at = words.joined()
        bucket = (least % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            part = order[a:b]
            go = part[sent[part]]
            body = raw[ranges(at[first[go]], at[last[go]] - at[first[go]])].tobytes()
            yield int(bucket[part[0]]), squeeze.compress(np.int64(len(part)).tobytes() + head[part].tobytes() + body)


def _repeats(parcels: list[bytes], width: int) -> np.ndarray:
    """(key1, key2, span) of the repeated windows of one bucket."""
    open_ = zstandard.ZstdDecompressor()
    heads, bodies = [], []
    for parcel in parcels:
        raw = open_.decompress(parcel)
        n = int(np.frombuffer(raw, np.int64, 1)[0])
        heads.append(np.frombuffer(raw, np.int64, 6 * n, 8).reshape(n, 6))
        bodies.append(raw[8 + 48 * n:])
    head = np.concatenate(heads)
    settled, sent = head[head[:, 4] == 1], head[head[:, 5] == 1]
    raw = np.frombuffer(b"".join(bodies), np.uint8)
    words = Words(raw, np.array([0, len(raw)]))
    n_words = sent[:, 3] + width - 1
    begin = np.cumsum(n_words) - n_words
    window = ranges(begin, sent[:, 3])
    owner = np.repeat(np.arange(len(sent)), sent[:, 3])
    ids = np.stack([span_hash(words.hashes(lane), window, window + width, lane) for lane in (0, 1)], 1)
    order = np.lexsort((ids[:, 1], ids[:, 0]))
    same = (ids[order[1:]] == ids[order[:-1]]).all(1)
    twice = np.zeros(len(window), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    twice &= sent[owner, 4] == 0  # the others are settled
    # Neighbouring repeated windows make one span.
    hit = np.flatnonzero(twice)
    start = np.ones(len(hit), bool)
    start[1:] = (np.diff(hit) > 1) | (owner[hit[1:]] != owner[hit[:-1]])
    heads_at = np.flatnonzero(start)
    run = np.diff(np.append(heads_at, len(hit)))
    at = hit[heads_at]
    who = sent[owner[at]]
    first = np.concatenate([settled[:, 2], who[:, 2] + window[at] - begin[owner[at]]])
    size = np.concatenate([settled[:, 3], run]) + width - 1
    keys = np.concatenate([settled[:, :2], who[:, :2]])
    return np.column_stack([keys, (first << SHIFT) | size])


def _without(text: str, spans: list[int]) -> tuple[str, int, int]:
    """The words outside the spans, their number before, and how many went."""
    words = text.encode().split()
    kept, at = [], 0
    for span in sorted(spans):
        first, size = span >> SHIFT, span & ((1 << SHIFT) - 1)
        kept += words[at:first] if first > at else []
        at = max(at, first + size)
    kept += words[at:]
    return b" ".join(kept).decode(), len(words), len(words) - len(kept)


def remove_repeats(docs: DataFrame, text: str = "text", width: int = WIDTH) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes if a window of ``width`` words around it occurs anywhere else too, in
    another text or again in the same one.  Windows are judged on the input, so all copies
    go, also of repeated rows.  The new columns replace input columns of their names.  The words that stay are joined by single spaces.  Null
    and empty texts have no words and give an empty ``kept_text``.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * BUCKETS_PER_PARTITION
    keyed = wrapped(docs).withColumns({"key1": F.xxhash64(field(text)), "key2": F.xxhash64(F.lit(width), field(text))})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in (0, 1)], 1)
            found = list(_pack(keys, batch.column(2), width, buckets))
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([b for b, _ in found], pa.int32()), "parcel": pa.array([p for _, p in found], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(parcels: list[bytes]) -> pa.RecordBatch:
            rows = _repeats(parcels, width)
            return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(rows[:, k])) for k in range(3)], names=["key1", "key2", "span"])

        now, parcels = None, []
        for batch in batches:
            for bucket, parcel in zip(batch.column(0).to_pylist(), batch.column(1)):
                if bucket != now and parcels:
                    yield result(parcels)
                    parcels = []
                now = bucket
                parcels.append(parcel.as_py())
        if parcels:
            yield result(parcels)

    def drop(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = [_without(t or "", s or []) for t, s in zip(texts.to_pylist(), spans.to_pylist())]
            yield pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64()),
                                              pa.array([r[2] for r in rows], pa.int64())], names=["kept_text", "n_words", "n_removed"])

    parcels = keyed.select("key1", "key2", field(text)).mapInArrow(pack, PARCELS)
    spans = parcels.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(count, COVERED)
    covered = spans.groupBy("key1", "key2").agg(F.collect_set("span").alias("spans"))
    kept = F.arrow_udf(drop, "kept_text string, n_words long, n_removed long")(field(text), F.col("spans"))
    out = keyed.join(covered, ["key1", "key2"], "left").withColumn("kept", kept)
    return unwrapped(out, docs.columns, {c: f"kept.{c}" for c in ("kept_text", "n_words", "n_removed")})
