"""Text quality from compression.

Two zstandard dictionaries are built, one from good and one from bad labelled text.  A
text that shares phrases and habits with one side compresses better with that side's
dictionary.  The difference of the two sizes as a share of their sum, and how far the
text shrinks at all (endless repetition shrinks with either), go through a logistic
curve fitted on labelled rows that neither dictionary has seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinegrid.operators.ranking import top_per_group

#: Labelled rows of each class that a model is fitted on at most.
SAMPLE_ROWS = 1500
DICTIONARY_BYTES = 64 << 10
PIECE_BYTES = 2 << 10
LEVEL = 3


class Model(NamedTuple):
    good: bytes
    bad: bytes
    curve: tuple[float, float, float]  # weights of the difference and the shrinkage, intercept


def _coder(content: bytes) -> zstandard.ZstdCompressor:
    d = zstandard.ZstdCompressionDict(content)
    d.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False, write_checksum=False, write_dict_id=False)


def _pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def _features(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float]:
    """The size difference, above 0 if the text compresses better as good text, and the
    logarithm of the size per byte.  All of the text counts, piece by piece."""
    pieces = _pieces(text)
    if not pieces:
        return 0.0, 0.0
    g, b = (sum(len(c.compress(p)) for p in pieces) for c in (good, bad))
    return (b - g) / (b + g), min(0.0, math.log((b + g) / (2 * len(text))))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights and intercept by Newton's method, lightly regularised."""
    a = np.column_stack([x, np.ones(len(x))])
    t, ridge = np.zeros(a.shape[1]), np.array([1e-3] * x.shape[1] + [1e-6])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a @ t, -30, 30)))
        step = np.linalg.solve(a.T @ (a * (weight * p * (1 - p))[:, None]) + np.diag(ridge), a.T @ (weight * (y - p)) - ridge * t)
        t = t + np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-8:
            break
    return t


def fit(docs: DataFrame, labels: DataFrame | None = None, text: str = "text", label: str = "quality", key: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learns from at most ``sample_rows`` labelled rows of each class, chosen by a hash of ``key``.

    ``labels`` has ``key`` and ``label``; without it, ``docs`` does.  Rows are chosen there, so only
    their texts are fetched.  Two thirds build the dictionaries, the rest the curve; classes weigh as
    often as they occur among all labels.  Rows without key, text or label are left out.  With one
    class only, every text scores the share of that class.
    """
    known = (docs if labels is None else labels).select(F.col(key).alias("k"), F.col(label).cast("int").alias("y")).where("k is not null and y in (0, 1)")
    share = {r["y"]: r["n"] for r in known.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = top_per_group(known.distinct().withColumn("h", F.xxhash64("k")), ["y"], [F.col("h"), F.col("k")], sample_rows)
    # At most two samples of keys, so they go to where the texts are.
    found = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(chosen), "k")
    texts = {0: [], 1: []}
    for r in sorted(found.select("y", "h", "t").collect()):
        texts[r["y"]].append(r["t"].encode())
    if min(len(t) for t in texts.values()) < 3:
        p = (share.get(1, 0) + 0.5) / (sum(share.values()) + 1)
        return Model(b"", b"", (0.0, 0.0, math.log(p / (1 - p))))
    content = {}
    for y, seen in texts.items():
        samples = [p for i, t in enumerate(seen) if i % 3 for p in _pieces(t)]
        try:
            content[y] = zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
        except zstandard.ZstdError:  # too little text to train on: the text itself serves
            content[y] = b"".join(samples)[-DICTIONARY_BYTES:]
    good, bad = _coder(content[1]), _coder(content[0])
    held = [(y, share[y] / len(seen[::3]), _features(t, good, bad)) for y, seen in texts.items() for t in seen[::3]]
    y, weight, x = (np.array(v, float) for v in zip(*held))
    return Model(content[1], content[0], tuple(map(float, _logistic(x, y, weight))))


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with ``out``: how likely each whole text is good, from 0 to 1.

    Null and empty texts show neither feature and get the curve's value at 0.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        good, bad = (_coder(model.good), _coder(model.bad)) if model.good else (None, None)
        for texts in batches:
            x = np.array([_features(t.encode(), good, bad) if t and good else (0.0, 0.0) for t in texts.to_pylist()]).reshape(-1, 2)
            yield pa.array(1 / (1 + np.exp(-np.clip(x @ model.curve[:2] + model.curve[2], -30, 30))), pa.float64())

    return docs.withColumn(out, F.arrow_udf(run, "double")(F.col(text)))
