"""Strassen products against plain ones, and mined negatives against plain Python."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dinegrid.llm import hard_negatives
from dinegrid.llm.hard_negatives import mine_negatives, multiply


@settings(max_examples=40, deadline=None)
@given(*[st.integers(0, 13)] * 3, st.sampled_from([3, 1 << 12, 1 << 29]), st.integers(0, 99))
def test_products(m, k, n, top, seed):
    r = np.random.default_rng(seed)
    a, b = r.integers(-top, top, (m, k)), r.integers(-top, top, (k, n))
    exact = a.astype(object) @ b.astype(object) if k else np.zeros((m, n), object)
    assert multiply(a, b, leaf=2).tolist() == exact.tolist()


def expected(rows, positives=5, negatives=3):
    usable = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v in rows
              if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, v in usable:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, y) for i, y, w in usable)
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            inside = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out += [(anchor, positive, n + 1, s[1], -score, -s[0]) for n, s in enumerate(inside[:negatives])]
    return sorted(out)


@pytest.fixture(params=["one block", "many blocks"])
def blocks(request, monkeypatch):
    if request.param == "many blocks":
        for name, value in (("BLOCK_ROWS", 70), ("SPREAD_ROWS", 60)):
            monkeypatch.setattr(hard_negatives, name, value)


def check(df):
    rows = [(r.vec_id, r.label, r.embedding) for r in df.collect()]
    got = sorted(map(tuple, mine_negatives(df, F.col("vec_id") % 5 == 0).collect()))
    assert got == expected(rows)
    return got


def test_made_up_rows(spark, blocks):
    """Many ties, few labels, vectors of several lengths, and rows that take no part."""
    r = np.random.default_rng(3)
    rows = [(i, int(r.integers(0, 3)), [float(x) for x in r.integers(-2, 5, r.choice([0, 3, 5, 5, 5])) / 4]) for i in range(-20, 180)]
    rows += [(500, None, [1.0]), (505, 1, None), (510, 1, [1.0, None]), (515, 2, [float("nan")]), (520, 2, [float("inf")]), (None, 1, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "'taken' AS id", "1 AS score", "2 AS rank")
    assert len(check(df)) > 100


def test_given_rows(spark, odd, sf001):
    for folder in (odd, sf001):
        check(spark.read.parquet(f"{folder}/embeddings.parquet").dropDuplicates(["vec_id"]))


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_negatives(none, F.lit(True)).collect() == []
