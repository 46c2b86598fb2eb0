"""Exact copies against plain Python, and counting quotient filters against counters."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dinegrid.llm.exact_dedup import QUOTIENT_BITS, REMAINDER_BITS, build_filter, find_copies, read_filter, repeated_fingerprints
from dinegrid.llm.wordhash import merged

TOP = (1 << (QUOTIENT_BITS + REMAINDER_BITS)) - 1
values = st.lists(st.one_of(st.integers(0, 40), st.integers(TOP - 3, TOP), st.integers(0, TOP)), max_size=60)


def as_run(numbers):
    v, n = np.unique(np.array(numbers, np.int64), return_counts=True)
    return v, n.astype(np.int64)


@settings(max_examples=60, deadline=None)
@given(values, values)
def test_filters_merge_without_loss(a, b):
    filters = [build_filter(*as_run(x)) for x in (a, b)]
    got = merged([read_filter(f) for f in filters])
    assert dict(zip(*map(np.ndarray.tolist, got))) == dict(Counter(a + b))
    assert build_filter(*got) == build_filter(*as_run(a + b))


def check(docs, **more):
    groups = defaultdict(list)
    sha = lambda t: hashlib.sha256((t or "").encode().lower()).hexdigest()
    for r in docs.select("doc_id", "text").collect():
        groups[sha(r.text)].append(r.doc_id)
    expected = Counter()
    for s, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = max(known) if known else None
        left = list(ids)
        left.remove(keep)
        expected[keep, keep, len(ids), True, s] += 1
        expected.update((i, keep, len(ids), False, s) for i in left)
    assert Counter(tuple(r) for r in find_copies(docs, **more).collect()) == expected
    assert max(n for _, _, n, _, _ in expected) > 1


@pytest.mark.parametrize("docs", ["corpus", "documents"])
def test_copies(docs, request):
    check(request.getfixturevalue(docs))


def test_different_texts_with_one_fingerprint(corpus):
    """With fingerprints that tell next to nothing, the bytes still decide."""
    check(corpus, hash_bits=2)


def test_empty_and_hot_fingerprints(corpus, spark):
    assert find_copies(corpus.where("doc_id < 0")).count() == 0
    prints = spark.range(3000).selectExpr("if(id % 3 = 0, 5, id) AS print")
    assert [r.print for r in repeated_fingerprints(prints).collect()] == [5]
