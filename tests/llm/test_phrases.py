"""Mined phrases against counting all of them in plain Python."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dinegrid.llm import phrases
from dinegrid.llm.phrases import mine_phrases


def expected(rows, least, most):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, *w[i:i + size]) for size in range(1, 5) for i in range(len(w) - size + 1))
    long = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = {}
    for (lang, *w), a in long.items():
        for size in range(2, len(w)):
            for i in range(len(w) - size + 1):
                part = (lang, *w[i:i + size])
                inside[part] = max(a, inside.get(part, 0))
    out = {}
    for p, a in long.items():
        if 100 * inside.get(p, 0) >= 80 * a:
            continue
        cuts = []
        for k in range(1, len(p) - 1):
            left, right = f[p[:k + 1]], f[p[:1] + p[k + 1:]]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        out.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted((lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                  for lang, found in out.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:most]))


@pytest.mark.parametrize("sample", [1 / 16, 0.9])
@pytest.mark.parametrize("docs, least, most", [("corpus", 3, 40), ("documents", 5, 2000)])
def test_phrases(docs, least, most, sample, request):
    docs = request.getfixturevalue(docs)
    want = expected([(r.text, r.lang) for r in docs.select("text", "lang").collect()], least, most)
    assert len({w[0] for w in want}) > 1
    assert sorted(map(tuple, mine_phrases(docs, least, most, sample=sample).collect())) == want


def test_texts_longer_than_a_part(monkeypatch, spark):
    """Long texts are read in parts, with and without ends of pieces to cut at."""
    r = np.random.default_rng(5)
    text = " ".join(r.choice(["one", "two", "three", "four,", "five"], 300)) + " " + " ".join(r.choice(["six", "seven", "eight"], 400)) + "x" * 200
    whole = sum(1 for _ in phrases._parts(pa.array([text])))
    parts = list(phrases._parts(pa.array([text, "a b"]), 64))
    assert whole == 1 and len(parts) > 20
    count = lambda found: Counter(int(h) for *_, words, own in found for *ids, mine in [phrases._hashes(words, own, np.zeros(2, np.uint64))] for i in ids for h in i[mine & (i != 0)])
    assert count(parts) == count(phrases._parts(pa.array([text, "a b"])))


def test_empty_table(corpus):
    assert mine_phrases(corpus.where(F.lit(False))).collect() == []
