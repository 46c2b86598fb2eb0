"""Benchmark leaks against brute force, and packing as an exact round trip."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dinegrid.llm.decontamination import find_leaks, question_and_answer
from dinegrid.llm.packing import CAPACITIES, best_fit, pack_documents


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def parts(items):
    q, a = question_and_answer(F.col("text"))
    return items.select("item_id", q.alias("question"), a.alias("answer"))


def test_planted_items_are_found(spark, sf001, plain):
    """Every item is put into a made-up document, some with a word changed."""
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    r, rows, wanted = random.Random(3), [], set()
    filler = [w for row in plain.collect() for w in words(row.text)][:5000]
    for n, item in enumerate(items.collect()):
        w = item.text.split(" ")
        if n % 3 == 0 and len(words(item.text)) > 40:
            w[2] = "changed"
        at = r.randrange(len(filler) - 400)
        rows.append((n, " ".join(filler[at:at + r.randrange(300)] + w + filler[at:at + r.randrange(300)])))
        wanted.add((n, item.item_id))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(x.doc_id, x.item_id) for x in find_leaks(docs, parts(items)).collect()}
    assert wanted <= got
    shingles = lambda t: {tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))}
    text = {n: shingles(words(t)) for n, t in rows}
    item = {x.item_id: shingles(words(x.text)) for x in items.collect()}
    assert all(len(item[i] & text[d]) >= 0.6 * len(item[i]) for d, i in got)


def test_items_with_one_changed_word(spark, sf001):
    """Made-up copies of the items, each with another word changed: found if 0.8 of the whole is left."""
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    shingles = lambda t: {tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))}
    rows, wanted = [], set()
    for item in items.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", item.text)
        for k in range(len(w)):
            edited = w[:k] + ["changed"] + w[k + 1:]
            if len(shingles(w) & shingles(edited)) >= 0.8 * len(shingles(w)):
                wanted.add((len(rows), item.item_id))
            rows.append((len(rows), " ".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(x.doc_id, x.item_id) for x in find_leaks(docs, parts(items)).collect()}
    assert wanted and wanted <= got


def test_leaks_of_odd_rows(corpus, spark):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "one two"), (None, "one"), (4, "é\xa0ü 中文 \U0001f600 x")], "item_id long, text string")
    got = {(x.doc_id, x.item_id) for x in find_leaks(corpus, parts(items)).collect()}
    texts = {x.doc_id: words(x.text) for x in corpus.collect()}
    assert {d for d, i in got if i == 4} == {d for d, w in texts.items() if "中文" in w}
    assert {d for d, i in got if i == 3} >= {d for d, w in texts.items() if w == ["one", "two"]} and {i for _, i in got} == {3, 4}
    assert find_leaks(corpus, parts(items.where("item_id < 0"))).count() == find_leaks(corpus.where("doc_id < 0"), parts(items)).count() == 0


def test_packing_loses_nothing(plain, documents):
    for docs in (plain, documents, plain.where("doc_id < 0")):
        pieces = defaultdict(list)
        for s in pack_documents(docs).collect():
            assert s.n_tokens == sum(s.lengths) <= s.capacity
            assert s.capacity == min(c for c in CAPACITIES if c >= s.n_tokens)
            for d, *piece in zip(s.doc_ids, s.starts, s.lengths, s.texts):
                pieces[d].append(piece)
        texts = {r.doc_id: r.text for r in docs.collect()}
        assert {d: "".join(t for _, _, t in sorted(p)) for d, p in pieces.items()} == {d: t or "" for d, t in texts.items()}
        assert all(sum(n for _, n, _ in p) == len(words(texts[d])) + 1 for d, p in pieces.items())


@pytest.mark.parametrize("seed", range(5))
def test_best_fit(seed):
    r = random.Random(seed)
    sizes = [min(8192, int(r.paretovariate(0.8) * 40)) for _ in range(2000)]
    bins = best_fit(sizes)
    assert sorted(i for _, b in bins for i in b) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in b) <= c for c, b in bins)
    assert sum(sizes) > 0.97 * sum(c for c, _ in bins)
