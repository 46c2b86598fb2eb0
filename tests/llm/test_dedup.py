"""Removal of repeated passages and lines, and groups of near copies, against plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from dinegrid.llm.line_dedup import remove_repeated_lines
from dinegrid.llm.ngram_join import link_documents
from dinegrid.llm.substring_dedup import remove_repeats


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(tokens, width):
    return {tuple(tokens[i:i + width]) for i in range(max(1, len(tokens) - width + 1))} if tokens else set()


def similar(a, b, percent):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


@pytest.fixture(params=["corpus", "documents"])
def docs(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("width", [35, 5])
def test_passages(docs, width):
    rows = docs.select("doc_id", "text").collect()
    seen = Counter(tuple(w[i:i + width]) for r in rows for w in [words(r.text)] for i in range(len(w) - width + 1))
    expected = Counter()
    for r in rows:
        w = words(r.text)
        gone = {i + k for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for k in range(width)}
        expected[r.doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    got = remove_repeats(docs, width=width)
    assert sorted(got.columns) == sorted({*docs.columns, "kept_text", "n_words", "n_removed"})
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()) == expected


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_copies(docs, width, percent):
    rows = docs.select("doc_id", "text").where("doc_id is not null").distinct().collect()
    sets = {r.doc_id: shingles(words(lower(r.text)), width) for r in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if similar(sets[a], sets[b], percent):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    assert len({root(i) for i in ids}) < len(ids)
    got = link_documents(docs, width=width, percent=percent).where("doc_id is not null").distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root(i)) for i in ids}
    assert len(got) == len(ids)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 60)])
def test_links_of_each_row(corpus, width, percent):
    rows = [(r.doc_id, shingles(words(lower(r.text)), width)) for r in corpus.collect()]
    expected = Counter((i, sum(similar(s, t, percent) for _, t in rows) - bool(s)) for i, s in rows)
    assert max(n for _, n in expected) > 2
    assert Counter((r.doc_id, r.links) for r in link_documents(corpus, width=width, percent=percent).collect()) == expected
    components = lambda **more: sorted(map(str, link_documents(corpus, width=width, percent=percent, **more).select("doc_id", "component_id").collect()))
    assert components() == components(count_links=False)


def test_lines(docs):
    rows = docs.select("doc_id", "text").distinct().collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id))
    earlier, by_shingle, expected = [], defaultdict(set), {}
    for r in rows:
        kept = []
        for line in (r.text or "").split("\n"):
            mine = shingles(words(line), 5)
            near = {k for s in mine for k in by_shingle[s]}
            if not any(similar(mine, earlier[k], 80) for k in near):
                kept.append(line)
            for s in mine:
                by_shingle[s].add(len(earlier))
            earlier.append(mine)
        expected[r.doc_id] = None if r.text is None else "\n".join(kept)
    got = remove_repeated_lines(docs)
    assert got.count() == docs.count()
    assert {r.doc_id: r.kept_text for r in got.collect()} == expected


def test_empty_tables(corpus):
    none = corpus.where("doc_id < 0")
    assert [f(none).count() for f in (remove_repeats, remove_repeated_lines, link_documents)] == [0, 0, 0]


def test_profiles_tell_far_documents_apart(spark):
    from pyspark.sql import functions as F

    from dinegrid.llm import set_index
    prose = [f"w{i}" for i in range(900)]
    texts = [" ".join(prose), " ".join(prose[:880]), " ".join(prose[:450] + [f"v{i}" for i in range(1100)]), " ".join(f"u{i}" for i in range(1000))]
    kind = set_index.Kind(3, False, True, 90, 4)
    sets = set_index.index_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"], "text", kind).select(F.col("doc_id").alias("set"), "n", "profile").cache()
    side = lambda k, n: sets.select(F.col("set").alias(k), F.col("n").alias(n))
    pairs = side("a", "n1").join(side("b", "n2"), F.col("a") < F.col("b"))
    assert [(p.a, p.b) for p in set_index.near_pairs(pairs, sets, kind).collect()] == [(0, 1)]
