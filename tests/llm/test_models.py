"""The quality classifier and the language model: held-out accuracy and exact small cases."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dinegrid.llm import context_tree, quality_classifier


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")) + ["\n"]


def ascending(pairs):
    """Share of (bad, good) pairs that the scores order rightly."""
    good, bad = [s for s, y in pairs if y == 1], [s for s, y in pairs if y == 0]
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_quality_of_held_out_rows(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_classifier.fit(docs.join(labels.where(~held_out), "doc_id"))
    out = quality_classifier.score(docs.where(held_out), model).join(labels, "doc_id").select("score", "quality").collect()
    assert ascending(out) > 0.8
    assert sum((s >= 0.5) == y for s, y in out) > 0.75 * len(out)


def test_quality_of_odd_rows(corpus):
    labelled = corpus.withColumn("quality", F.when(F.col("doc_id") % 5 > 0, F.col("doc_id") % 2))
    for model in (quality_classifier.fit(labelled), quality_classifier.fit(labelled.where("quality = 1")), quality_classifier.fit(labelled.where("doc_id < 0"))):
        out = quality_classifier.score(corpus, model).collect()
        assert len(out) == corpus.count() and all(0 <= r.score <= 1 for r in out)


def plain_model(learned, scored, depth=5):
    """log10 probability of the texts in ``scored``: one context after the other, one bit after the other."""
    counts, children = defaultdict(lambda: [0, 0]), defaultdict(set)

    def choices(text):
        stream = " ".join(tokens(text)[:-1]).encode() + b"\n"
        padded = b"\n" * depth + stream
        for at, byte in enumerate(stream):
            for k in range(8):
                yield padded[at:at + depth], (1 << k) | (byte >> (8 - k)), (byte >> (7 - k)) & 1

    for text in learned:
        for context, node, bit in choices(text):
            for d in range(depth + 1):
                counts[context[depth - d:], node][bit] += 1
                if d < depth:
                    children[context[depth - d:], node].add((context[depth - d - 1:], node))

    own = lambda z, o: math.lgamma(z + 0.5) + math.lgamma(o + 0.5) - math.lgamma(z + o + 1) - math.log(math.pi)

    @cache
    def mixed(at):
        """(log probability of the learned choices, share of this depth's own estimate)"""
        mine = own(*counts.get(at, (0, 0)))
        if len(at[0]) == depth:
            return mine, 1.0
        longer = sum(mixed(c)[0] for c in children.get(at, ()))
        top = max(mine, longer)
        total = top + math.log(math.exp(mine - top) + math.exp(longer - top))
        return total - math.log(2), math.exp(mine - total)

    def chance(context, node, bit):
        p = 0.0
        for d in reversed(range(depth + 1)):
            at = context[depth - d:], node
            n, share = counts.get(at, (0, 0)), mixed(at)[1]
            p = share * (n[bit] + 0.5) / (sum(n) + 1) + (1 - share) * p
        return p

    return [sum(math.log10(chance(*c)) for c in choices(text)) for text in scored]


@pytest.mark.parametrize("common, keys", [(1 << 19, 1 << 22), (20, 0)])  # looked up in memory, and joined
def test_language_model(corpus, common, keys):
    learn = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    rows = corpus.where("doc_id is null or length(text) < 20000 or text is null").collect()
    docs = corpus.where("doc_id is null or length(text) < 20000 or text is null")
    learned = [r.text for r in rows if r.doc_id is not None and r.doc_id % 3]
    seen = Counter(t for text in learned for t in tokens(text))
    total, out = sum(seen.values()), context_tree.score_texts(docs, learn, common_words=common, shared_keys=keys).collect()
    expected, scores = Counter(), []
    for r, score in zip(rows, plain_model(learned, [r.text for r in rows])):
        t = tokens(r.text)
        base = sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in t)
        expected[r.doc_id, len(t), sum(seen[x] > 0 for x in t), total, round(base, 4)] += 1
        scores.append((r.doc_id or 0, len(t), score))
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in out) == expected
    assert [x for r in sorted((r.doc_id or 0, r.n_tokens, r.score) for r in out) for x in r] == pytest.approx([x for r in sorted(scores) for x in r], rel=1e-7)


def test_language_model_of_long_and_missing_texts(corpus):
    out = context_tree.score_texts(corpus, F.col("doc_id") % 2 == 0).collect()
    assert len(out) == corpus.count() and all(math.isfinite(r.score) and r.score < 0 for r in out)
    nothing = context_tree.score_texts(corpus, F.lit(False)).where("text_hash is not null").agg(F.max("n_known"), F.max("score")).first()
    assert nothing[0] == 0 and nothing[1] == pytest.approx(8 * math.log10(0.5))  # an empty text is one byte that nothing is known about
    assert context_tree.score_texts(corpus.where("doc_id < 0"), F.lit(True)).count() == 0


def test_next_bytes_have_probability_one(spark):
    """After any context, the chances of all 256 next bytes add up to 1."""
    contexts = [b"a the", b"n the", b"in a ", b"\n\n\n\n\n"]
    rows = [((int.from_bytes(c[::-1]) << 8) | b, (b * 7 + i) % 5 // 3) for i, c in enumerate(contexts) for b in range(256)]
    p = Counter()
    for r in context_tree.byte_scores(spark.createDataFrame(rows, "key long, n long")).collect():
        p[r.key >> 8] += 10 ** r.p
    assert len(p) == len(contexts) and all(x == pytest.approx(1, abs=1e-9) for x in p.values())


def test_subtrees_stay_whole(monkeypatch):
    """However the keys arrive, contexts with the same two nearest bytes come in one run."""
    monkeypatch.setattr(context_tree, "KEYS_HELD", 80)
    key = np.sort(np.random.default_rng(3).integers(0, 40, 500)) << context_tree.ROOT_SHIFT | np.arange(500)
    batches = [pa.RecordBatch.from_arrays([pa.array(key[i:i + 7]), pa.array(key[i:i + 7] % 5)], names=["key", "n"]) for i in range(0, 500, 7)]
    runs = list(context_tree._subtrees(iter(batches)))
    roots = [set((k >> context_tree.ROOT_SHIFT).tolist()) for k, _ in runs]
    assert len(runs) > 5 and sum(map(len, roots)) == len(set.union(*roots))
    assert np.concatenate([k for k, _ in runs]).tolist() == key.tolist() and all((n == k % 5).all() for k, n in runs)


def test_words_before_matter(spark):
    """Made-up texts in which each word decides the next one: the order is learned, not just the words."""
    pairs = ["red fox", "old oak", "big sea"]
    texts = [(i, " ".join(pairs[(i * k) % 3] for k in range(1, 40))) for i in range(60)]
    docs = spark.createDataFrame(texts + [(100, "red fox old oak big sea"), (101, "red oak old sea big fox")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in context_tree.score_texts(docs, F.col("doc_id") < 100).collect()}
    assert score[100] > score[101] + 3


@pytest.mark.xfail(strict=True, reason="the single-word score gives every unseen word the same fixed share, however many there are; a model whose chances add up to 1 must spell them")
def test_language_model_beats_single_words(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    out = context_tree.score_texts(docs, ~held_out).where(held_out).agg(F.sum("score"), F.sum("base_score")).first()
    assert out[0] > out[1]
