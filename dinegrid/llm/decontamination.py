"""Training documents that contain benchmark items.

The items form a small BM25 inverted index, and every passage of every document is a
query against it.  Block-max WAND skips items that can't reach their threshold; the
threshold of an item is the least score that a passage with enough of it can have, so
retrieval loses nothing.  What it returns is verified by the five-word shingles that the
passage shares with the whole item, so an edit counts alike wherever it falls.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinegrid.llm.wordhash import LOWER, Words, chunks, span_hash

WIDTH = 5
OVERLAP = 0.8
K1, B = 1.2, 0.75
BLOCK = 64
#: Ranges of items for which every passage's best possible score is computed first.
RANGES = 64
#: Text of the items that one index holds; more items take more passes over the documents.
INDEX_BYTES = 32 << 20
SCHEMA = "doc_id long, item_id long, question_overlap double, answer_overlap double"
END = 1 << 62


class Postings:
    """One term's items in ascending order, with the largest weight of each block."""

    def __init__(self, items: list[int], weights: list[float]):
        self.items, self.weights, self.most = items, weights, max(weights)
        self.last = [items[min(i + BLOCK, len(items)) - 1] for i in range(0, len(items), BLOCK)]
        self.block_most = [max(weights[i:i + BLOCK]) for i in range(0, len(items), BLOCK)]


def block_max_wand(lists: list[Postings]) -> list[int]:
    """All items whose weights over the lists add up to 1 or more."""
    found, at = [], [0] * len(lists)
    item = lambda k: lists[k].items[at[k]] if at[k] < len(lists[k].items) else END
    enough = 1 - 1e-9

    def seek(k: int, to: int) -> None:
        p, i = lists[k], at[k]
        while i < len(p.items) and p.last[i // BLOCK] < to:  # whole blocks at a time
            i = (i // BLOCK + 1) * BLOCK
        while i < len(p.items) and p.items[i] < to:
            i += 1
        at[k] = i

    while True:
        order = sorted((k for k in range(len(lists)) if item(k) < END), key=item)
        bound, pivot = 0.0, None
        for n, k in enumerate(order):
            bound += lists[k].most
            if bound >= enough:
                pivot = n
                break
        if pivot is None:
            return found
        goal = item(order[pivot])
        while pivot + 1 < len(order) and item(order[pivot + 1]) == goal:
            pivot += 1
        near, ends = 0.0, [item(order[pivot + 1]) - 1] if pivot + 1 < len(order) else []
        for k in order[:pivot + 1]:
            p, b = lists[k], at[k] // BLOCK
            while b < len(p.last) and p.last[b] < goal:
                b += 1
            if b < len(p.last):
                near += p.block_most[b]
                ends.append(p.last[b])
        if near < enough:  # no item up to the nearest block end can reach the threshold
            for k in order[:pivot + 1]:
                seek(k, max(min(ends, default=goal), goal) + 1)
        elif item(order[0]) == goal:
            if sum(lists[k].weights[at[k]] for k in order[:pivot + 1]) >= enough:
                found.append(goal)
            for k in order[:pivot + 1]:
                at[k] += 1
        else:
            for k in order[:pivot]:
                seek(k, goal)


class Index(NamedTuple):
    names: list[int]  # item ids
    terms: np.ndarray  # hashes, ascending
    postings: list[Postings]  # of each term
    most: np.ndarray  # largest weight of each term in each range of items
    parts: list[tuple[tuple[int, np.ndarray], ...]]  # width and shingles of the whole item, its question and its answer
    reach: int  # words of the longest item


def _words(text: str) -> Words:
    raw = LOWER[np.frombuffer(text.encode(), np.uint8)]
    return Words(raw, np.array([0, len(raw)]))


def _shingles(words: Words, width: int) -> np.ndarray:
    at = np.arange(max(0, len(words) - width + 1))
    return span_hash(words.hashes(), at, at + width)


def build_index(items: list[tuple[int, str, str]]) -> Index:
    """An index of (item id, question, answer); weights are shares of the item's threshold."""
    items = [(i, q or "", a or "") for i, q, a in items]
    # Items of like length, and so of like thresholds, share blocks.
    items = sorted((x for x in items if (x[1] + x[2]).split()), key=lambda x: (len(f"{x[1]} {x[2]}".split()), x))
    words = [_words(f"{q} {a}").hashes().tolist() for _, q, a in items]
    df = Counter(t for w in words for t in set(w))
    mean = sum(map(len, words)) / max(1, len(words))
    lists = defaultdict(lambda: ([], []))
    for n, w in enumerate(words):
        score = {t: math.log(1 + (len(words) - df[t] + 0.5) / (df[t] + 0.5)) * c * (K1 + 1) / (c + K1 * (1 - B + B * len(w) / mean))
                 for t, c in Counter(w).items()}
        # A missing shingle leaves at most one word uncovered, so this many may be missing.
        # Question and answer on their own never allow more than the whole item.
        missing = math.floor((1 - OVERLAP) * max(1, len(w) - WIDTH + 1) + 1e-9)
        least = sum(sorted(score.values())[:max(1, len(score) - missing)])
        for t, s in score.items():
            lists[t][0].append(n)
            lists[t][1].append(s / least)
    terms = np.array(sorted(lists), np.uint64)
    postings = [Postings(*lists[t]) for t in terms.tolist()]
    parts = [tuple((width := max(1, min(WIDTH, len(v := _words(part)))), np.unique(_shingles(v, width))) for part in (f"{x[1]} {x[2]}", *x[1:])) for x in items]
    most = np.zeros((len(terms), RANGES), np.float32)
    for row, p in zip(most, postings):
        np.maximum.at(row, np.array(p.items) * RANGES // len(items), np.array(p.weights, np.float32))
    return Index([x[0] for x in items], terms, postings, most, parts, max(map(len, words), default=1))


def _hits(words: Words, index: Index) -> Iterator[tuple[int, int, float, float, float]]:
    """(text, item, overlaps of the whole, the question and the answer) of every passage that holds an item."""
    hashes = words.hashes()
    term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[term] == hashes)
    # A passage is two neighbouring stretches, each as long as the longest item.
    counts = np.diff(words.first)
    stretches = np.maximum(1, -(-counts // index.reach))
    begin = np.concatenate([[0], np.cumsum(stretches)])
    text = np.searchsorted(words.first[1:], known, "right")
    stretch = begin[text] + (known - words.first[text]) // index.reach
    pairs = np.unique(stretch * len(index.terms) + term[known])
    stretch, term = np.divmod(pairs, len(index.terms))
    edge = np.searchsorted(stretch, np.arange(begin[-1] + 2))
    bound = np.zeros((begin[-1] + 1, RANGES), np.float32)
    if len(stretch):
        there, at = np.unique(stretch, return_index=True)
        bound[there] = np.add.reduceat(index.most[term], at)
    owner = np.repeat(np.arange(len(counts)), stretches)
    follows = np.append(owner[1:] == owner[:-1], False)
    hopeful = np.flatnonzero((bound[:-1] + np.where(follows[:, None], bound[1:], 0)).max(1) >= 1 - 1e-4)
    for s in hopeful.tolist():
        until = s + 1 + bool(follows[s])
        found = block_max_wand([index.postings[t] for t in np.unique(term[edge[s]:edge[until]]).tolist()])
        if not found:
            continue
        k = int(owner[s])
        first = int(words.first[k]) + (s - int(begin[k])) * index.reach
        last = min(first + 2 * index.reach, int(words.first[k + 1]))
        seen = {}
        for n in found:
            overlap = []
            for width, wanted in index.parts[n]:
                if width not in seen:
                    at = np.arange(first, max(first, last - width + 1))
                    seen[width] = span_hash(hashes[first:last], at - first, at - first + width)
                overlap.append(float(np.isin(wanted, seen[width]).mean()) if len(wanted) else 1.0)
            # Between a question and its answer, a passage may have words of its own.
            if overlap[0] >= OVERLAP or min(overlap[1:]) >= OVERLAP:
                yield k, n, *overlap


def question_and_answer(text: Column) -> tuple[Column, Column]:
    """An item's text before its last sentence, and that sentence; a single one is the question."""
    last = r"(?s)^(.*[.!?])(\s+\S.*)$"
    question, answer = F.regexp_extract(text, last, 1), F.regexp_extract(text, last, 2)
    return F.when(question == "", text).otherwise(question), answer


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               question: str = "question", answer: str = "answer") -> DataFrame:
    """(doc_id, item_id, question_overlap, answer_overlap) of every item that a document holds.

    A document holds an item if one passage has at least 0.8 of the five-word shingles of
    question and answer read as one text, or of each of the two.  The overlaps are the
    shares of either part in the passage that has most of the item; a part of fewer words
    is one shingle, so one may be 0.  Letter case doesn't count.  Null or empty texts and
    items match nothing; repeated rows each give their matches.
    """
    parts = items.select(F.col(item_id).cast("long").alias("i"), F.col(question).alias("q"), F.col(answer).alias("a")).where("i is not null")
    size = parts.agg(F.sum(F.octet_length(F.concat_ws(" ", "q", "a")))).first()[0] or 0
    passes = max(1, -(-int(size) // INDEX_BYTES))
    rows = docs.select(F.col(doc_id).cast("long"), F.col(text))
    out = None
    for n in range(passes):
        index = build_index([tuple(r) for r in parts.where(F.pmod(F.xxhash64("i", "q"), F.lit(passes)) == n).collect()])
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                names = batch.column(0).to_pylist()
                for first, _, words in chunks(batch.column(1), lower=True):
                    best = {}
                    for k, item, *overlaps in _hits(words, index) if len(index.terms) and len(words) else ():
                        best[k, item] = max(best.get((k, item), [0, 0, 0]), overlaps)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([names[first + k] for k, _ in best], pa.int64()), "item_id": pa.array([index.names[i] for _, i in best], pa.int64()),
                        "question_overlap": pa.array([q for _, q, _ in best.values()], pa.float64()), "answer_overlap": pa.array([a for _, _, a in best.values()], pa.float64())})

        found = rows.mapInArrow(search, SCHEMA)
        out = found if out is None else out.unionByName(found)
    return out
