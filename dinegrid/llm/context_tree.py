"""A byte language model by context-tree weighting.

Each byte of a text is eight binary choices.  A choice is predicted by the counts seen
after the last 0, 1, ... 5 bytes, spaces and the words before included; at every depth a
Krichevsky-Trofimov estimate is mixed with what the longer contexts say, by how well
either would have coded the training text.  No depth has to be chosen, and unseen
contexts fall back to shorter ones by themselves.

Tasks sum up their contexts before the shuffle, so what travels grows with the number of
different contexts and not with the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinegrid.llm.columns import unwrapped
from dinegrid.llm.storage import saved
from dinegrid.llm.wordhash import Words, chunks, flat, merged, ranges

DEPTH = 5
CHUNK_BYTES = 1 << 20
#: Text that a task spells out at a time, at about 60 bytes of memory a byte.
SPELLED_BYTES = 1 << 18
#: Context bytes that tell subtrees apart, and how far they are to the left in a key.
ROOT = 2
ROOT_SHIFT = 8 * (DEPTH + 1 - ROOT)
#: Contexts that a task holds before it passes them on.
KEYS_HELD = 1 << 19
#: Words whose figures every task holds (about 24 bytes each); the others are joined.
COMMON_WORDS = 1 << 19
#: Contexts whose probabilities every task may hold (16 bytes each); a larger table is joined.
SHARED_KEYS = 1 << 22
END = b"\n"  # stands for the end of a text; no word contains it
LN2 = math.log(2)


def _strings(words: Words, at: np.ndarray) -> pa.Array:
    """The words at these positions as an Arrow column."""
    size = words.end[at] - words.start[at]
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(words.data[ranges(words.start[at], size)]))])


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first position of each distinct word, its 128-bit hash, which of them each word is)."""
    ids = words.hashes()
    _, one, which = np.unique(ids, return_index=True, return_inverse=True)
    return one, np.stack([ids[one], words.hashes(1)[one]], 1), which


def vocabulary(docs: DataFrame, text: str, learn: Column) -> DataFrame:
    """(word, n): every word of the texts, and how often the rows marked ``learn`` have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            use = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, last, words in chunks(batch.column(0), True, CHUNK_BYTES):
                one, _, which = _distinct(words)
                n = np.bincount(which, np.repeat(use[first:last], np.diff(words.first)), len(one)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([_strings(words, one), pa.array([END], pa.binary())]),
                                                  pa.array(np.append(n, use[first:last].sum()))], names=["word", "n"])

    return docs.select(text, F.coalesce(learn, F.lit(False))).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _choices(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(where each text begins, context and byte at every place) of the running texts.

    A text is its words with one space between them and an end; ends also stand before it.
    The nearest context byte comes first, so a shorter context is a prefix of a longer one.
    """
    joined, at = words.joined()
    edge = at[words.first]
    size = np.diff(edge)
    begin = np.concatenate([[0], np.cumsum(np.maximum(size, 1))])
    inner, taken = np.ones(begin[-1], bool), np.ones(len(joined), bool)
    inner[begin[1:] - 1] = False
    taken[edge[1:][size > 0] - 1] = False
    text = np.full(begin[-1], END[0], np.uint8)
    text[inner] = joined[taken]
    key = text.astype(np.int64)
    for back in range(1, DEPTH + 1):
        before = np.full(len(text), END[0], np.int64)
        before[back:] = text[:-back]
        before[ranges(begin[:-1], np.minimum(np.diff(begin), back))] = END[0]
        key |= before << 8 * (DEPTH + 1 - back)
    return begin, key


def byte_counts(docs: DataFrame, text: str, learn: Column) -> DataFrame:
    """(key, n): every context and byte in the texts, and how often the rows marked ``learn`` have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda run: pa.RecordBatch.from_arrays([pa.array(run[0]), pa.array(run[1])], names=["key", "n"])
        runs, held = [], 0
        for batch in batches:
            use = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, last, words in chunks(batch.column(0), True, SPELLED_BYTES):
                begin, key = _choices(words)
                both = np.sort(2 * key + np.repeat(use[first:last], np.diff(begin)))
                new = np.flatnonzero(np.diff(both >> 1, prepend=-1))
                runs.append((both[new] >> 1, np.add.reduceat(both & 1, new)))
                held += len(new)
                if held > KEYS_HELD:
                    runs = [merged(runs)]
                    held = len(runs[0][0])
                    if held > KEYS_HELD // 2:
                        yield row(runs[0])
                        runs, held = [], 0
        if runs:
            yield row(merged(runs))

    return docs.select(text, F.coalesce(learn, F.lit(False))).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series for x >= 1/2, after four steps up."""
    y = x + 4
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7) - np.log(x * (x + 1) * (x + 2) * (x + 3))


class Tree(NamedTuple):
    """Contexts of one depth and the bytes after them, with what they say about each of a byte's bits."""

    key: np.ndarray
    n: np.ndarray
    mixed: np.ndarray  # 8 rows: log probability of the training choices, at the first key of each group
    fixed: np.ndarray  # 8 rows: the chance of a key's bit is fixed + free * (chance by longer contexts)
    free: np.ndarray


def _level(key: np.ndarray, n: np.ndarray, longer: np.ndarray | None) -> Tree:
    """Estimates for sorted distinct keys; ``longer`` has the mixed values of the next depth, summed by key."""
    mixed, fixed, free = (np.zeros((8, len(key))) for _ in range(3))
    for k in range(8 if len(key) else 0):
        node, bit = key >> (8 - k), key >> (7 - k) & 1
        first = np.flatnonzero(np.diff(node, prepend=-1))
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(key))))
        total, ones = np.add.reduceat(n, first).astype(float), np.add.reduceat(n * bit, first).astype(float)
        own = np.where(total > 0, _log_gamma(total - ones + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(total + 1) - math.log(math.pi), 0.0)
        one = ((ones + 0.5) / (total + 1))[group]
        chance = np.where(bit == 1, one, 1 - one)
        if longer is None:
            mixed[k, first], fixed[k] = own, chance
            continue
        deep = np.add.reduceat(longer[k], first)
        mixed[k, first] = np.logaddexp(own, deep) - LN2
        share = 1 / (1 + np.exp(np.clip(deep - own, -700, 700)))[group]  # this depth's part in the mixture
        fixed[k], free[k] = share * chance, 1 - share
    return Tree(key, n, mixed, fixed, free)


def _climb(tree: Tree, steps: int) -> tuple[Tree, np.ndarray, np.ndarray]:
    """The tree ``steps`` depths up, and fixed and free of the given keys over all depths below it."""
    fixed, free, at = tree.fixed, tree.free, np.arange(len(tree.key))
    for step in range(steps):
        shorter = (tree.key >> 16 << 8) | (tree.key & 255)
        key, up = np.unique(shorter, return_inverse=True)
        add = lambda v: np.bincount(up, v, len(key))
        tree = _level(key, add(tree.n).astype(np.int64), np.stack([add(m) for m in tree.mixed]))
        at = up[at]
        fixed, free = tree.fixed[:, at] + tree.free[:, at] * fixed, tree.free[:, at] * free
    return tree, fixed, free


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted (key, n) in runs that never part the contexts with the same nearest bytes."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        if sum(len(k) for k, _ in held) > KEYS_HELD // 8:
            key, n = (np.concatenate(x) for x in zip(*held))
            cut = int(np.searchsorted(key, key[-1] >> ROOT_SHIFT << ROOT_SHIFT))
            if cut:
                yield key[:cut], n[:cut]
            held = [(key[cut:], n[cut:])]
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def byte_scores(counts: DataFrame) -> DataFrame:
    """(key, p): log10 probability of each byte after its context, for all keys in ``counts``.

    Contexts with the same two nearest bytes form a subtree that one task works out.  The
    subtrees' roots, at most a few for each pair of bytes that occurs, are then mixed with
    the shorter contexts, and each subtree takes its part from there.
    """
    parts = saved(counts.repartition(F.shiftright("key", ROOT_SHIFT)).sortWithinPartitions("key"))

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, n in _subtrees(batches):
            top = _climb(_level(key, n, None), DEPTH - ROOT)[0]
            yield pa.RecordBatch.from_arrays([pa.array(top.key), pa.array(top.n), *map(pa.array, top.mixed)], names=["key", "n", *[f"m{k}" for k in range(8)]])

    table = parts.mapInArrow(roots, "key long, n long, " + ", ".join(f"m{k} double" for k in range(8))).toArrow().sort_by("key")
    key, n, *mixed = (table[c].to_numpy() for c in table.column_names)
    unmixed = Tree(key, n, np.stack(mixed), np.zeros((8, len(key))), np.ones((8, len(key))))
    _, fixed, free = _climb(unmixed, ROOT)
    shared = counts.sparkSession.sparkContext.broadcast((key, fixed, free))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, above, part = shared.value
        for key, n in _subtrees(batches):
            chance = _climb(_level(key, n, None), DEPTH - ROOT)[1]
            at = np.searchsorted(root, (key >> ROOT_SHIFT << 8) | (key & 255))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.log10(above[:, at] + part[:, at] * chance).sum(0))], names=["key", "p"])

    return parts.mapInArrow(finish, "key long, p double")


def spelled(text: str, scores: DataFrame, shared_keys: int = SHARED_KEYS) -> Column:
    """(score, keys): log10 probability of each text by a table that every task holds.

    If the table is too large for that, score is 0 and ``keys`` has what is to be joined with it.
    """
    small = scores.count() <= shared_keys
    table = (scores if small else scores.limit(0)).toArrow().sort_by("key")
    shared = scores.sparkSession.sparkContext.broadcast((table["key"].to_numpy(), table["p"].to_numpy()))

    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keys, p = shared.value
        for column in batches:
            out = []
            for _, _, words in chunks(column, True, SPELLED_BYTES):
                begin, key = _choices(words)
                score, left, times, ends = np.zeros(len(begin) - 1), key[:0], key[:0], np.zeros(len(begin), np.int32)
                if small:
                    by = np.argsort(key)  # neighbours in the table are found faster one after the other
                    found = np.empty(len(key))
                    found[by] = p[np.searchsorted(keys, key[by])]
                    score = np.add.reduceat(found, begin[:-1])
                else:
                    owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
                    by = np.lexsort((key, owner))
                    new = np.flatnonzero((np.diff(key[by], prepend=-1) != 0) | (np.diff(owner[by], prepend=-1) != 0))
                    left, times = key[by][new], np.diff(np.append(new, len(key)))
                    ends = np.searchsorted(owner[by][new], np.arange(len(begin))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(left), pa.array(times)], names=["key", "times"]))
                out.append(pa.StructArray.from_arrays([pa.array(score), lists], names=["score", "keys"]))
            yield pa.concat_arrays(out) if out else pa.array([], pa.struct([("score", pa.float64()), ("keys", pa.list_(pa.struct([("key", pa.int64()), ("times", pa.int64())])))]))

    return F.arrow_udf(look_up, "score double, keys array<struct<key: long, times: long>>")(F.col(text))


def score_texts(docs: DataFrame, learn: Column, text: str = "text", common_words: int = COMMON_WORDS, shared_keys: int = SHARED_KEYS) -> DataFrame:
    """``docs`` without its text, with the log10 probability of each whole text.

    The model learns from the rows where ``learn`` is true.  Texts are lower-cased (A-Z) and
    read as words and one end; null counts as empty.  Adds n_tokens, n_known (tokens seen
    in learning), train_tokens, base_score (single-word counts plus one) and score.
    Repeated rows are scored, and learned from, as often as they occur.
    The new columns replace input columns of their names.
    """
    lexicon = saved(vocabulary(docs, text, learn))
    total, distinct = lexicon.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    scores = saved(byte_scores(byte_counts(docs, text, learn)))
    # Words from this count on are few enough for every task.
    sizes = lexicon.where("n > 0").groupBy(F.floor(F.log2("n")).alias("b")).count().collect()
    least, held = 64, 0
    for b, count in sorted(((r[0], r[1]) for r in sizes), reverse=True):
        if (held := held + count) > common_words:
            break
        least = b
    common = lexicon.where(F.col("n") >= (1 << min(least, 62))).toArrow()
    known = Words(*flat(common["word"]))
    ids = np.stack([known.hashes(0), known.hashes(1)], 1) if len(known) else np.zeros((0, 2), np.uint64)
    real = np.array([w != END for w in common["word"].to_pylist()], bool)
    counts_of = common["n"].to_numpy()[real]
    by = np.argsort(ids[:, 0])
    shared = docs.sparkSession.sparkContext.broadcast((ids[by], counts_of[by]))
    rest = [c for c in docs.columns if c != text]

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids, counts_of = shared.value
        for column in batches:
            out = []
            for _, _, words in chunks(column, True, SPELLED_BYTES):
                one, mine, which = _distinct(words)
                at = np.minimum(np.searchsorted(ids[:, 0], mine[:, 0]), max(0, len(ids) - 1))
                hit = (ids[at] == mine).all(1) if len(ids) else np.zeros(len(one), bool)
                n = np.where(hit, counts_of[at], 0) if len(ids) else np.zeros(len(one))
                counts = np.diff(words.first)
                owner = np.repeat(np.arange(len(counts)), counts)
                add = lambda v: np.bincount(owner, v[which], len(counts)) if len(which) else np.zeros(len(counts))
                base = np.where(hit, np.log10((n + 1) / (total + distinct + 1)), 0)
                odd = np.flatnonzero(~hit[which])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(odd, words.first), pa.int32()), _strings(words, odd))
                out.append(pa.StructArray.from_arrays([pa.array(counts), pa.array(add(hit.astype(float)).astype(np.int64)), pa.array(add(base)), lists],
                                                      names=["words", "known", "base", "rare"]))
            yield pa.concat_arrays(out)

    seen = F.arrow_udf(read, "words long, known long, base double, rare array<binary>")(F.col(text))
    part = saved(docs.select(F.struct(*rest).alias("row"), seen.alias("_seen"), spelled(text, scores, shared_keys).alias("_spelled"))
                 .withColumn("_row", F.monotonically_increasing_id()))
    base = F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1)))
    figures_of = lexicon.select("word", (F.col("n") > 0).cast("long").alias("known"), base.alias("base"))
    odd = part.select("_row", F.explode("_seen.rare").alias("word")).join(figures_of, "word").select("_row", "known", "base", F.lit(0.0).alias("p"))
    left = (part.select("_row", F.explode("_spelled.keys").alias("k")).join(scores, F.col("k.key") == F.col("key"))
            .select("_row", F.lit(0).cast("long"), F.lit(0.0), F.col("k.times") * F.col("p")))
    end = figures_of.where(F.col("word") == F.lit(END)).select("known", "base").first() or (0, 0.0)
    sums = odd.union(left).groupBy("_row").agg(*[F.sum(c).alias(f"_{c}") for c in ("known", "base", "p")])
    plus = lambda own, more: F.col(own) + F.coalesce(more, F.lit(0))
    return unwrapped(part.join(sums, "_row", "left"), rest, {
        "n_tokens": F.col("_seen.words") + 1, "n_known": plus("_seen.known", "_known") + F.lit(end[0]), "train_tokens": F.lit(int(total)).cast("long"),
        "base_score": plus("_seen.base", "_base") + F.lit(end[1]), "score": plus("_spelled.score", "_p")})
