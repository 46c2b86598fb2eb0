"""Fixed phrases of a corpus: word sequences that occur far more often together than apart.

A phrase can only be frequent if the phrases one word shorter at either end are.  A
sample of the rows proposes frequent phrases; the full pass counts these and their border
exactly: all phrases whose two shorter parts were proposed.  If phrases of the border
turn out frequent, longer ones may be too, and a further pass counts what they open, until
nothing new is frequent.  A sample that misses much costs passes, never results.

The passes count hashes.  The phrases that reach the limit are then counted once more by
their words, which also gives them their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinegrid.llm.storage import written
from dinegrid.llm.wordhash import CHUNK_BYTES, LOWER, SPACE, Words, bitmap, flat, in_bitmap, merged, ranges, span_hash
from dinegrid.operators.ranking import top_per_group

LONGEST = 4
SAMPLE = 1 / 16
#: Bits of the table of proposed phrases that every task holds: 16 MB at most.
KNOWN_BITS = 27
#: Phrases that a task gathers before it sends their counts.
GATHERED = 1 << 20
#: Bytes as they count here: letters lower-cased, every end of a piece a line feed, every gap a space.
AS_READ = LOWER.copy()
AS_READ[[*b".,;:!?", 10, 11, 12, 13]] = 10
AS_READ[9] = 32


def _next(data: np.ndarray, at: int, space: bool) -> int:
    """The first place from ``at`` on that is a space, or not one; the end if there is none."""
    for begin in range(at, len(data), CHUNK_BYTES):
        hits = np.flatnonzero(SPACE[data[begin:begin + CHUNK_BYTES]] == space)
        if len(hits):
            return begin + int(hits[0])
    return len(data)


def _cuts(data: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, int]]:
    """(part, bytes of it in which phrases begin) of one long text.

    Parts end where a piece ends.  Where no piece does, the next few words come along, so
    that no phrase is cut.
    """
    at = 0
    while len(data) - at > most:
        ends = np.flatnonzero(data[at:at + most] == 10)
        if len(ends):
            stop = end = at + int(ends[-1]) + 1
        else:
            stop = end = _next(data, at + most, True)
            for _ in range(LONGEST - 1):
                end = _next(data, _next(data, end, False), True)
        yield data[at:end], stop - at
        at = stop
    yield data[at:], len(data) - at


def _parts(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words, int]]:
    """(first row, row after the last, words, bytes in which phrases begin) for parts of about ``most`` bytes."""
    data, offsets = flat(texts)
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        read = AS_READ[data[offsets[at]:offsets[to]]]
        if to > at + 1:
            yield at, to, Words(read, offsets[at:to + 1] - offsets[at]), len(read)
        else:
            for part, own in _cuts(read, most):
                yield at, to, Words(part, np.array([0, len(part)])), own
        at = to


def _hashes(words: Words, own: int, lang: np.ndarray) -> list[np.ndarray]:
    """For each length, a hash of the phrase that begins at each word; 0 where there is none.

    The last two bits tell the length.  ``lang`` has a number for the language of each text.
    """
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    piece = np.searchsorted(np.flatnonzero(words.data == 10), words.start) + text
    out, values, n_own = [], words.hashes(), int(np.searchsorted(words.start, own))
    for size in range(1, LONGEST + 1):
        first = np.flatnonzero(piece[:max(0, len(words) - size + 1)] == piece[size - 1:])
        found = np.zeros(len(words), np.uint64)
        spans = span_hash(values ^ lang[text], first, first + size)
        found[first] = np.maximum(spans & ~np.uint64(3), np.uint64(4)) | np.uint64(size - 1)
        out.append(found)
    # The last words of a cut text belong to the next part, but shorter phrases there are looked up.
    return [*out, np.arange(len(words)) < n_own]


def _opened(found: list[np.ndarray], size: int, known: np.ndarray | None) -> np.ndarray:
    """Whether both shorter parts of the phrases of this size are known."""
    if size == 1 or known is None:
        return found[size - 1] != 0
    part = in_bitmap(known, found[size - 2]) & (found[size - 2] != 0)
    return (found[size - 1] != 0) & part & np.append(part[1:], False)


def _counted(rows: DataFrame, longest: int, least: int, known: np.ndarray | None, before: list[np.ndarray]) -> DataFrame:
    """(id, n) of the phrases that occur ``least`` times or more.

    Counts the phrases that ``known`` opens, leaving out those that a table in ``before`` had opened.
    """
    shared = rows.sparkSession.sparkContext.broadcast((known, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before = shared.value

        def sums() -> pa.RecordBatch:
            values, counts = held[0]
            return pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["id", "n"])

        held, size = [], 0
        for batch in batches:
            lang = batch.column(1).to_numpy().view(np.uint64)
            for at, to, words, own in _parts(batch.column(0)):
                *found, mine = _hashes(words, own, lang[at:to])
                for n in range(1, longest + 1):
                    wanted = mine & _opened(found, n, known)
                    for earlier in before:
                        wanted &= ~_opened(found, n, earlier)
                    values, counts = np.unique(found[n - 1][wanted].view(np.int64), return_counts=True)
                    held.append((values, counts))
                    size += len(values)
                if size > GATHERED:
                    held = [merged(held)]
                    size = len(held[0][0])
                    if size > GATHERED // 2:
                        yield sums()
                        held, size = [], 0
        if size:
            held = [merged(held)]
            yield sums()

    found = written(rows.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    shared.destroy()  # the tables of every pass would add up on the executors' disks
    return found


def _named(rows: DataFrame, known: np.ndarray) -> DataFrame:
    """(lang, phrase, f): exact counts of the phrases whose hashes are in ``known``, by their
    words.  The empty phrase counts all words of its language."""
    shared = rows.sparkSession.sparkContext.broadcast(known)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column(1).to_numpy().view(np.uint64)
            for at, to, words, own in _parts(batch.column(0)):
                *found, mine = _hashes(words, own, lang[at:to])
                text = np.repeat(np.arange(to - at), np.diff(words.first))
                raw, begin = words.joined()
                firsts, sizes, times = [], [], []
                for n, ids in enumerate(found, 1):
                    here = np.flatnonzero(mine & (ids != 0) & in_bitmap(shared.value, ids))
                    _, one, counts = np.unique(ids[here], return_index=True, return_counts=True)
                    firsts.append(here[one])
                    sizes.append(np.full(len(one), n))
                    times.append(counts)
                first, size = np.concatenate(firsts), np.concatenate(sizes)
                length = begin[first + size] - 1 - begin[first]
                spelled = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(length)]).astype(np.int64)),
                                                                               pa.py_buffer(raw[ranges(begin[first], length)])])
                totals = np.bincount(text[mine], minlength=to - at)
                row = np.concatenate([text[first], np.arange(to - at)]) + at
                yield pa.RecordBatch.from_arrays([batch.column(2).take(pa.array(row)), pa.concat_arrays([spelled.cast(pa.string()), pa.array([""] * (to - at))]),
                                                  pa.array(np.concatenate([*times, totals]))], names=["lang", "phrase", "f"])

    return rows.mapInArrow(spell, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def frequent_phrases(docs: DataFrame, least: int = 30, text: str = "text", lang: str = "lang", sample: float = SAMPLE) -> DataFrame:
    """(lang, phrase, f) of all phrases of up to four words with f >= ``least``, and for each
    language the empty phrase with the number of its words.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends; phrases lie
    within a piece.  Languages count apart; null is ``und``.  Null texts have no words, and
    repeated rows count each.
    """
    language = F.coalesce(F.col(lang), F.lit("und"))
    rows = docs.select(F.col(text).alias("text"), F.xxhash64(language).alias("key"), language.alias("lang"))
    table = lambda found: bitmap(found, "id", KNOWN_BITS)
    shorter = F.col("id").bitwiseAND(3) < LONGEST - 1  # those that can be part of longer ones
    # Lowered for the sample, so that few frequent phrases are missed.
    known, before = table(_counted(rows.sample(sample, seed=1), LONGEST - 1, max(2, int(0.7 * least * sample)), None, [])), []
    frequent = _counted(rows, LONGEST, least, known, before)
    fresh = frequent
    while True:
        shared = docs.sparkSession.sparkContext.broadcast(known)
        missed = F.arrow_udf(lambda ids: pa.array(~in_bitmap(shared.value, ids.to_numpy())), "boolean")
        closed = fresh.where(shorter).where(missed("id")).isEmpty()
        shared.destroy()
        if closed:
            break
        # Only what is known to be frequent opens further phrases.
        before = [*before, known]
        known = table(frequent)
        fresh = _counted(rows, LONGEST, least, known, before)
        frequent = frequent.union(fresh)
    return _named(rows, table(frequent)).where((F.col("f") >= least) | (F.col("phrase") == ""))


def _text(words: Column, first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def mine_phrases(docs: DataFrame, least: int = 30, most: int = 2000, text: str = "text", lang: str = "lang", sample: float = SAMPLE) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``most`` strongest phrases of 2 to 4 words.

    ``a`` is a phrase's count; ``l`` and ``r`` are those of its two sides at the cut that ties it
    least, where ``score`` = floor(2,000,000 a / (l + r)).  A phrase goes if a longer one that
    contains it has at least 80 percent of its count.  See :func:`frequent_phrases` for how texts are read.
    """
    named = written(frequent_phrases(docs, least, text, lang, sample))
    words = F.split("phrase", " ")
    phrases = named.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("f").alias("a"), words.alias("w"))
    wide = lambda c, digits=20: F.col(c).cast(f"decimal({digits},0)")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _text(F.col("w"), F.lit(1), F.col("k")).alias("first"), _text(F.col("w"), F.col("k") + 1, F.size("w") - F.col("k")).alias("rest"))
    side = lambda name, count: named.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    score = F.call_function("div", wide("a") * F.lit(2_000_000).cast("decimal(7,0)"), wide("l") + wide("r"))
    scored = (cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    spans = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("w") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("w") - size + 1), lambda first: _text(F.col("w"), first, size)))))
    around = phrases.where(F.size("w") > 2).select("lang", F.col("a").alias("longer"), spans.alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * 80))
    total = named.where("phrase = ''").select("lang", F.col("f").alias("n"))
    best = top_per_group(alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
