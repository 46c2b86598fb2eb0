"""Removal of lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join over all lines: each line is the set of its five-word
shingles in order of rarity, and only lines that share one of their rarest shingles, at
places and lengths that allow the wanted similarity, are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinegrid.llm import set_index
from dinegrid.llm.columns import field, unwrapped, wrapped
from dinegrid.llm.set_index import Kind, may_match
from dinegrid.llm.storage import saved, tidied, written


def _later(compared: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """The sets that have an earlier match, from compared pairs (a, b)."""
    match = compared.where(100 * F.col("common") >= percent * (F.col("n1") + F.col("n2") - F.col("common")))
    place = lambda k: firsts.select(F.col("set").alias(k), F.col("first").alias(f"_{k}"))
    placed = match.select("a", "b").join(place("a"), "a").join(place("b"), "b")
    return placed.select(F.when(F.col("_a") < F.col("_b"), F.col("b")).otherwise(F.col("a")).alias("set")).distinct()


def _repeats(rows: DataFrame, kind: Kind) -> DataFrame:
    """(doc, hash, gone): the numbers of each document's lines that an earlier line repeats."""
    percent = kind.percent
    place = F.struct(F.col("id").isNull().alias("last"), "id", "hash", "line")
    index = written(set_index.index_sets(rows, ["id", "hash"], "text", kind).select(place.alias("at"), "n", F.struct("id1", "id2").alias("set"), "prefix", "sketch"))
    distinct = written(index.groupBy("set").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"), F.first("prefix").alias("prefix"), F.first("sketch").alias("sketch")))
    firsts = distinct.select("set", "first", "copies", "sketch")
    homes = firsts.select("set", "first.id", "first.hash")

    # The line with the most copies leads its lists: edited versions mostly match it.
    listed = written(set_index.lists(distinct, -F.col("copies")))
    near = may_match(F.col("n"), F.col("place"), F.col("lead.n"), F.col("lead.place"), percent)
    pairs = (listed.where((F.col("set") != F.col("lead.set")) & near)
             .select(F.col("lead.set").alias("a"), F.col("set").alias("b"), F.col("lead.n").alias("n1"), F.col("n").alias("n2")).distinct())

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = saved(set_index.open_pairs(pairs, firsts, kind))
        return _later(set_index.overlaps(pairs, set_index.fetch_sets(rows, ["id", "hash"], "text", kind, pairs, homes)), firsts, percent)

    late = saved(similar(pairs))

    # Lines that no leader settled are compared with all earlier ones in their lists.
    rest = listed.where((F.col("many") > 2) & (F.col("set") != F.col("lead.set"))).select("member", "set", "n", "place").join(firsts.select("set", "first"), "set")
    x, y = rest.join(late, "set", "left_anti").alias("x"), rest.alias("y")
    c = F.col
    pairs = (x.join(y, (c("x.member") == c("y.member")) & (c("y.first") < c("x.first")) & may_match(c("x.n"), c("x.place"), c("y.n"), c("y.place"), percent))
             .select(c("y.set").alias("a"), c("x.set").alias("b"), c("y.n").alias("n1"), c("x.n").alias("n2")).distinct())
    late = late.union(similar(pairs)).select("set", F.lit(True).alias("late"))

    doubtful = firsts.join(late, "set", "left").where("late or copies > 1")
    return (index.select("set", "at").join(doubtful, "set").where(F.coalesce("late", F.lit(False)) | (F.col("at") != F.col("first")))
            .groupBy(F.struct("at.last", "at.id").alias("doc"), F.col("at.hash").alias("hash")).agg(F.collect_set("at.line").alias("gone")))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` and ``n_removed_lines``.

    A line goes if an earlier line has a Jaccard similarity of at least ``percent`` / 100
    by ``width``-word shingles (a shorter line is one shingle).  Lines are ordered by
    document id and place; null ids come last.  Blank lines stay.  A null text stays null and
    has no lines.  Rows equal in id and text are one document: all keep the same lines.
    The new columns replace input columns of their names.
    """
    kind = Kind(width, True, False, percent, 1)
    keyed = wrapped(docs).withColumns({"doc": F.struct(field(doc_id).isNull().alias("last"), field(doc_id).alias("id")), "hash": F.xxhash64(field(text))})
    rows = keyed.select("doc.id", "hash", field(text).alias("text"))
    gone = tidied(lambda: _repeats(rows, kind))

    def drop(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, removed in batches:
            kept, total, less = [], [], []
            for t, gone in zip(texts.to_pylist(), removed.to_pylist()):
                lines, gone = (t or "").split("\n"), set(gone or ())
                kept.append(None if t is None else "\n".join(x for n, x in enumerate(lines) if n not in gone) if gone else t)
                total.append(len(lines) if t else 0)
                less.append(len(gone))
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(less, pa.int64())],
                                             names=["kept_text", "n_lines", "n_removed_lines"])

    kept = F.arrow_udf(drop, "kept_text string, n_lines long, n_removed_lines long")(field(text), F.col("gone"))
    out = keyed.join(gone, ["doc", "hash"], "left").withColumn("kept", kept)
    return unwrapped(out, docs.columns, {c: f"kept.{c}" for c in ("kept_text", "n_lines", "n_removed_lines")})
