"""Documents linked by the Jaccard similarity of their word n-grams.

Relations between sets save most comparisons.  Equal sets count as one.  In every index
list a leading set is compared with the others first.  What two sets share with their
leader bounds what they share with each other, from above and below, and only pairs that
these bounds and the sets' sketches leave open are compared.  Where only components are
wanted, pairs within one component are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinegrid.llm import set_index
from dinegrid.llm.set_index import Kind, may_match
from dinegrid.llm.storage import in_place_of, saved, tidied, written
from dinegrid.operators.graph import connected_components


def _similar(common: Column, percent: int) -> Column:
    return 100 * common >= percent * (F.col("n1") + F.col("n2") - common)


def link_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, percent: int = 90,
                   count_links: bool = True) -> DataFrame:
    """(doc_id, n_shingles, component_id, links): one row per row of ``docs``.

    Two documents link when their sets of ``width``-word shingles (A-Z lower-cased; a
    shorter text is one shingle) have a Jaccard similarity of at least ``percent`` / 100.
    ``component_id`` is the smallest id that links lead to.  Null and empty texts have no
    shingles and link with nothing; rows with a null id form no component.  Documents
    with equal sets always link.  ``links`` is the number of other rows that a row links
    with; without ``count_links`` it is left out, which saves comparing within components.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return tidied(lambda: _linked(rows, Kind(width, False, True, percent, 4), count_links))


def _linked(rows: DataFrame, kind: Kind, count_links: bool) -> DataFrame:
    percent = kind.percent
    index = written(set_index.index_sets(rows, ["doc_id"], "text", kind).withColumn("set", F.struct("id1", "id2")).drop("line", "id1", "id2"))
    distinct = written(index.groupBy("set").agg(F.min("doc_id").alias("low"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"), F.first("prefix").alias("prefix"), F.first("sketch").alias("sketch"), F.first("profile").alias("profile")))
    index = in_place_of(index, index.select("doc_id", "set", "n"))
    homes, sketches = distinct.select("set", F.col("low").alias("doc_id")), distinct.select("set", "sketch")
    profiles = distinct.select("set", "profile")
    # The smallest set of each list leads it.
    listed = written(set_index.lists(distinct, F.col("n")))

    first = (listed.where((F.col("set") != F.col("lead.set")) & may_match(F.col("n"), F.col("place"), F.col("lead.n"), F.col("lead.place"), percent))
             .select(F.col("lead.set").alias("a"), F.col("set").alias("b"), F.col("lead.n").alias("n1"), F.col("n").alias("n2")).distinct())
    first = saved(set_index.near_pairs(set_index.open_pairs(first, sketches, kind), profiles, kind))
    compared = saved(set_index.overlaps(first, set_index.fetch_sets(rows, ["doc_id"], "text", kind, first, homes)))
    edges = compared.where(_similar(F.col("common"), percent)).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    vertices = edges.select(F.col("src").alias("v")).union(edges.select("dst"))
    groups = connected_components(vertices, edges)

    # Pairs without their list's leader, in lists of three or more.
    known = compared.select(F.col("a").alias("_a"), F.col("b").alias("set"), "common")
    rest = (listed.where("many > 2").join(groups.select(F.col("v").alias("set"), "component"), "set", "left")
            .withColumn("component", F.coalesce("component", "set")))
    if not count_links:  # lists whose sets are all in one component have no more to say
        mixed = rest.groupBy("member").agg(F.min("component").alias("_lo"), F.max("component").alias("_hi")).where("_lo != _hi").select("member")
        rest = rest.join(mixed, "member")
    rest = (rest.withColumn("_a", F.col("lead.set")).join(known, ["_a", "set"], "left")
            .where(F.col("set") != F.col("_a"))
            .select("member", "set", "n", "place", "component", F.coalesce("common", F.least("n", F.col("lead.n"))).alias("shared"), F.coalesce("common", F.lit(0)).alias("sure"), F.col("lead.n").alias("lead_n")))
    rest = written(rest.join(sketches, "set"))
    x, y = rest.alias("x"), rest.alias("y")
    c = lambda name: F.col(name)
    # Members of y outside the leader may all be in x, no more.
    bound = F.least(c("x.shared") + c("y.n") - c("y.sure"), c("y.shared") + c("x.n") - c("x.sure"))
    apart = c("x.component") != c("y.component")
    # What both have of the leader's members beyond its size, they share.
    sure = F.greatest(c("x.sure") + c("y.sure") - c("x.lead_n"), F.lit(0))
    open_ = (x.join(y, (c("x.member") == c("y.member")) & (c("x.set") < c("y.set")) & (F.lit(count_links) | apart)
                    & may_match(c("x.n"), c("x.place"), c("y.n"), c("y.place"), percent) & ((100 + percent) * bound >= percent * (c("x.n") + c("y.n")))
                    & set_index.close(c("x.sketch"), c("y.sketch"), c("x.n") + c("y.n"), kind))
             .select(c("x.set").alias("a"), c("y.set").alias("b"), c("x.n").alias("n1"), c("y.n").alias("n2"), apart.alias("apart"), sure.alias("sure"))
             .groupBy("a", "b", "n1", "n2", "apart").agg(F.max("sure").alias("sure")))
    open_ = saved(open_)
    settled = _similar(F.col("sure"), percent)
    doubtful = saved(set_index.near_pairs(open_.where(~settled), profiles, kind))
    met = saved(set_index.overlaps(doubtful, set_index.fetch_sets(rows, ["doc_id"], "text", kind, doubtful, homes))).where(_similar(F.col("common"), percent))
    more = open_.where(settled).select("a", "b", "apart").union(met.select("a", "b", "apart")).select(F.col("a").alias("src"), F.col("b").alias("dst"), "apart")
    joined = groups.select(F.col("v").alias("src"), F.col("component").alias("dst")).union(more.where("apart").drop("apart"))
    groups = connected_components(joined.select(F.col("src").alias("v")).union(joined.select("dst")), joined)

    # The smallest document of each component, by way of the smallest of each set.
    placed = distinct.select("set", "low").join(groups.select(F.col("v").alias("set"), "component"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    lowest = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    of_set = placed.join(lowest, "component").select("set", "component_id")
    columns = ["doc_id", "n_shingles", "component_id"]
    if count_links:
        # A pair can come from several lists, and from either side.
        pairs = edges.union(more.drop("apart")).select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
        copies = distinct.select("set", "copies")
        others = (pairs.union(pairs.select("dst", "src")).join(copies.withColumnRenamed("set", "dst"), "dst")
                  .groupBy(F.col("src").alias("set")).agg(F.sum("copies").alias("_others")))
        links = copies.join(others, "set", "left").select("set", (F.col("copies") - 1 + F.coalesce("_others", F.lit(0))).alias("links"))
        of_set, columns = of_set.join(links, "set"), [*columns, "links"]
    found = index.select("doc_id", "set", F.col("n").cast("long").alias("n_shingles")).join(of_set, "set").select(*columns)
    bare = rows.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")).select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("links"))
    return found.union(bare.select(*columns))
