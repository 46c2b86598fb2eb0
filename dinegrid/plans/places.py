"""Listing geography: neighbours, duplicate listings, chains and service zones.

Distance joins use the 3-D grid join of :mod:`dinegrid.operators.spatial`, so each
listing meets only listings in the 27 grid cells around it; grouping by name is part
of the equi-join key where the rule needs equal names.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinegrid.functions.geo import chord_of_metres, unit_xyz
from dinegrid.functions.text import normalized_name
from dinegrid.operators.graph import connected_components
from dinegrid.operators.spatial import within_distance_pairs
from dinegrid.plans.discovery import review_stats
from dinegrid.session import checkpoint_root


def restaurant_neighbors(restaurant: DataFrame, metres: float = 100.0) -> DataFrame:
    """Ordered pairs (id, neighborId, distance) of different listings within ``metres``."""
    r = restaurant.select("id", "latitude", "longitude")
    pairs = within_distance_pairs(r, r.select(F.col("id").alias("nid"), "latitude", "longitude"), metres,
                                  left_id="id", right_id="nid")
    return pairs.where(F.col("id") != F.col("nid")).select("id", F.col("nid").alias("neighborId"), "distance")


def _named(restaurant: DataFrame) -> DataFrame:
    return restaurant.select("id", normalized_name("name").alias("_name"), "latitude", "longitude")


def duplicate_listings(restaurant: DataFrame, metres: float = 50.0) -> DataFrame:
    """Pairs id1 < id2 with equal normalized names within ``metres``: (id1, id2, name, distance)."""
    r = _named(restaurant)
    pairs = within_distance_pairs(r, r.select(F.col("id").alias("id2"), "_name", "latitude", "longitude"),
                                  metres, left_id="id", right_id="id2", keys=("_name",))
    return pairs.where(F.col("id") < F.col("id2")).select(
        F.col("id").alias("id1"), "id2", F.col("_name").alias("name"), "distance")


def chain_links(restaurant: DataFrame, metres: float) -> DataFrame:
    """(src, dst): links that join the same equal-name listings within ``metres`` into chains as all pairs would.

    Listings of one name in one small cell are all near enough to each other, so each is
    linked to the first of them, and this one alone stands for them in links to other cells.
    A busy district then adds links by its listings and cells, not by its pairs.
    """
    # The metre less covers distances that are rounded to whole metres.
    edge = chord_of_metres(max(metres - 1.0, 1e-3)) / math.sqrt(3.0)
    cell = [F.floor(c / F.lit(edge)).alias(f"_{i}") for i, c in enumerate(unit_xyz("latitude", "longitude"))]
    r = _named(restaurant).where("latitude is not null and longitude is not null and _name is not null").select("*", *cell)
    home = ["_name", "_0", "_1", "_2"]
    r = r.join(r.groupBy(*home).agg(F.min("id").alias("_first")), home)
    pairs = within_distance_pairs(r, r.select(F.col("_first").alias("_first2"), "_name", "latitude", "longitude"),
                                  metres, left_id="_first", right_id="_first2", keys=("_name",))
    across = pairs.where(F.col("_first") < F.col("_first2")).select(F.col("_first").alias("src"), F.col("_first2").alias("dst")).distinct()
    return across.unionByName(r.where(F.col("_first") != F.col("id")).select(F.col("_first").alias("src"), F.col("id").alias("dst")))


def restaurant_chains(restaurant: DataFrame, metres: float = 1000.0) -> DataFrame:
    """Chains: connected components (>= 2 members) of equal-name listings within ``metres``."""
    checkpoint_root(restaurant.sparkSession)
    edges = chain_links(restaurant, metres).checkpoint(eager=True)
    members = edges.select(F.col("src").alias("v")).unionByName(edges.select(F.col("dst").alias("v"))).distinct()
    comp = connected_components(members, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("v").alias("id"), F.col("component").alias("chainId"), "size")


def merged_ids(restaurant: DataFrame) -> DataFrame:
    """(restaurantId, keptId) for every listing that folds into another one of the same place.

    Duplicate listings link, also through a third one; the smallest id of a place stays.
    A position of (0, 0) means that it is unknown and proves nothing.
    """
    pairs = duplicate_listings(restaurant.where("latitude != 0 or longitude != 0"))
    edges = pairs.select(F.col("id1").alias("src"), F.col("id2").alias("dst"))
    places = connected_components(edges.select(F.col("src").alias("v")).union(edges.select("dst")), edges)
    return places.where("v != component").select(F.col("v").alias("restaurantId"), F.col("component").alias("keptId"))


def repointed(table: DataFrame, merged: DataFrame) -> DataFrame:
    """``table`` with the kept listing's id wherever ``restaurantId`` names a merged one; all rows stay."""
    kept = F.coalesce("keptId", "restaurantId").alias("restaurantId")
    return table.join(merged, "restaurantId", "left").select(*[kept if c == "restaurantId" else c for c in table.columns])


def merged_listings(restaurant: DataFrame, merged: DataFrame) -> DataFrame:
    """``restaurant`` without the listings that fold into another one."""
    return restaurant.join(merged, F.col("id") == merged["restaurantId"], "left_anti")


def merge_report(restaurant: DataFrame, merged: DataFrame, review: DataFrame, menu: DataFrame, reservations: DataFrame) -> DataFrame:
    """(id, mergedIds, cnt, avg, menuItems, reservations): one row per place of the merged tables."""
    gone = merged.groupBy(F.col("keptId").alias("id")).agg(F.array_sort(F.collect_list("restaurantId")).alias("mergedIds"))
    count = lambda table, name: table.groupBy(F.col("restaurantId").alias("id")).agg(F.count(F.lit(1)).alias(name))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (restaurant.select("id").join(gone, "id", "left")
            .join(review_stats(review).withColumnRenamed("restaurantId", "id"), "id", "left")
            .join(count(menu, "menuItems"), "id", "left").join(count(reservations, "reservations"), "id", "left")
            .select("id", F.coalesce("mergedIds", F.array().cast("array<bigint>")).alias("mergedIds"), zero("cnt"),
                    F.coalesce("avg", F.lit(0.0)).alias("avg"), zero("menuItems"), zero("reservations")))


def restaurant_geo_clusters(restaurant: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Service zones: k-means (k-means|| start, distributed Lloyd rounds) on unit-sphere
    coordinates of listings with plausible coordinates; (id, zone, centreLat, centreLng)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    ok = (restaurant.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                           & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
                           & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))))
    x, y, z = unit_xyz("latitude", "longitude")
    pts = ok.select("id", x.alias("x"), y.alias("y"), z.alias("z"))
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone", maxIter=40).fit(feats)
    assigned = model.transform(feats).select("id", F.col("zone").cast("int").alias("zone"), "x", "y", "z")
    centres = assigned.groupBy("zone").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.avg("z").alias("cz"),
                                           F.count(F.lit(1)).alias("members"))
    centres = centres.select("zone", "members",
                             F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("centreLat"),
                             F.degrees(F.atan2("cy", "cx")).alias("centreLng"))
    return assigned.select("id", "zone").join(centres, "zone").select("id", "zone", "members", "centreLat", "centreLng")
