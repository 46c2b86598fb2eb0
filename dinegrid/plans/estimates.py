"""Approximate answers with stated error bounds.

* distinct tokens per day: counted exactly in two stages (distinct (day, token) pairs,
  then a count per day).  A HyperLogLog sketch is off by one whenever two of a few
  dozen tokens share a register, which already breaks a 2 % bound on a quiet day,
  while the exact form shuffles only distinct pairs;
* city rating quantiles: ``percentile_approx`` with accuracy 10 000 (rank error at
  most n / 10 000), merged from per-partition summaries;
* trending terms: the (day, term) key space is small enough to count exactly with a
  partial aggregate, which meets any error bound;
* check-in matching: random-hyperplane LSH (16-bit signatures, 31 bands) proposes
  candidates; every proposal is re-scored exactly, so no reported match is false.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from dinegrid.plans.discovery import search_terms

QUANTILE_ACCURACY = 10000
LSH_BITS = 16
LSH_BANDS = 31
LSH_SEED = 20240101
# Bits of all bands in which two faces may differ: at similarity 95 they differ in 50 of 496,
# with a deviation of 7, and unlike faces in about half.
LSH_APART = 110


def search_reach_approx(searches: DataFrame) -> DataFrame:
    s = searches.where(F.col("jti").isNotNull()).select(F.to_date("ts").alias("day"), "jti").distinct()
    return s.groupBy("day").agg(F.count(F.lit(1)).cast("double").alias("reach"))


def rating_quantiles_approx(review: DataFrame, restaurant: DataFrame) -> DataFrame:
    r = review.where(F.col("rating").isNotNull()).join(
        restaurant.select(F.col("id").alias("restaurantId"), "locCity"), "restaurantId")
    q = F.percentile_approx("rating", [0.5, 0.9], QUANTILE_ACCURACY)
    g = r.groupBy("locCity").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("locCity", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def trending_keywords_approx(searches: DataFrame, top: int = 50) -> DataFrame:
    from dinegrid.operators.ranking import top_per_group
    t = search_terms(searches).join(searches.dropDuplicates(["requestId"]).select("requestId", "ts"), "requestId")
    counts = (t.select(F.to_date("ts").alias("day"), F.explode("terms").alias("term"))
              .groupBy("day", "term").agg(F.count(F.lit(1)).alias("estimate")))
    ranked = top_per_group(counts, ["day"], [F.desc("estimate"), F.asc("term")], top)
    return ranked.select("day", "term", "estimate")


def _band_keys(dim_seed: int = LSH_SEED):
    @F.pandas_udf(ArrayType(LongType()))
    def keys(emb: pd.Series) -> pd.Series:
        if len(emb) == 0:
            return pd.Series([], dtype=object)
        m = np.stack([np.asarray(v, dtype=np.float64) for v in emb])
        rng = np.random.default_rng(dim_seed)
        planes = rng.standard_normal((m.shape[1], LSH_BITS * LSH_BANDS))
        bits = (m @ planes >= 0).reshape(len(m), LSH_BANDS, LSH_BITS)
        weights = 1 << np.arange(LSH_BITS, dtype=np.int64)
        codes = (bits * weights).sum(axis=2) + (np.arange(LSH_BANDS, dtype=np.int64) << LSH_BITS)
        return pd.Series(list(codes))
    return keys


def checkin_match_approx(face_requests: DataFrame, gallery: DataFrame, threshold: float = 95.0) -> DataFrame:
    """(requestId, faceId, similarity) for usable check-in probes; nulls when none is found."""
    probes = (face_requests.where((F.col("action") == "search") & F.col("contentType").contains("image")
                                  & F.col("embedding").isNotNull()).dropDuplicates(["requestId"]))
    main = gallery.where(F.col("collectionId") == "guests-main").dropDuplicates(["faceId"])
    keys = _band_keys()
    # A row of each band carries the codes of all bands, 2 bytes each.  They rule out most pairs
    # that share a band by chance, so embeddings are joined to likely matches only.
    short = lambda codes: F.transform(codes, lambda k: (k.bitwiseAND(F.lit(0xFFFF)) - 0x8000).cast("short"))
    banded = lambda df, key, name: (df.select(key, keys("embedding").alias("_codes"))
                                    .select(key, short(F.col("_codes")).alias(name), F.explode("_codes").alias("_k")))
    apart = F.aggregate(F.zip_with("_p", "_g", lambda a, b: F.bit_count(a.cast("int").bitwiseXOR(b.cast("int")).bitwiseAND(F.lit(0xFFFF)))),
                        F.lit(0), lambda acc, x: acc + x)
    cand = (banded(probes, "requestId", "_p").join(banded(main, "faceId", "_g"), "_k").where(apart <= LSH_APART)
            .select("requestId", "faceId").distinct()
            .join(probes.select("requestId", F.col("embedding").alias("pe")), "requestId")
            .join(main.select("faceId", F.col("embedding").alias("ge")), "faceId"))
    dot = F.aggregate(F.zip_with("pe", "ge", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0),
                      lambda acc, x: acc + x)
    norm_p = F.sqrt(F.aggregate("pe", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    norm_g = F.sqrt(F.aggregate("ge", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    sim = F.when((norm_p > 0) & (norm_g > 0), F.lit(100.0) * dot / (norm_p * norm_g))
    scored = cand.select("requestId", "faceId", sim.alias("similarity")).where(F.col("similarity") >= threshold)
    best = scored.groupBy("requestId").agg(
        F.min_by(F.struct("faceId", "similarity"), F.struct(-F.col("similarity"), F.col("faceId"))).alias("_b"))
    return (probes.select("requestId").join(best, "requestId", "left")
            .select("requestId", F.col("_b.faceId").alias("faceId"), F.col("_b.similarity").alias("similarity")))
