"""One client's bad call is refused; the calls beside it are answered.  All bodies are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from dinegrid.operators.graph import connected_components
from dinegrid.plans import accounts, discovery, orders
from dinegrid.sources.tables import Tables
from dinegrid.streaming.epochs import run_batches, table_stream

BODY = '{"people": 2, "reservTime": "2024-11-05 18:00:00", "type": 1, "menuInfo": [{"menuId": 1, "price": %s, "count": 2}]}'
GOOD = BODY % 100


def order_calls(spark, bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "requestId long, body string").select(
        "requestId", F.lit(dt.datetime(2024, 11, 1)).cast("timestamp_ntz").alias("ts"), F.lit(5).cast("long").alias("userId"), F.lit(7).cast("long").alias("restaurantId"), "body")


def test_bad_order_bodies(spark):
    bad = [BODY % 9_000_000_000_000_000_000, GOOD + " more", GOOD + GOOD, GOOD.replace('"', "'"), GOOD + "]", GOOD + "} x", GOOD + ', "c": 1', "[" + GOOD + "]", "", GOOD[:-2]]
    out = {r.requestId: r for r in orders.place_orders(order_calls(spark, [GOOD, f" {GOOD}\n", *bad]), base=10).collect()}
    assert [out[i].status for i in range(2)] == ["ok"] * 2 and out[0].priceSum == 200
    assert all(out[i + 2].status == "bad_json" and out[i + 2].body == b for i, b in enumerate(bad))


def test_bad_signup_bodies(spark):
    body = '{"email": "made.up@example.org", "password": "secret1", "nickname": "n", "phone": null}'
    rows = spark.createDataFrame([(b,) for b in (body, f"{body} ", f"{body} x", body + body, f"{body}, 1", f"{body}]", f"{body}}}")], "body string")
    assert [r[0] for r in rows.select(accounts._body().isNotNull()).collect()] == [True, True] + [False] * 5


def test_signed_nan_and_huge_pages(spark, sf001):
    t = Tables(spark, sf001)
    row = lambda i, lat, offset, limit: (i, lat, "127.0", offset, limit, None, None, None)
    calls = spark.createDataFrame([row(1, "-nan", "0", "3"), row(2, "+NaN", "0", "3"), row(3, "37.5", "5", str(2**63 - 1)), row(4, "37.5", "0", "3")],
                                  "requestId long, lat string, lng string, offset string, limit string, `order` string, keyword string, jti string")
    calls = calls.withColumn("ts", F.lit(dt.datetime(2024, 11, 1)).cast("timestamp_ntz"))
    status = {r.requestId: r.status for r in discovery.validate_searches(calls).collect()}
    assert status == {1: "bad_lat", 2: "bad_lat", 3: "ok", 4: "ok"}
    rows = [r.requestId for r in discovery.search_restaurants(calls, t.restaurant, t.review).collect()]
    assert rows.count(3) == t.restaurant.count() - 5 and rows.count(4) == 3


def test_unsettled_components_raise(spark):
    edges = spark.range(20).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    with pytest.raises(RuntimeError):
        connected_components(spark.range(21).select(F.col("id").alias("v")), edges, max_rounds=1)


def test_stream_over_a_folder_table(spark, sf001, tmp_path):
    calls = spark.read.parquet(f"{sf001}/order_requests.parquet")
    calls.repartition(3).write.parquet(f"{tmp_path}/order_requests.parquet")
    # Small files share a batch; with no room for two, each of the three has its own.
    for room, batches in (({}, 1), ({"batch_bytes": 1}, 3)):
        seen = []
        run_batches(table_stream(spark, str(tmp_path), "order_requests", **room), lambda df, n: seen.append(df.count()), f"{tmp_path}/progress{batches}")
        assert len(seen) == batches and sum(seen) == calls.count()
