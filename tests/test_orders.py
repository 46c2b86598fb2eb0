import datetime as dt

import pytest
from pyspark.sql import functions as F

from dinegrid.plans import orders as o
from dinegrid.plans import orders_sql as q
from dinegrid.sources.tables import Tables
from tests.oracle import assert_same


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _calls(spark, bodies):
    rows = [(i + 1, dt.datetime(2024, 11, 1, 12, 0), "t", 5, 7, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "requestId long, ts timestamp_ntz, jti string, userId long, "
                                       "restaurantId long, body string")


def test_parse_and_price_cases(spark):
    bodies = [
        '{"people": 2, "reservTime": "2024-11-03 08:00:00", "type": 0, "menuInfo": '
        '[{"menuId": 1, "price": 8000, "count": 2}, {"menuId": 2, "price": 1500, "count": 1}]}',
        '{"people": "2", "reservTime": "2024-11-03T08:00", "type": 1, "menuInfo": '
        '[{"menuId": 1, "price": 8000, "count": 2}, {"menuId": 3, "price": -1, "count": 1}, '
        '{"menuId": 2, "price": 1500, "count": 1}]}',
        '{"people": 3, "reservTime": "2024-11-03 08:00", "type": 2, "menuInfo": []}',
        '{"people": 3, "reservTime": "tomorrow", "type": 2, "menuInfo": []}',
        '{"people": 3, "reservTime": "2024-11-03 08:00:00", "type": 2}',
        '{"people": 3, "reservTime": "2024-11-03 08:00:00", "type": 2, "menuInfo": [{"menuId": 1, "count": 1}]}',
        '{"people": 3, "reservTime": "2024-11-03 08:00:00", "type": 2, "menuInfo": [{"menuId',
        '{"people": 2.5, "reservTime": "2024-11-03 08:00:00", "type": 2, "menuInfo": []}',
    ]
    parsed = o.parse_order_bodies(_calls(spark, bodies))
    got = {r.requestId: r for r in parsed.collect()}
    assert [got[i].status for i in range(1, 9)] == ["ok", "ok", "ok"] + ["bad_json"] * 5
    assert got[2].people == 2 and got[2].reservTime == dt.datetime(2024, 11, 3, 8, 0)
    assert got[1].body is None and got[4].body == bodies[3] and got[4].people is None
    tot = {r.requestId: (r.priceSum, r.lineCount, r.units) for r in o.order_totals(parsed).collect()}
    assert tot == {1: (17500, 2, 3), 2: (-1, 3, 4), 3: (0, 0, 0)}


def test_place_orders_ids_stable_and_fresh(spark, sf001):
    t = Tables(spark, sf001)
    a = o.place_orders(t.order_requests, t.reservations).select("requestId", "orderId").collect()
    b = o.place_orders(t.order_requests, t.reservations).select("requestId", "orderId").collect()
    assert sorted(a) == sorted(b)
    ids = [r.orderId for r in a if r.orderId is not None]
    assert len(ids) == len(set(ids))
    stored = {r.id for r in t.reservations.select("id").collect()}
    assert not stored & set(ids)


def test_commit_orders_rerun_replaces(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    placed = o.place_orders(t.order_requests, t.reservations)
    out = str(tmp_path / "batch")
    o.commit_orders(placed, out)
    o.commit_orders(placed, out)
    calls = o.read_committed(spark, out)
    assert calls.count() == placed.count()
    stored = o.stored_orders(calls)
    assert stored.count() == placed.where("status = 'ok'").count()
    lines = o.stored_order_lines(calls)
    want = placed.where("status = 'ok'").select(F.sum("lineCount")).first()[0]
    assert lines.count() == want


def test_order_views_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(o.order_history(t.reservations, t.order_detail, t.menu, t.restaurant), root, q.ORDER_HISTORY_SQL)
    assert_same(o.order_details(t.reservations, t.order_detail, t.menu), root, q.ORDER_DETAILS_SQL)
    assert_same(o.order_lines_current(t.order_detail, t.menu), root, q.ORDER_LINES_CURRENT_SQL)
    assert_same(o.order_price_drift(t.reservations, t.order_detail, t.menu), root, q.ORDER_PRICE_DRIFT_SQL)
    assert_same(o.iso_timestamps(t.reservations), root, q.ISO_TIMESTAMPS_SQL)
    arch, _ = o.reservation_archive(t.reservations, t.order_detail)
    assert_same(arch, root, q.RESERVATION_ARCHIVE_SQL)
