"""Pages of menus and histories, new versions of stored tables, and stored photos."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dinegrid import jobs
from dinegrid.plans import accounts, discovery, orders
from dinegrid.sources import results
from dinegrid.sources.tables import Tables

SECRET = "made-up-secret"  # made up for the test


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


CALLS = [(0, 5), (5, 5), (3, 4), (0, 10_000), (10_000, 5), (2, 0), (None, None), (7, (1 << 63) - 1)]


def calls_for(spark, rows, key):
    ids = [r[0] for r in rows.groupBy(key).count().orderBy(F.desc("count"), key).limit(8).select(key).collect()] + [-5]
    return spark.createDataFrame([(i, *c) for i in ids for c in CALLS], f"{key} long, offset long, limit long")


def test_menu_pages(spark, root):
    menu = Tables(spark, root).menu
    rows = sorted(menu.collect(), key=lambda r: r.id)
    got = discovery.menu_browse(menu, calls_for(spark, menu, "restaurantId")).collect()
    assert len(got) == 9 * len(CALLS)
    for r in got:
        mine = [x for x in rows if x.restaurantId == r.restaurantId][r.offset:r.offset + r.limit]
        assert [tuple(i) for i in r["items"]] == [tuple(x) for x in mine] and r["count"] == len(mine)


def test_history_pages(spark, root):
    t = Tables(spark, root)
    first = orders.order_history(t.reservations, t.order_detail, t.menu, t.restaurant)
    calls = t.reservations.select("userId", F.lit(None).cast("long").alias("offset"), F.lit(None).cast("long").alias("limit"))
    shown = lambda df: Counter(str((r.userId, r["rank"], r.orderInfo, r.menuInfo, r.restaurantInfo)) for r in df.collect())
    assert shown(orders.history_pages(calls, t.reservations, t.order_detail, t.menu, t.restaurant)) == shown(first)
    rows = sorted(t.reservations.collect(), key=lambda r: r.id)
    rows.sort(key=lambda r: r.reservTime, reverse=True)
    got = {}
    for r in orders.history_pages(calls_for(spark, t.reservations, "userId"), t.reservations, t.order_detail, t.menu, t.restaurant).collect():
        got.setdefault((r.userId, r.offset, r.limit), []).append((r["rank"], r.orderInfo.id))
    assert len(got) > 10
    for (user, offset, limit), page in got.items():
        mine = [x.id for x in rows if x.userId == user]
        assert sorted(page) == [(i + 1, x) for i, x in enumerate(mine)][offset:offset + limit]


def test_merged_order_lines(spark, root):
    t = Tables(spark, root)
    got = jobs.order_detail_merge(spark, root)
    stored = got.where("sourceRequestId is null").drop("sourceRequestId")
    count = lambda df: Counter(map(tuple, df.collect()))
    assert count(stored) == count(t.order_detail)
    placed = orders.place_orders(t.order_requests, t.reservations).where("status = 'ok'").collect()
    assert count(got.where("sourceRequestId is not null")) == Counter((r.orderId, x.menuId, x["count"], r.requestId) for r in placed for x in r.lines)
    assert jobs.order_detail_merge(spark, root).inputFiles() == got.inputFiles()


def test_merged_accounts(spark, sf001):
    t = Tables(spark, sf001)
    imported = accounts.import_users(t.auth_requests, t.users)
    got = accounts.merge_users(t.users, imported, SECRET)
    assert got.where("sourceRequestId is null").drop("sourceRequestId").exceptAll(t.users).isEmpty()
    new = {r.sourceRequestId: r for r in got.where("sourceRequestId is not null").collect()}
    ok = {r.requestId: r for r in imported.where("status = 'ok'").collect()}
    assert new.keys() == ok.keys() and all(new[i].id == ok[i].userId and new[i].email == ok[i].email for i in ok)
    assert not {r.password for r in new.values()} & {r._password for r in ok.values()}
    assert got.select("id").distinct().count() == got.count()


def test_a_lost_run_leaves_nothing_to_read(spark, sf001):
    version = results.input_version(spark, sf001, ["menu"])
    assert version == results.input_version(spark, sf001, ["menu"]) != results.input_version(spark, sf001, ["menu"], "other setting")

    def lost(folder):
        spark.range(3).write.parquet(f"{folder}/rows")
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        results.stored_once(spark, "made_up_job", version, lost)
    folder = results.stored_once(spark, "made_up_job", version, lambda f: spark.range(5).write.parquet(f"{f}/rows"))
    assert spark.read.parquet(f"{folder}/rows").count() == 5
    assert results.stored_once(spark, "made_up_job", version, lost) == folder
