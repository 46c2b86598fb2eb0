"""The replay of all calls against a plain Python one that takes one call at a time."""

import datetime as dt
import math
from collections import Counter

import pytest

from dinegrid import jobs
from dinegrid.plans import orders, replay
from dinegrid.sources.tables import Tables


def distinct(df):
    return {r.requestId: r for r in df.collect()}.values()


def cosine(a, b):
    size = math.sqrt(sum(x * x for x in a) * sum(x * x for x in b))
    return 100 * sum(x * y for x, y in zip(a, b)) / size if size else 0.0


def one_by_one(t):
    """(outcome of every face call, faces, gallery ids, visited bookings) after all calls."""
    placed = {r.requestId: r for r in orders.place_orders(t.order_requests, t.reservations).collect()}
    calls = [(r.ts, 0, r.requestId, r) for r in distinct(t.order_requests)] + [(r.ts, 1, r.requestId, r) for r in distinct(t.face_requests)]
    calls.sort(key=lambda c: c[:3])
    users = {r.id for r in t.users.select("id").collect()}
    face = [(r.userId, r.faceId) for r in t.face.collect()]
    gallery = {}
    for r in t.gallery.collect():
        gallery.setdefault((r.collectionId, r.faceId), (0, r.faceId, r.embedding))
    bookings = [(r.reservTime, 0, r.id, r.userId, r.restaurantId, r.createdAt) for r in t.reservations.collect()]
    out, visited = {}, set()
    for ts, kind, i, r in calls:
        if kind == 0:
            if placed[i].status == "ok":
                bookings.append((placed[i].reservTime, 1, i, r.userId, r.restaurantId, ts))
            continue
        photo = "no_photo" if r.contentType is None else "not_image" if "image" not in r.contentType else None
        enrolled = any(u == r.userId for u, _ in face)
        user, eligible, marked = r.userId, None, (None, None)
        if r.action == "search":
            user, status = None, photo or ("no_face" if r.embedding is None else "unregistered")
            if status == "unregistered":
                found = [(-cosine(r.embedding, e), new, order, f) for (c, f), (new, order, e) in gallery.items() if c == "guests-main"]
                found = min((x for x in found if x[0] <= -95), default=None, key=lambda x: (round(x[0], 9), *x[1:3]))
                owner = min((u for u, f in face if found and f == found[3]), default=None)
                if owner in users:
                    user, status = owner, "ok"
                    mine = sorted(b[:3] for b in bookings if b[3:5] == (user, r.restaurantId) and b[0] >= ts - dt.timedelta(minutes=30) and b[5] <= ts)
                    eligible = len(mine)
                    if mine:
                        visited.add(mine[0][1:])
                        marked = (mine[0][2], None) if mine[0][1] == 0 else (None, mine[0][2])
        elif r.userId is None:
            status = "no_user"
        elif r.action == "delete":
            status = "ok" if enrolled else "not_enrolled"
            gone = {f for u, f in face if u == r.userId}
            face = [x for x in face if x[0] != r.userId]
            gallery = {k: v for k, v in gallery.items() if k[1] not in gone}
        else:
            status = photo or ("already_enrolled" if enrolled else "no_face" if r.embedding is None else "ok")
            if status == "ok":
                face.append((r.userId, f"new {i}"))
                gallery["guests-main", f"new {i}"] = (1, i, r.embedding)
        out[i] = (r.action, status, user, eligible, *marked)
    return out, face, gallery, visited


def check(t, source=None):
    got = replay.replay_calls(t.order_requests, t.face_requests, t.face, t.gallery, t.users, t.reservations, t.order_detail)
    out, face, gallery, visited = one_by_one(t)
    assert {r.requestId: tuple(r)[1:] for r in got.calls.collect()} == out
    assert got.calls.count() == len(out)
    assert Counter(r.userId for r in got.face.collect()) == Counter(u for u, _ in face)
    assert {f for _, f in gallery if not f.startswith("new ")} == {r.faceId for r in got.gallery.join(t.gallery, "faceId", "left_semi").collect()}
    assert got.gallery.select("faceId").distinct().count() == len({f for _, f in gallery})
    base = orders.id_base(t.reservations).first()[0]
    marked = {i if new == 0 else base + i for new, i in visited}
    before = {r.id for r in t.reservations.where("isVisited = 1").collect()}
    assert {r.id for r in got.reservations.where("isVisited = 1").collect()} == before | marked
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_given_calls(spark, folder, request):
    statuses = {x[1] for x in check(Tables(spark, request.getfixturevalue(folder))).values()}
    assert len(statuses & {"ok", "unregistered", "no_face", "no_photo", "not_image", "already_enrolled", "not_enrolled"}) > 3


def test_enrolled_erased_and_enrolled_again(spark, odd):
    """Made-up calls of one guest: each state is seen by the calls right after it."""
    t = Tables(spark, odd)
    at, probe = dt.datetime(2024, 12, 1, 12), [1.0] + [0.0] * 63
    order = '{"people": 2, "reservTime": "2024-12-01 13:00:00", "type": 0, "menuInfo": []}'
    steps = ["search", "index", "search", "index", "delete", "search", "delete", "index", "search"]
    calls = [(i, at, a, None, None if a == "search" else 77, 5, "image/jpeg", probe) for i, a in enumerate(steps)]
    class Given:
        users = t.users.limit(0).union(spark.createDataFrame([(77, "e", "p", "n", None, at)], t.users.schema))
        face, gallery, reservations, order_detail = (x.limit(0) for x in (t.face, t.gallery, t.reservations, t.order_detail))
        order_requests = spark.createDataFrame([(9, at, "j", 77, 5, order), (8, at, "j", 77, 5, order), (7, at + dt.timedelta(seconds=1), "j", 77, 5, order)], t.order_requests.schema)
        face_requests = spark.createDataFrame(calls, t.face_requests.schema)
    out = check(Given)
    assert [out[i][1] for i in range(len(steps))] == ["unregistered", "ok", "ok", "already_enrolled", "ok", "unregistered", "not_enrolled", "ok", "ok"]
    assert out[2][3:] == (2, None, 8)


def test_rerun_writes_nothing_twice(spark, sf001):
    first, second = (jobs.replay_calls(spark, sf001) for _ in range(2))
    assert first.inputFiles() == second.inputFiles()
