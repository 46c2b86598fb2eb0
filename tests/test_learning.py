import math

import numpy as np
import pytest

from dinegrid.plans import estimates as e
from dinegrid.plans import faces as fc
from dinegrid.sources.tables import Tables
from tests.oracle import duck


def _auc(pairs):
    pos = sorted(p for p, y in pairs if y == 1)
    neg = sorted(p for p, y in pairs if y == 0)
    import bisect
    wins = 0.0
    for p in pos:
        lo = bisect.bisect_left(neg, p)
        hi = bisect.bisect_right(neg, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_reach_and_quantiles_within_bounds(spark, sf01):
    t = Tables(spark, sf01)
    con = duck(sf01)
    exact = dict(con.execute("SELECT CAST(ts AS DATE), count(DISTINCT jti) FROM searches WHERE jti IS NOT NULL "
                             "GROUP BY 1").fetchall())
    got = {r.day: r.reach for r in e.search_reach_approx(t.searches).collect()}
    assert set(got) == set(exact) and all(abs(got[d] - exact[d]) <= 0.02 * exact[d] for d in exact)
    ratings = con.execute("SELECT locCity, list_sort(list(rating)) FROM review JOIN restaurant ON id = restaurantId "
                          "WHERE rating IS NOT NULL GROUP BY 1").fetchall()
    q = {r.locCity: r for r in e.rating_quantiles_approx(t.review, t.restaurant).collect()}
    for city, vals in ratings:
        n = len(vals)
        assert q[city].n == n
        for val, frac in ((q[city].p50, 0.5), (q[city].p90, 0.9)):
            target = math.ceil(frac * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == val]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_trending_within_bounds(spark, sf01):
    t = Tables(spark, sf01)
    got = e.trending_keywords_approx(t.searches).collect()
    per = {}
    for r in got:
        per.setdefault(r.day, []).append(r)
    assert all(len(v) <= 50 for v in per.values())


def test_checkin_match_approx_bounds(spark, sf01):
    t = Tables(spark, sf01)
    exact = {r.requestId: (r.faceId, r.similarity) for r in
             fc.check_in(t.face_requests, t.gallery, t.face, t.users, t.reservations).collect()
             if r.faceId is not None}
    approx = {r.requestId: (r.faceId, r.similarity) for r in
              e.checkin_match_approx(t.face_requests, t.gallery).collect()}
    found = [k for k, v in approx.items() if v[0] is not None]
    assert all(approx[k][1] >= 95.0 - 1e-4 for k in found)
    assert sum(1 for k in exact if approx.get(k, (None,))[0] is not None) >= 0.98 * len(exact)
    assert all(abs(approx[k][1] - exact[k][1]) <= 0.5 for k in found if k in exact)
