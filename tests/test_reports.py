import pytest

from dinegrid.plans import reports as r
from dinegrid.plans import reports_sql as q
from dinegrid.sources.tables import Tables
from tests.oracle import assert_same


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


CASES = [
    ("daily", lambda t: r.daily_reservations(t.reservations), q.DAILY_RESERVATIONS_SQL),
    ("noshow", lambda t: r.no_show_rates(t.reservations), q.NO_SHOW_RATES_SQL),
    ("revenue", lambda t: r.revenue_by_month(t.reservations), q.REVENUE_BY_MONTH_SQL),
    ("peak", lambda t: r.peak_slots(t.reservations), q.PEAK_SLOTS_SQL),
    ("summary", lambda t: r.user_order_summary(t.reservations), q.USER_ORDER_SUMMARY_SQL),
    ("lead", lambda t: r.lead_time_profile(t.reservations), q.LEAD_TIME_PROFILE_SQL),
    ("popularity", lambda t: r.menu_popularity(t.order_detail, t.menu), q.MENU_POPULARITY_SQL),
    ("price_audit", lambda t: r.menu_price_audit(t.menu), q.MENU_PRICE_AUDIT_SQL),
    ("geo_audit", lambda t: r.restaurant_geo_audit(t.restaurant), q.RESTAURANT_GEO_AUDIT_SQL),
    ("category", lambda t: r.category_stats(t.restaurant, t.review), q.CATEGORY_STATS_SQL),
    ("grid", lambda t: r.restaurant_density_grid(t.restaurant, t.review), q.DENSITY_GRID_SQL),
    ("dup_accounts", lambda t: r.duplicate_accounts(t.users), q.DUPLICATE_ACCOUNTS_SQL),
    ("double", lambda t: r.double_bookings(t.reservations), q.DOUBLE_BOOKINGS_SQL),
    ("cohorts", lambda t: r.signup_cohorts(t.users, t.reservations), q.SIGNUP_COHORTS_SQL),
    ("leaderboard", lambda t: r.city_leaderboard(t.restaurant, t.review), q.CITY_LEADERBOARD_SQL),
    ("demand", lambda t: r.keyword_demand(t.searches), q.KEYWORD_DEMAND_SQL),
    ("sessions", lambda t: r.search_sessions(t.searches), q.SEARCH_SESSIONS_SQL),
    ("dangling", lambda t: r.dangling_references(t), q.DANGLING_REFERENCES_SQL),
    ("trends", lambda t: r.menu_item_trends(t.order_detail, t.reservations, t.menu), q.MENU_ITEM_TRENDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_oracle(spark, root, name, job, sql):
    t = Tables(spark, root)
    assert_same(job(t), root, sql)


def test_sessions_hot_token_and_ties_match_plain_python(spark):
    # made-up search calls: one token holds most rows; equal ts and exact 30-minute gaps
    import datetime as dt
    import random
    rnd = random.Random(5)
    base = dt.datetime(2024, 11, 1)
    rows, rid = [], 0
    for tok, n in (("hot", 400), ("a", 7), ("b", 3)):
        t = base
        for _ in range(n):
            t = t + dt.timedelta(minutes=rnd.choice([0, 1, 29, 30, 31, 120]))
            rid += 1
            rows.append((rid, t, tok, rnd.choice([" x ", "y", None, ""])))
    rows.append(rows[5])  # a repeated call
    df = spark.createDataFrame(
        [(r[0], r[1], r[2], None, None, None, None, None, r[3]) for r in rows],
        "requestId long, ts timestamp_ntz, jti string, lat string, lng string, offset string, "
        "limit string, order string, keyword string")
    got = sorted((x.jti, x.sessionStart, x.sessionEnd, x.searches, tuple(x.keywords))
                 for x in r.search_sessions(df).collect())
    want = []
    calls = sorted({(r[2], r[1], r[0], r[3]) for r in rows})
    cur = None
    for tok, ts, _, kw in calls:
        if cur is None or cur[0] != tok or ts - cur[2] > dt.timedelta(minutes=30):
            if cur:
                want.append(cur)
            cur = [tok, ts, ts, 0, set()]
        cur[2] = ts
        cur[3] += 1
        if kw is not None and kw.strip():
            cur[4].add(kw.strip())
    want.append(cur)
    want = sorted((c[0], c[1], c[2], c[3], tuple(sorted(c[4]))) for c in want)
    assert got == want



def test_double_bookings_edges_match_brute_force(spark):
    # made-up bookings: exactly 2 h apart (no overlap), 1 h 59 m apart, across bucket edges
    import datetime as dt
    base = dt.datetime(2024, 11, 1, 1, 0)
    offsets = [0, 120, 239, 241, 360, 361, 600, 601, 602]
    rows = [(i + 1, 5, 100 + i % 3, 2, base + dt.timedelta(minutes=m), 0, base, 0, 0)
            for i, m in enumerate(offsets)]
    rows.append((50, 6, 1, 2, base, 0, base, 0, 0))
    df = spark.createDataFrame(rows, "id long, userId long, restaurantId long, people int, "
                                     "reservTime timestamp_ntz, type int, createdAt timestamp_ntz, "
                                     "isVisited int, priceSum long")
    got = sorted(tuple(x) for x in r.double_bookings(df).collect())
    want = []
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] == b[1] and a[2] != b[2]:
                gap = abs((b[4] - a[4]).total_seconds())
                if gap < 7200:
                    want.append((a[1], a[0], b[0], a[2], b[2], int(gap // 60)))
    assert got == sorted(want) and want
