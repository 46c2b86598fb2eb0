"""Forecast bookings against what came, and against the plain weekly mean."""

import datetime as dt

from dinegrid.plans.forecast import FORECAST_FROM, booking_forecast
from dinegrid.sources.tables import Tables
from tests.oracle import duck

# True number, and the mean of the 52 weeks before, of each restaurant and coming week.
OUTCOME_SQL = """
WITH k AS (SELECT restaurantId, count(*) FILTER (WHERE reservTime < '2024-11-04' AND reservTime >= DATE '2024-11-04' - 364) / 52 AS usual
  FROM reservations WHERE createdAt < '2024-11-04' GROUP BY 1),
w AS (SELECT DATE '2024-11-04' + 7 * unnest(range(4))::INT AS week)
SELECT k.restaurantId, week, usual, (SELECT count(*) FROM reservations r WHERE r.restaurantId = k.restaurantId
  AND r.reservTime >= week AND r.reservTime < week + 7) AS came FROM k, w
"""


def _errors(spark, root):
    want = {(r, w): (usual, came) for r, w, usual, came in duck(root).execute(OUTCOME_SQL).fetchall()}
    got = {(r.restaurantId, r.week): r.bookings for r in booking_forecast(Tables(spark, root).reservations).collect()}
    assert set(got) == set(want) and all(v is not None and v >= 0 for v in got.values())
    rms = lambda d: (sum(x * x for x in d) / max(1, len(want))) ** 0.5
    return rms(got[k] - want[k][1] for k in want), rms(want[k][0] - want[k][1] for k in want)


def test_forecast_beats_the_weekly_mean(spark, sf001, sf01):
    for root in (sf001, sf01):
        mine, plain = _errors(spark, root)
        print(f"error {mine:.4f}, weekly mean {plain:.4f}")
        assert mine < plain


def test_odd_and_few_bookings(spark, odd):
    _errors(spark, odd)
    t = Tables(spark, odd).reservations
    assert booking_forecast(t.limit(0)).count() == 0
    one = spark.createDataFrame([(7, dt.datetime(2024, 11, 12), dt.datetime(2024, 11, 1)), (8, dt.datetime(2024, 11, 12), dt.datetime(2024, 11, 5))],
                                "restaurantId long, reservTime timestamp_ntz, createdAt timestamp_ntz")
    got = {r.week: r.bookings for r in booking_forecast(one).collect()}
    assert set(got) == {FORECAST_FROM + dt.timedelta(weeks=h) for h in range(4)} and got[dt.date(2024, 11, 11)] >= 1
