"""Weekly bookings to expect at each restaurant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_FROM = dt.date(2024, 11, 4)
WEEKS_BEFORE, WEEKS_AHEAD = 52, 4


def booking_forecast(reservations: DataFrame, start: dt.date = FORECAST_FROM) -> DataFrame:
    """(restaurantId, week, bookings) for the four weeks from ``start``, a Monday.

    Uses only bookings made before ``start``.  A week's bookings are those already made for
    it, plus the restaurant's usual number times the share that is usually still to come so
    long before.  The usual number comes from the 52 weeks before; as most restaurants have
    few bookings, it is moved towards the mean of all, by one standard error at most, so
    that a very busy restaurant keeps its own level.
    """
    begin = F.lit(start).cast("timestamp_ntz")
    made = reservations.where(F.col("createdAt") < begin).select("restaurantId", "reservTime", "createdAt")
    ahead = F.floor(F.date_diff(F.col("reservTime").cast("date"), F.lit(start)) / 7).cast("int")
    made = made.withColumn("_ahead", ahead)
    past = F.col("_ahead").between(-WEEKS_BEFORE, -1)
    coming = [F.count_if(F.col("_ahead") == h).alias(f"_made{h}") for h in range(WEEKS_AHEAD)]
    each = made.groupBy("restaurantId").agg(F.count_if(past).alias("_n"), *coming)

    # Days between a booking and the Monday of its week: negative when made during the week.
    lead = F.date_diff(F.date_trunc("week", F.col("reservTime")).cast("date"), F.col("createdAt").cast("date"))
    shares = made.where(past).agg(*[F.coalesce(F.avg((lead > 7 * h).cast("double")), F.lit(0.0)).alias(f"_share{h}") for h in range(WEEKS_AHEAD)])
    # The busiest twentieth would hide how alike the others are.  Chance alone spreads counts by their mean.
    usual = each.agg(F.percentile_approx("_n", 0.95).alias("_cap"))
    spread = each.join(F.broadcast(usual), F.col("_n") <= F.col("_cap")).agg(
        F.avg("_n").alias("_mean"), F.coalesce(F.var_samp("_n"), F.lit(0.0)).alias("_var"))
    weight = F.when(F.col("_var") > F.col("_mean"), 1 - F.col("_mean") / F.col("_var")).otherwise(0.0)
    known = each.join(F.broadcast(shares.join(spread)))  # one row
    error = F.sqrt(F.col("_n") + 1)
    level = F.greatest(F.col("_n") - error, F.least(F.col("_n") + error, F.col("_mean") + weight * (F.col("_n") - F.col("_mean"))), F.lit(0.0))
    weeks = F.array(*[F.struct(F.lit(start + dt.timedelta(weeks=h)).alias("week"),
                               (F.col(f"_made{h}") + (1 - F.col(f"_share{h}")) * level / WEEKS_BEFORE).alias("bookings")) for h in range(WEEKS_AHEAD)])
    return known.select("restaurantId", F.inline(weeks))
