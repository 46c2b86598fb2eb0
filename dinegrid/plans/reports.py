"""Reporting jobs over bookings, menus, reviews, listings and accounts.

All are grouped aggregates or per-group rankings.  Aggregates run partially on the
map side, so a restaurant or user holding a large share of rows adds one partial row
per map task, not a hot reducer; rankings with a fixed depth use a literal limit so
Catalyst cuts each group to that depth before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinegrid.functions.timefmt import wall_micros, wall_time
from dinegrid.functions.stats import mean_half_up_4
from dinegrid.functions.text import normalized_email
from dinegrid.operators.ranking import top_per_group
from dinegrid.plans.discovery import restaurant_ratings, search_terms

UNKNOWN_PRICE = -1
# The data snapshot: bookings before it are in the past.
SNAPSHOT = dt.datetime(2024, 11, 1)
SLOT_SECONDS = 30 * 60


def _priced(c: str = "priceSum") -> Column:
    return F.when(F.col(c) != UNKNOWN_PRICE, F.col(c))


def daily_reservations(reservations: DataFrame) -> DataFrame:
    r = reservations.withColumn("day", F.to_date("reservTime"))
    return r.groupBy("restaurantId", "day").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(F.sum(F.col("people").cast("long")), F.lit(0)).alias("guests"),
        F.count(F.when(F.col("isVisited") == 1, F.lit(1))).alias("visited"),
        F.coalesce(F.sum(_priced()), F.lit(0)).cast("long").alias("revenue"),
        F.count(F.when(F.col("priceSum") == UNKNOWN_PRICE, F.lit(1))).alias("unpriced"))


def no_show_rates(reservations: DataFrame, snapshot: dt.datetime = SNAPSHOT) -> DataFrame:
    past = reservations.where(F.col("reservTime") < F.lit(snapshot).cast("timestamp_ntz"))
    g = past.groupBy("restaurantId").agg(
        F.count(F.lit(1)).alias("past"),
        F.count(F.when(F.col("isVisited") == 0, F.lit(1))).alias("noShows"))
    return g.withColumn("rate", F.col("noShows") / F.col("past"))


def revenue_by_month(reservations: DataFrame) -> DataFrame:
    r = reservations.withColumn("month", F.trunc(F.to_date("reservTime"), "month"))
    return r.groupBy("restaurantId", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(_priced()), F.lit(0)).cast("long").alias("revenue"),
        F.count(F.when(F.col("priceSum") == UNKNOWN_PRICE, F.lit(1))).alias("unpricedOrders"),
        F.coalesce(F.sum(F.when(F.col("isVisited") == 1, _priced())), F.lit(0)).cast("long")
        .alias("visitedRevenue"))


def peak_slots(reservations: DataFrame) -> DataFrame:
    """Busiest 30-minute slot per restaurant by guests (ties to the earliest slot)."""
    secs = wall_micros("reservTime") / F.lit(1_000_000)
    slot = wall_time(F.floor(secs / SLOT_SECONDS) * SLOT_SECONDS)
    per = reservations.withColumn("slot", slot).groupBy("restaurantId", "slot").agg(
        F.coalesce(F.sum(F.col("people").cast("long")), F.lit(0)).alias("guests"),
        F.count(F.lit(1)).alias("bookings"))
    best = per.groupBy("restaurantId").agg(
        F.max_by(F.struct("slot", "guests", "bookings"),
                 F.struct(F.col("guests"), F.lit(0) - wall_micros("slot")))
        .alias("b"))
    return best.select("restaurantId", "b.slot", "b.guests", "b.bookings")


def user_order_summary(reservations: DataFrame, snapshot: dt.datetime = SNAPSHOT) -> DataFrame:
    snap = F.lit(snapshot).cast("timestamp_ntz")
    return reservations.groupBy("userId").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("isVisited") == 1, F.lit(1))).alias("visits"),
        F.countDistinct("restaurantId").alias("restaurants"),
        F.coalesce(F.sum(_priced()), F.lit(0)).cast("long").alias("spend"),
        F.min("createdAt").alias("firstBooking"),
        F.max("createdAt").alias("lastBooking"),
        F.min(F.when(F.col("reservTime") >= snap, F.col("reservTime"))).alias("nextReservation"))


def lead_time_profile(reservations: DataFrame) -> DataFrame:
    micros = (wall_micros("reservTime")
              - wall_micros("createdAt"))
    minutes = micros / F.lit(60_000_000.0)
    bucket = (F.when(minutes < 1440, F.lit("same_day")).when(minutes < 4320, F.lit("1_3_days"))
              .when(minutes < 10080, F.lit("4_7_days")).otherwise(F.lit("later")))
    return (reservations.withColumn("bucket", bucket).groupBy("restaurantId", "bucket")
            .agg(F.count(F.lit(1)).alias("bookings")))


def menu_popularity(order_detail: DataFrame, menu: DataFrame) -> DataFrame:
    per = order_detail.groupBy("menuId").agg(
        F.countDistinct("orderId").alias("orders"), F.sum(F.col("count").cast("long")).alias("units"))
    m = menu.select(F.col("id").alias("menuId"), "restaurantId", "menuName")
    j = per.join(m, "menuId")
    w = Window.partitionBy("restaurantId").orderBy(F.desc("units"), F.asc("menuId"))
    return j.select("restaurantId", "menuId", "menuName", "orders", "units",
                    F.row_number().over(w).cast("int").alias("rank"))


def menu_price_audit(menu: DataFrame) -> DataFrame:
    usable = F.when(F.col("price") >= 0, F.col("price"))
    return menu.groupBy("restaurantId").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("price") == UNKNOWN_PRICE, F.lit(1))).alias("unpriced"),
        F.count(F.when((F.col("price") < 0) & (F.col("price") != UNKNOWN_PRICE), F.lit(1))).alias("otherNegative"),
        F.count(F.when(F.col("price") == 0, F.lit(1))).alias("zero"),
        F.min(usable).alias("minPrice"), F.max(usable).alias("maxPrice"))


def restaurant_geo_audit(restaurant: DataFrame) -> DataFrame:
    lat, lng = F.col("latitude"), F.col("longitude")
    problem = (F.when(lat.isNull() | lng.isNull(), F.lit("missing"))
               .when((lat == 0) & (lng == 0), F.lit("zero"))
               .when((F.abs(lat) > 90) | (F.abs(lng) > 180), F.lit("out_of_range")))
    return (restaurant.select("id", "name", "latitude", "longitude", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def category_stats(restaurant: DataFrame, review: DataFrame) -> DataFrame:
    per = review.groupBy("restaurantId").agg(
        F.count(F.lit(1)).alias("_n"), F.count("rating").alias("_rn"),
        F.sum(F.col("rating").cast("long")).alias("_rs"))
    j = restaurant.select("id", "category").join(per, restaurant["id"] == per["restaurantId"], "left")
    g = j.groupBy("category").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.count("_n").alias("reviewed"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("reviews"),
        F.coalesce(F.sum("_rn"), F.lit(0)).alias("_rn"),
        F.coalesce(F.sum("_rs"), F.lit(0)).alias("_rs"))
    return g.select("category", "restaurants", "reviewed", "reviews",
                    F.when(F.col("_rn") > 0, mean_half_up_4("_rs", "_rn")).alias("avgRating"))


def city_leaderboard(restaurant: DataFrame, review: DataFrame, top: int = 10) -> DataFrame:
    rated = restaurant_ratings(restaurant, review)
    ranked = top_per_group(rated, ["locCity"], [F.desc("avg"), F.desc("cnt"), F.asc("id")], top)
    return ranked.select("locCity", F.col("rank").cast("int").alias("rank"), "id", "name", "cnt", "avg")


def restaurant_density_grid(restaurant: DataFrame, review: DataFrame) -> DataFrame:
    r = (restaurant.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
         .select("id", "category",
                 F.floor(F.col("latitude") * 100).cast("int").alias("latCell"),
                 F.floor(F.col("longitude") * 100).cast("int").alias("lngCell")))
    per = review.groupBy("restaurantId").agg(F.count(F.lit(1)).alias("_n"))
    j = r.join(per, r["id"] == per["restaurantId"], "left")
    return j.groupBy("latCell", "lngCell").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.countDistinct("category").alias("categories"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("reviews"))


def duplicate_accounts(users: DataFrame) -> DataFrame:
    u = users.withColumn("email", normalized_email("email"))
    g = u.groupBy("email").agg(F.array_sort(F.collect_list("id")).alias("ids"),
                               F.count(F.lit(1)).alias("count"))
    return g.where(F.col("count") >= 2)


def dangling_references(t) -> DataFrame:
    """For each referencing column: references, unmatched rows and distinct unmatched values."""
    def check(name: str, refs: DataFrame, col: str, target: DataFrame, key: str) -> DataFrame:
        v = refs.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
        keys = target.select(F.col(key).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        flagged = v.join(keys.withColumn("_hit", F.lit(True)), "_v", "left")
        miss = F.col("_hit").isNull()
        return flagged.agg(F.lit(name).alias("check"), F.count(F.lit(1)).alias("total"),
                           F.count(F.when(miss, F.lit(1))).alias("rows"),
                           F.countDistinct(F.when(miss, F.col("_v"))).alias("distinctValues"))
    main = t.gallery.where(F.col("collectionId") == "guests-main")
    parts = [
        check("review.restaurantId", t.review, "restaurantId", t.restaurant, "id"),
        check("menu.restaurantId", t.menu, "restaurantId", t.restaurant, "id"),
        check("reservations.restaurantId", t.reservations, "restaurantId", t.restaurant, "id"),
        check("reservations.userId", t.reservations, "userId", t.users, "id"),
        check("face.userId", t.face, "userId", t.users, "id"),
        check("order_detail.orderId", t.order_detail, "orderId", t.reservations, "id"),
        check("order_detail.menuId", t.order_detail, "menuId", t.menu, "id"),
        check("gallery.faceId", main, "faceId", t.face, "faceId"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def double_bookings(reservations: DataFrame, hours: int = 2) -> DataFrame:
    """Pairs of one user's bookings at different restaurants whose 2-hour spans overlap.

    Overlapping spans start less than ``hours`` apart, so each booking is joined only
    to the same user's bookings in its own and the two neighbouring time buckets of
    that width: an equi-join on (userId, bucket) instead of all pairs of a user's
    bookings, which also splits a very active user across many keys.
    """
    width = hours * 3600
    secs = wall_micros("reservTime") / F.lit(1_000_000)
    r = reservations.select("id", "userId", "restaurantId", "reservTime",
                            F.floor(secs / width).cast("long").alias("_b"))
    a = r.select(*[F.col(c).alias(f"{c}1") for c in ("id", "userId", "restaurantId", "reservTime")],
                 F.col("_b"))
    b = (r.withColumn("_b", F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)))
         .select(*[F.col(c).alias(f"{c}2") for c in ("id", "userId", "restaurantId", "reservTime")],
                 F.col("_b")))
    j = a.join(b, (a["_b"] == b["_b"]) & (F.col("userId1") == F.col("userId2")))
    diff = (wall_micros("reservTime2")
            - wall_micros("reservTime1"))
    limit = F.lit(width * 1_000_000)
    j = j.where((F.col("id1") < F.col("id2")) & (F.col("restaurantId1") != F.col("restaurantId2"))
                & (F.abs(diff) < limit))
    return j.select(F.col("userId1").alias("userId"), "id1", "id2", "restaurantId1", "restaurantId2",
                    F.floor(F.abs(diff) / F.lit(60_000_000)).cast("long").alias("gapMinutes"))


def signup_cohorts(users: DataFrame, reservations: DataFrame, days: int = 30) -> DataFrame:
    u = users.select("id", "createdAt", F.trunc(F.to_date("createdAt"), "month").alias("cohort"))
    r = reservations.select(F.col("userId").alias("id"), F.col("createdAt").alias("_rc"))
    j = u.join(r, "id", "left")
    within = (F.col("_rc") >= F.col("createdAt")) & (F.col("_rc") <= F.col("createdAt") + F.expr(f"INTERVAL {days} DAYS"))
    per = j.groupBy("id", "cohort").agg(F.max(F.when(within, 1).otherwise(0)).alias("_30"),
                                         F.max(F.when(F.col("_rc").isNotNull(), 1).otherwise(0)).alias("_ever"))
    return per.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"),
                                      F.sum("_30").cast("long").alias("booked30"),
                                      F.sum("_ever").cast("long").alias("bookedEver"))


def keyword_demand(searches: DataFrame, top: int = 100) -> DataFrame:
    t = search_terms(searches).join(searches.dropDuplicates(["requestId"]).select("requestId", "jti"), "requestId")
    per = (t.select("requestId", "jti", F.explode("terms").alias("term"))
           .groupBy("term").agg(F.count(F.lit(1)).alias("searches"),
                                F.count(F.when(F.col("jti").isNull(), F.lit(1))).alias("anonymous")))
    w = Window.orderBy(F.desc("searches"), F.asc("term"))
    # The ranking window has no partition key: the global top-k runs as per-partition
    # top-k followed by one small merge.
    top_rows = per.orderBy(F.desc("searches"), F.asc("term")).limit(top)
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "term", "searches", "anonymous")


def search_sessions(searches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each token's calls, split at gaps of more than ``gap_minutes``.

    Calls are put in one global (jti, ts, requestId) order; a call opens a session when
    the previous call in that order belongs to another token or lies more than the gap
    before it.  The running count of openings numbers the sessions.  No step gathers
    one token's calls into a single task.
    """
    from dinegrid.operators.sequence import indexed, running_sum, with_previous
    s = searches.dropDuplicates(["requestId"]).where(F.col("jti").isNotNull()).select(
        "requestId", "jti", "ts", "keyword")
    ix = with_previous(indexed(s, ["jti", "ts", "requestId"]), "jti", ["ts"])
    gap = wall_micros("ts") - wall_micros("prev_ts")
    opens = F.when(F.col("prev_ts").isNull() | (gap > F.lit(gap_minutes * 60_000_000)), 1).otherwise(0)
    s = running_sum(ix, opens, "_sid")
    kw = F.regexp_replace(F.col("keyword"), r"^\s+|\s+$", "")
    s = s.withColumn("_kw", F.when(kw != "", kw))
    return s.groupBy("_sid").agg(
        F.first("jti").alias("jti"), F.min("ts").alias("sessionStart"), F.max("ts").alias("sessionEnd"),
        F.count(F.lit(1)).alias("searches"),
        F.array_sort(F.collect_set("_kw")).alias("keywords")).drop("_sid")


def menu_item_trends(order_detail: DataFrame, reservations: DataFrame, menu: DataFrame) -> DataFrame:
    """Weekly units ordered per menu item, with the change against the calendar week
    before (a week without orders counts as 0).

    Lines are first summed per (item, week) - a partial aggregate, so a best-selling
    item is one row per week and map task - and the previous week is found with an
    equi-join on (menuId, week - 7 days), not a per-item window.
    Columns: restaurantId, menuId, menuName, week (Monday), units, orders, prevUnits, change.
    """
    booked = reservations.select(F.col("id").alias("orderId"), F.to_date("reservTime").alias("_day"))
    lines = order_detail.join(booked, "orderId")
    weekly = (lines.groupBy("menuId", F.to_date(F.date_trunc("week", F.col("_day"))).alias("week"))
              .agg(F.sum(F.col("count").cast("long")).alias("units"), F.countDistinct("orderId").alias("orders")))
    prev = weekly.select("menuId", F.date_add("week", 7).alias("week"), F.col("units").alias("prevUnits"))
    items = menu.select(F.col("id").alias("menuId"), "restaurantId", "menuName")
    out = weekly.join(prev, ["menuId", "week"], "left").join(items, "menuId")
    prev_units = F.coalesce(F.col("prevUnits"), F.lit(0)).cast("long")
    return out.select("restaurantId", "menuId", "menuName", "week", "units", "orders",
                      prev_units.alias("prevUnits"), (F.col("units") - prev_units).alias("change"))
