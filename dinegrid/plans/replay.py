"""Order and face calls replayed in the order in which they happened.

Each call sees what earlier calls left.  No call is run on its own, though: whether a
user is enrolled depends only on the last upload or erasure before, so every face and
every gallery entry gets the interval in which it is valid, and a check-in is matched with
the entries that are valid at its time.  Bookings exist from their call's time on.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinegrid.functions.urls import PHOTO_BASE_URL, photo_url
from dinegrid.operators.sequence import indexed, with_neighbour
from dinegrid.operators.similarity import best_matches
from dinegrid.plans import faces, orders

CALL_COLUMNS = ["requestId", "action", "status", "userId", "eligible", "markedId", "markedRequestId"]


class Replay(NamedTuple):
    """The outcome of every face call, and the tables as the last call leaves them."""

    calls: DataFrame
    face: DataFrame
    gallery: DataFrame
    reservations: DataFrame
    order_detail: DataFrame
    rejected: DataFrame


def _entry_order(request_id: Column) -> Column:
    """Text that sorts new gallery entries by their call, after all that were stored before."""
    return F.concat(F.lit("1"), F.lpad((request_id.cast("decimal(20,0)") + F.lit(Decimal(1 << 63))).cast("string"), 21, "0"))


def timeline(face_requests: DataFrame) -> DataFrame:
    """Distinct face calls with ``at``, their place by time and then by requestId."""
    calls = face_requests.where(F.col("action").isin("search", "index", "delete")).dropDuplicates(["requestId"])
    return indexed(calls, ["ts", "requestId"]).withColumn("at", F.col("_gidx")).drop("_gidx", "_pid").checkpoint(eager=True)


def judge_enrolments(calls: DataFrame, face: DataFrame) -> DataFrame:
    """Uploads and erasures with ``status`` and ``next_at``, the user's next erasure.

    A usable upload leaves its user enrolled, whether it was accepted or not needed, and an
    erasure leaves them without a face, so the last of these decides what a call finds.
    """
    image = F.col("contentType").contains("image")
    usable = (F.col("action") == "index") & image & F.col("embedding").isNotNull()
    erasure = F.col("action") == "delete"
    known = indexed(calls.where((F.col("action") != "search") & F.col("userId").isNotNull()), ["userId", "at"])
    known = with_neighbour(known, "userId", usable | erasure, ["action"])
    known = with_neighbour(known, "userId", erasure, ["at"], ahead=True)
    stored = face.select("userId").distinct().withColumn("_stored", F.lit(True))
    enrolled = F.coalesce(F.col("last_action") == "index", F.col("_stored"), F.lit(False))
    upload = (F.when(F.col("contentType").isNull(), "no_photo").when(~image, "not_image").when(enrolled, "already_enrolled")
              .when(F.col("embedding").isNull(), "no_face").otherwise("ok"))
    judged = known.join(stored, "userId", "left").withColumn("status", F.when(erasure, F.when(enrolled, "ok").otherwise("not_enrolled")).otherwise(upload))
    columns = ["requestId", "ts", "at", "action", "userId", "embedding", "status", "next_at"]
    nobody = calls.where((F.col("action") != "search") & F.col("userId").isNull())
    return judged.select(*columns).union(nobody.select(*columns[:6], F.lit("no_user"), F.lit(None).cast("long")))


def replay_calls(order_requests: DataFrame, face_requests: DataFrame, face: DataFrame, gallery: DataFrame, users: DataFrame,
                 reservations: DataFrame, order_detail: DataFrame, threshold: float = faces.MATCH_THRESHOLD,
                 grace_minutes: int = faces.GRACE_MINUTES, base: str = PHOTO_BASE_URL) -> Replay:
    """All calls by time; at equal times orders come first, then smaller requestIds.

    ``calls`` has a row for each face call: CALL_COLUMNS.  ``userId`` is the caller, or whom
    a check-in recognised.  A check-in that finds its guest marks their earliest eligible
    booking, given as ``markedId`` if it was stored before and as ``markedRequestId``, the order
    call that made it, otherwise.  Uploads and erasures without a user change nothing.
    """
    calls = timeline(face_requests)
    judged = judge_enrolments(calls, face).checkpoint(eager=True)

    # Faces and gallery entries with the places in time between which they are valid.
    erased = judged.where("action = 'delete' and status = 'ok'").groupBy("userId").agg(F.min("at").alias("until"))
    first_erased = face.join(erased, "userId", "left")
    owners = (first_erased.where(F.col("faceId").isNotNull()).groupBy("faceId").agg(F.min("userId").alias("owner"), F.min("until").alias("until")))
    stored = gallery.join(owners, "faceId", "left").withColumn("since", F.lit(None).cast("long"))
    fresh = judged.where("action = 'index' and status = 'ok'").select(
        "requestId", "userId", photo_url("userId", base).alias("imgUrl"), faces.new_face_id(faces.MAIN_COLLECTION, F.col("userId"), F.col("requestId")).alias("faceId"),
        "ts", "embedding", F.col("at").alias("since"), F.col("next_at").alias("until"))
    main = stored.where(F.col("collectionId") == faces.MAIN_COLLECTION).dropDuplicates(["faceId"])
    entries = main.select(F.concat(F.lit("0"), "faceId").alias("entry"), "embedding", "since", "until", "owner").union(
        fresh.select(_entry_order(F.col("requestId")), "embedding", "since", "until", "userId")).checkpoint(eager=True)

    searches = calls.where("action = 'search'")
    usable = F.col("contentType").contains("image") & F.col("embedding").isNotNull()
    hits = best_matches(searches.where(usable), entries, probe_id="requestId", entry_id="entry", threshold=threshold,
                        at=F.col("at"), since=F.col("since"), until=F.col("until"))
    known = hits.join(entries.select("entry", F.col("owner").alias("userId")), "entry").join(users.select(F.col("id").alias("userId")), "userId").select("requestId", "userId")
    found = searches.drop("userId").join(known, "requestId", "left")
    status = (F.when(F.col("contentType").isNull(), "no_photo").when(~F.col("contentType").contains("image"), "not_image")
              .when(F.col("embedding").isNull(), "no_face").when(F.col("userId").isNull(), "unregistered").otherwise("ok"))
    found = found.select("requestId", "ts", "restaurantId", "action", status.alias("status"), "userId").checkpoint(eager=True)

    # New bookings have greater ids than stored ones, in the order of their requestIds.
    placed = orders.place_orders(order_requests, reservations).checkpoint(eager=True)
    made = orders.stored_orders(placed)
    bookings = reservations.select("id", "userId", "restaurantId", "reservTime", "createdAt", F.lit(None).cast("long").alias("sourceRequestId")).union(
        made.select("id", "userId", "restaurantId", "reservTime", "createdAt", "sourceRequestId"))
    grace = F.expr(f"INTERVAL {grace_minutes} MINUTES")
    eligible = (found.where("status = 'ok'").select("requestId", "ts", "userId", "restaurantId").join(bookings, ["userId", "restaurantId"])
                .where((F.col("reservTime") >= F.col("ts") - grace) & (F.col("createdAt") <= F.col("ts")))
                .groupBy("requestId").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("reservTime", "id", "sourceRequestId")).alias("_first")))
    answered = found.join(eligible, "requestId", "left").select(
        "requestId", "action", "status", "userId", F.when(F.col("status") == "ok", F.coalesce("_n", F.lit(0))).cast("long").alias("eligible"),
        F.col("_first.id").alias("_booking"), F.col("_first.sourceRequestId").alias("markedRequestId")).checkpoint(eager=True)
    none = F.lit(None).cast("long")
    outcome = answered.select(*CALL_COLUMNS[:5], F.when(F.col("markedRequestId").isNull(), F.col("_booking")).alias("markedId"), "markedRequestId").union(
        judged.select(*CALL_COLUMNS[:4], none, none, none))

    lasting = fresh.where("until is null")
    return Replay(
        outcome,
        first_erased.where("until is null").select("userId", "imgUrl", "faceId").union(lasting.select("userId", "imgUrl", "faceId")),
        stored.where("until is null").select("collectionId", "faceId", "externalImageId", "indexedAt", "embedding").union(lasting.select(
            F.lit(faces.MAIN_COLLECTION), "faceId", F.concat(F.lit("user_"), F.col("userId").cast("string"), F.lit(".jpg")), "ts", "embedding")),
        faces.mark_visited(reservations.select(*orders.RESERVATION_COLUMNS).union(made.select(*orders.RESERVATION_COLUMNS)), answered.select(F.col("_booking").alias("markedId"))),
        order_detail.select("orderId", "menuId", "count").union(orders.stored_order_lines(placed)),
        placed.where("status != 'ok'").select("requestId", "status", "body"))
