"""Face gallery upkeep and check-in.

The gallery is a table of (collectionId, faceId, externalImageId, indexedAt, embedding);
the ``face`` table maps accounts to their enrolled face.  Check-in recognises the
person in a photo by the most similar main-gallery entry at or above a threshold,
finds their eligible reservations at that restaurant and marks the earliest visited.
Enrolment and erasure are judged per call in arrival order; the ordering rules only
need per-user minima, computed by grouped aggregates (partial before the shuffle)
rather than per-user windows, so a user with very many calls never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinegrid.functions.timefmt import wall_micros
from dinegrid.functions.urls import PHOTO_BASE_URL, photo_key, photo_key_for_user, photo_url
from dinegrid.operators.similarity import best_matches, similar_pairs
from dinegrid.session import checkpoint_root

MAIN_COLLECTION = "guests-main"
MATCH_THRESHOLD = 95.0
GRACE_MINUTES = 30


def _has_photo() -> Column:
    return F.col("contentType").isNotNull()


def _is_image() -> Column:
    return F.col("contentType").contains("image")


def _calls(face_requests: DataFrame, action: str) -> DataFrame:
    return face_requests.where(F.col("action") == action).dropDuplicates(["requestId"])


# ---------------------------------------------------------------- simple views

def photo_keys(face: DataFrame) -> DataFrame:
    return face.select("userId", "imgUrl", photo_key("imgUrl").alias("objectKey"))


def collection_stats(gallery: DataFrame) -> DataFrame:
    return gallery.groupBy("collectionId").agg(
        F.count(F.lit(1)).alias("faceCount"), F.countDistinct("externalImageId").alias("images"),
        F.min("indexedAt").alias("firstIndexed"), F.max("indexedAt").alias("lastIndexed"))


def collection_list(gallery: DataFrame) -> DataFrame:
    ids = gallery.select("collectionId").distinct()
    return ids.agg(F.array_sort(F.collect_list("collectionId")).alias("collectionIds"),
                   F.count(F.lit(1)).alias("count"))


def collection_drop(gallery: DataFrame, collection_id: str) -> DataFrame:
    """The gallery without one collection; the face table is not touched."""
    return gallery.where(F.col("collectionId") != F.lit(collection_id))


def collections_of(gallery: DataFrame) -> DataFrame:
    """The collections visible in the gallery, each created when its first entry was indexed."""
    return gallery.groupBy("collectionId").agg(F.min("indexedAt").alias("createdAt"))


def collection_create(collections: DataFrame, names: DataFrame, created_at: Column) -> DataFrame:
    """The collections table with the named collections added unless they already exist.

    ``collections`` is (collectionId, createdAt); ``names`` has a collectionId column.
    Returns the new version of the table with a ``created`` flag on each row.
    """
    new = (names.select("collectionId").distinct()
           .join(collections.select("collectionId"), "collectionId", "left_anti")
           .select("collectionId", created_at.alias("createdAt"), F.lit(True).alias("created")))
    return collections.select("collectionId", "createdAt", F.lit(False).alias("created")).unionByName(new)


def face_audit(face: DataFrame, gallery: DataFrame, base: str = PHOTO_BASE_URL) -> DataFrame:
    """Findings between the face table and the main gallery: (kind, userId, faceId)."""
    main_ids = gallery.where(F.col("collectionId") == MAIN_COLLECTION).select("faceId").distinct()
    face_ids = face.where(F.col("faceId").isNotNull()).select("faceId").distinct()
    no_gallery = (face.where(F.col("faceId").isNotNull()).join(main_ids, "faceId", "left_anti")
                  .select(F.lit("no_gallery").alias("kind"), "userId", "faceId"))
    orphan = (gallery.where(F.col("collectionId") == MAIN_COLLECTION).join(face_ids, "faceId", "left_anti")
              .select(F.lit("orphan_entry").alias("kind"), F.lit(None).cast("long").alias("userId"), "faceId"))
    mismatch = (face.where(F.col("imgUrl") != photo_url("userId", base))
                .select(F.lit("url_mismatch").alias("kind"), "userId", "faceId"))
    multiple = (face.groupBy("userId").count().where(F.col("count") > 1)
                .select(F.lit("multiple_faces").alias("kind"), "userId", F.lit(None).cast("string").alias("faceId")))
    null_id = face.where(F.col("faceId").isNull()).select(F.lit("null_face_id").alias("kind"), "userId", "faceId")
    return no_gallery.unionByName(orphan).unionByName(mismatch).unionByName(multiple).unionByName(null_id)


def duplicate_faces(gallery: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Pairs of entries of one collection at similarity >= threshold."""
    g = gallery.dropDuplicates(["faceId"])
    pairs = similar_pairs(g, entry_id="faceId", threshold=threshold, group="collectionId")
    ext = g.select("faceId", "externalImageId")
    return (pairs.join(ext.select(F.col("faceId").alias("id1"), F.col("externalImageId").alias("externalImageId1")), "id1")
            .join(ext.select(F.col("faceId").alias("id2"), F.col("externalImageId").alias("externalImageId2")), "id2")
            .select("collectionId", F.col("id1").alias("faceId1"), F.col("id2").alias("faceId2"),
                    "externalImageId1", "externalImageId2", "similarity"))


def face_clusters(gallery: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Persons as connected components of entries linked at similarity >= threshold."""
    from dinegrid.operators.graph import connected_components
    g = gallery.dropDuplicates(["faceId"])
    pairs = similar_pairs(g, entry_id="faceId", threshold=threshold)
    comp = connected_components(g.select(F.col("faceId").alias("v")),
                                pairs.select(F.col("id1").alias("src"), F.col("id2").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (g.select("faceId", "collectionId")
            .join(comp.select(F.col("v").alias("faceId"), F.col("component").alias("personId")), "faceId")
            .join(sizes.withColumnRenamed("component", "personId"), "personId")
            .select("faceId", "collectionId", "personId", "size"))


# ---------------------------------------------------------------- check-in

CHECKIN_COLUMNS = ["requestId", "ts", "restaurantId", "status", "faceId", "similarity", "userId",
                   "nickname", "phone", "orderIds", "markedId"]


def recognise(probes: DataFrame, gallery: DataFrame, face: DataFrame, users: DataFrame,
              threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Probe rows with status (no_photo, not_image, no_face, unregistered or ok), the
    matched faceId and similarity, and the recognised user's id, nickname and phone.

    A matched faceId resolves to the lowest userId among its face rows and then to the
    account; a match without an account is unregistered, keeping faceId and similarity.
    """
    usable = _has_photo() & _is_image() & F.col("embedding").isNotNull()
    main = gallery.where(F.col("collectionId") == MAIN_COLLECTION).dropDuplicates(["faceId"])
    hits = best_matches(probes.where(usable), main, probe_id="requestId", entry_id="faceId",
                        threshold=threshold)
    owner = face.where(F.col("faceId").isNotNull()).groupBy("faceId").agg(F.min("userId").alias("_uid"))
    person = users.select(F.col("id").alias("_uid"), "nickname", "phone", F.lit(True).alias("_exists"))
    # Embeddings stay out of the joins.
    calls = probes.select("requestId", "ts", "restaurantId", "contentType", F.col("embedding").isNull().alias("_faceless"))
    j = (calls.join(hits, "requestId", "left").join(owner, "faceId", "left")
         .join(person, "_uid", "left"))
    found = F.col("_exists").isNotNull()
    status = (F.when(~_has_photo(), F.lit("no_photo")).when(~_is_image(), F.lit("not_image"))
              .when(F.col("_faceless"), F.lit("no_face"))
              .when(F.col("faceId").isNull() | ~found, F.lit("unregistered"))
              .otherwise(F.lit("ok")))
    return j.select("requestId", "ts", "restaurantId", status.alias("status"), "faceId", "similarity",
                    F.when(found, F.col("_uid")).alias("userId"),
                    F.when(found, F.col("nickname")).alias("nickname"),
                    F.when(found, F.col("phone")).alias("phone"))


def eligible_reservations(arrivals: DataFrame, reservations: DataFrame,
                          grace_minutes: int = GRACE_MINUTES) -> DataFrame:
    """(requestId, orderIds, markedId): the arrival's user's bookings at that restaurant
    from ``grace_minutes`` before its ts on (inclusive, no upper bound) and created by
    then, by reservTime then id; markedId is the first.

    A forward as-of join: an equi-join on (userId, restaurantId) with a range filter.
    """
    a = arrivals.select("requestId", "ts", "userId", "restaurantId")
    r = reservations.select(F.col("id").alias("_oid"), "userId", "restaurantId", "reservTime",
                            F.col("createdAt").alias("_created"))
    e = (a.join(r, ["userId", "restaurantId"])
         .where((F.col("reservTime") >= F.col("ts") - F.expr(f"INTERVAL {grace_minutes} MINUTES"))
                & (F.col("_created") <= F.col("ts"))))
    per = e.groupBy("requestId").agg(F.array_sort(F.collect_list(F.struct("reservTime", "_oid"))).alias("_l"))
    return per.select("requestId", F.transform("_l", lambda x: x["_oid"]).alias("orderIds"),
                      F.col("_l")[0]["_oid"].alias("markedId"))


def check_in(face_requests: DataFrame, gallery: DataFrame, face: DataFrame, users: DataFrame,
             reservations: DataFrame, threshold: float = MATCH_THRESHOLD,
             grace_minutes: int = GRACE_MINUTES) -> DataFrame:
    """One row per distinct check-in call (action 'search'), columns CHECKIN_COLUMNS."""
    checkpoint_root(face_requests.sparkSession)
    probes = _calls(face_requests, "search").select("requestId", "ts", "restaurantId", "contentType", "embedding").checkpoint(eager=True)
    rec = recognise(probes, gallery, face, users, threshold)
    elig = eligible_reservations(rec.where(F.col("status") == "ok"), reservations, grace_minutes)
    out = rec.join(elig, "requestId", "left")
    ok = F.col("status") == "ok"
    return out.select(*CHECKIN_COLUMNS[:-2],
                      F.when(ok, F.coalesce(F.col("orderIds"), F.array().cast("array<bigint>"))).alias("orderIds"),
                      F.when(ok, F.col("markedId")).alias("markedId"))


def mark_visited(reservations: DataFrame, marked_ids: DataFrame) -> DataFrame:
    """Reservations with isVisited = 1 for every id in ``marked_ids`` (column markedId)."""
    hits = marked_ids.where(F.col("markedId").isNotNull()).select(F.col("markedId").alias("id")).distinct() \
        .withColumn("_hit", F.lit(True))
    j = reservations.join(hits, "id", "left")
    return j.select(*[F.when(F.col("_hit"), F.lit(1)).otherwise(F.col("isVisited")).cast("int").alias("isVisited")
                      if c == "isVisited" else F.col(c) for c in reservations.columns])


def checkin_funnel(checkins: DataFrame) -> DataFrame:
    c = checkins.withColumn("day", F.to_date("ts"))
    return c.groupBy("restaurantId", "day").agg(
        F.count(F.lit(1)).alias("probes"),
        F.count(F.when(~F.col("status").isin("no_photo", "not_image"), F.lit(1))).alias("photos"),
        F.count("userId").alias("recognised"),
        F.count("markedId").alias("withReservation"),
        F.count(F.when(F.col("status") == "unregistered", F.lit(1))).alias("unregistered"))


def walk_in_checkins(checkins: DataFrame, reservations: DataFrame) -> DataFrame:
    w = checkins.where((F.col("status") == "ok") & (F.size("orderIds") == 0))
    visits = (reservations.where(F.col("isVisited") == 1).groupBy("userId", "restaurantId")
              .agg(F.max("reservTime").alias("lastVisit")))
    return w.join(visits, ["userId", "restaurantId"], "left").select(
        "requestId", "restaurantId", "userId", "ts", "lastVisit")


def early_visit_marks(checkins: DataFrame, reservations: DataFrame, hours: int = 2) -> DataFrame:
    m = checkins.where(F.col("markedId").isNotNull())
    r = reservations.select(F.col("id").alias("markedId"), "reservTime")
    j = m.join(r, "markedId")
    ahead = (wall_micros("reservTime")
             - wall_micros("ts")) / F.lit(3_600_000_000.0)
    return (j.withColumn("hoursAhead", ahead).where(F.col("hoursAhead") > hours)
            .select("requestId", "markedId", "restaurantId", "userId", "ts", "reservTime", "hoursAhead"))


# ---------------------------------------------------------------- enrolment and erasure

def _order_key() -> Column:
    return F.struct("ts", "requestId")


def new_face_id(collection: str, user_id: Column, request_id: Column) -> Column:
    """A UUID-shaped id derived from collection, user and call, so reruns give the same id."""
    h = F.sha2(F.concat_ws("/", F.lit(collection), user_id.cast("string"), request_id.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def enroll_faces(face_requests: DataFrame, face: DataFrame, base: str = PHOTO_BASE_URL) -> DataFrame:
    """One row per distinct enrolment call: (requestId, userId, status, imgUrl, faceId) plus
    ts and embedding for the writes.

    The first usable upload of a user without a face row is ok; later uploads of that
    user are already_enrolled; earlier ones without a face are no_face.  A call without a
    user is no_user.
    """
    calls = _calls(face_requests, "index")
    photo_ok = _has_photo() & _is_image()
    first_ok = (calls.where(photo_ok & F.col("embedding").isNotNull())
                .groupBy("userId").agg(F.min(_order_key()).alias("_first")))
    enrolled = face.select("userId").distinct().withColumn("_has", F.lit(True))
    j = calls.join(first_ok, "userId", "left").join(enrolled, "userId", "left")
    key = _order_key()
    status = (F.when(F.col("userId").isNull(), F.lit("no_user"))
              .when(~_has_photo(), F.lit("no_photo")).when(~_is_image(), F.lit("not_image"))
              .when(F.col("_has").isNotNull(), F.lit("already_enrolled"))
              .when(F.col("_first").isNotNull() & (key > F.col("_first")), F.lit("already_enrolled"))
              .when(F.col("embedding").isNull(), F.lit("no_face"))
              .otherwise(F.lit("ok")))
    j = j.withColumn("status", status)
    ok = F.col("status") == "ok"
    return j.select("requestId", "userId", "status",
                    F.when(ok, photo_url("userId", base)).alias("imgUrl"),
                    F.when(ok, new_face_id(MAIN_COLLECTION, F.col("userId"), F.col("requestId"))).alias("faceId"),
                    "ts", "contentType", "embedding")


ENROLL_COLUMNS = ["requestId", "userId", "status", "imgUrl", "faceId"]


def enrolment_rows(enrolled: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(face rows, gallery rows, photo rows) to append for the accepted enrolments."""
    ok = enrolled.where(F.col("status") == "ok")
    face_rows = ok.select("userId", "imgUrl", "faceId")
    gallery_rows = ok.select(F.lit(MAIN_COLLECTION).alias("collectionId"), "faceId",
                             F.concat(F.lit("user_"), F.col("userId").cast("string"), F.lit(".jpg"))
                             .alias("externalImageId"), F.col("ts").alias("indexedAt"), "embedding")
    photo_rows = ok.select(photo_key("imgUrl").alias("objectKey"), "contentType", "userId", "ts")
    return face_rows, gallery_rows, photo_rows


def enrolment_photos(enrolled: DataFrame, content_type: str = "image/jpg") -> DataFrame:
    """(objectKey, userId, requestId, contentType, content) of the accepted enrolments, which have
    their photo's bytes as ``content``.  A user has one key, whatever type was uploaded."""
    return enrolled.where(F.col("status") == "ok").select(
        photo_key_for_user("userId").alias("objectKey"), "userId", "requestId", F.lit(content_type).alias("contentType"), "content")


def photo_upsert(photos: DataFrame, uploads: DataFrame) -> DataFrame:
    """The photo store with each upload stored under its key, replacing an older
    object with the same key: an anti join on objectKey, then a union."""
    return photos.join(uploads.select("objectKey"), "objectKey", "left_anti").unionByName(
        uploads.select(*photos.columns))


def erase_faces(face_requests: DataFrame, face: DataFrame) -> DataFrame:
    """One row per distinct erasure call: (requestId, userId, status, faceIds, objectKeys).

    The first call of a user with face rows is ok and takes all of them; every other
    call is not_enrolled.
    """
    calls = _calls(face_requests, "delete")
    first = calls.groupBy("userId").agg(F.min(_order_key()).alias("_first"))
    per_user = face.groupBy("userId").agg(
        F.array_sort(F.collect_list("faceId")).alias("_ids"),
        F.array_sort(F.collect_list(photo_key("imgUrl"))).alias("_keys"))
    j = calls.join(first, "userId", "left").join(per_user, "userId", "left")
    ok = F.col("_ids").isNotNull() & (_order_key() == F.col("_first"))
    return j.select("requestId", "userId",
                    F.when(ok, F.lit("ok")).otherwise(F.lit("not_enrolled")).alias("status"),
                    F.when(ok, F.col("_ids")).alias("faceIds"),
                    F.when(ok, F.col("_keys")).alias("objectKeys"))


def erased_tables(erasures: DataFrame, face: DataFrame, gallery: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New versions of ``face`` and ``gallery`` without the erased users' rows."""
    ok = erasures.where(F.col("status") == "ok")
    users = ok.select("userId").distinct()
    ids = ok.select(F.explode("faceIds").alias("faceId")).distinct()
    return face.join(users, "userId", "left_anti"), gallery.join(ids, "faceId", "left_anti")
