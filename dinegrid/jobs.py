"""Every job of the library as a function of (spark, root): ``root`` is the folder
holding the service's tables as ``<name>.parquet``.

Jobs that store results write below ``spark.checkpoint.dir`` (a shared folder that
every executor can reach) and return what they wrote, read back.  New versions of the
service's tables lie in a folder named after their input, so a rerun adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinegrid.plans import accounts, conversion, demand, discovery, estimates, faces, forecast, identity, learning, networks, orders, places, replay, reports
from dinegrid.session import checkpoint_root, fresh_dir
from dinegrid.sources.results import input_version, stored_once
from dinegrid.sources.tables import Tables

# Collection whose entries are dropped by the collection_drop job.
DROPPED_COLLECTION = "guests-2023"
# Collections the collection_create job asks for (one new, one existing).
REQUESTED_COLLECTIONS = ("guests-2025", "guests-main")
# Setting that holds the application secret mixed into password hashes.
SECRET_SETTING = "spark.dinegrid.passwordSecret"


def _secret(spark: SparkSession) -> str:
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        raise RuntimeError(f"set {SECRET_SETTING} to the application's password secret")
    return secret


def _calls(t: Tables) -> dict[str, DataFrame]:
    return {"order_requests": t.order_requests, "searches": t.searches, "face_requests": t.face_requests}


# ---------------------------------------------------------------- discovery

def validate_searches(spark, root):
    return discovery.validate_searches(Tables(spark, root).searches).drop("ts", "jti")


def keyword_terms(spark, root):
    return discovery.search_terms(Tables(spark, root).searches)


def keyword_matches(spark, root):
    t = Tables(spark, root)
    return discovery.keyword_matches(t.searches, t.restaurant)


def keyword_index(spark, root):
    out = fresh_dir(spark, "keyword_index")
    discovery.keyword_index(Tables(spark, root).restaurant).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def review_stats(spark, root):
    return discovery.review_stats(Tables(spark, root).review)


def restaurant_ratings(spark, root):
    t = Tables(spark, root)
    return discovery.restaurant_ratings(t.restaurant, t.review)


def restaurant_details(spark, root):
    t = Tables(spark, root)
    return discovery.restaurant_details(t.reservations, t.restaurant, t.review)


def nearest_restaurants(spark, root):
    t = Tables(spark, root)
    return discovery.nearest_restaurants(t.searches, t.restaurant)


def search_restaurants(spark, root):
    t = Tables(spark, root)
    return discovery.search_restaurants(t.searches, t.restaurant, t.review)


def menu_pages(spark, root):
    return discovery.menu_pages(Tables(spark, root).menu)


def search_impressions(spark, root):
    return discovery.search_impressions(search_restaurants(spark, root))


def zero_result_searches(spark, root):
    t = Tables(spark, root)
    return discovery.zero_result_searches(t.searches, t.restaurant)


def unmet_demand(spark, root):
    t = Tables(spark, root)
    return demand.unmet_demand(t.searches, t.restaurant)


def menu_pairs(spark, root):
    t = Tables(spark, root)
    return demand.menu_pairs(t.order_detail, t.menu)


def verified_ratings(spark, root):
    t = Tables(spark, root)
    return demand.verified_ratings(t.review, t.reservations)


def _orders_after_search(t: Tables) -> DataFrame:
    return conversion.accepted_orders(t.order_requests, t.search_orders)


def _stored_answers(spark, root) -> DataFrame:
    """Every search page, worked out once for these tables."""
    out = _stored(spark, root, "search_pages", ["searches", "restaurant", "review"],
                  lambda folder: search_restaurants(spark, root).select("requestId", "rank", "id", "cnt", "avg", "distance").write.parquet(f"{folder}/pages"))
    return spark.read.parquet(f"{out}/pages")


def search_conversion(spark, root):
    t = Tables(spark, root)
    return conversion.search_conversion(_stored_answers(spark, root), t.searches, _orders_after_search(t))


def search_ranking(spark, root):
    t = Tables(spark, root)
    return conversion.search_ranking(_stored_answers(spark, root), t.searches, _orders_after_search(t))


def json_export(spark, root):
    out = fresh_dir(spark, "json_export")
    docs = discovery.search_json(search_restaurants(spark, root))
    docs.write.mode("overwrite").parquet(f"{out}/docs")
    stored = spark.read.parquet(f"{out}/docs")
    discovery.write_json_lines(stored, f"{out}/json")
    return stored


# ---------------------------------------------------------------- orders

def parse_order_bodies(spark, root):
    return orders.parse_order_bodies(Tables(spark, root).order_requests)


def order_totals(spark, root):
    return orders.order_totals(orders.parse_order_bodies(Tables(spark, root).order_requests))


def _stored(spark, root, job, tables, write, *settings):
    """What ``write`` leaves for these tables as they are now, from this run or an earlier one."""
    return stored_once(spark, job, input_version(spark, root, tables, *settings), write)


def place_orders(spark, root):
    t = Tables(spark, root)
    out = _stored(spark, root, "place_orders", ["order_requests", "reservations"],
                  lambda folder: orders.commit_orders(orders.place_orders(t.order_requests, t.reservations), folder))
    return orders.read_committed(spark, out).select(*orders.PLACED_COLUMNS)


def order_detail_merge(spark, root):
    """Stored order lines and those of new orders; the new order headers are stored with them."""
    t = Tables(spark, root)

    def write(folder: str) -> None:
        orders.commit_orders(orders.place_orders(t.order_requests, t.reservations), folder)
        placed = orders.read_committed(spark, folder)
        reservations = t.reservations.withColumn("sourceRequestId", F.lit(None).cast("long"))
        reservations.unionByName(orders.stored_orders(placed)).write.parquet(f"{folder}/reservations")
        orders.merge_order_lines(t.order_detail, placed).write.parquet(f"{folder}/order_detail")

    return spark.read.parquet(_stored(spark, root, "order_detail_merge", ["order_requests", "reservations", "order_detail"], write) + "/order_detail")


def order_history(spark, root):
    t = Tables(spark, root)
    return orders.order_history(t.reservations, t.order_detail, t.menu, t.restaurant)


def order_details(spark, root):
    t = Tables(spark, root)
    return orders.order_details(t.reservations, t.order_detail, t.menu)


def order_lines_current(spark, root):
    t = Tables(spark, root)
    return orders.order_lines_current(t.order_detail, t.menu)


def order_price_drift(spark, root):
    t = Tables(spark, root)
    return orders.order_price_drift(t.reservations, t.order_detail, t.menu)


def iso_timestamps(spark, root):
    return orders.iso_timestamps(Tables(spark, root).reservations)


def reservation_archive(spark, root):
    t = Tables(spark, root)
    out = _stored(spark, root, "reservation_archive", ["reservations", "order_detail"],
                  lambda folder: orders.write_archive(*orders.reservation_archive(t.reservations, t.order_detail), folder))
    return orders.read_archive(spark, out)


def reservation_merge(spark, root):
    t = Tables(spark, root)
    out = fresh_dir(spark, "reservation_merge")
    ci = faces.check_in(t.face_requests, t.gallery, t.face, t.users, t.reservations)
    placed = orders.place_orders(t.order_requests, t.reservations)
    merged = orders.merge_reservations(t.reservations, ci, placed)
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reports

def daily_reservations(spark, root):
    return reports.daily_reservations(Tables(spark, root).reservations)


def no_show_rates(spark, root):
    return reports.no_show_rates(Tables(spark, root).reservations)


def revenue_by_month(spark, root):
    return reports.revenue_by_month(Tables(spark, root).reservations)


def peak_slots(spark, root):
    return reports.peak_slots(Tables(spark, root).reservations)


def user_order_summary(spark, root):
    return reports.user_order_summary(Tables(spark, root).reservations)


def lead_time_profile(spark, root):
    return reports.lead_time_profile(Tables(spark, root).reservations)


def menu_popularity(spark, root):
    t = Tables(spark, root)
    return reports.menu_popularity(t.order_detail, t.menu)


def menu_item_trends(spark, root):
    t = Tables(spark, root)
    return reports.menu_item_trends(t.order_detail, t.reservations, t.menu)


def menu_price_audit(spark, root):
    return reports.menu_price_audit(Tables(spark, root).menu)


def restaurant_geo_audit(spark, root):
    return reports.restaurant_geo_audit(Tables(spark, root).restaurant)


def category_stats(spark, root):
    t = Tables(spark, root)
    return reports.category_stats(t.restaurant, t.review)


def city_leaderboard(spark, root):
    t = Tables(spark, root)
    return reports.city_leaderboard(t.restaurant, t.review)


def restaurant_density_grid(spark, root):
    t = Tables(spark, root)
    return reports.restaurant_density_grid(t.restaurant, t.review)


def duplicate_accounts(spark, root):
    return reports.duplicate_accounts(Tables(spark, root).users)


def dangling_references(spark, root):
    return reports.dangling_references(Tables(spark, root))


def double_bookings(spark, root):
    return reports.double_bookings(Tables(spark, root).reservations)


def signup_cohorts(spark, root):
    t = Tables(spark, root)
    return reports.signup_cohorts(t.users, t.reservations)


def keyword_demand(spark, root):
    return reports.keyword_demand(Tables(spark, root).searches)


def search_sessions(spark, root):
    return reports.search_sessions(Tables(spark, root).searches)


# ---------------------------------------------------------------- places and networks

def restaurant_neighbors(spark, root):
    return places.restaurant_neighbors(Tables(spark, root).restaurant)


def duplicate_listings(spark, root):
    return places.duplicate_listings(Tables(spark, root).restaurant)


def listing_merge(spark, root):
    """What each place holds once duplicate listings are one; the merged tables are stored beside it."""
    t = Tables(spark, root)
    names = ["restaurant", "review", "menu", "reservations"]

    def write(folder: str) -> None:
        merged = places.merged_ids(t.restaurant)
        places.merged_listings(t.restaurant, merged).write.parquet(f"{folder}/restaurant")
        for name in names[1:]:
            places.repointed(getattr(t, name), merged).write.parquet(f"{folder}/{name}")
        done = {name: spark.read.parquet(f"{folder}/{name}") for name in names}
        places.merge_report(merged=merged, **done).write.parquet(f"{folder}/places")

    return spark.read.parquet(_stored(spark, root, "listing_merge", names, write) + "/places")


def restaurant_chains(spark, root):
    return places.restaurant_chains(Tables(spark, root).restaurant)


def restaurant_geo_clusters(spark, root):
    return places.restaurant_geo_clusters(Tables(spark, root).restaurant)


def covisit_rank(spark, root):
    return networks.covisit_rank(Tables(spark, root).reservations)


# ---------------------------------------------------------------- accounts

def login_lookup(spark, root):
    t = Tables(spark, root)
    return accounts.login_lookup(t.auth_requests, t.users)


def user_profiles(spark, root):
    t = Tables(spark, root)
    return accounts.user_profiles(t.users, t.face)


def drop_revoked(spark, root):
    t = Tables(spark, root)
    return accounts.drop_revoked(t.auth_requests, _calls(t))


def import_users(spark, root):
    t, secret = Tables(spark, root), _secret(spark)
    out = _stored(spark, root, "import_users", ["auth_requests", "users"],
                  lambda folder: accounts.commit_signups(accounts.import_users(t.auth_requests, t.users), secret, folder))
    return accounts.read_committed(spark, out)


def users_merge(spark, root):
    """Stored accounts and newly signed-up ones, as one new version of the table."""
    t, secret = Tables(spark, root), _secret(spark)
    out = _stored(spark, root, "users_merge", ["auth_requests", "users"],
                  lambda folder: accounts.merge_users(t.users, accounts.import_users(t.auth_requests, t.users), secret).write.parquet(f"{folder}/users"))
    return spark.read.parquet(f"{out}/users")


def hash_passwords(spark, root):
    t = Tables(spark, root)
    return accounts.hash_passwords(accounts.import_users(t.auth_requests, t.users), _secret(spark))


def linked_accounts(spark, root):
    t = Tables(spark, root)
    return identity.linked_accounts(t.users, t.face, t.gallery)


# ---------------------------------------------------------------- faces

def photo_keys(spark, root):
    return faces.photo_keys(Tables(spark, root).face)


def face_audit(spark, root):
    t = Tables(spark, root)
    return faces.face_audit(t.face, t.gallery)


def duplicate_faces(spark, root):
    return faces.duplicate_faces(Tables(spark, root).gallery)


def face_clusters(spark, root):
    return faces.face_clusters(Tables(spark, root).gallery)


def collection_stats(spark, root):
    return faces.collection_stats(Tables(spark, root).gallery)


def collection_list(spark, root):
    return faces.collection_list(Tables(spark, root).gallery)


def collection_create(spark, root):
    t = Tables(spark, root)
    existing = faces.collections_of(t.gallery)
    names = spark.createDataFrame([(n,) for n in REQUESTED_COLLECTIONS], "collectionId string")
    out = fresh_dir(spark, "collection_create")
    faces.collection_create(existing, names, F.localtimestamp()).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def collection_drop(spark, root):
    out = fresh_dir(spark, "collection_drop")
    faces.collection_drop(Tables(spark, root).gallery, DROPPED_COLLECTION).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def check_in(spark, root):
    t = Tables(spark, root)
    out = fresh_dir(spark, "check_in")
    faces.check_in(t.face_requests, t.gallery, t.face, t.users, t.reservations) \
        .write.mode("overwrite").parquet(f"{out}/checkins")
    results = spark.read.parquet(f"{out}/checkins")
    faces.mark_visited(t.reservations, results).write.mode("overwrite").parquet(f"{out}/reservations")
    return results


def checkin_funnel(spark, root):
    t = Tables(spark, root)
    return faces.checkin_funnel(faces.check_in(t.face_requests, t.gallery, t.face, t.users, t.reservations))


def walk_in_checkins(spark, root):
    t = Tables(spark, root)
    ci = faces.check_in(t.face_requests, t.gallery, t.face, t.users, t.reservations)
    return faces.walk_in_checkins(ci, t.reservations)


def early_visit_marks(spark, root):
    t = Tables(spark, root)
    ci = faces.check_in(t.face_requests, t.gallery, t.face, t.users, t.reservations)
    return faces.early_visit_marks(ci, t.reservations)


def enroll_faces(spark, root):
    t = Tables(spark, root)
    out = fresh_dir(spark, "enroll_faces")
    faces.enroll_faces(t.face_requests, t.face).write.mode("overwrite").parquet(f"{out}/calls")
    done = spark.read.parquet(f"{out}/calls")
    face_rows, gallery_rows, photo_rows = faces.enrolment_rows(done)
    face_rows.write.mode("overwrite").parquet(f"{out}/face")
    gallery_rows.write.mode("overwrite").parquet(f"{out}/gallery")
    photo_rows.write.mode("overwrite").parquet(f"{out}/photos")
    return done.select(*faces.ENROLL_COLUMNS)


def erase_faces(spark, root):
    t = Tables(spark, root)
    out = fresh_dir(spark, "erase_faces")
    faces.erase_faces(t.face_requests, t.face).write.mode("overwrite").parquet(f"{out}/calls")
    done = spark.read.parquet(f"{out}/calls")
    face2, gallery2 = faces.erased_tables(done, t.face, t.gallery)
    face2.write.mode("overwrite").parquet(f"{out}/face")
    gallery2.write.mode("overwrite").parquet(f"{out}/gallery")
    (done.where(F.col("status") == "ok").select(F.explode("objectKeys").alias("objectKey"))
     .write.mode("overwrite").parquet(f"{out}/photos_to_delete"))
    return done


def replay_calls(spark, root):
    """Outcome of every face call; the tables as the last call leaves them are stored beside it."""
    t = Tables(spark, root)
    names = ["order_requests", "face_requests", "face", "gallery", "users", "reservations", "order_detail"]

    def write(folder: str) -> None:
        for name, table in replay.replay_calls(*[getattr(t, n) for n in names])._asdict().items():
            table.write.parquet(f"{folder}/{name}")

    return spark.read.parquet(_stored(spark, root, "replay_calls", names, write) + "/calls")


# ---------------------------------------------------------------- estimates and models

def search_reach_approx(spark, root):
    return estimates.search_reach_approx(Tables(spark, root).searches)


def rating_quantiles_approx(spark, root):
    t = Tables(spark, root)
    return estimates.rating_quantiles_approx(t.review, t.restaurant)


def trending_keywords_approx(spark, root):
    return estimates.trending_keywords_approx(Tables(spark, root).searches)


def checkin_match_approx(spark, root):
    t = Tables(spark, root)
    return estimates.checkin_match_approx(t.face_requests, t.gallery)


def no_show_model(spark, root):
    t = Tables(spark, root)
    return learning.no_show_model(t.reservations, t.restaurant, t.users)


def booking_forecast(spark, root):
    return forecast.booking_forecast(Tables(spark, root).reservations)


def rating_prediction(spark, root):
    return learning.rating_prediction(Tables(spark, root).review)


def restaurant_recommendations(spark, root):
    t = Tables(spark, root)
    return learning.restaurant_recommendations(t.reservations, t.review, t.restaurant)


def category_inference(spark, root):
    t = Tables(spark, root)
    return learning.category_inference(t.restaurant, t.menu)


# ---------------------------------------------------------------- ingestion

def table_snapshot(spark, root):
    from dinegrid.sources.snapshot import snapshot_tables
    return snapshot_tables(spark, root, fresh_dir(spark, "table_snapshot"))


# ---------------------------------------------------------------- streams

def _stream_dir(spark, root, job, *tables):
    """Where a stream over ``root`` keeps its progress and results: called again, it goes on there.

    ``tables`` are those that it takes as they stand at its start; new versions start it anew.
    """
    return f"{checkpoint_root(spark)}/{job}/{input_version(spark, root, list(tables), root)}"


def order_stream(spark, root):
    from dinegrid.streaming import jobs as streams
    return streams.order_stream(spark, root, Tables(spark, root).reservations, _stream_dir(spark, root, "order_stream", "reservations"))


def checkin_stream(spark, root):
    from dinegrid.streaming import jobs as streams
    t = Tables(spark, root)
    return streams.checkin_stream(spark, root, t.gallery, t.face, t.users, t.reservations,
                                  _stream_dir(spark, root, "checkin_stream", "gallery", "face", "users", "reservations"))


def checkin_counts_stream(spark, root):
    from dinegrid.streaming import jobs as streams
    t = Tables(spark, root)
    out = _stream_dir(spark, root, "checkin_counts_stream", "gallery", "face", "users", "reservations")
    streams.checkin_stream(spark, root, t.gallery, t.face, t.users, t.reservations, out)
    return streams.checkin_counts(spark, out)


def signup_stream(spark, root):
    from dinegrid.streaming import jobs as streams
    return streams.signup_stream(spark, root, Tables(spark, root).users, _secret(spark),
                                 _stream_dir(spark, root, "signup_stream", "users"))


def search_traffic_windows(spark, root):
    from dinegrid.streaming import jobs as streams
    return streams.search_traffic_windows(spark, root, _stream_dir(spark, root, "search_traffic_windows"))


def revoked_token_stream(spark, root):
    from dinegrid.streaming import jobs as streams
    return streams.revoked_token_stream(spark, root, _stream_dir(spark, root, "revoked_token_stream"))
