import datetime as dt

import pytest
from pyspark.sql import functions as F

from dinegrid.plans import faces as f
from dinegrid.plans import faces_sql as q
from dinegrid.sources.tables import Tables
from tests.oracle import assert_same


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_simple_views_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(f.photo_keys(t.face), root, q.PHOTO_KEYS_SQL)
    assert_same(f.collection_stats(t.gallery), root, q.COLLECTION_STATS_SQL)
    assert_same(f.collection_list(t.gallery), root, q.COLLECTION_LIST_SQL)
    assert_same(f.collection_drop(t.gallery, "guests-2023"), root, q.COLLECTION_DROP_SQL)
    assert_same(f.face_audit(t.face, t.gallery), root, q.FACE_AUDIT_SQL)


def test_duplicate_faces_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(f.duplicate_faces(t.gallery), root, q.DUPLICATE_FACES_SQL)


def test_duplicate_faces_small_blocks(spark, sf001):
    # many blocks per collection must give the same pairs as one block
    t = Tables(spark, sf001)
    from dinegrid.operators.similarity import similar_pairs
    g = t.gallery.dropDuplicates(["faceId"])
    one = sorted(tuple(r) for r in similar_pairs(g, entry_id="faceId", threshold=95.0, group="collectionId")
                 .select("collectionId", "id1", "id2").collect())
    many = sorted(tuple(r) for r in similar_pairs(g, entry_id="faceId", threshold=95.0, group="collectionId",
                                                 block_rows=7).select("collectionId", "id1", "id2").collect())
    assert one == many and len(one) > 0


def test_check_in_oracle(spark, root):
    t = Tables(spark, root)
    ci = f.check_in(t.face_requests, t.gallery, t.face, t.users, t.reservations)
    assert_same(ci, root, q.CHECK_IN_SQL, digits=4)
    assert_same(f.checkin_funnel(ci), root, q.CHECKIN_FUNNEL_SQL)
    assert_same(f.walk_in_checkins(ci, t.reservations), root, q.WALK_IN_SQL)
    assert_same(f.early_visit_marks(ci, t.reservations), root, q.EARLY_VISIT_SQL)


def test_best_matches_small_blocks(spark, sf001):
    t = Tables(spark, sf001)
    from dinegrid.operators.similarity import best_matches
    probes = t.face_requests.where("action = 'search' and embedding is not null").dropDuplicates(["requestId"])
    main = t.gallery.where("collectionId = 'guests-main'")
    a = sorted(tuple(r) for r in best_matches(probes, main, probe_id="requestId", entry_id="faceId",
                                              threshold=95.0).select("requestId", "faceId").collect())
    b = sorted(tuple(r) for r in best_matches(probes, main, probe_id="requestId", entry_id="faceId",
                                              threshold=95.0, block_rows=5).select("requestId", "faceId").collect())
    assert a == b and len(a) > 0


def test_check_in_grace_edges(spark):
    # made-up gallery, account and bookings
    at = dt.datetime(2024, 1, 1, 12, 0)
    gallery = spark.createDataFrame([("guests-main", "fa", "user_1.jpg", at, [1.0, 0.0])],
                                    "collectionId string, faceId string, externalImageId string, "
                                    "indexedAt timestamp_ntz, embedding array<float>")
    face = spark.createDataFrame([(1, "u", "fa")], "userId long, imgUrl string, faceId string")
    users = spark.createDataFrame([(1, "e", "p", "nick", "010", at)],
                                  "id long, email string, password string, nickname string, phone string, "
                                  "createdAt timestamp_ntz")
    res = spark.createDataFrame(
        [(10, 1, 5, 2, dt.datetime(2024, 1, 1, 12, 0), 0, dt.datetime(2023, 12, 1), 0, 0),
         (11, 1, 5, 2, dt.datetime(2024, 1, 1, 18, 0), 0, dt.datetime(2023, 12, 1), 0, 0)],
        "id long, userId long, restaurantId long, people int, reservTime timestamp_ntz, type int, "
        "createdAt timestamp_ntz, isVisited int, priceSum long")
    probes = [(1, dt.datetime(2024, 1, 1, 12, 30, 0), [0.96, 0.28]),
              (2, dt.datetime(2024, 1, 1, 12, 30, 1), [0.96, 0.28]),
              (3, dt.datetime(2024, 1, 1, 12, 10), [0.8, 0.6])]
    fr = spark.createDataFrame([(i, ts, "search", None, None, 5, "image/jpeg", e) for i, ts, e in probes],
                               "requestId long, ts timestamp_ntz, action string, jti string, userId long, "
                               "restaurantId long, contentType string, embedding array<float>")
    got = {r.requestId: r for r in f.check_in(fr, gallery, face, users, res).collect()}
    assert got[1].status == "ok" and got[1].orderIds == [10, 11] and got[1].markedId == 10
    assert got[2].orderIds == [11] and got[2].markedId == 11
    assert got[3].status == "unregistered" and got[3].faceId is None
    assert abs(got[1].similarity - 96.0) < 1e-3
    marked = f.mark_visited(res, f.check_in(fr, gallery, face, users, res))
    assert {r.id: r.isVisited for r in marked.collect()} == {10: 1, 11: 1}


def test_enroll_and_erase_oracle(spark, root):
    t = Tables(spark, root)
    en = f.enroll_faces(t.face_requests, t.face)
    assert_same(en.select("requestId", "userId", "status", "imgUrl"), root, q.ENROLL_FACES_SQL)
    ok_ids = [r.faceId for r in en.where("status = 'ok'").collect()]
    assert len(ok_ids) == len(set(ok_ids)) and all(ok_ids)
    assert_same(f.erase_faces(t.face_requests, t.face), root, q.ERASE_FACES_SQL)


def test_enrol_then_erase_restores(spark, sf001):
    t = Tables(spark, sf001)
    calls = t.face_requests.where("action = 'index'")
    en = f.enroll_faces(calls, t.face)
    face_rows, gallery_rows, _ = f.enrolment_rows(en)
    face2 = t.face.unionByName(face_rows)
    gallery2 = t.gallery.unionByName(gallery_rows)
    users = en.where("status = 'ok'").select("userId").distinct()
    dels = users.select(F.lit(1).alias("requestId"), F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz").alias("ts"),
                        F.lit("delete").alias("action"), F.lit(None).cast("string").alias("jti"), "userId",
                        F.lit(None).cast("long").alias("restaurantId"), F.lit(None).cast("string").alias("contentType"),
                        F.lit(None).cast("array<float>").alias("embedding"))
    dels = dels.withColumn("requestId", F.col("userId") + 1_000_000)
    er = f.erase_faces(dels, face2)
    face3, gallery3 = f.erased_tables(er, face2, gallery2)
    assert face3.count() == t.face.count() and gallery3.count() == t.gallery.count()


def test_photo_upsert_replaces_same_key(spark):
    old = spark.createDataFrame([("face/user_1.jpg", "image/jpeg", 1), ("face/user_2.jpg", "image/png", 2)],
                                "objectKey string, contentType string, userId long")
    new = spark.createDataFrame([("face/user_2.jpg", "image/heic", 2), ("face/user_3.jpg", "image/jpeg", 3)],
                                "objectKey string, contentType string, userId long")
    got = sorted(tuple(r) for r in f.photo_upsert(old, new).collect())
    assert got == [("face/user_1.jpg", "image/jpeg", 1), ("face/user_2.jpg", "image/heic", 2),
                   ("face/user_3.jpg", "image/jpeg", 3)]


def test_copies_of_a_row_stay_few():
    from dinegrid.operators.similarity import BLOCK_ROWS, _blocks
    assert _blocks(500_000, BLOCK_ROWS) <= 8 and _blocks(3_000_000, BLOCK_ROWS) <= 32


def test_copies_of_an_embedding_do_not_grow_with_millions_of_faces():
    from dinegrid.operators.similarity import BLOCK_ROWS, _blocks
    assert _blocks(20_000, BLOCK_ROWS) == _blocks(500_000, BLOCK_ROWS) == _blocks(3_000_000, BLOCK_ROWS)


def test_pairs_over_many_tiles(spark, monkeypatch):
    import numpy as np
    from dinegrid.operators import similarity
    r = np.random.default_rng(5)
    base = r.standard_normal((40, 9))
    rows = np.vstack([base, base * 3, base + 0.1 * r.standard_normal((40, 9)), np.zeros((1, 9))]).astype(np.float32)
    df = spark.createDataFrame([(f"f{i:03d}", v.tolist()) for i, v in enumerate(rows)], "faceId string, embedding array<float>")
    unit = rows.astype(float) / np.maximum(np.linalg.norm(rows.astype(float), axis=1), 1e-30)[:, None]
    sims = 100 * unit @ unit.T
    found = {(x, y) for x, y, _ in (p for x, y, v in similarity._similar(unit, unit, 95.0) for p in zip(x.tolist(), y.tolist(), v))}
    assert found == set(zip(*(i.tolist() for i in np.nonzero(sims >= 95))))
    got = {(p.id1, p.id2) for p in similarity.similar_pairs(df, entry_id="faceId", threshold=95.0, block_rows=30).collect()}
    assert got == {(f"f{i:03d}", f"f{j:03d}") for i, j in found if i < j} and len(got) > 40


def test_every_face_is_stored_once_however_many_blocks(spark, monkeypatch):
    import pyarrow as pa
    from dinegrid.operators import similarity
    monkeypatch.setattr(similarity, "CELL_ROWS", 10)
    df = spark.createDataFrame([(f"f{k:03d}", [float(k), 1.0]) for k in range(240)], "eid string, emb array<double>")
    cells = [similarity._unpacked(pa.scalar(bytes(c.cell), pa.binary())) for c in similarity._cells(df, "eid", 6).collect()]
    assert len(cells) >= 6 and sorted(e for c in cells for e in c["eid"].to_pylist()) == [f"f{k:03d}" for k in range(240)]
