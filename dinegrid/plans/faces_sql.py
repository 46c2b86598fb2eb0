"""Reference SQL (DuckDB dialect) stating what the face and check-in jobs return."""

def _sim(a: str, b: str) -> str:
    return (f"100.0 * list_dot_product({a}::DOUBLE[], {b}::DOUBLE[]) / "
            f"(sqrt(list_dot_product({a}::DOUBLE[], {a}::DOUBLE[])) * sqrt(list_dot_product({b}::DOUBLE[], {b}::DOUBLE[])))")


PHOTO_KEYS_SQL = """
SELECT userId, imgUrl, CASE WHEN len(string_split(imgUrl, '/')) >= 5
  THEN string_split(imgUrl, '/')[4] || '/' || string_split(imgUrl, '/')[5] END AS objectKey FROM face
"""

COLLECTION_STATS_SQL = """
SELECT collectionId, count(*) AS faceCount, count(DISTINCT externalImageId) AS images,
       min(indexedAt) AS firstIndexed, max(indexedAt) AS lastIndexed FROM gallery GROUP BY collectionId
"""

COLLECTION_LIST_SQL = """
SELECT list_sort(list(DISTINCT collectionId)) AS collectionIds, count(DISTINCT collectionId) AS count FROM gallery
"""

COLLECTION_DROP_SQL = "SELECT * FROM gallery WHERE collectionId <> 'guests-2023'"

FACE_AUDIT_SQL = """
SELECT 'no_gallery' AS kind, userId, faceId FROM face
  WHERE faceId IS NOT NULL AND faceId NOT IN (SELECT faceId FROM gallery WHERE collectionId = 'guests-main')
UNION ALL SELECT 'orphan_entry', NULL, faceId FROM gallery
  WHERE collectionId = 'guests-main' AND faceId NOT IN (SELECT faceId FROM face WHERE faceId IS NOT NULL)
UNION ALL SELECT 'url_mismatch', userId, faceId FROM face
  WHERE imgUrl <> 'https://guestphotos.bucket.example/face/user_' || userId || '.jpg'
UNION ALL SELECT 'multiple_faces', userId, NULL FROM face GROUP BY userId HAVING count(*) > 1
UNION ALL SELECT 'null_face_id', userId, faceId FROM face WHERE faceId IS NULL
"""

DUPLICATE_FACES_SQL = f"""
WITH g AS (SELECT DISTINCT ON (faceId) * FROM gallery)
SELECT a.collectionId, a.faceId AS faceId1, b.faceId AS faceId2, a.externalImageId AS externalImageId1,
       b.externalImageId AS externalImageId2, {_sim('a.embedding', 'b.embedding')} AS similarity
FROM g a JOIN g b ON a.collectionId = b.collectionId AND a.faceId < b.faceId
WHERE {_sim('a.embedding', 'b.embedding')} >= 95
"""

CHECK_IN_SQL = f"""
WITH p AS (SELECT * FROM face_requests WHERE action = 'search' QUALIFY row_number() OVER (PARTITION BY requestId) = 1),
g AS (SELECT DISTINCT ON (faceId) * FROM gallery WHERE collectionId = 'guests-main'),
s AS (SELECT p.requestId, g.faceId, {_sim('p.embedding', 'g.embedding')} AS sim
      FROM p, g WHERE p.contentType LIKE '%image%' AND p.embedding IS NOT NULL),
best AS (SELECT requestId, faceId, sim FROM s WHERE sim >= 95
         QUALIFY row_number() OVER (PARTITION BY requestId ORDER BY sim DESC, faceId) = 1),
own AS (SELECT faceId, min(userId) AS uid FROM face WHERE faceId IS NOT NULL GROUP BY faceId),
rec AS (
  SELECT p.requestId, p.ts, p.restaurantId, best.faceId, best.sim AS similarity, u.id AS userId, u.nickname, u.phone,
    CASE WHEN p.contentType IS NULL THEN 'no_photo' WHEN p.contentType NOT LIKE '%image%' THEN 'not_image'
         WHEN p.embedding IS NULL THEN 'no_face' WHEN best.faceId IS NULL OR u.id IS NULL THEN 'unregistered'
         ELSE 'ok' END AS status
  FROM p LEFT JOIN best USING (requestId) LEFT JOIN own ON own.faceId = best.faceId
  LEFT JOIN users u ON u.id = own.uid),
el AS (
  SELECT rec.requestId, list(r.id ORDER BY r.reservTime, r.id) AS ids
  FROM rec JOIN reservations r ON r.userId = rec.userId AND r.restaurantId = rec.restaurantId
  WHERE rec.status = 'ok' AND r.reservTime >= rec.ts - INTERVAL 30 MINUTE AND r.createdAt <= rec.ts
  GROUP BY rec.requestId)
SELECT rec.requestId, rec.ts, rec.restaurantId, rec.status, rec.faceId, rec.similarity, rec.userId, rec.nickname,
  rec.phone, CASE WHEN status = 'ok' THEN coalesce(el.ids, []) END AS orderIds,
  CASE WHEN status = 'ok' THEN el.ids[1] END AS markedId
FROM rec LEFT JOIN el USING (requestId)
"""

ENROLL_FACES_SQL = """
WITH c AS (SELECT * FROM face_requests WHERE action = 'index' QUALIFY row_number() OVER (PARTITION BY requestId) = 1),
f AS (SELECT userId, min((ts, requestId)) AS k FROM c
      WHERE contentType LIKE '%image%' AND embedding IS NOT NULL GROUP BY userId),
s AS (
  SELECT c.requestId, c.userId, CASE WHEN c.userId IS NULL THEN 'no_user'
    WHEN contentType IS NULL THEN 'no_photo' WHEN contentType NOT LIKE '%image%' THEN 'not_image'
    WHEN c.userId IN (SELECT userId FROM face) THEN 'already_enrolled'
    WHEN f.k IS NOT NULL AND (c.ts, c.requestId) > f.k THEN 'already_enrolled'
    WHEN embedding IS NULL THEN 'no_face' ELSE 'ok' END AS status
  FROM c LEFT JOIN f USING (userId))
SELECT requestId, userId, status,
  CASE WHEN status = 'ok' THEN 'https://guestphotos.bucket.example/face/user_' || userId || '.jpg' END AS imgUrl
FROM s
"""

ERASE_FACES_SQL = """
WITH c AS (SELECT * FROM face_requests WHERE action = 'delete' QUALIFY row_number() OVER (PARTITION BY requestId) = 1),
f AS (SELECT userId, min((ts, requestId)) AS k FROM c GROUP BY userId),
u AS (SELECT userId, list_sort(list(faceId) FILTER (WHERE faceId IS NOT NULL)) AS ids,
        list_sort(list(CASE WHEN len(string_split(imgUrl, '/')) >= 5
             THEN string_split(imgUrl, '/')[4] || '/' || string_split(imgUrl, '/')[5] END)
             FILTER (WHERE len(string_split(imgUrl, '/')) >= 5)) AS keys
      FROM face GROUP BY userId)
SELECT c.requestId, c.userId,
  CASE WHEN u.userId IS NOT NULL AND (c.ts, c.requestId) = f.k THEN 'ok' ELSE 'not_enrolled' END AS status,
  CASE WHEN u.userId IS NOT NULL AND (c.ts, c.requestId) = f.k THEN coalesce(u.ids, []) END AS faceIds,
  CASE WHEN u.userId IS NOT NULL AND (c.ts, c.requestId) = f.k THEN coalesce(u.keys, []) END AS objectKeys
FROM c LEFT JOIN f USING (userId) LEFT JOIN u USING (userId)
"""

CHECKIN_FUNNEL_SQL = f"""
WITH ci AS ({CHECK_IN_SQL})
SELECT restaurantId, CAST(ts AS DATE) AS day, count(*) AS probes,
  count(*) FILTER (WHERE status NOT IN ('no_photo', 'not_image')) AS photos, count(userId) AS recognised,
  count(markedId) AS withReservation, count(*) FILTER (WHERE status = 'unregistered') AS unregistered
FROM ci GROUP BY ALL
"""

WALK_IN_SQL = f"""
WITH ci AS ({CHECK_IN_SQL}),
v AS (SELECT userId, restaurantId, max(reservTime) AS lastVisit FROM reservations WHERE isVisited = 1 GROUP BY ALL)
SELECT ci.requestId, ci.restaurantId, ci.userId, ci.ts, v.lastVisit
FROM ci LEFT JOIN v USING (userId, restaurantId) WHERE status = 'ok' AND len(orderIds) = 0
"""

EARLY_VISIT_SQL = f"""
WITH ci AS ({CHECK_IN_SQL})
SELECT ci.requestId, ci.markedId, ci.restaurantId, ci.userId, ci.ts, r.reservTime,
  (epoch_us(r.reservTime) - epoch_us(ci.ts)) / 3600000000.0 AS hoursAhead
FROM ci JOIN reservations r ON r.id = ci.markedId
WHERE (epoch_us(r.reservTime) - epoch_us(ci.ts)) / 3600000000.0 > 2
"""

CHECKIN_COUNTS_SQL = f"""
WITH ci AS ({CHECK_IN_SQL})
SELECT restaurantId, CAST(ts AS DATE) AS day, count(*) AS probes, count(userId) AS recognised,
       count(markedId) AS marked
FROM ci GROUP BY ALL
"""
