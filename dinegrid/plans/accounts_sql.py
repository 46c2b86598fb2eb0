"""Reference SQL (DuckDB dialect) stating what the account jobs return."""

LOGIN_LOOKUP_SQL = r"""
WITH c0 AS (SELECT * FROM auth_requests WHERE route = 'login' QUALIFY row_number() OVER (PARTITION BY requestId) = 1),
c AS (SELECT requestId, CASE WHEN json_valid(body) THEN body END AS body FROM c0),
p AS (SELECT requestId,
        coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.email') = 'VARCHAR', false) AS ok,
        lower(regexp_replace(json_extract_string(body, '$.email'), '^\s+|\s+$', '', 'g')) AS e FROM c),
a AS (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e, min(id) AS id FROM users GROUP BY 1)
SELECT p.requestId, CASE WHEN NOT p.ok THEN 'bad_json' WHEN a.id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
  CASE WHEN p.ok THEN a.id END AS userId, CASE WHEN p.ok THEN u.nickname END AS nickname
FROM p LEFT JOIN a ON a.e = p.e AND p.ok LEFT JOIN users u ON u.id = a.id
"""

USER_PROFILES_SQL = """
WITH f AS (SELECT userId, coalesce(arg_min(imgUrl, faceId) FILTER (WHERE faceId IS NOT NULL), min(imgUrl)) AS img
           FROM face GROUP BY userId)
SELECT u.id, u.email, u.nickname, u.phone, coalesce(f.img, '') AS imgUrl FROM users u LEFT JOIN f ON f.userId = u.id
"""

DROP_REVOKED_SQL = """
WITH rev AS (SELECT jti, min(ts) AS revokedAt FROM auth_requests WHERE route = 'logout' AND jti IS NOT NULL GROUP BY jti),
c AS (
  SELECT DISTINCT 'order_requests' AS source, requestId, ts, jti FROM order_requests
  UNION ALL SELECT DISTINCT 'searches', requestId, ts, jti FROM searches
  UNION ALL SELECT DISTINCT 'face_requests', requestId, ts, jti FROM face_requests)
SELECT source, requestId, ts FROM c LEFT JOIN rev USING (jti) WHERE rev.revokedAt IS NULL OR rev.revokedAt > c.ts
"""

IMPORT_USERS_SQL = r"""
WITH c0 AS (SELECT * FROM auth_requests WHERE route = 'register' QUALIFY row_number() OVER (PARTITION BY requestId) = 1),
c AS (SELECT requestId, ts, CASE WHEN json_valid(body) THEN body END AS body FROM c0),
p AS (SELECT requestId, ts,
  coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.email') = 'VARCHAR'
           AND json_type(body, '$.password') = 'VARCHAR' AND json_type(body, '$.nickname') = 'VARCHAR', false) AS ok,
  CASE WHEN json_type(body, '$.email') = 'VARCHAR'
       THEN regexp_replace(json_extract_string(body, '$.email'), '^\s+|\s+$', '', 'g') END AS email,
  CASE WHEN json_type(body, '$.password') = 'VARCHAR' THEN json_extract_string(body, '$.password') END AS pw,
  CASE WHEN json_type(body, '$.nickname') = 'VARCHAR' THEN json_extract_string(body, '$.nickname') END AS nickname,
  CASE WHEN json_type(body, '$.phone') = 'VARCHAR' THEN json_extract_string(body, '$.phone') END AS phone
  FROM c),
q AS (SELECT *, CASE WHEN NOT ok THEN 'bad_json'
    WHEN NOT regexp_full_match(email, '[^@\s]+@[\pL\pN-]+(\.[\pL\pN-]+)+') THEN 'bad_email'
    WHEN length(pw) < 4 OR length(pw) > 12 THEN 'bad_password' END AS pre, lower(email) AS norm FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY norm, pre IS NULL ORDER BY ts, requestId) AS k FROM q),
s AS (SELECT r.*, CASE WHEN pre IS NOT NULL THEN pre
    WHEN norm IN (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM users) OR k > 1 THEN 'duplicate'
    ELSE 'ok' END AS status FROM r)
SELECT requestId, status, CASE WHEN status = 'ok' THEN (SELECT max(id) FROM users) + requestId END AS userId,
  email, nickname, phone FROM s
"""

LINKED_ACCOUNTS_SQL = r"""
WITH RECURSIVE u AS (SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS mail,
    regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^82', '0') AS number FROM users),
g AS (SELECT faceId, CAST(any_value(embedding) AS DOUBLE[]) AS e FROM gallery WHERE collectionId = 'guests-main' GROUP BY faceId),
f AS (SELECT DISTINCT userId AS id, faceId, e FROM face JOIN g USING (faceId) JOIN users ON users.id = face.userId
  WHERE list_dot_product(e, e) > 0),
links AS (
  SELECT a.id AS a, b.id AS b FROM u a JOIN u b ON a.id <> b.id AND a.mail = b.mail AND a.mail <> ''
  UNION SELECT a.id, b.id FROM u a JOIN u b ON a.id <> b.id AND a.number = b.number AND a.number <> ''
  UNION SELECT a.id, b.id FROM f a JOIN f b ON a.id <> b.id AND 100 * list_cosine_similarity(a.e, b.e) >= 95),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
person AS (SELECT a AS userId, min(b) AS personId FROM reach GROUP BY a)
SELECT userId, personId, count(*) OVER (PARTITION BY personId) AS size FROM person
"""
