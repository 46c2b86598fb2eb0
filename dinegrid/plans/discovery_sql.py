"""Reference SQL (DuckDB dialect) stating what the discovery jobs return.

Each constant runs over views named after the tables and is compared with the
Spark job in the tests.  They are plain, unoptimised statements: correct, not fast.
"""

# Call parameters parsed and validated, one row per call.
VALIDATED_SEARCHES_SQL = r"""
WITH s AS (SELECT * FROM searches QUALIFY row_number() OVER (PARTITION BY requestId) = 1),
p AS (
  SELECT requestId, ts, lat AS rlat, lng AS rlng, "offset" AS roff, "limit" AS rlim, keyword,
    CASE WHEN "order" IS NULL OR "order" = '' OR "order" = 'dist' THEN 'distance' ELSE "order" END AS o,
    TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) AS vlat,
    TRY_CAST(regexp_replace(lng, '^\s+|\s+$', '', 'g') AS DOUBLE) AS vlng,
    CASE WHEN "offset" IS NULL OR "offset" = '' THEN 0 ELSE TRY_CAST(regexp_replace("offset", '^\s+|\s+$', '', 'g') AS BIGINT) END AS voff,
    CASE WHEN "limit" IS NULL OR "limit" = '' THEN 20 ELSE TRY_CAST(regexp_replace("limit", '^\s+|\s+$', '', 'g') AS BIGINT) END AS vlim,
    NULLIF(regexp_replace(keyword, '^\s+|\s+$', '', 'g'), '') AS kw
  FROM s),
q AS (
  SELECT *, CASE
    WHEN rlat IS NULL OR rlat = '' OR rlng IS NULL OR rlng = '' THEN 'missing_coords'
    WHEN o NOT IN ('distance', 'avg', 'cnt') THEN 'bad_order'
    WHEN NOT regexp_full_match(rlat, '\s*[+-]?(((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)|(?i:nan|inf|infinity))\s*')
      OR NOT regexp_full_match(rlng, '\s*[+-]?(((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)|(?i:nan|inf|infinity))\s*')
      OR (roff IS NOT NULL AND roff <> '' AND (NOT regexp_full_match(roff, '\s*[+-]?\d+\s*') OR voff IS NULL))
      OR (rlim IS NOT NULL AND rlim <> '' AND (NOT regexp_full_match(rlim, '\s*[+-]?\d+\s*') OR vlim IS NULL))
      THEN 'bad_number'
    WHEN NOT (vlat BETWEEN -90 AND 90) THEN 'bad_lat'
    WHEN NOT (vlng BETWEEN -180 AND 180) THEN 'bad_lng'
    WHEN voff < 0 OR vlim < 0 THEN 'bad_page'
    ELSE 'ok' END AS status
  FROM p)
SELECT requestId, status,
  CASE WHEN status IN ('missing_coords', 'bad_order', 'bad_number') THEN NULL ELSE vlat END AS lat,
  CASE WHEN status IN ('missing_coords', 'bad_order', 'bad_number') THEN NULL ELSE vlng END AS lng,
  CASE WHEN status IN ('missing_coords', 'bad_order', 'bad_number') THEN NULL ELSE voff END AS "offset",
  CASE WHEN status IN ('missing_coords', 'bad_order', 'bad_number') THEN NULL ELSE vlim END AS "limit",
  CASE WHEN status IN ('missing_coords', 'bad_order', 'bad_number') THEN NULL ELSE o END AS "order",
  CASE WHEN status IN ('missing_coords', 'bad_order', 'bad_number') THEN NULL ELSE kw END AS keyword
FROM q
"""

# Distinct tokens of each keyword in order of first appearance.
KEYWORD_TERMS_SQL = r"""
WITH s AS (SELECT * FROM searches QUALIFY row_number() OVER (PARTITION BY requestId) = 1),
t AS (SELECT requestId, keyword, regexp_extract_all(lower(keyword), '[\pL\pN_]+') AS toks
      FROM s WHERE keyword IS NOT NULL)
SELECT requestId, keyword,
       list_filter(toks, lambda x, i: list_position(toks, x) = i) AS terms
FROM t
"""

# Review count and rounded mean per reviewed restaurant id.
REVIEW_STATS_SQL = r"""
SELECT restaurantId, count(*) AS cnt, count(rating) AS ratedCnt,
  CASE WHEN count(rating) = 0 THEN 0.0
       ELSE floor((20000 * coalesce(sum(rating), 0) + count(rating)) / (2 * count(rating))) / 10000.0 END AS avg
FROM review GROUP BY restaurantId
"""

RESTAURANT_RATINGS_SQL = r"""
WITH st AS (""" + REVIEW_STATS_SQL + r""")
SELECT r.*, coalesce(st.cnt, 0) AS cnt, coalesce(st.avg, 0.0) AS avg
FROM restaurant r LEFT JOIN st ON st.restaurantId = r.id
"""

RESTAURANT_DETAILS_SQL = r"""
WITH rr AS (""" + RESTAURANT_RATINGS_SQL + r"""),
req AS (SELECT DISTINCT restaurantId AS requestedId FROM reservations)
SELECT requestedId, CASE WHEN rr.id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
  rr.id, rr.name, rr.category, rr.locCity, rr.locDistrict, rr.locDetail, rr.latitude, rr.longitude,
  rr.createdAt, rr.updatedAt, rr.cnt, rr.avg
FROM req LEFT JOIN rr ON rr.id = req.requestedId
"""

# All restaurant tokens with the columns they come from.
KEYWORD_INDEX_SQL = r"""
WITH t AS (
  SELECT id, unnest(regexp_extract_all(lower(name), '[\pL\pN_]+')) AS token, 'name' AS field FROM restaurant
  UNION ALL SELECT id, unnest(regexp_extract_all(lower(category), '[\pL\pN_]+')), 'category' FROM restaurant
  UNION ALL SELECT id, unnest(regexp_extract_all(lower(locCity), '[\pL\pN_]+')), 'locCity' FROM restaurant
  UNION ALL SELECT id, unnest(regexp_extract_all(lower(locDistrict), '[\pL\pN_]+')), 'locDistrict' FROM restaurant
  UNION ALL SELECT id, unnest(regexp_extract_all(lower(locDetail), '[\pL\pN_]+')), 'locDetail' FROM restaurant)
SELECT token, id, list_sort(list_distinct(list(field))) AS fields FROM t GROUP BY token, id
"""

KEYWORD_MATCHES_SQL = r"""
WITH kt AS (""" + KEYWORD_TERMS_SQL + r"""),
req AS (SELECT requestId, unnest(terms) AS term, len(terms) AS n FROM kt WHERE len(terms) > 0),
idx AS (SELECT DISTINCT token, id FROM (""" + KEYWORD_INDEX_SQL + r""")),
hit AS (SELECT DISTINCT req.requestId, req.term, req.n, idx.id
        FROM req JOIN idx ON starts_with(idx.token, req.term))
SELECT requestId, id FROM hit GROUP BY requestId, id, n HAVING count(*) = n
"""

# Metre distance by the spherical law of cosines, clamped and rounded half to even.
def distance_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    c = (f"cos(radians({lat1})) * cos(radians({lat2})) * cos(radians({lng2}) - radians({lng1}))"
         f" + sin(radians({lat1})) * sin(radians({lat2}))")
    clamped = f"CASE WHEN ({c}) > 1 THEN 1.0 WHEN ({c}) < -1 THEN -1.0 ELSE ({c}) END"
    return f"CAST(round_even(6371000 * acos({clamped}), 0) AS BIGINT)"


NEAREST_RESTAURANTS_SQL = r"""
WITH v AS (""" + VALIDATED_SEARCHES_SQL + r"""),
d AS (SELECT v.requestId, r.id, """ + distance_sql("v.lat", "v.lng", "r.latitude", "r.longitude") + r""" AS distance
      FROM v, restaurant r
      WHERE v.status = 'ok' AND r.latitude IS NOT NULL AND r.longitude IS NOT NULL)
SELECT requestId, CAST(rank AS INT) AS rank, id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY requestId ORDER BY distance, id) AS rank FROM d)
WHERE rank <= 20
"""

SEARCH_RESTAURANTS_SQL = r"""
WITH v AS (""" + VALIDATED_SEARCHES_SQL + r"""),
rr AS (""" + RESTAURANT_RATINGS_SQL + r"""),
idx AS (SELECT DISTINCT token, id FROM (""" + KEYWORD_INDEX_SQL + r""")),
ok AS (SELECT v.*, CASE WHEN keyword IS NULL THEN []
          ELSE list_filter(regexp_extract_all(lower(keyword), '[\pL\pN_]+'),
                 lambda x, i: list_position(regexp_extract_all(lower(keyword), '[\pL\pN_]+'), x) = i) END AS terms
       FROM v WHERE status = 'ok'),
req AS (SELECT requestId, unnest(terms) AS term, len(terms) AS n FROM ok WHERE len(terms) > 0),
kw AS (SELECT requestId, id FROM (
         SELECT DISTINCT req.requestId, req.term, req.n, idx.id FROM req JOIN idx ON starts_with(idx.token, req.term))
       GROUP BY requestId, id, n HAVING count(*) = n),
cand AS (SELECT ok.requestId, rr.id FROM ok, rr WHERE len(ok.terms) = 0
         UNION ALL SELECT requestId, id FROM kw),
scored AS (
  SELECT ok.requestId, ok."offset", ok."limit", ok."order", rr.*,
    """ + distance_sql("ok.lat", "ok.lng", "rr.latitude", "rr.longitude") + r""" AS distance
  FROM ok JOIN cand ON cand.requestId = ok.requestId JOIN rr ON rr.id = cand.id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY requestId ORDER BY
      CASE WHEN "order" = 'distance' THEN (distance IS NOT NULL)::INT END,
      CASE WHEN "order" = 'distance' THEN distance END,
      CASE WHEN "order" = 'avg' THEN avg END DESC,
      CASE WHEN "order" = 'cnt' THEN cnt END DESC, id) AS rank
  FROM scored),
page AS (SELECT * FROM ranked WHERE rank > "offset" AND rank <= "offset" + "limit")
SELECT v.requestId, v.status, CAST(page.rank AS INT) AS rank, page.id, page.name, page.category,
  page.locCity, page.locDistrict, page.locDetail, page.latitude, page.longitude, page.createdAt,
  page.updatedAt, page.cnt, page.avg, page.distance
FROM v LEFT JOIN page ON page.requestId = v.requestId
"""

MENU_PAGES_SQL = r"""
SELECT restaurantId, CAST(rank AS INT) AS rank, id AS menuId, menuName, price, description, imgUrl,
       createdAt, updatedAt
FROM (SELECT *, row_number() OVER (PARTITION BY restaurantId ORDER BY id) AS rank FROM menu)
WHERE rank <= 20
"""

SEARCH_IMPRESSIONS_SQL = r"""
WITH a AS (""" + SEARCH_RESTAURANTS_SQL + r""")
SELECT id, count(*) AS impressions, count(*) FILTER (WHERE rank = 1) AS firstPlaces,
       avg(rank::DOUBLE) AS meanRank
FROM a WHERE rank IS NOT NULL GROUP BY id
"""

ZERO_RESULT_SEARCHES_SQL = r"""
WITH v AS (""" + VALIDATED_SEARCHES_SQL + r"""),
kt AS (SELECT requestId, keyword,
         list_filter(regexp_extract_all(lower(keyword), '[\pL\pN_]+'),
           lambda x, i: list_position(regexp_extract_all(lower(keyword), '[\pL\pN_]+'), x) = i) AS terms
       FROM v WHERE status = 'ok' AND keyword IS NOT NULL),
req AS (SELECT requestId, unnest(terms) AS term, len(terms) AS n FROM kt WHERE len(terms) > 0),
idx AS (SELECT DISTINCT token, id FROM (""" + KEYWORD_INDEX_SQL + r""")),
m AS (SELECT DISTINCT requestId FROM (
        SELECT requestId, id FROM (
          SELECT DISTINCT req.requestId, req.term, req.n, idx.id FROM req JOIN idx ON starts_with(idx.token, req.term))
        GROUP BY requestId, id, n HAVING count(*) = n))
SELECT requestId, keyword, terms FROM kt WHERE len(terms) > 0 AND requestId NOT IN (SELECT requestId FROM m)
"""

SEARCH_TRAFFIC_WINDOWS_SQL = r"""
WITH v AS (""" + VALIDATED_SEARCHES_SQL.replace("SELECT requestId, status,", "SELECT requestId, status, ts,", 1) + r""")
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS windowStart, status, count(*) AS requests FROM v GROUP BY ALL
"""
