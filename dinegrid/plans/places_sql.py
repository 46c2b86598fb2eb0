"""Reference SQL (DuckDB dialect) stating what the listing-geography jobs return."""

from dinegrid.plans.discovery_sql import distance_sql

_NAME = r"lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"

RESTAURANT_NEIGHBORS_SQL = f"""
SELECT a.id, b.id AS neighborId, {distance_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance
FROM restaurant a JOIN restaurant b ON a.id <> b.id
WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL
  AND {distance_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 100
"""

DUPLICATE_LISTINGS_SQL = f"""
WITH r AS (SELECT id, {_NAME} AS nm, latitude, longitude FROM restaurant
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT a.id AS id1, b.id AS id2, a.nm AS name,
  {distance_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance
FROM r a JOIN r b ON a.nm = b.nm AND a.id < b.id
WHERE {distance_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 50
"""

# Chain links only; the components are checked against a union-find in the tests.
CHAIN_LINKS_SQL = f"""
WITH r AS (SELECT id, {_NAME} AS nm, latitude, longitude FROM restaurant
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT a.id AS src, b.id AS dst FROM r a JOIN r b ON a.nm = b.nm AND a.id < b.id
WHERE {distance_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 1000
"""

LISTING_MERGE_SQL = f"""
WITH RECURSIVE pairs AS ({DUPLICATE_LISTINGS_SQL}),
known AS (SELECT id FROM restaurant WHERE latitude <> 0 OR longitude <> 0),
links AS (SELECT id1 AS a, id2 AS b FROM pairs WHERE id1 IN (FROM known) AND id2 IN (FROM known)
  UNION SELECT id2, id1 FROM pairs WHERE id1 IN (FROM known) AND id2 IN (FROM known)),
reach AS (SELECT id AS a, id AS b FROM restaurant UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
place AS (SELECT a AS id, min(b) AS kept FROM reach GROUP BY a),
r AS (SELECT kept, count(*) AS cnt, floor(avg(rating) * 10000 + 0.5) / 10000 AS avg FROM review JOIN place ON id = restaurantId GROUP BY kept),
m AS (SELECT kept, count(*) AS n FROM menu JOIN place ON place.id = restaurantId GROUP BY kept),
v AS (SELECT kept, count(*) AS n FROM reservations JOIN place ON place.id = restaurantId GROUP BY kept)
SELECT p.kept AS id, coalesce(list_sort(list(p.id) FILTER (WHERE p.id <> p.kept)), []) AS mergedIds,
  coalesce(any_value(r.cnt), 0) AS cnt, coalesce(any_value(r.avg), 0.0) AS avg,
  coalesce(any_value(m.n), 0) AS menuItems, coalesce(any_value(v.n), 0) AS reservations
FROM place p LEFT JOIN r USING (kept) LEFT JOIN m USING (kept) LEFT JOIN v USING (kept) GROUP BY p.kept
"""
