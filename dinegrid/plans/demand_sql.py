"""Reference SQL for the jobs of :mod:`dinegrid.plans.demand`."""

from dinegrid.plans.discovery_sql import KEYWORD_INDEX_SQL, VALIDATED_SEARCHES_SQL, distance_sql

UNMET_DEMAND_SQL = r"""
WITH v AS (""" + VALIDATED_SEARCHES_SQL + r"""),
asked AS (SELECT * FROM (
  SELECT requestId, lat, lng, list_distinct(regexp_extract_all(lower(keyword), '[\pL\pN_]+')) AS terms
  FROM v WHERE status = 'ok' AND keyword IS NOT NULL) WHERE len(terms) > 0),
req AS (SELECT requestId, unnest(terms) AS term, len(terms) AS n FROM asked),
idx AS (SELECT DISTINCT token, id FROM (""" + KEYWORD_INDEX_SQL + r""")),
hit AS (SELECT DISTINCT req.requestId, req.term, req.n, idx.id FROM req JOIN idx ON starts_with(idx.token, req.term)),
m AS (SELECT requestId, id FROM hit GROUP BY requestId, id, n HAVING count(*) = n),
met AS (SELECT DISTINCT m.requestId FROM m JOIN asked a USING (requestId) JOIN restaurant r ON r.id = m.id
  WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL
    AND """ + distance_sql("a.lat", "a.lng", "r.latitude", "r.longitude") + r""" <= 3000),
judged AS (SELECT CAST(floor(lat * 100) AS INT) AS latCell, CAST(floor(lng * 100) AS INT) AS lngCell, terms,
  requestId NOT IN (SELECT requestId FROM met) AS unmet FROM asked)
SELECT latCell, lngCell, count(*) AS searches, count_if(unmet) AS unmet,
  coalesce(list_sort(list_distinct(flatten(list(terms) FILTER (WHERE unmet)))), []) AS terms
FROM judged GROUP BY latCell, lngCell
"""

MENU_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT o.orderId, o.menuId, m.restaurantId FROM order_detail o JOIN menu m ON m.id = o.menuId
  WHERE o.orderId IS NOT NULL AND m.restaurantId IS NOT NULL),
c AS (SELECT restaurantId, menuId, count(*) AS orders FROM l GROUP BY ALL),
t AS (SELECT restaurantId, count(DISTINCT orderId) AS n FROM l GROUP BY ALL),
p AS (SELECT a.restaurantId, a.menuId AS menuId1, b.menuId AS menuId2, count(*) AS together
  FROM l a JOIN l b ON a.orderId = b.orderId AND a.restaurantId = b.restaurantId AND a.menuId < b.menuId GROUP BY ALL)
SELECT p.restaurantId, menuId1, menuId2, c1.orders AS orders1, c2.orders AS orders2, together,
  CAST(together AS DOUBLE) * n / (CAST(c1.orders AS DOUBLE) * c2.orders) AS lift
FROM p JOIN t ON t.restaurantId = p.restaurantId
  JOIN c c1 ON c1.restaurantId = p.restaurantId AND c1.menuId = menuId1
  JOIN c c2 ON c2.restaurantId = p.restaurantId AND c2.menuId = menuId2
"""

VERIFIED_RATINGS_SQL = """
WITH r AS (SELECT restaurantId, rating, EXISTS (SELECT 1 FROM reservations v WHERE v.restaurantId = review.restaurantId
    AND v.userId = review.userId AND v.isVisited = 1 AND v.reservTime <= review.createdAt) AS verified FROM review)
SELECT restaurantId, count_if(verified) AS verifiedCnt,
  floor(avg(rating) FILTER (WHERE verified) * 10000 + 0.5) / 10000 AS verifiedAvg,
  count_if(NOT verified) AS otherCnt, floor(avg(rating) FILTER (WHERE NOT verified) * 10000 + 0.5) / 10000 AS otherAvg
FROM r GROUP BY restaurantId
"""
