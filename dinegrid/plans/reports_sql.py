"""Reference SQL (DuckDB dialect) stating what the reporting jobs return."""

DAILY_RESERVATIONS_SQL = """
SELECT restaurantId, CAST(reservTime AS DATE) AS day, count(*) AS bookings,
  coalesce(sum(people), 0) AS guests, count(*) FILTER (WHERE isVisited = 1) AS visited,
  coalesce(sum(priceSum) FILTER (WHERE priceSum <> -1), 0) AS revenue,
  count(*) FILTER (WHERE priceSum = -1) AS unpriced
FROM reservations GROUP BY ALL
"""

NO_SHOW_RATES_SQL = """
SELECT restaurantId, count(*) AS past, count(*) FILTER (WHERE isVisited = 0) AS noShows,
  (count(*) FILTER (WHERE isVisited = 0))::DOUBLE / count(*) AS rate
FROM reservations WHERE reservTime < TIMESTAMP '2024-11-01 00:00:00' GROUP BY restaurantId
"""

REVENUE_BY_MONTH_SQL = """
SELECT restaurantId, CAST(date_trunc('month', reservTime) AS DATE) AS month, count(*) AS orders,
  coalesce(sum(priceSum) FILTER (WHERE priceSum <> -1), 0) AS revenue,
  count(*) FILTER (WHERE priceSum = -1) AS unpricedOrders,
  coalesce(sum(priceSum) FILTER (WHERE priceSum <> -1 AND isVisited = 1), 0) AS visitedRevenue
FROM reservations GROUP BY ALL
"""

PEAK_SLOTS_SQL = """
WITH s AS (
  SELECT restaurantId, time_bucket(INTERVAL 30 MINUTE, reservTime) AS slot,
         coalesce(sum(people), 0) AS guests, count(*) AS bookings
  FROM reservations GROUP BY ALL)
SELECT restaurantId, slot, guests, bookings FROM s
QUALIFY row_number() OVER (PARTITION BY restaurantId ORDER BY guests DESC, slot) = 1
"""

USER_ORDER_SUMMARY_SQL = """
SELECT userId, count(*) AS orders, count(*) FILTER (WHERE isVisited = 1) AS visits,
  count(DISTINCT restaurantId) AS restaurants,
  coalesce(sum(priceSum) FILTER (WHERE priceSum <> -1), 0) AS spend,
  min(createdAt) AS firstBooking, max(createdAt) AS lastBooking,
  min(reservTime) FILTER (WHERE reservTime >= TIMESTAMP '2024-11-01 00:00:00') AS nextReservation
FROM reservations GROUP BY userId
"""

LEAD_TIME_PROFILE_SQL = """
WITH x AS (SELECT restaurantId, (epoch_us(reservTime) - epoch_us(createdAt)) / 60000000.0 AS m FROM reservations)
SELECT restaurantId, CASE WHEN m < 1440 THEN 'same_day' WHEN m < 4320 THEN '1_3_days'
  WHEN m < 10080 THEN '4_7_days' ELSE 'later' END AS bucket, count(*) AS bookings
FROM x GROUP BY ALL
"""

MENU_POPULARITY_SQL = """
WITH per AS (SELECT menuId, count(DISTINCT orderId) AS orders, sum(count) AS units FROM order_detail GROUP BY menuId)
SELECT m.restaurantId, per.menuId, m.menuName, per.orders, per.units,
  CAST(row_number() OVER (PARTITION BY m.restaurantId ORDER BY per.units DESC, per.menuId) AS INT) AS rank
FROM per JOIN menu m ON m.id = per.menuId
"""

MENU_PRICE_AUDIT_SQL = """
SELECT restaurantId, count(*) AS items, count(*) FILTER (WHERE price = -1) AS unpriced,
  count(*) FILTER (WHERE price < 0 AND price <> -1) AS otherNegative,
  count(*) FILTER (WHERE price = 0) AS zero,
  min(price) FILTER (WHERE price >= 0) AS minPrice, max(price) FILTER (WHERE price >= 0) AS maxPrice
FROM menu GROUP BY restaurantId
"""

RESTAURANT_GEO_AUDIT_SQL = """
SELECT id, name, latitude, longitude, CASE
  WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
  WHEN latitude = 0 AND longitude = 0 THEN 'zero'
  WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range' END AS problem
FROM restaurant WHERE problem IS NOT NULL
"""

CATEGORY_STATS_SQL = """
WITH per AS (SELECT restaurantId, count(*) AS n, count(rating) AS rn, sum(rating) AS rs FROM review GROUP BY restaurantId)
SELECT category, count(*) AS restaurants, count(per.n) AS reviewed, coalesce(sum(per.n), 0) AS reviews,
  CASE WHEN coalesce(sum(per.rn), 0) = 0 THEN NULL
       ELSE floor((20000 * sum(per.rs) + sum(per.rn)) / (2 * sum(per.rn))) / 10000.0 END AS avgRating
FROM restaurant r LEFT JOIN per ON per.restaurantId = r.id GROUP BY category
"""

DENSITY_GRID_SQL = """
WITH per AS (SELECT restaurantId, count(*) AS n FROM review GROUP BY restaurantId)
SELECT CAST(floor(latitude * 100) AS INT) AS latCell, CAST(floor(longitude * 100) AS INT) AS lngCell,
  count(*) AS restaurants, count(DISTINCT category) AS categories, coalesce(sum(per.n), 0) AS reviews
FROM restaurant r LEFT JOIN per ON per.restaurantId = r.id
WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
"""

DUPLICATE_ACCOUNTS_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, list_sort(list(id)) AS ids, count(*) AS count
FROM users GROUP BY 1 HAVING count(*) >= 2
"""

DOUBLE_BOOKINGS_SQL = """
SELECT a.userId, a.id AS id1, b.id AS id2, a.restaurantId AS restaurantId1, b.restaurantId AS restaurantId2,
  CAST(floor(abs(epoch_us(b.reservTime) - epoch_us(a.reservTime)) / 60000000) AS BIGINT) AS gapMinutes
FROM reservations a JOIN reservations b ON a.userId = b.userId AND a.id < b.id
 AND a.restaurantId <> b.restaurantId
 AND a.reservTime < b.reservTime + INTERVAL 2 HOUR AND b.reservTime < a.reservTime + INTERVAL 2 HOUR
"""

SIGNUP_COHORTS_SQL = """
WITH per AS (
  SELECT u.id, CAST(date_trunc('month', u.createdAt) AS DATE) AS cohort,
    max(CASE WHEN r.createdAt >= u.createdAt AND r.createdAt <= u.createdAt + INTERVAL 30 DAY THEN 1 ELSE 0 END) AS b30,
    max(CASE WHEN r.userId IS NOT NULL THEN 1 ELSE 0 END) AS ever
  FROM users u LEFT JOIN reservations r ON r.userId = u.id GROUP BY u.id, cohort)
SELECT cohort, count(*) AS users, sum(b30) AS booked30, sum(ever) AS bookedEver FROM per GROUP BY cohort
"""

CITY_LEADERBOARD_SQL = """
WITH st AS (SELECT restaurantId, count(*) AS cnt, count(rating) AS rn, sum(rating) AS rs FROM review GROUP BY restaurantId),
rr AS (SELECT r.id, r.name, r.locCity, coalesce(st.cnt, 0) AS cnt,
         CASE WHEN coalesce(st.rn, 0) = 0 THEN 0.0 ELSE floor((20000 * st.rs + st.rn) / (2 * st.rn)) / 10000.0 END AS avg
       FROM restaurant r LEFT JOIN st ON st.restaurantId = r.id)
SELECT locCity, CAST(rank AS INT) AS rank, id, name, cnt, avg FROM (
  SELECT *, row_number() OVER (PARTITION BY locCity ORDER BY avg DESC, cnt DESC, id) AS rank FROM rr)
WHERE rank <= 10
"""

KEYWORD_DEMAND_SQL = r"""
WITH s AS (SELECT * FROM searches QUALIFY row_number() OVER (PARTITION BY requestId) = 1),
t AS (SELECT requestId, jti, unnest(list_distinct(regexp_extract_all(lower(keyword), '[\pL\pN_]+'))) AS term
      FROM s WHERE keyword IS NOT NULL),
g AS (SELECT term, count(*) AS searches, count(*) FILTER (WHERE jti IS NULL) AS anonymous FROM t GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, term) AS INT) AS rank, term, searches, anonymous
FROM g ORDER BY searches DESC, term LIMIT 100
"""

SEARCH_SESSIONS_SQL = r"""
WITH s AS (SELECT * FROM searches WHERE jti IS NOT NULL QUALIFY row_number() OVER (PARTITION BY requestId) = 1),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
      FROM s WINDOW w AS (PARTITION BY jti ORDER BY ts, requestId)),
h AS (SELECT *, sum(nw) OVER (PARTITION BY jti ORDER BY ts, requestId ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT jti, min(ts) AS sessionStart, max(ts) AS sessionEnd, count(*) AS searches,
  list_sort(list_distinct(list(NULLIF(regexp_replace(keyword, '^\s+|\s+$', '', 'g'), '')))) AS keywords
FROM h GROUP BY jti, sid
"""

DANGLING_REFERENCES_SQL = """
WITH c AS (
  SELECT 'review.restaurantId' AS "check", restaurantId AS v, restaurantId IN (SELECT id FROM restaurant) AS ok FROM review WHERE restaurantId IS NOT NULL
  UNION ALL SELECT 'menu.restaurantId', restaurantId, restaurantId IN (SELECT id FROM restaurant) FROM menu WHERE restaurantId IS NOT NULL
  UNION ALL SELECT 'reservations.restaurantId', restaurantId, restaurantId IN (SELECT id FROM restaurant) FROM reservations WHERE restaurantId IS NOT NULL
  UNION ALL SELECT 'reservations.userId', userId, userId IN (SELECT id FROM users) FROM reservations WHERE userId IS NOT NULL
  UNION ALL SELECT 'face.userId', userId, userId IN (SELECT id FROM users) FROM face WHERE userId IS NOT NULL
  UNION ALL SELECT 'order_detail.orderId', orderId, orderId IN (SELECT id FROM reservations) FROM order_detail WHERE orderId IS NOT NULL
  UNION ALL SELECT 'order_detail.menuId', menuId, menuId IN (SELECT id FROM menu) FROM order_detail WHERE menuId IS NOT NULL)
SELECT "check", count(*) AS total, count(*) FILTER (WHERE NOT ok) AS rows,
       count(DISTINCT v) FILTER (WHERE NOT ok) AS distinctValues FROM c GROUP BY "check"
UNION ALL
SELECT 'gallery.faceId', count(*), count(*) FILTER (WHERE faceId NOT IN (SELECT faceId FROM face WHERE faceId IS NOT NULL)),
  count(DISTINCT faceId) FILTER (WHERE faceId NOT IN (SELECT faceId FROM face WHERE faceId IS NOT NULL))
FROM gallery WHERE collectionId = 'guests-main' AND faceId IS NOT NULL
"""

COVISIT_EDGES_SQL = """
WITH s AS (SELECT userId, restaurantId,
             lag(restaurantId) OVER (PARTITION BY userId ORDER BY reservTime, id) AS prev FROM reservations)
SELECT prev AS src, restaurantId AS dst, count(*)::DOUBLE AS w FROM s WHERE prev IS NOT NULL GROUP BY ALL
"""

MENU_ITEM_TRENDS_SQL = """
WITH w AS (
  SELECT d.menuId, CAST(date_trunc('week', CAST(r.reservTime AS DATE)) AS DATE) AS week,
         sum(d.count) AS units, count(DISTINCT d.orderId) AS orders
  FROM order_detail d JOIN reservations r ON r.id = d.orderId GROUP BY ALL)
SELECT m.restaurantId, w.menuId, m.menuName, w.week, w.units, w.orders,
  coalesce(p.units, 0) AS prevUnits, w.units - coalesce(p.units, 0) AS change
FROM w LEFT JOIN w p ON p.menuId = w.menuId AND p.week = w.week - INTERVAL 7 DAY
JOIN menu m ON m.id = w.menuId
"""
