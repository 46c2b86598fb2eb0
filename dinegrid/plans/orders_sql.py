"""Reference SQL (DuckDB dialect) stating what the ordering jobs return."""

_LINE = ("struct_pack(menuId := d.menuId, count := d.count, menuName := m.menuName, price := m.price, "
         "description := m.description, imgUrl := m.imgUrl)")
_ORDER = ("struct_pack(id := r.id, userId := r.userId, restaurantId := r.restaurantId, people := r.people, "
          "reservTime := r.reservTime, type := r.type, createdAt := r.createdAt, isVisited := r.isVisited, "
          "priceSum := r.priceSum)")
_REST = ("struct_pack(id := rs.id, name := rs.name, category := rs.category, locCity := rs.locCity, "
         "locDistrict := rs.locDistrict, locDetail := rs.locDetail, latitude := rs.latitude, "
         "longitude := rs.longitude, createdAt := rs.createdAt, updatedAt := rs.updatedAt)")

# Lines with today's menu fields, nested per order and sorted by menuId then count.
_NESTED_LINES = f"""SELECT d.orderId, list_sort(list({_LINE})) AS menuInfo
  FROM order_detail d JOIN menu m ON m.id = d.menuId GROUP BY d.orderId"""

ORDER_HISTORY_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY reservTime DESC, id) AS rank
  FROM reservations QUALIFY rank <= 20),
lines AS ({_NESTED_LINES})
SELECT r.userId, CAST(r.rank AS INT) AS rank, {_ORDER} AS orderInfo,
  coalesce(lines.menuInfo, []) AS menuInfo,
  CASE WHEN rs.id IS NULL THEN NULL ELSE {_REST} END AS restaurantInfo
FROM ranked r LEFT JOIN lines ON lines.orderId = r.id LEFT JOIN restaurant rs ON rs.id = r.restaurantId
"""

ORDER_DETAILS_SQL = f"""
WITH req AS (
  SELECT id AS orderId, userId AS requesterId FROM reservations
  UNION ALL SELECT id, userId + 1 FROM reservations
  UNION ALL SELECT DISTINCT orderId, 0 FROM order_detail WHERE orderId NOT IN (SELECT id FROM reservations)),
lines AS ({_NESTED_LINES}),
j AS (
  SELECT req.orderId, req.requesterId,
    CASE WHEN r.id IS NULL THEN 'not_found' WHEN req.requesterId <> r.userId THEN 'forbidden' ELSE 'ok' END AS status,
    {_ORDER} AS o, coalesce(lines.menuInfo, []) AS l
  FROM req LEFT JOIN reservations r ON r.id = req.orderId LEFT JOIN lines ON lines.orderId = req.orderId)
SELECT orderId, requesterId, status, CASE WHEN status = 'ok' THEN o END AS orderInfo,
       CASE WHEN status = 'ok' THEN l END AS menuInfo
FROM j
"""

ORDER_LINES_CURRENT_SQL = """
SELECT d.orderId, d.menuId, d.count, m.menuName, m.price, m.description, m.imgUrl,
       CASE WHEN m.price <> -1 THEN m.price * d.count END AS lineTotal
FROM order_detail d JOIN menu m ON m.id = d.menuId
"""

ORDER_PRICE_DRIFT_SQL = """
WITH per AS (
  SELECT d.orderId, count(m.id) AS matched, count(*) - count(m.id) AS missing,
         bool_or(m.price = -1) AS unk, sum(m.price * d.count) AS s
  FROM order_detail d LEFT JOIN menu m ON m.id = d.menuId GROUP BY d.orderId),
x AS (
  SELECT r.id, r.priceSum, CAST(coalesce(per.matched, 0) AS INT) AS matchedLines,
    CAST(coalesce(per.missing, 0) AS INT) AS missingLines,
    CASE WHEN coalesce(per.unk, false) THEN NULL ELSE CAST(coalesce(per.s, 0) AS BIGINT) END AS currentSum
  FROM reservations r LEFT JOIN per ON per.orderId = r.id)
SELECT *, CASE WHEN currentSum IS NOT NULL AND priceSum <> -1 THEN currentSum - priceSum END AS drift FROM x
"""

ISO_TIMESTAMPS_SQL = """
SELECT id,
  strftime(reservTime, '%Y-%m-%dT%H:%M:%S') ||
    CASE WHEN epoch_us(reservTime) % 1000000 <> 0 THEN strftime(reservTime, '.%f') ELSE '' END AS reservTime,
  strftime(createdAt, '%Y-%m-%dT%H:%M:%S') ||
    CASE WHEN epoch_us(createdAt) % 1000000 <> 0 THEN strftime(createdAt, '.%f') ELSE '' END AS createdAt
FROM reservations
"""

RESERVATION_ARCHIVE_SQL = """
WITH l AS (SELECT orderId, list_sort(list(struct_pack(menuId := menuId, count := count))) AS lines
           FROM order_detail GROUP BY orderId)
SELECT r.*, CAST(r.reservTime AS DATE) AS reservDate, coalesce(l.lines, []) AS lines
FROM reservations r LEFT JOIN l ON l.orderId = r.id
"""
