"""Order intake and order history.

Order calls carry a JSON body ``{people, reservTime, type, menuInfo: [{menuId, price,
count}]}``.  Intake parses bodies with a declared schema (every scalar read as text,
then checked and cast column-wise, so a malformed call becomes a reject row instead of
a failed job), prices each order at the prices the client sent, assigns ids that are
stable on a rerun and stores header and lines as one nested row, so a single file
commit holds both.

History and detail views nest an order's lines (with today's menu fields) and its
restaurant under the reservation row.  Pages are cut before any enrichment join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from dinegrid.functions.timefmt import iso_timestamp
from dinegrid.operators.ranking import top_per_group
from dinegrid.operators.sequence import pages

# Bodies are read with every scalar as text; checks and casts come after.
ORDER_BODY_SCHEMA = StructType([
    StructField("people", StringType()),
    StructField("reservTime", StringType()),
    StructField("type", StringType()),
    StructField("menuInfo", ArrayType(StructType([
        StructField("menuId", StringType()),
        StructField("price", StringType()),
        StructField("count", StringType()),
    ]))),
])
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
# Accepted reservation time layouts: date, then space or T, then HH:mm with optional :ss.
LOCAL_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$"
HISTORY_PAGE = 20
NOT_VISITED = 0
UNKNOWN_PRICE = -1

RESERVATION_COLUMNS = ["id", "userId", "restaurantId", "people", "reservTime", "type",
                       "createdAt", "isVisited", "priceSum"]
SHOWN = ["orderInfo", "menuInfo", "restaurantInfo"]
LINE_FIELDS = ["menuId", "count", "menuName", "price", "description", "imgUrl"]
RESTAURANT_COLUMNS = ["id", "name", "category", "locCity", "locDistrict", "locDetail",
                      "latitude", "longitude", "createdAt", "updatedAt"]
LINE_TYPE = "array<struct<menuId:bigint,price:bigint,count:int>>"


def _int(c: Column, t: str) -> Column:
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast(t))


def _single_object(body: str) -> Column:
    """The body as one JSON object, null when anything else stands before or after it.

    The parser stops at the end of the first value.  Set inside a list and inside another
    object, a body with more text after its object can't be read both ways.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), ArrayType(ORDER_BODY_SCHEMA), strict)
    held = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), StructType([StructField("body", ORDER_BODY_SCHEMA)]), strict)
    return F.when(F.size(listed) == 1, held["body"])


def parse_order_bodies(order_requests: DataFrame) -> DataFrame:
    """One row per distinct call: typed fields and status ok, or bad_json with the raw body.

    A call whose total doesn't fit a 64-bit number is rejected too.
    """
    r = order_requests.dropDuplicates(["requestId"])
    r = r.withColumn("_b", _single_object("body"))
    people = _int(F.col("_b.people"), "int")
    typ = _int(F.col("_b.type"), "int")
    rt_text = F.col("_b.reservTime")
    rtime = F.when(rt_text.rlike(LOCAL_TIME_TEXT),
                   F.regexp_replace(rt_text, "T", " ").try_cast("timestamp_ntz"))
    lines = F.transform("_b.menuInfo", lambda x: F.struct(
        _int(x["menuId"], "bigint").alias("menuId"),
        _int(x["price"], "bigint").alias("price"),
        _int(x["count"], "int").alias("count")))
    r = r.withColumn("_people", people).withColumn("_type", typ).withColumn("_rt", rtime) \
         .withColumn("_lines", lines)
    lines_ok = F.forall("_lines", lambda x: x.isNotNull() & x["menuId"].isNotNull()
                        & x["price"].isNotNull() & x["count"].isNotNull())
    ok = (F.col("_b").isNotNull() & F.col("_people").isNotNull() & F.col("_type").isNotNull()
          & F.col("_rt").isNotNull() & F.col("_lines").isNotNull()
          & F.coalesce(lines_ok, F.lit(False)) & total_price(F.col("_lines")).isNotNull())
    return r.select(
        "requestId", F.when(ok, F.lit("ok")).otherwise(F.lit("bad_json")).alias("status"),
        "ts", "userId", "restaurantId",
        F.when(ok, F.col("_people")).alias("people"),
        F.when(ok, F.col("_rt")).alias("reservTime"),
        F.when(ok, F.col("_type")).alias("type"),
        F.when(ok, F.col("_lines")).cast(LINE_TYPE).alias("menuInfo"),
        F.when(~ok, F.col("body")).alias("body"))


def total_price(lines: Column) -> Column:
    """-1 when any line price is exactly -1, else the sum of price x count (0 when empty).

    Null when the sum is too large for a 64-bit number.
    """
    summed = F.aggregate(lines, F.lit(0).cast("long"),
                         lambda acc, x: F.try_add(acc, F.try_multiply(x["price"], x["count"].cast("long"))))
    return F.when(F.exists(lines, lambda x: x["price"] == F.lit(UNKNOWN_PRICE)),
                  F.lit(UNKNOWN_PRICE).cast("long")).otherwise(summed)


def order_totals(parsed: DataFrame) -> DataFrame:
    """(requestId, priceSum, lineCount, units) for parsed ok calls."""
    ok = parsed.where(F.col("status") == "ok")
    units = F.aggregate("menuInfo", F.lit(0).cast("long"), lambda acc, x: acc + x["count"].cast("long"))
    return ok.select("requestId", total_price(F.col("menuInfo")).alias("priceSum"),
                     F.size("menuInfo").cast("int").alias("lineCount"), units.alias("units"))


def id_base(reservations: DataFrame) -> DataFrame:
    """One row holding the largest stored reservation id (0 for an empty table)."""
    return reservations.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))


def place_orders(order_requests: DataFrame, reservations: DataFrame | None = None,
                 base: int | None = None) -> DataFrame:
    """New reservations from order calls, with their lines nested.

    orderId = largest stored id + requestId: unique, never a stored id and the same on
    every rerun over the same tables.  The id base is a scalar subquery, or ``base``
    when given (a stream fixes it when it starts).
    Columns: requestId, status, orderId, userId, restaurantId, people, reservTime, type,
    createdAt, isVisited, priceSum, lineCount, lines (menuId, count), body (rejects only).
    """
    parsed = parse_order_bodies(order_requests)
    base_col = F.lit(base).cast("long") if base is not None else id_base(reservations).scalar()
    ok = F.col("status") == "ok"
    return parsed.withColumn("_base", base_col).select(
        "requestId", "status",
        F.when(ok, F.col("_base") + F.col("requestId")).alias("orderId"),
        F.when(ok, F.col("userId")).alias("userId"),
        F.when(ok, F.col("restaurantId")).alias("restaurantId"),
        "people", "reservTime", "type",
        F.when(ok, F.col("ts")).alias("createdAt"),
        F.when(ok, F.lit(NOT_VISITED)).cast("int").alias("isVisited"),
        F.when(ok, total_price(F.col("menuInfo"))).alias("priceSum"),
        F.when(ok, F.size("menuInfo")).cast("int").alias("lineCount"),
        F.transform("menuInfo", lambda x: F.struct(x["menuId"].alias("menuId"),
                                                   x["count"].alias("count"))).alias("lines"),
        "body")


PLACED_COLUMNS = ["requestId", "status", "orderId", "userId", "restaurantId", "people",
                  "reservTime", "type", "createdAt", "isVisited", "priceSum", "lineCount"]


def commit_orders(placed: DataFrame, out_dir: str) -> None:
    """Store one batch of order calls with a single Parquet write, hence one commit:
    accepted orders carry their lines nested, rejected calls their raw body.

    ``reservations`` and ``order_detail`` rows are projections of this table
    (:func:`stored_orders`, :func:`stored_order_lines`), so a header is never stored
    without its lines.  The batch folder is written with ``overwrite``, so a rerun
    replaces, never duplicates, what an earlier run of the batch wrote.
    """
    placed.write.mode("overwrite").parquet(f"{out_dir}/calls")


def read_committed(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/calls")


def stored_orders(calls: DataFrame) -> DataFrame:
    """Reservation rows (plus sourceRequestId) of the accepted calls of a batch."""
    return (calls.where(F.col("status") == "ok")
            .select(F.col("orderId").alias("id"), "userId", "restaurantId", "people", "reservTime", "type",
                    "createdAt", "isVisited", "priceSum", F.col("requestId").alias("sourceRequestId")))


def stored_order_lines(calls: DataFrame) -> DataFrame:
    """The order-line rows (orderId, menuId, count) of the accepted calls of a batch."""
    return (calls.where(F.col("status") == "ok")
            .select("orderId", F.explode("lines").alias("l"))
            .select("orderId", "l.menuId", "l.count"))


def merge_reservations(reservations: DataFrame, checkins: DataFrame, placed: DataFrame) -> DataFrame:
    """A new version of ``reservations``: visit marks applied and accepted orders added.

    Stored rows keep a null sourceRequestId; new rows carry the call they came from.
    Ids of new rows never collide with stored ids (see :func:`place_orders`).
    """
    from dinegrid.plans.faces import mark_visited
    marked = mark_visited(reservations, checkins).select(
        *RESERVATION_COLUMNS, F.lit(None).cast("long").alias("sourceRequestId"))
    return marked.unionByName(stored_orders(placed))


def merge_order_lines(order_detail: DataFrame, placed: DataFrame) -> DataFrame:
    """A new version of ``order_detail``: stored lines, and those of accepted orders with the call they came from."""
    return order_detail.select("orderId", "menuId", "count", F.lit(None).cast("long").alias("sourceRequestId")).unionByName(
        placed.where(F.col("status") == "ok").select("orderId", F.explode("lines").alias("l"), F.col("requestId").alias("sourceRequestId"))
        .select("orderId", "l.menuId", "l.count", "sourceRequestId"))


# ---------------------------------------------------------------- current lines

def lines_with_menu(order_detail: DataFrame, menu: DataFrame) -> DataFrame:
    """Order lines joined to today's menu item; lines of unknown items are dropped."""
    m = menu.select(F.col("id").alias("menuId"), "menuName", "price", "description", "imgUrl")
    return order_detail.join(m, "menuId")


def order_lines_current(order_detail: DataFrame, menu: DataFrame) -> DataFrame:
    j = lines_with_menu(order_detail, menu)
    total = F.when(F.col("price") != UNKNOWN_PRICE, F.col("price") * F.col("count").cast("long"))
    return j.select("orderId", "menuId", "count", "menuName", "price", "description", "imgUrl",
                    total.alias("lineTotal"))


def nested_lines(order_detail: DataFrame, menu: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """(orderId, menuInfo) with lines sorted by menuId then count; only orders with lines.

    With ``orders``, lines are first semi-joined to those order ids (a page), so only
    the lines that are shown get enriched and collected.
    """
    od = order_detail
    if orders is not None:
        od = od.join(orders.select(F.col("id").alias("orderId")).distinct(), "orderId", "left_semi")
    j = lines_with_menu(od, menu)
    item = F.struct(*[F.col(c) for c in LINE_FIELDS])
    return j.groupBy("orderId").agg(F.array_sort(F.collect_list(item)).alias("menuInfo"))


def _order_struct() -> Column:
    return F.struct(*[F.col(c) for c in RESERVATION_COLUMNS])


_LINES_TYPE = "array<struct<menuId:bigint,count:int,menuName:string,price:bigint,description:string,imgUrl:string>>"


def _empty_lines() -> Column:
    return F.array().cast(_LINES_TYPE)


def order_history(reservations: DataFrame, order_detail: DataFrame, menu: DataFrame,
                  restaurant: DataFrame, page: int = HISTORY_PAGE) -> DataFrame:
    """First history page of every user: (userId, rank, orderInfo, menuInfo, restaurantInfo)."""
    from dinegrid.session import checkpoint_root
    checkpoint_root(reservations.sparkSession)
    # The page feeds both the line filter and the output: rank once.
    ranked = top_per_group(reservations, ["userId"], [F.desc("reservTime"), F.asc("id")], page) \
        .checkpoint(eager=True)
    return _shown(ranked, order_detail, menu, restaurant).select("userId", F.col("rank").cast("int").alias("rank"), *SHOWN)


def history_pages(calls: DataFrame, reservations: DataFrame, order_detail: DataFrame, menu: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Any page of a user's order history, newest booking first.

    ``calls`` has userId, offset and limit; these are 0 and 20 when missing.  One row per order
    shown: (userId, offset, limit, rank, orderInfo, menuInfo, restaurantInfo).
    """
    asked = calls.select("userId", F.greatest(F.coalesce("offset", F.lit(0)), F.lit(0)).cast("long").alias("offset"),
                         F.greatest(F.coalesce("limit", F.lit(HISTORY_PAGE)), F.lit(0)).cast("long").alias("limit")).distinct()
    page = pages(reservations.select(*RESERVATION_COLUMNS), "userId", [F.desc("reservTime"), F.asc("id")], asked)
    page = page.select(F.col("offset").alias("_offset"), F.col("limit").alias("_limit"), F.col("_place").cast("int").alias("rank"), "_row.*").checkpoint(eager=True)
    return _shown(page, order_detail, menu, restaurant).select(
        "userId", F.col("_offset").alias("offset"), F.col("_limit").alias("limit"), "rank", *SHOWN)


def _shown(ranked: DataFrame, order_detail: DataFrame, menu: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Orders of a page with SHOWN: the order, its lines and its restaurant."""
    lines = nested_lines(order_detail, menu, ranked)
    rest = restaurant.select(F.col("id").alias("_rid"),
                             F.struct(*[F.col(c) for c in RESTAURANT_COLUMNS]).alias("restaurantInfo"))
    out = (ranked.join(lines, ranked["id"] == lines["orderId"], "left")
           .join(rest, F.col("restaurantId") == F.col("_rid"), "left"))
    return out.withColumns({"orderInfo": _order_struct(), "menuInfo": F.coalesce(F.col("menuInfo"), _empty_lines())})


def order_details(reservations: DataFrame, order_detail: DataFrame, menu: DataFrame) -> DataFrame:
    """Every order shown to its owner and to one other user, plus unknown order ids."""
    owner = reservations.select(F.col("id").alias("orderId"), F.col("userId").alias("requesterId"))
    other = reservations.select(F.col("id").alias("orderId"), (F.col("userId") + 1).alias("requesterId"))
    unknown = (order_detail.select("orderId").distinct()
               .join(reservations.select(F.col("id").alias("orderId")), "orderId", "left_anti")
               .select("orderId", F.lit(0).cast("long").alias("requesterId")))
    req = owner.unionByName(other).unionByName(unknown)
    lines = nested_lines(order_detail, menu)
    j = (req.join(reservations, req["orderId"] == reservations["id"], "left")
         .join(lines, "orderId", "left"))
    status = (F.when(F.col("id").isNull(), F.lit("not_found"))
              .when(F.col("requesterId") != F.col("userId"), F.lit("forbidden"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    return j.select("orderId", "requesterId", status.alias("status"),
                    F.when(ok, _order_struct()).alias("orderInfo"),
                    F.when(ok, F.coalesce(F.col("menuInfo"), _empty_lines())).alias("menuInfo"))


def order_price_drift(reservations: DataFrame, order_detail: DataFrame, menu: DataFrame) -> DataFrame:
    """Stored total against the total at today's menu prices, per reservation."""
    m = menu.select(F.col("id").alias("menuId"), "price")
    lines = order_detail.join(m, "menuId", "left")
    matched = F.col("price").isNotNull()
    per = lines.groupBy("orderId").agg(
        F.count(F.when(matched, F.lit(1))).alias("_m"),
        F.count(F.when(~matched, F.lit(1))).alias("_x"),
        F.max(F.when(F.col("price") == UNKNOWN_PRICE, F.lit(1)).otherwise(F.lit(0))).alias("_unk"),
        F.sum(F.when(matched, F.col("price") * F.col("count").cast("long"))).alias("_sum"))
    j = reservations.join(per, reservations["id"] == per["orderId"], "left")
    cur = (F.when(F.coalesce(F.col("_unk"), F.lit(0)) == 1, F.lit(None).cast("long"))
           .otherwise(F.coalesce(F.col("_sum"), F.lit(0)).cast("long")))
    drift = F.when(cur.isNotNull() & (F.col("priceSum") != UNKNOWN_PRICE), cur - F.col("priceSum"))
    return j.select("id", "priceSum", F.coalesce(F.col("_m"), F.lit(0)).cast("int").alias("matchedLines"),
                    F.coalesce(F.col("_x"), F.lit(0)).cast("int").alias("missingLines"),
                    cur.alias("currentSum"), drift.alias("drift"))


def iso_timestamps(reservations: DataFrame) -> DataFrame:
    return reservations.select("id", iso_timestamp("reservTime").alias("reservTime"),
                               iso_timestamp("createdAt").alias("createdAt"))


# ---------------------------------------------------------------- archive

def reservation_archive(reservations: DataFrame, order_detail: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reservations with their (menuId, count) lines nested, and the lines with no reservation."""
    ids = reservations.select(F.col("id").alias("orderId"))
    known = order_detail.join(ids, "orderId", "left_semi")
    orphans = order_detail.join(ids, "orderId", "left_anti")
    nested = known.groupBy("orderId").agg(
        F.array_sort(F.collect_list(F.struct("menuId", "count"))).alias("lines"))
    empty = F.array().cast("array<struct<menuId:bigint,count:int>>")
    arch = (reservations.join(nested, reservations["id"] == nested["orderId"], "left")
            .select(*RESERVATION_COLUMNS, F.to_date("reservTime").alias("reservDate"),
                    F.coalesce(F.col("lines"), empty).alias("lines")))
    return arch, orphans


def write_archive(archive: DataFrame, orphans: DataFrame, out_dir: str) -> None:
    """Write the archive partitioned by reservation date, replacing any earlier copy,
    and the orphan lines to a quarantine folder beside it."""
    (archive.repartition("reservDate").write.mode("overwrite")
     .partitionBy("reservDate").parquet(f"{out_dir}/reservations"))
    orphans.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    d = spark.read.parquet(f"{out_dir}/reservations")
    return d.select(*RESERVATION_COLUMNS, "reservDate", "lines")
