"""Restaurant discovery: search-call validation, keyword matching, review figures,
distance ranking and result pages.

A search call asks for a page of restaurants near an origin, optionally filtered by a
keyword whose every term must be the prefix of a word of the listing, and sorted by
distance, mean rating (``avg``) or review count (``cnt``).  Here a whole log of calls
is answered by one job:

* calls are de-duplicated and validated column-wise (no Python per row);
* keyword matching runs once per distinct term, through a prefix index of restaurant
  tokens, and once per distinct term set, never once per call;
* rankings that do not depend on the origin (``avg``, ``cnt``) are computed once per
  term set; distance rankings once per distinct origin and term set, using an exact
  nearest-neighbour search over a grid pyramid rather than a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinegrid.functions.geo import distance_m
from dinegrid.functions.stats import mean_half_up_4
from dinegrid.functions.text import SEARCHABLE_COLUMNS, keyword_terms, strip_ws, tokens
from dinegrid.functions.timefmt import iso_timestamp
from dinegrid.operators.ranking import page_bounds, top_per_group, top_to_depth
from dinegrid.operators.sequence import pages
from dinegrid.operators.spatial import nearest_k
from dinegrid.sources.tables import Tables

# Decimal number text as the service's float() parser accepts it (plus nan/inf).
NUMBER_TEXT = r"^\s*[+-]?(((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)|(?i:nan|inf|infinity))\s*$"
# Integer text as int() accepts it.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
# Sort orders a search may ask for.
SEARCH_ORDERS = ("distance", "avg", "cnt")
DEFAULT_LIMIT = 20
# Longest token prefix stored in the prefix index; longer terms are checked exactly.
PREFIX_KEY_LEN = 3
# Term sets are sent to every task while they hold no more terms than this.
BROADCAST_TERMS = 2_000_000

RESTAURANT_COLUMNS = ["id", "name", "category", "locCity", "locDistrict", "locDetail",
                      "latitude", "longitude", "createdAt", "updatedAt"]


# ---------------------------------------------------------------- validation

def _missing(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def validate_searches(searches: DataFrame) -> DataFrame:
    """One row per distinct requestId with parsed parameters and a status.

    status, first that applies: missing_coords, bad_order, bad_number, bad_lat,
    bad_lng, bad_page, ok.  Parsed columns are null for the first three.
    """
    return validate_search_rows(searches.dropDuplicates(["requestId"]))


def validate_search_rows(s: DataFrame) -> DataFrame:
    """:func:`validate_searches` row by row, without de-duplication (usable on streams)."""
    lat, lng, off, lim, order = (F.col(c) for c in ("lat", "lng", "offset", "limit", "order"))
    order_n = (F.when(_missing(order), F.lit("distance"))
               .when(order == F.lit("dist"), F.lit("distance")).otherwise(order))
    # Casts read "nan" without a sign only.
    number = lambda c: F.regexp_replace(strip_ws(c), r"^[+-](?=(?i:nan)$)", "").try_cast("double")
    lat_v, lng_v = number(lat), number(lng)
    off_v = F.when(_missing(off), F.lit(0)).otherwise(strip_ws(off).try_cast("long"))
    lim_v = F.when(_missing(lim), F.lit(DEFAULT_LIMIT)).otherwise(strip_ws(lim).try_cast("long"))
    bad_number = (~lat.rlike(NUMBER_TEXT) | ~lng.rlike(NUMBER_TEXT)
                  | (~_missing(off) & ~off.rlike(INTEGER_TEXT))
                  | (~_missing(lim) & ~lim.rlike(INTEGER_TEXT))
                  | (~_missing(off) & off_v.isNull()) | (~_missing(lim) & lim_v.isNull()))
    status = (F.when(_missing(lat) | _missing(lng), F.lit("missing_coords"))
              .when(~order_n.isin(*SEARCH_ORDERS), F.lit("bad_order"))
              .when(bad_number, F.lit("bad_number"))
              .when(~lat_v.between(-90.0, 90.0), F.lit("bad_lat"))
              .when(~lng_v.between(-180.0, 180.0), F.lit("bad_lng"))
              .when((off_v < 0) | (lim_v < 0), F.lit("bad_page"))
              .otherwise(F.lit("ok")))
    kw = strip_ws(F.col("keyword"))
    s = s.select("requestId", "ts", "jti", status.alias("status"), lat_v.alias("_lat"),
                 lng_v.alias("_lng"), off_v.alias("_off"), lim_v.alias("_lim"),
                 order_n.alias("_order"), F.when(kw != F.lit(""), kw).alias("_kw"))
    parsed = ~F.col("status").isin("missing_coords", "bad_order", "bad_number")
    return s.select(
        "requestId", "status",
        F.when(parsed, F.col("_lat")).alias("lat"),
        F.when(parsed, F.col("_lng")).alias("lng"),
        F.when(parsed, F.col("_off")).cast("long").alias("offset"),
        F.when(parsed, F.col("_lim")).cast("long").alias("limit"),
        F.when(parsed, F.col("_order")).alias("order"),
        F.when(parsed, F.col("_kw")).alias("keyword"),
        "ts", "jti")


def search_terms(searches: DataFrame) -> DataFrame:
    """(requestId, keyword, terms) for every distinct call whose keyword is not null."""
    return (searches.dropDuplicates(["requestId"]).where(F.col("keyword").isNotNull())
            .select("requestId", "keyword", keyword_terms("keyword").alias("terms")))


# ---------------------------------------------------------------- keyword index

def keyword_index(restaurant: DataFrame) -> DataFrame:
    """(token, id, fields): every distinct token of a listing and the columns it occurs in."""
    per_col = [restaurant.select(F.col("id"), F.explode(tokens(c)).alias("token"),
                                 F.lit(c).alias("field")) for c in SEARCHABLE_COLUMNS]
    allt = per_col[0]
    for d in per_col[1:]:
        allt = allt.unionByName(d)
    return (allt.groupBy("token", "id")
            .agg(F.array_sort(F.collect_set("field")).alias("fields"))
            .select("token", "id", "fields"))


def _prefix_key(c: Column) -> Column:
    return F.substring(c, 1, PREFIX_KEY_LEN)


def term_hits(terms: DataFrame, index: DataFrame) -> DataFrame:
    """(term, id) for every distinct term and every listing with a token it prefixes.

    Terms first meet the dictionary of distinct tokens, which grows far slower than the
    listings, and only the tokens that a term begins fetch theirs.  A token is found by its
    prefixes of length 1..PREFIX_KEY_LEN, an equi-join that settles short terms at once;
    longer terms are told apart by the full ``startswith`` test.
    """
    words = index.select("token").distinct()
    keyed = words.withColumn("_key", F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.length("token"), F.lit(PREFIX_KEY_LEN))), lambda n: F.substring("token", F.lit(1), n))))
    t = terms.select("term").distinct().withColumn("_key", _prefix_key(F.col("term")))
    begun = t.join(keyed, "_key").where(F.col("token").startswith(F.col("term"))).select("term", "token")
    return begun.join(index.select("token", "id"), "token").select("term", "id").distinct()


def numbered_termsets(termsets: DataFrame) -> DataFrame:
    """Distinct term sets (termsKey, terms) with a dense numeric ``_tsid``.

    Later joins and groupings key on the number instead of the keyword text (which
    may be hundreds of characters).  The table is checkpointed so the numbers stay
    fixed if a task is recomputed.
    """
    from dinegrid.session import checkpoint_root
    ts = termsets.select("termsKey", "terms").dropDuplicates(["termsKey"])
    checkpoint_root(termsets.sparkSession)
    return ts.withColumn("_tsid", F.monotonically_increasing_id()).checkpoint(eager=True)


def matches_by_id(numbered: DataFrame, index: DataFrame) -> DataFrame:
    """(_tsid, id) for each numbered term set and each listing matching all its terms.

    Each listing knows which of the terms it matches, as numbers.  A term set meets only the
    listings of its rarest term, and each of them settles the other terms by itself, so
    candidates that fail are never stored or sent on.
    """
    exploded = numbered.select("_tsid", F.size("terms").alias("_n"), F.explode("terms").alias("term"))
    terms = exploded.select("term").distinct().withColumn("_t", F.monotonically_increasing_id()).checkpoint(eager=True)
    hits = term_hits(terms, index).join(terms, "term").select("_t", "id")
    listings = hits.groupBy("id").agg(F.collect_list("_t").alias("_held")).select("id", "_held", F.explode("_held").alias("_seed"))
    freq = hits.groupBy("_t").agg(F.count(F.lit(1)).alias("_f"))
    # Sets with a term that no listing matches drop out here.
    sets = (exploded.join(terms, "term").join(freq, "_t").groupBy("_tsid", "_n")
            .agg(F.min_by("_t", F.struct("_f", "_t")).alias("_seed"), F.collect_list("_t").alias("_terms"))
            .where(F.size("_terms") == F.col("_n")).select("_tsid", "_seed", "_terms").checkpoint(eager=True))
    if sets.agg(F.coalesce(F.sum(F.size("_terms")), F.lit(0))).first()[0] <= BROADCAST_TERMS:
        sets = F.broadcast(sets)
    return listings.join(sets, "_seed").where(F.size(F.array_except("_terms", "_held")) == 0).select("_tsid", "id")


def termset_matches(termsets: DataFrame, index: DataFrame) -> DataFrame:
    """(termsKey, id) for each distinct term set and each listing matching all its terms."""
    numbered = numbered_termsets(termsets)
    return (matches_by_id(numbered, index)
            .join(numbered.select("_tsid", "termsKey"), "_tsid").select("termsKey", "id"))


def _terms_key(terms: Column) -> Column:
    return F.array_join(terms, " ")


def keyword_matches(searches: DataFrame, restaurant: DataFrame) -> DataFrame:
    """(requestId, id) for every keyword call and every listing matching all its terms."""
    req = (search_terms(searches).where(F.size("terms") > 0)
           .withColumn("termsKey", _terms_key(F.col("terms"))))
    numbered = numbered_termsets(req)
    matches = matches_by_id(numbered, keyword_index(restaurant))
    return (req.select("requestId", "termsKey").join(numbered.select("termsKey", "_tsid"), "termsKey")
            .join(matches, "_tsid").select("requestId", "id"))


# ---------------------------------------------------------------- review figures

def review_stats(review: DataFrame) -> DataFrame:
    """(restaurantId, cnt, ratedCnt, avg) per reviewed id; avg rounded half up to 4 places.

    A partial aggregate runs before the shuffle, so a restaurant holding a large
    share of all reviews costs one row per map task.
    """
    agg = review.groupBy("restaurantId").agg(
        F.count(F.lit(1)).alias("cnt"), F.count("rating").alias("ratedCnt"),
        F.sum(F.col("rating").cast("long")).alias("_sum"))
    return agg.select("restaurantId", "cnt", "ratedCnt",
                      mean_half_up_4(F.coalesce(F.col("_sum"), F.lit(0)), F.col("ratedCnt")).alias("avg"))


def restaurant_ratings(restaurant: DataFrame, review: DataFrame) -> DataFrame:
    """Every listing with cnt and avg (0 and 0.0 when it has no review)."""
    stats = review_stats(review)
    return (restaurant.join(stats, restaurant["id"] == stats["restaurantId"], "left")
            .select(*[restaurant[c] for c in restaurant.columns],
                    F.coalesce(stats["cnt"], F.lit(0)).cast("long").alias("cnt"),
                    F.coalesce(stats["avg"], F.lit(0.0)).alias("avg")))


def restaurant_details(reservations: DataFrame, restaurant: DataFrame, review: DataFrame) -> DataFrame:
    """Detail view for every restaurant id that bookings refer to; unknown ids are not_found."""
    req = reservations.select(F.col("restaurantId").alias("requestedId")).distinct()
    rated = restaurant_ratings(restaurant, review)
    j = req.join(rated, req["requestedId"] == rated["id"], "left")
    found = F.col("id").isNotNull()
    return j.select("requestedId", F.when(found, F.lit("ok")).otherwise(F.lit("not_found")).alias("status"),
                    *RESTAURANT_COLUMNS, "cnt", "avg")


# ---------------------------------------------------------------- nearest

def nearest_restaurants(searches: DataFrame, restaurant: DataFrame, k: int = 20) -> DataFrame:
    """The k nearest listings to every valid search origin: (requestId, rank, id, distance)."""
    ok = validate_searches(searches).where(F.col("status") == "ok")
    origins = ok.select("lat", "lng").distinct().withColumn("_oid", F.xxhash64("lat", "lng"))
    near = nearest_k(origins, restaurant, origin_id="_oid", point_id="id", k=k)
    return (ok.select("requestId", F.xxhash64("lat", "lng").alias("_oid"))
            .join(near, "_oid")
            .select("requestId", F.col("rank").cast("int").alias("rank"), "id", "distance"))


# ---------------------------------------------------------------- search

def search_restaurants(searches: DataFrame, restaurant: DataFrame, review: DataFrame) -> DataFrame:
    """Answer every search call: one row per page entry, or one status row.

    Columns: requestId, status, rank, the restaurant columns, cnt, avg, distance.
    """
    from dinegrid.session import checkpoint_root
    checkpoint_root(searches.sparkSession)
    # The validated calls and the review figures feed several stages: materialise
    # each once instead of re-deriving them for every stage.
    v = validate_searches(searches).checkpoint(eager=True)
    rated = restaurant_ratings(restaurant, review).checkpoint(eager=True)
    listings = rated.count()  # no page goes deeper
    ok = (v.where(F.col("status") == "ok")
          .withColumn("terms", F.coalesce(keyword_terms("keyword"), F.array().cast("array<string>")))
          .withColumn("termsKey", _terms_key(F.col("terms")))
          .withColumn("_need", F.least(F.coalesce(F.try_add("offset", "limit"), F.lit(listings)), F.lit(listings))))
    # Term sets numbered once; the empty set keeps every listing.
    numbered = numbered_termsets(ok.select("termsKey", "terms"))
    ok = ok.join(numbered.select("termsKey", "_tsid"), "termsKey")
    matched = matches_by_id(numbered, keyword_index(restaurant))
    everyone = (rated.select("id").withColumn(
        "_tsid", numbered.where(F.col("termsKey") == "").agg(F.first("_tsid")).scalar()))
    # Candidates feed both rankings: materialise them once, with what these look at.
    cands = (matched.unionByName(everyone.select("_tsid", "id")).where(F.col("_tsid").isNotNull())
             .join(rated.select("id", "cnt", "avg", "latitude", "longitude"), "id").checkpoint(eager=True))

    # avg / cnt: the ranking depends on the term set only.
    by_score = (ok.where(F.col("order") != "distance")
                .groupBy("_tsid", "order").agg(F.max("_need").alias("_need")))
    score = F.when(F.col("order") == "avg", F.col("avg")).otherwise(F.col("cnt").cast("double"))
    scored = by_score.join(cands, "_tsid").select("_tsid", "order", "_need", "id", score.alias("_score"))
    score_ranked = (top_to_depth(scored, ["_tsid", "order"], [F.desc("_score"), F.asc("id")], "_need")
                    .select("_tsid", "order", "id", "rank"))
    score_pages = (ok.where(F.col("order") != "distance")
                   .select("requestId", "_tsid", "order", "offset", "limit", "lat", "lng")
                   .join(score_ranked, ["_tsid", "order"])
                   .where(page_bounds(F.col("rank"), F.col("offset"), F.col("limit")))
                   .select("requestId", "rank", "id"))

    # distance: listings without coordinates come first (by id), then nearest first.
    dist_req = ok.where(F.col("order") == "distance")
    classes = (dist_req.groupBy("_tsid", "lat", "lng").agg(F.max("_need").alias("_need"))
               .where(F.col("_need") > 0)
               .withColumn("_cls", F.xxhash64("_tsid", "lat", "lng")))
    no_coords = cands.where(F.col("latitude").isNull() | F.col("longitude").isNull()).select("_tsid", "id")
    used_sets = classes.groupBy("_tsid").agg(F.max("_need").alias("_setNeed"))
    null_ranked = top_to_depth(no_coords.join(used_sets, "_tsid"), ["_tsid"], [F.col("id")], "_setNeed")
    nulls_first = (classes.select("_cls", "_tsid", "_need").join(null_ranked, "_tsid")
                   .where(F.col("rank") <= F.col("_need")).select("_cls", "id", "rank"))
    n_null = no_coords.groupBy("_tsid").agg(F.count(F.lit(1)).alias("_nnull"))
    near = nearest_k(classes, cands.join(used_sets, "_tsid", "left_semi"), origin_id="_cls", point_id="id", k=F.col("_need"),
                     group="_tsid")
    near = (near.join(classes.select("_cls", "_tsid"), "_cls")
            .join(n_null, "_tsid", "left")
            .select("_cls", "id", (F.col("rank") + F.coalesce(F.col("_nnull"), F.lit(0))).alias("rank")))
    dist_ranked = nulls_first.unionByName(near)
    dist_pages = (dist_req.select("requestId", "offset", "limit", F.xxhash64("_tsid", "lat", "lng").alias("_cls"))
                  .join(dist_ranked, "_cls")
                  .where(page_bounds(F.col("rank"), F.col("offset"), F.col("limit")))
                  .select("requestId", "rank", "id"))

    # Calls that are not ok, or whose page is empty, keep one row with nulls.  The listings'
    # texts, by far the widest part, come last, so that no page is sent on with them.
    pages = v.select("requestId", "status", "lat", "lng").join(score_pages.unionByName(dist_pages), "requestId", "left")
    return (pages.join(rated, "id", "left")
            .select("requestId", "status", F.col("rank").cast("int").alias("rank"),
                    *[F.col(c) for c in RESTAURANT_COLUMNS], "cnt", "avg",
                    distance_m("lat", "lng", "latitude", "longitude").alias("distance")))


_RESTAURANT_TYPES = [("id", "long"), ("name", "string"), ("category", "string"),
                     ("locCity", "string"), ("locDistrict", "string"), ("locDetail", "string"),
                     ("latitude", "double"), ("longitude", "double"),
                     ("createdAt", "timestamp_ntz"), ("updatedAt", "timestamp_ntz")]


def search_impressions(answers: DataFrame) -> DataFrame:
    """How often and how high each listing shows on returned pages."""
    shown = answers.where(F.col("rank").isNotNull())
    return shown.groupBy("id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count(F.when(F.col("rank") == 1, F.lit(1))).alias("firstPlaces"),
        F.avg(F.col("rank").cast("double")).alias("meanRank"))


def zero_result_searches(searches: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Valid keyword calls that match no listing: (requestId, keyword, terms)."""
    v = validate_searches(searches).where(F.col("status") == "ok")
    req = (v.select("requestId", "keyword", keyword_terms("keyword").alias("terms"))
           .where(F.size("terms") > 0).withColumn("termsKey", _terms_key(F.col("terms"))))
    numbered = numbered_termsets(req)
    matched = matches_by_id(numbered, keyword_index(restaurant)).select("_tsid").distinct()
    return (req.join(numbered.join(matched, "_tsid", "left_anti").select("termsKey"), "termsKey", "left_semi")
            .select("requestId", "keyword", "terms"))


def menu_pages(menu: DataFrame, page: int = DEFAULT_LIMIT) -> DataFrame:
    """The first page of every restaurant's menu by menu id, with id renamed menuId."""
    ranked = top_per_group(menu, ["restaurantId"], [F.col("id")], page)
    return ranked.select("restaurantId", F.col("rank").cast("int").alias("rank"),
                         F.col("id").alias("menuId"), "menuName", "price", "description",
                         "imgUrl", "createdAt", "updatedAt")


def menu_browse(menu: DataFrame, calls: DataFrame) -> DataFrame:
    """Any page of a restaurant's menu: (restaurantId, offset, limit, count, items) for each call.

    ``calls`` has restaurantId, offset and limit; these are 0 and 20 when missing.  Items are
    in order of their ids.  Past the end, and without a menu, a page is empty.
    """
    asked = calls.select("restaurantId", F.greatest(F.coalesce("offset", F.lit(0)), F.lit(0)).cast("long").alias("offset"),
                         F.greatest(F.coalesce("limit", F.lit(DEFAULT_LIMIT)), F.lit(0)).cast("long").alias("limit")).distinct()
    rows = menu.select(F.col("id").alias("menuId"), *[c for c in menu.columns if c != "id"])
    found = pages(rows, "restaurantId", ["menuId"], asked).groupBy("restaurantId", "offset", "limit").agg(F.array_sort(F.collect_list("_row")).alias("items"))
    items = F.coalesce("items", F.array().cast(found.schema["items"].dataType))
    return asked.join(found, ["restaurantId", "offset", "limit"], "left").select(
        "restaurantId", "offset", "limit", F.size(items).cast("long").alias("count"), items.alias("items"))


# ---------------------------------------------------------------- export

def search_json(answers: DataFrame) -> DataFrame:
    """One JSON document per call, as the service answers it: (requestId, json)."""
    item = F.struct(
        F.col("rank"),
        F.struct(*[F.col(c) for c in ["id", "name", "category", "locCity", "locDistrict",
                                      "locDetail", "latitude", "longitude"]],
                 iso_timestamp("createdAt").alias("createdAt"),
                 iso_timestamp("updatedAt").alias("updatedAt"),
                 "cnt", "avg", "distance").alias("item"))
    grouped = answers.groupBy("requestId", "status").agg(
        F.array_sort(F.collect_list(F.when(F.col("rank").isNotNull(), item))).alias("_items"))
    items = F.transform("_items", lambda x: x["item"])
    doc = F.when(F.col("status") == "ok",
                 F.to_json(F.struct(F.lit("success").alias("result"), items.alias("items"),
                                    F.size(items).alias("count")), {"ignoreNullFields": "false"}))
    doc = doc.otherwise(F.to_json(F.struct(F.col("status").alias("error"))))
    return grouped.select("requestId", doc.alias("json"))


def write_json_lines(docs: DataFrame, out_dir: str) -> None:
    """Write one JSON document per line to a text folder (replacing it)."""
    docs.select("json").write.mode("overwrite").text(out_dir)


# ---------------------------------------------------------------- table-level entry points

def run_search(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return search_restaurants(t.searches, t.restaurant, t.review)
