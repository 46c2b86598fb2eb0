import datetime as dt

import pytest
from dinegrid.plans import discovery as d
from dinegrid.plans import discovery_sql as q
from dinegrid.sources.tables import Tables
from tests.oracle import assert_same

ROOTS = ["sf001", "odd"]


@pytest.fixture(params=ROOTS)
def root(request):
    return request.getfixturevalue(request.param)


def test_validate_searches_cases(spark):
    rows = [(1, "0", "0", None, None, None), (2, "1", "2", None, None, "dist"),
            (3, "1", "2", None, None, "AVG"), (4, "90", "0", None, None, None),
            (5, "90.01", "0", None, None, None), (6, "nan", "0", None, None, None),
            (7, "1", "2", None, "0", None), (8, "1", "2", "-5", None, None),
            (9, "1", "2", "x", None, None), (10, " 1 ", "2", "20.5", None, None),
            (11, "", "2", None, None, None), (12, "1", "-180.2", None, None, None)]
    df = spark.createDataFrame(
        [(r[0], dt.datetime(2024, 1, 1), None, r[1], r[2], r[3], r[4], r[5], None) for r in rows],
        "requestId long, ts timestamp_ntz, jti string, lat string, lng string, offset string, "
        "limit string, order string, keyword string")
    got = {r.requestId: r for r in d.validate_searches(df).collect()}
    assert got[1].status == "ok" and got[1].offset == 0 and got[1].limit == 20 and got[1].order == "distance"
    assert got[2].order == "distance"
    assert got[3].status == "bad_order" and got[3].lat is None
    assert got[4].status == "ok"
    assert got[5].status == "bad_lat"
    assert got[6].status == "bad_lat"
    assert got[7].status == "ok" and got[7].limit == 0
    assert got[8].status == "bad_page"
    assert got[9].status == "bad_number"
    assert got[10].status == "bad_number"
    assert got[11].status == "missing_coords"
    assert got[12].status == "bad_lng"


def test_keyword_terms_examples(spark):
    df = spark.createDataFrame([("  Pizza!!  pi",), ("비빔밥,냉면",), ("RED wid",), ("   ",)], "k string")
    got = [r[0] for r in df.select(d.keyword_terms("k")).collect()]
    assert got == [["pizza", "pi"], ["비빔밥", "냉면"], ["red", "wid"], []]


def test_keyword_prefix_semantics(spark):
    # made-up listings for the test
    rest = spark.createDataFrame(
        [(1, "red widget", "한식", "인천광역시", "서구", None), (2, "blue", None, "서울", "마포구", "x")],
        "id long, name string, category string, locCity string, locDistrict string, locDetail string")
    idx = d.keyword_index(rest)
    sets = spark.createDataFrame(
        [("a", ["red", "wid"]), ("b", ["red", "idget"]), ("c", ["인천", "서구", "한식"]),
         ("d", ["서"]), ("e", ["구"])], "termsKey string, terms array<string>")
    got = {(r.termsKey, r.id) for r in d.termset_matches(sets, idx).collect()}
    assert got == {("a", 1), ("c", 1), ("d", 1), ("d", 2)}


def test_keyword_candidates_are_settled_where_they_are_found(spark, capsys):
    # made-up listings for the test
    rest = spark.createDataFrame([(1, "red widget", None, None, None, None), (2, "red", None, None, None, "x")],
                                 "id long, name string, category string, locCity string, locDistrict string, locDetail string")
    sets = spark.createDataFrame([("red wid", ["red", "wid"]), ("red", ["red"])], "termsKey string, terms array<string>")
    numbered = d.numbered_termsets(sets)
    got = d.matches_by_id(numbered, d.keyword_index(rest))
    assert {(r.termsKey, r.id) for r in got.join(numbered, "_tsid").collect()} == {("red wid", 1), ("red", 1), ("red", 2)}
    capsys.readouterr()
    got.explain()
    above = capsys.readouterr().out.split("Join")[0]
    assert "Exchange" not in above and "Aggregate" not in above


def test_ratings_rounding(spark):
    rv = spark.createDataFrame([(1, 5), (1, 4), (1, 4), (2, 5), (2, None)], "restaurantId long, rating int")
    got = {r.restaurantId: (r.cnt, r.ratedCnt, r.avg) for r in d.review_stats(rv).collect()}
    assert got == {1: (3, 3, 4.3333), 2: (2, 1, 5.0)}


def test_validate_searches_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(d.validate_searches(t.searches).drop("ts", "jti"), root, q.VALIDATED_SEARCHES_SQL)


def test_keyword_terms_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(d.search_terms(t.searches), root, q.KEYWORD_TERMS_SQL)


def test_keyword_index_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(d.keyword_index(t.restaurant), root, q.KEYWORD_INDEX_SQL)


def test_keyword_matches_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(d.keyword_matches(t.searches, t.restaurant), root, q.KEYWORD_MATCHES_SQL)


def test_review_stats_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(d.review_stats(t.review), root, q.REVIEW_STATS_SQL)
    assert_same(d.restaurant_ratings(t.restaurant, t.review), root, q.RESTAURANT_RATINGS_SQL)
    assert_same(d.restaurant_details(t.reservations, t.restaurant, t.review), root, q.RESTAURANT_DETAILS_SQL)


def test_nearest_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(d.nearest_restaurants(t.searches, t.restaurant), root, q.NEAREST_RESTAURANTS_SQL)


def test_search_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(d.search_restaurants(t.searches, t.restaurant, t.review), root, q.SEARCH_RESTAURANTS_SQL)


def test_menu_and_zero_results_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(d.menu_pages(t.menu), root, q.MENU_PAGES_SQL)
    assert_same(d.zero_result_searches(t.searches, t.restaurant), root, q.ZERO_RESULT_SEARCHES_SQL)
