"""Linked accounts and merged listings against SQL and small exact cases."""

import datetime as dt

import pytest

from dinegrid import jobs
from dinegrid.plans import accounts_sql, places, places_sql
from dinegrid.plans.identity import linked_accounts
from dinegrid.sources.tables import Tables
from tests.oracle import assert_same


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_linked_accounts_against_sql(spark, root):
    assert_same(jobs.linked_accounts(spark, root), root, accounts_sql.LINKED_ACCOUNTS_SQL)


def test_each_kind_of_link(spark):
    """Made-up accounts: 1-2 by e-mail, 2-3 by phone, 3-4 by alike faces, 5-6 by one shared face, 7 to 11 alone."""
    users = spark.createDataFrame([(1, " A@x.kr", None), (2, "a@X.kr ", "+82 10-1234-5678"), (3, "c@x.kr", "01012345678"), (4, "d@x.kr", None),
                                   (5, "e@x.kr", "-"), (6, "f@x.kr", "-"), (7, " ", ""), (8, "", ""), (9, "i@x.kr", None), (10, "j@x.kr", None), (11, "k@x.kr", None)],
                                  "id long, email string, phone string")
    owners = [(3, "p"), (4, "q"), (5, "r"), (6, "r"), (9, "zero"), (10, "zero"), (11, "old"), (99, "p"), (None, "p"), (7, None)]
    face = spark.createDataFrame(owners, "userId long, faceId string")
    faces = {"p": [1.0, 0.0, 0.0], "q": [1.0, 0.1, 0.0], "r": [0.0, 1.0, 0.0], "zero": [0.0, 0.0, 0.0]}
    gallery = spark.createDataFrame([("guests-main", k, v) for k, v in faces.items()] + [("guests-2023", "old", faces["p"])],
                                    "collectionId string, faceId string, embedding array<float>")
    got = sorted(tuple(r) for r in linked_accounts(users, face, gallery).collect())
    assert got == [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 5, 2), (6, 5, 2)]


def test_listing_merge_against_sql(spark, root):
    assert_same(jobs.listing_merge(spark, root), root, places_sql.LISTING_MERGE_SQL)


def test_merging_again_changes_nothing(spark, sf001):
    """Made-up listings: 1-2-3 in a row, each near the next only; 4 and 5 share an unknown position."""
    t = Tables(spark, sf001)
    spots = [(1, 37.5), (2, 37.5004), (3, 37.5008), (4, 0.0), (5, 0.0), (6, None)]
    restaurant = spark.createDataFrame([(i, "Bar", lat, None if lat is None else 127.0 if lat else 0.0) for i, lat in spots], "id long, name string, latitude double, longitude double")
    merged = places.merged_ids(restaurant)
    assert sorted(tuple(r) for r in merged.collect()) == [(2, 1), (3, 1)]
    kept = places.merged_listings(restaurant, merged)
    assert sorted(r.id for r in kept.collect()) == [1, 4, 5, 6] and places.merged_ids(kept).count() == 0
    when = dt.datetime(2024, 1, 1)
    review = spark.createDataFrame([(3, 1, 5, when), (3, 1, 5, when), (1, 2, None, when), (77, 2, 1, when)], t.review.schema)
    moved = places.repointed(review, merged)
    assert moved.columns == review.columns and sorted(r.restaurantId for r in moved.collect()) == [1, 1, 1, 77]
