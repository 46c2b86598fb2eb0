"""Accounts that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinegrid.functions.text import normalized_email
from dinegrid.operators.graph import connected_components
from dinegrid.operators.similarity import similar_pairs
from dinegrid.plans.faces import MAIN_COLLECTION, MATCH_THRESHOLD
from dinegrid.session import checkpoint_root


def normalized_phone(phone: str) -> Column:
    """The digits of a phone number, with the country code 82 written as a leading 0."""
    return F.regexp_replace(F.regexp_replace(phone, "[^0-9]", ""), "^82", "0")


def _first_owner(owned: DataFrame, what: str) -> DataFrame:
    """Links from each account to the first one with the same ``what``: a star, not all pairs."""
    first = owned.groupBy(what).agg(F.min("userId").alias("src"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return owned.join(first, what).select("src", F.col("userId").alias("dst"))


def account_links(users: DataFrame, face: DataFrame, gallery: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """(src, dst): accounts with the same e-mail address, phone number or face.

    These links join the same accounts into persons as the links between all pairs would.
    Blank addresses, phones without digits and empty face vectors link nobody.
    """
    ids = users.select(F.col("id").alias("userId"))
    mails = users.select(F.col("id").alias("userId"), normalized_email("email").alias("mail")).where("mail != ''")
    phones = users.select(F.col("id").alias("userId"), normalized_phone("phone").alias("number")).where("number != ''")
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = (length > 0) & (length < float("inf"))
    owned = face.where("faceId is not null").select("userId", "faceId").distinct().join(ids, "userId", "left_semi")
    entries = (gallery.where((F.col("collectionId") == MAIN_COLLECTION) & usable).dropDuplicates(["faceId"])
               .join(owned, "faceId", "left_semi").select("faceId", "embedding"))
    owned = owned.join(entries.select("faceId"), "faceId", "left_semi")
    first = owned.groupBy("faceId").agg(F.min("userId").alias("_owner"))
    alike = similar_pairs(entries, entry_id="faceId", threshold=threshold)
    side = lambda entry, user: first.select(F.col("faceId").alias(entry), F.col("_owner").alias(user))
    faces = alike.join(side("id1", "src"), "id1").join(side("id2", "dst"), "id2").select("src", "dst")
    links = _first_owner(mails, "mail").union(_first_owner(phones, "number")).union(_first_owner(owned, "faceId")).union(faces)
    return links.where("src != dst").distinct()


def linked_accounts(users: DataFrame, face: DataFrame, gallery: DataFrame) -> DataFrame:
    """(userId, personId, size) for accounts linked to another, also through a third.

    ``personId`` is the smallest account id of the person, ``size`` their number of accounts.
    """
    checkpoint_root(users.sparkSession)
    links = account_links(users, face, gallery).checkpoint(eager=True)
    people = connected_components(links.select(F.col("src").alias("v")).union(links.select("dst")), links)
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return people.join(sizes, "component").select(F.col("v").alias("userId"), F.col("component").alias("personId"), "size")
