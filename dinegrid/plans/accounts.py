"""Accounts: bulk sign-up, login lookup, profiles and revoked tokens.

Auth call bodies are parsed into Spark's VARIANT type, which keeps JSON value types,
so "email must be text" is an exact check rather than a guess from a string cast.
Passwords only ever travel inside the plan: no output column holds one, rejects
included, and stored accounts keep the salted hash only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinegrid.functions.passwords import password_hash
from dinegrid.functions.text import normalized_email, strip_ws

# A trimmed e-mail: one '@', a non-empty local part without white space, and a domain
# of two or more dot-separated labels of letters, digits and hyphens.
EMAIL_TEXT = r"^[^@\s]+@[\p{L}\p{N}-]+(\.[\p{L}\p{N}-]+)+$"
PASSWORD_MIN, PASSWORD_MAX = 4, 12


def _body() -> Column:
    """The body as one JSON value, null when more text follows it (the parser stops at its end)."""
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"body":'), "body", F.lit("}")))
    alone = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(held, "$.body", "variant"))


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _text_field(v: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(_field_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def _calls(auth_requests: DataFrame, route: str) -> DataFrame:
    return auth_requests.where(F.col("route") == route).dropDuplicates(["requestId"])


def login_lookup(auth_requests: DataFrame, users: DataFrame) -> DataFrame:
    """(requestId, status, userId, nickname) for every login call; the lowest id wins."""
    calls = _calls(auth_requests, "login").withColumn("_v", _body())
    is_obj = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    email = _text_field(F.col("_v"), "email")
    calls = calls.select("requestId", F.when(is_obj & email.isNotNull(), normalized_email(email)).alias("_e"),
                         (is_obj & email.isNotNull()).alias("_ok"))
    accounts = (users.groupBy(normalized_email("email").alias("_e"))
                .agg(F.min(F.struct("id", "nickname")).alias("_acc")))
    j = calls.join(accounts, "_e", "left")
    status = (F.when(~F.col("_ok"), F.lit("bad_json"))
              .when(F.col("_acc").isNull(), F.lit("not_found")).otherwise(F.lit("ok")))
    return j.select("requestId", status.alias("status"), F.col("_acc.id").alias("userId"),
                    F.col("_acc.nickname").alias("nickname"))


def user_profiles(users: DataFrame, face: DataFrame) -> DataFrame:
    """Every account with its face photo URL ('' without a face)."""
    per = face.groupBy("userId").agg(
        F.coalesce(F.min_by("imgUrl", "faceId"), F.min("imgUrl")).alias("_img"))
    j = users.join(per, users["id"] == per["userId"], "left")
    return j.select("id", "email", "nickname", "phone", F.coalesce(F.col("_img"), F.lit("")).alias("imgUrl"))


CALL_SOURCES = ("order_requests", "searches", "face_requests")


def revocations(auth_requests: DataFrame) -> DataFrame:
    """(jti, revokedAt): the earliest logout of every token."""
    return (auth_requests.where((F.col("route") == "logout") & F.col("jti").isNotNull())
            .groupBy("jti").agg(F.min("ts").alias("revokedAt")))


def drop_revoked(auth_requests: DataFrame, calls: dict[str, DataFrame]) -> DataFrame:
    """Calls not made with a token at or after its logout: (source, requestId, ts)."""
    parts = [df.dropDuplicates(["requestId"]).select(F.lit(name).alias("source"), "requestId", "ts", "jti")
             for name, df in calls.items()]
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    rev = revocations(auth_requests)
    j = allc.join(rev, "jti", "left")
    return (j.where(F.col("revokedAt").isNull() | (F.col("revokedAt") > F.col("ts")))
            .select("source", "requestId", "ts"))


def parse_signups(auth_requests: DataFrame) -> DataFrame:
    """Sign-up calls with their text fields and the checks that do not involve other rows."""
    calls = _calls(auth_requests, "register").withColumn("_v", _body())
    v = F.col("_v")
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    email, password, nickname = (_text_field(v, n) for n in ("email", "password", "nickname"))
    phone = _text_field(v, "phone")
    parsed = is_obj & email.isNotNull() & password.isNotNull() & nickname.isNotNull()
    e = strip_ws(email)
    status = (F.when(~parsed, F.lit("bad_json"))
              .when(~e.rlike(EMAIL_TEXT), F.lit("bad_email"))
              .when(~F.length(password).between(PASSWORD_MIN, PASSWORD_MAX), F.lit("bad_password")))
    return calls.select("requestId", "ts", "_order", status.alias("_pre"), e.alias("email"), nickname.alias("nickname"),
                        phone.alias("phone"), password.alias("_password"),
                        normalized_email(email).alias("_norm"))


def import_users(auth_requests: DataFrame, users: DataFrame, *, order: Column | None = None,
                 base: int | None = None, taken: DataFrame | None = None) -> DataFrame:
    """Accepted and rejected sign-ups with new ids; keeps ``_password`` for hashing only.

    A duplicate is an e-mail already stored (or listed in ``taken``, as ``_norm``) or
    taken by an earlier accepted call, earlier by ``order`` (default (ts, requestId)).  The first claim per address is found with a grouped minimum,
    which aggregates partially before the shuffle, so a much-repeated address never
    gathers all its calls in one task.
    """
    key = order if order is not None else F.struct("ts", "requestId")
    s = parse_signups(auth_requests.withColumn("_order", key))
    fresh = s.where(F.col("_pre").isNull())
    first = fresh.groupBy("_norm").agg(F.min("_order").alias("_first"))
    stored = users.select(normalized_email("email").alias("_norm"))
    if taken is not None:
        stored = stored.unionByName(taken.select("_norm"))
    stored = stored.distinct().withColumn("_taken", F.lit(True))
    base_col = (F.lit(base).cast("long") if base is not None
                else users.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar())
    j = s.join(first, "_norm", "left").join(stored, "_norm", "left")
    is_first = F.col("_first") == F.col("_order")
    status = (F.when(F.col("_pre").isNotNull(), F.col("_pre"))
              .when(F.col("_taken").isNotNull() | ~is_first, F.lit("duplicate"))
              .otherwise(F.lit("ok")))
    j = j.withColumn("status", status)
    return j.select("requestId", "status",
                    F.when(F.col("status") == "ok", base_col + F.col("requestId")).alias("userId"),
                    "email", "nickname", "phone", "ts", "_password", "_norm")


SIGNUP_COLUMNS = ["requestId", "status", "userId", "email", "nickname", "phone"]


def _spread(df: DataFrame) -> DataFrame:
    """Hashing is CPU-bound: spread the rows over all shuffle partitions, so a small
    batch is not hashed by a single task.  The partitioning expression differs from
    the requestId partitioning the rows already have, so the optimizer keeps it, and
    an explicit partition count is not coalesced away."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, F.xxhash64("requestId"))


def hash_passwords(imported: DataFrame, secret: str) -> DataFrame:
    """(requestId, hash) for accepted sign-ups."""
    ok = _spread(imported.where(F.col("status") == "ok"))
    return ok.select("requestId", password_hash("_password", secret).alias("hash"))


def new_accounts(imported: DataFrame, secret: str, *more: str) -> DataFrame:
    """Rows to append to ``users``: the password column holds the salted hash."""
    ok = _spread(imported.where(F.col("status") == "ok"))
    return ok.select(F.col("userId").alias("id"), "email",
                     password_hash("_password", secret).alias("password"),
                     "nickname", "phone", F.col("ts").alias("createdAt"), *more)


def merge_users(users: DataFrame, imported: DataFrame, secret: str) -> DataFrame:
    """A new version of ``users``: stored accounts, and the accepted sign-ups with the call they came from."""
    made = new_accounts(imported, secret, "requestId").withColumnRenamed("requestId", "sourceRequestId")
    return users.withColumn("sourceRequestId", F.lit(None).cast("long")).unionByName(made)


def commit_signups(imported: DataFrame, secret: str, out_dir: str) -> None:
    """Write the new accounts (hashed) and the outcome of every call (no password) of one batch.

    ``overwrite`` on a folder per batch makes a rerun replace its own output.
    """
    new_accounts(imported, secret).write.mode("overwrite").parquet(f"{out_dir}/users")
    imported.select(*SIGNUP_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/calls")


def read_committed(spark, out_dir: str) -> DataFrame:
    """Outcome of every call of a committed batch (no password column)."""
    return spark.read.parquet(f"{out_dir}/calls")
