import datetime as dt

import pytest

from dinegrid.functions import passwords
from dinegrid.plans import accounts as a
from dinegrid.plans import accounts_sql as q
from dinegrid.sources.tables import Tables
from tests.oracle import assert_same

SECRET = "made-up-secret"  # made up for the test


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_login_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(a.login_lookup(t.auth_requests, t.users), root, q.LOGIN_LOOKUP_SQL)


def test_profiles_oracle(spark, root):
    t = Tables(spark, root)
    assert_same(a.user_profiles(t.users, t.face), root, q.USER_PROFILES_SQL)


def test_drop_revoked_oracle(spark, root):
    t = Tables(spark, root)
    calls = {"order_requests": t.order_requests, "searches": t.searches, "face_requests": t.face_requests}
    assert_same(a.drop_revoked(t.auth_requests, calls), root, q.DROP_REVOKED_SQL)


def test_import_users_oracle(spark, root):
    t = Tables(spark, root)
    got = a.import_users(t.auth_requests, t.users).select(*a.SIGNUP_COLUMNS)
    assert_same(got, root, q.IMPORT_USERS_SQL)


def test_signup_rules(spark):
    # made-up sign-up calls and accounts
    bodies = [
        '{"email": " New@Mail.example ", "password": "abcd", "nickname": "n"}',
        '{"email": "new@mail.example", "password": "abcdefghijkl", "nickname": "n"}',
        '{"email": "x@y", "password": "abcd", "nickname": "n"}',
        '{"email": "ok@y.example", "password": "abc", "nickname": "n"}',
        '{"email": "ok2@y.example", "password": "abcdefghijklm", "nickname": "n"}',
        '{"email": "OLD@old.example", "password": "abcd", "nickname": "n"}',
        '{"email": 5, "password": "abcd", "nickname": "n"}',
        '{"email": "a@@b.example", "password": "abcd", "nickname": "n"}',
    ]
    calls = spark.createDataFrame(
        [(i + 1, dt.datetime(2024, 11, 1, 0, i), "register", None, b) for i, b in enumerate(bodies)],
        "requestId long, ts timestamp_ntz, route string, jti string, body string")
    users = spark.createDataFrame([(10, "old@old.example", "h", "o", None, dt.datetime(2024, 1, 1))],
                                  "id long, email string, password string, nickname string, phone string, "
                                  "createdAt timestamp_ntz")
    got = {r.requestId: r for r in a.import_users(calls, users).collect()}
    assert [got[i].status for i in range(1, 9)] == [
        "ok", "duplicate", "bad_email", "bad_password", "bad_password", "duplicate", "bad_json", "bad_email"]
    assert got[1].userId == 11 and got[1].email == "New@Mail.example"
    hashes = a.hash_passwords(a.import_users(calls, users), SECRET).collect()
    assert len(hashes) == 1 and passwords.verify("abcd", SECRET, hashes[0].hash)
    assert "abcd" not in hashes[0].hash


def test_hash_salts_differ_and_verify(spark):
    h1, h2 = passwords.hash_one("pw", SECRET), passwords.hash_one("pw", SECRET)
    assert h1 != h2 and passwords.verify("pw", SECRET, h1) and not passwords.verify("px", SECRET, h1)
    assert h1.startswith("$pbkdf2-sha256$29000$") and "=" not in h1 and "+" not in h1


def test_pbkdf2_reference_vector():
    # RFC 7914 section 11: PBKDF2-HMAC-SHA256("passwd", "salt", 1, 64)
    import hashlib
    d = hashlib.pbkdf2_hmac("sha256", b"passwd", b"salt", 1, 64)
    assert d.hex().startswith("55ac046e56e3089fec1691c22544b605")
