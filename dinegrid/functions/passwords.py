"""Password hashing for stored accounts: PBKDF2-HMAC-SHA256 in the modular-crypt layout
``$pbkdf2-sha256$<rounds>$<salt>$<digest>`` (unpadded base64 with '.' for '+').

Hashing is deliberately slow, so it runs as an Arrow-batched pandas UDF spread over
all executors; the digest itself is computed by OpenSSL through ``hashlib``.
"""

from __future__ import annotations

import base64
import hashlib
import hmac
import os

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ROUNDS = 29000
SALT_BYTES = 16
DIGEST_BYTES = 32


def _ab64(raw: bytes) -> str:
    return base64.b64encode(raw).decode("ascii").rstrip("=").replace("+", ".")


def _ab64_decode(text: str) -> bytes:
    t = text.replace(".", "+")
    return base64.b64decode(t + "=" * (-len(t) % 4))


def hash_one(password: str, secret: str, salt: bytes | None = None, rounds: int = ROUNDS) -> str:
    salt = salt if salt is not None else os.urandom(SALT_BYTES)
    digest = hashlib.pbkdf2_hmac("sha256", (password + secret).encode("utf-8"), salt, rounds, DIGEST_BYTES)
    return f"$pbkdf2-sha256${rounds}${_ab64(salt)}${_ab64(digest)}"


def verify(password: str, secret: str, stored: str) -> bool:
    _, scheme, rounds, salt, digest = stored.split("$")
    if scheme != "pbkdf2-sha256":
        return False
    want = hashlib.pbkdf2_hmac("sha256", (password + secret).encode("utf-8"), _ab64_decode(salt),
                               int(rounds), DIGEST_BYTES)
    return hmac.compare_digest(want, _ab64_decode(digest))


def password_hash(password, secret: str, rounds: int = ROUNDS) -> Column:
    """A column of salted hashes; a fresh random salt per row, so it is non-deterministic."""
    @F.pandas_udf(StringType())
    def _hash(pw: pd.Series) -> pd.Series:
        return pw.map(lambda p: None if p is None else hash_one(p, secret, rounds=rounds))

    c = F.col(password) if isinstance(password, str) else password
    return _hash.asNondeterministic()(c)
