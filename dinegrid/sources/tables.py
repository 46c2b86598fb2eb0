"""Declared schemas of the service's tables and a reader that enforces them.

Tables live as ``<root>/<name>.parquet``.  Reading with a declared schema keeps
column pruning and filter pushdown at the scan and turns a schema drift in the
files into an immediate failure instead of a wrong answer later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, _parse_datatype_string

SCHEMAS: dict[str, str] = {
    "restaurant": "id BIGINT, name STRING, category STRING, locCity STRING, locDistrict STRING, "
                  "locDetail STRING, latitude DOUBLE, longitude DOUBLE, createdAt TIMESTAMP_NTZ, "
                  "updatedAt TIMESTAMP_NTZ",
    "review": "restaurantId BIGINT, userId BIGINT, rating INT, createdAt TIMESTAMP_NTZ",
    "menu": "id BIGINT, restaurantId BIGINT, menuName STRING, price BIGINT, description STRING, "
            "imgUrl STRING, createdAt TIMESTAMP_NTZ, updatedAt TIMESTAMP_NTZ",
    "users": "id BIGINT, email STRING, password STRING, nickname STRING, phone STRING, "
             "createdAt TIMESTAMP_NTZ",
    "reservations": "id BIGINT, userId BIGINT, restaurantId BIGINT, people INT, "
                    "reservTime TIMESTAMP_NTZ, type INT, createdAt TIMESTAMP_NTZ, isVisited INT, "
                    "priceSum BIGINT",
    "order_detail": "orderId BIGINT, menuId BIGINT, count INT",
    "order_requests": "requestId BIGINT, ts TIMESTAMP_NTZ, jti STRING, userId BIGINT, "
                      "restaurantId BIGINT, body STRING",
    "searches": "requestId BIGINT, ts TIMESTAMP_NTZ, jti STRING, lat STRING, lng STRING, "
                "offset STRING, limit STRING, order STRING, keyword STRING",
    "auth_requests": "requestId BIGINT, ts TIMESTAMP_NTZ, route STRING, jti STRING, body STRING",
    "face": "userId BIGINT, imgUrl STRING, faceId STRING",
    "gallery": "collectionId STRING, faceId STRING, externalImageId STRING, "
               "indexedAt TIMESTAMP_NTZ, embedding ARRAY<FLOAT>",
    "face_requests": "requestId BIGINT, ts TIMESTAMP_NTZ, action STRING, jti STRING, userId BIGINT, "
                     "restaurantId BIGINT, contentType STRING, embedding ARRAY<FLOAT>",
}

# The tables that a snapshot takes.  Orders placed from a search page are logged apart from them.
TABLES = tuple(SCHEMAS)
SCHEMAS["search_orders"] = SCHEMAS["order_requests"]


def schema_of(name: str) -> StructType:
    """The declared Spark schema of one table."""
    return _parse_datatype_string(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail when the stored files disagree with the declared schema.

    Compares names, order and types from the Parquet footers only; no data is read.
    """
    stored = spark.read.parquet(table_path(root, name)).schema
    declared = schema_of(name)
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise ValueError(f"table {name}: stored schema {got} differs from declared {want}")


class Tables:
    """Lazy access to the tables below one folder, each read once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
