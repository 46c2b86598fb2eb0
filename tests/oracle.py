"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from dinegrid.sources.tables import TABLES


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(x, digits) for x in tuple(r)) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, root, sql, digits=6, columns=None):
    """Spark rows equal DuckDB rows as multisets (floats rounded to ``digits``)."""
    con = duck(root)
    got = rows_of_spark(df.select(*columns) if columns else df, digits)
    rel = con.sql(sql)
    if columns:
        rel = rel.select(*[f'"{c}"' for c in columns])
    want = sorted((tuple(_norm(x, digits) for x in r) for r in rel.fetchall()), key=repr)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
