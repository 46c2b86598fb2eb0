"""Input rows held apart from an operator's own columns, whatever names they have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrapped(df: DataFrame) -> DataFrame:
    """``df`` as one struct column, ``row``."""
    return df.select(F.struct("*").alias("row"))


def field(name: str) -> Column:
    """A column of the wrapped rows."""
    return F.col("row").getField(name).alias(name)


def unwrapped(rows: DataFrame, names: list[str], added: dict[str, Column | str]) -> DataFrame:
    """The wrapped columns ``names``, then ``added``; these replace input columns of the same name."""
    new = {a.lower() for a in added}
    return rows.select(*[field(c) for c in names if c.lower() not in new], *[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in added.items()])
