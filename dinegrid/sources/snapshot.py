"""Ingest the service's tables to columnar storage and report what was read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinegrid.sources.tables import TABLES, check_schema, read_table


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """(tableName, rows, columns, nullCells) in one pass over the table."""
    nulls = [F.count(F.when(F.col(c).isNull(), F.lit(1))) for c in df.columns]
    total = nulls[0]
    for n in nulls[1:]:
        total = total + n
    return df.agg(F.lit(name).alias("tableName"), F.count(F.lit(1)).alias("rows"),
                  F.lit(len(df.columns)).cast("int").alias("columns"), total.cast("long").alias("nullCells"))


def copies_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when both tables hold the same rows with the same multiplicities."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def snapshot_tables(spark: SparkSession, root: str, out_dir: str, tables=TABLES) -> DataFrame:
    """Copy each table, read with its declared schema, to ``out_dir/<name>`` as Parquet.

    Fails when a stored schema differs from the declared one or a written copy does
    not read back equal, row for row.  Returns one profile row per table, computed
    from the written copy.
    """
    profiles = []
    for name in tables:
        check_schema(spark, root, name)
        src = read_table(spark, root, name)
        dst = f"{out_dir}/{name}"
        src.write.mode("overwrite").parquet(dst)
        copy = spark.read.schema(src.schema).parquet(dst)
        if not copies_equal(src, copy):
            raise ValueError(f"table {name}: written copy differs from the source")
        profiles.append(table_profile(name, copy))
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out
