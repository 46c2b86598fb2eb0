"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dinegrid.session import checkpoint_root, fresh_dir

#: Spark setting that deletes a query's shuffle files when the query ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that the running ``tidied`` call has filled so far.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def _remember(path: str) -> None:
    if _steps.get() is not None:
        _steps.get().append(path)


def _delete(spark: SparkSession, path: str) -> None:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def tidied(make: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``make`` as a stored table, without the steps that it stored on the way.

    Those were made by this very call and nothing else reads them.
    """
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        result = make()
    finally:
        _steps.reset(outer)
    result = written(result)
    for path in steps:
        _delete(result.sparkSession, path)
    return result


def in_place_of(step: DataFrame, table: DataFrame) -> DataFrame:
    """``table``, stored; the ``step`` it was made from, a result of ``written`` in this ``tidied`` call, goes.

    Nothing else may read ``step`` any more.
    """
    result = written(table)
    used = {file.rsplit("/", 1)[0].rsplit("/", 1)[1] for file in step.inputFiles()}
    for path in [p for p in _steps.get() or [] if p.rsplit("/", 1)[1] in used]:
        _delete(result.sparkSession, path)
        _steps.get().remove(path)
    return result


def _cleaning_up(df: DataFrame, action):
    """``action`` on ``df``, whose shuffle files go as soon as the result is stored."""
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP, "false")
    conf.set(CLEAN_UP, "true")
    try:
        return action(df.select("*"))  # a new plan, as plans take the setting when they are made
    finally:
        conf.set(CLEAN_UP, before)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps read it back.

    Its partitioning is kept, and joins on the same key need no new shuffle.
    """
    checkpoint_root(df.sparkSession)
    out = _cleaning_up(df, lambda d: d.checkpoint(eager=True))
    file = out._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if file.isDefined():
        _remember(file.get())
    return out


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: compressed, and read by column."""
    path = fresh_dir(df.sparkSession, "corpus_step")
    _remember(path)
    _cleaning_up(df, lambda d: d.write.mode("overwrite").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)
