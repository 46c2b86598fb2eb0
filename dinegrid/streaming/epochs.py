"""Exactly-once output for micro-batch jobs.

Each micro-batch writes its output to ``<folder>/epoch=<id>`` with ``overwrite``:
a batch replayed after a failure rewrites its own folder and nothing else.  Repeated calls
are recognised across batches and restarts by state that Spark keeps with the progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinegrid.sources.tables import schema_of


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: Size of the files that a micro-batch takes.
BATCH_BYTES = 64 << 20


def write_epoch(df: DataFrame, folder: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")


def read_epochs(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """All epochs written so far (or those before ``before``); None when there are none."""
    try:
        df = spark.read.parquet(folder)
    except AnalysisException:
        return None
    if "epoch" not in df.columns:
        return None
    return df.where(F.col("epoch") < before) if before is not None else df


def table_stream(spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream over ``<folder>/<name>*.parquet``, files or folders of part files, with the table's declared schema,
    in arrival order, with each row's file and position kept as ``_file``, ``_fileTime`` and ``_row``.

    A micro-batch takes as many files as ``batch_bytes`` hold, and one at least: what a batch
    costs by itself is then paid by the amount of data and not for every small file."""
    s = (spark.readStream.schema(schema_of(name)).option("maxBytesPerTrigger", batch_bytes)
         .option("pathGlobFilter", "*.parquet").parquet(f"{folder}/{name}*.parquet"))
    return s.select("*", F.col("_metadata.file_name").alias("_file"),
                    F.col("_metadata.file_modification_time").alias("_fileTime"),
                    F.col("_metadata.row_index").alias("_row"))


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, one micro-batch at a time, then stop.

    Progress is checkpointed, so calling again with the same checkpoint resumes after
    the last committed batch.
    """
    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def each_once(stream: DataFrame, keys: list[str]) -> DataFrame:
    """The first row of each key, in this batch or any earlier one.

    The keys seen are kept as streaming state, split by key and stored with the stream's
    progress, so a batch never reads what earlier ones wrote.  They don't expire: a repeat
    may come however late.  RocksDB holds them on disk and saves changes only.
    """
    stream.sparkSession.conf.set(STATE_STORE, ROCKS_DB)
    return stream.dropDuplicates(keys)


def fixed_value(spark: SparkSession, path: str, compute: Callable[[], int]) -> int:
    """A number fixed when a stream first starts and reused on every restart."""
    try:
        return spark.read.parquet(path).first()[0]
    except AnalysisException:
        value = int(compute())
        spark.createDataFrame([(value,)], "v long").write.mode("overwrite").parquet(path)
        return value
