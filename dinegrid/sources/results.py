"""Stored results that belong to a version of their input.

A job that writes tables names its folder after its input files.  Run again on the same
input it finds its result and writes nothing; on changed input it leaves a new version
beside the old one.  A run counts once its last table is written, so readers never see
half a result, and what a lost run left behind is never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import count

from pyspark.sql import SparkSession

from dinegrid.session import checkpoint_root
from dinegrid.sources.tables import table_path

COMPLETE = "_COMPLETE"


def _file_system(spark: SparkSession, path: str):
    """(file system, path) of Spark's own access to files, local or remote."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def input_version(spark: SparkSession, root: str, tables: list[str], *settings: object) -> str:
    """A name for these tables as they are now, and for the settings of the job."""
    seen = [repr(settings)]
    for name in tables:
        files, where = _file_system(spark, table_path(root, name))
        status = files.getFileStatus(where)
        seen.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(seen).encode()).hexdigest()[:24]


def stored_once(spark: SparkSession, job: str, version: str, write: Callable[[str], None]) -> str:
    """The folder that holds the job's result for this version; ``write`` fills it if there is none."""
    for attempt in count():
        folder = f"{checkpoint_root(spark)}/{job}/{version}/{attempt}"
        files, where = _file_system(spark, folder)
        if files.exists(where):
            if files.exists(_file_system(spark, f"{folder}/{COMPLETE}")[1]):
                return folder
            continue  # left by a run that was lost, or another one is writing here
        files.mkdirs(where)
        write(folder)
        files.createNewFile(_file_system(spark, f"{folder}/{COMPLETE}")[1])
        return folder
