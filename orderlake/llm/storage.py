"""Intermediate tables in the storage that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Where it is unset, as in tests, a folder inside the warehouse serves.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"


#: Folders of the tables stored so far on the way to a result.
WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def result_only(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """``stored`` for what ``make`` returns; the tables that it stored on the way are deleted."""
    folders: list[str] = []
    before = WRITTEN.set(folders)
    try:
        result = stored(make(), name)
        folders.pop()
        return result
    finally:
        WRITTEN.reset(before)
        session = SparkSession.active()
        for folder in folders:
            path = session._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(session._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str, *partitions: str) -> DataFrame:
    """Write a table to a new folder in shared storage and read it back.

    Later steps then start from the files, so a lost executor costs no more than
    the step at hand, and Spark knows the table's true size when it plans joins.
    """
    folder = f"{shared_folder(df.sparkSession)}/orderlake-{uuid.uuid4().hex}"
    path = f"{folder}/{name}"
    if WRITTEN.get() is not None:
        WRITTEN.get().append(folder)
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
