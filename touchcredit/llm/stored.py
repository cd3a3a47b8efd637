"""Intermediate tables in the folder that all executors share.

A written table cuts lineage: if an executor is lost, its readers go on from
the files instead of computing everything again. It takes disk until
``stored_alone`` or ``delete_stored`` removes it; both delete only what ``stored``
wrote in this process.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


# The folder of each table that is still in use, and the folders written since the innermost ``stored_alone`` began.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a local session without one gets a folder of its own."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="touchcredit-"))
    return context.getCheckpointDir()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new subfolder of the shared folder and read it back."""
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    if (written := _written.get()) is not None:
        written.append(path)
    return table


def stored_alone(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``build`` returns, and delete the tables that were stored on the way to it."""
    written: list[str] = []
    outer = _written.set(written)
    try:
        table = stored(build(), name)
        written.remove(_folders[table])
    finally:
        _written.reset(outer)
        _delete(spark, written)
    if (around := _written.get()) is not None:
        around.append(_folders[table])
    # Spark deletes shuffle files once the plans that used them are collected, which may otherwise take long.
    spark.sparkContext._jvm.System.gc()
    return table


def delete_stored(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned and that nothing reads any more."""
    for table in tables:
        _delete(table.sparkSession, [_folders.pop(table)])


def _delete(spark: SparkSession, folders: list[str]) -> None:
    context = spark.sparkContext
    for folder in folders:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
