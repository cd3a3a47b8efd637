"""Datasets published together at paths that never change.

A run writes its tables aside. Each one is compared with what was to be written,
values included, before it counts. Once all are there, one rename puts the
whole release in place of the last one, so readers see all tables of one run or
all of the run before. They are also registered as views under their names:

    <root>/current/<table>    what readers open
    <root>/runs/<run>/<table> a run that isn't published yet
    <root>/earlier/<run>      releases that were replaced

A run that was stopped and is started again under its name keeps the tables it
had finished. How long earlier releases are kept is up to their owner;
``remove_replaced`` deletes only those that this process published itself.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How tables are written as text: instants carry their UTC offset, values keep
# their outer spaces, and empty text and null stay apart.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A null is written as nothing and an empty text as two quotes. To tell them apart again, the reader needs a
# mark for null that no text can be.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\0"}


# Releases published by this process, and those among them that were replaced since; only these may be deleted.
_PUBLISHED: set[str] = set()
_REPLACED: set[str] = set()


class DamagedTable(RuntimeError):
    """A written table that doesn't read back as what was to be written."""


def fingerprint(columns: list[str]) -> tuple[Column, Column]:
    """Two aggregates that are equal for equal rows in any order: their number and the sum of their hashes."""
    named = [F.col(f"`{c}`") for c in sorted(columns)]
    # Hashes skip nulls, so which values are null is hashed too.
    row = F.xxhash64(*named, F.array(*[c.isNull() for c in named]))
    return F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row.cast("decimal(38,0)")), F.lit(0)).cast("string").alias("hashes")


class Release:
    """One run's tables under ``root``, published as a whole."""

    def __init__(self, spark: SparkSession, root: str, run: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self._tables: dict[str, tuple[T.StructType, str]] = {}
        self.run = re.sub(r"[^A-Za-z0-9_.=-]", "_", run) if run else uuid.uuid4().hex
        self._staged = f"{self.root}/runs/{self.run}"
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._finish_swap()
        self._resumed = self._exists(self._staged)

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def _move(self, path: str, to: str) -> None:
        self._files.mkdirs(self._path(to).getParent())
        if self._exists(to) or not self._files.rename(self._path(path), self._path(to)):
            raise RuntimeError(f"could not move {path} to {to}")

    def _finish_swap(self) -> None:
        """Put a complete run in place if an earlier swap was stopped after moving the last release away."""
        runs = self._path(f"{self.root}/runs")
        if self._exists(f"{self.root}/current") or not self._files.exists(runs):
            return
        for status in self._files.listStatus(runs):
            path = status.getPath().toString()
            if self._exists(f"{path}/_COMPLETE"):
                self._move(path, f"{self.root}/current")
                return

    # -- writing --------------------------------------------------------------
    def save(self, df: DataFrame, name: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return it as stored; a table finished earlier is kept.

        Raises ``DamagedTable`` if it doesn't read back whole.
        """
        path, checked = f"{self._staged}/{name}", f"{self._staged}/_checked/{name}"
        if not self._exists(checked):
            if self._exists(path):
                # Left by a stop within this table. It moves out of the way and is never published.
                self._move(path, f"{self.root}/unfinished/{self.run}-{name}-{uuid.uuid4().hex}")
            written = Observation()
            # One folder per value would otherwise get a file from every task.
            rows = df.hint("rebalance", *partition_by) if partition_by else df
            writer = rows.observe(written, *fingerprint(df.columns)).write.partitionBy(*(partition_by or []))
            writer.options(**CSV_OPTIONS).csv(path) if fmt == "csv" else writer.parquet(path)
            self.check(path, df.schema, written.get, fmt)
            self._files.mkdirs(self._path(checked))
        self._tables[name] = df.schema, fmt
        return self._read(path, df.schema, fmt)

    def check(self, path: str, schema: T.StructType, expected: dict, fmt: str = "parquet") -> None:
        """Raise ``DamagedTable`` unless the table at ``path`` has the expected fingerprint."""
        found = self._read(path, schema, fmt).agg(*fingerprint(schema.names)).first().asDict()
        if found != expected:
            raise DamagedTable(f"{path}: {found} instead of {expected}")

    def _read(self, path: str, schema: T.StructType | None, fmt: str) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        read = reader.options(**READ_OPTIONS).csv(path) if fmt == "csv" else reader.parquet(path)
        return read if schema is None else read.select(*[F.col(f"`{c}`") for c in schema.names])

    def publish(self) -> None:
        """Replace the current release by this run's tables, all at once."""
        self._files.mkdirs(self._path(f"{self._staged}/_COMPLETE"))
        if self._exists(f"{self.root}/current"):
            replaced = f"{self.root}/earlier/{uuid.uuid4().hex}"
            self._move(f"{self.root}/current", replaced)
            if self.root in _PUBLISHED:
                _REPLACED.add(replaced)
        self._move(self._staged, f"{self.root}/current")
        (_PUBLISHED.discard if self._resumed else _PUBLISHED.add)(self.root)
        for name in self._tables:
            self.load(name).createOrReplaceTempView(name)

    def remove_replaced(self) -> list[str]:
        """Delete the earlier releases that this process made; returns the folders of others, which are their owner's to delete."""
        left = []
        for folder in ("earlier", "unfinished"):
            path = self._path(f"{self.root}/{folder}")
            for status in self._files.listStatus(path) if self._files.exists(path) else []:
                name = f"{self.root}/{folder}/{status.getPath().getName()}"
                if name in _REPLACED:
                    self._files.delete(self._path(name), True)
                    _REPLACED.discard(name)
                else:
                    left.append(name)
        return left

    # -- reading --------------------------------------------------------------
    def path(self, name: str) -> str:
        """Where readers find a table, whatever run it is from."""
        return f"{self.root}/current/{name}"

    def load(self, name: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
        """A table of the current release. Those that this object saved need no schema or format."""
        schema, fmt = self._tables.get(name, (schema, fmt))
        return self._read(self.path(name), schema, fmt)
