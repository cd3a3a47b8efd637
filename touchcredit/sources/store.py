"""A folder of versioned tables: crash-safe replace and append, without a table format.

Each write of a table goes to a new numbered folder under ``<root>/<name>/``.
A folder counts only once Spark has committed it (its ``_SUCCESS`` marker is
there), so readers never see a half-written version and a job restarted after
a crash simply writes the next version. A table is its newest full snapshot
plus the appends committed after it. A version may carry a tag (a batch id),
which lets a retried batch be recognised and skipped.

Nothing is deleted that this process did not write: ``retire`` removes only
superseded versions written by the current run.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_ROOT_CONF = "touchcredit.store.root"
_VERSION = re.compile(r"^(\d{8,})-([0-9a-f]{8})\.(full|append)\.(parquet|csv)(?:\.(.+))?$")
_TAG_SAFE = re.compile(r"[^A-Za-z0-9_=-]")

# Versions written by this process, per table folder; only these may be retired.
_WRITTEN: dict[str, list[str]] = {}


def default_store(spark: SparkSession) -> "TableStore":
    """The store under the shared folder the session names.

    ``touchcredit.store.root`` wins when set; otherwise the store lives in
    ``spark.checkpoint.dir``, which a cluster points at shared storage.
    """
    root = spark.conf.get(STORE_ROOT_CONF, None)
    if not root:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not checkpoint_dir:
            raise ValueError(f"set {STORE_ROOT_CONF} or spark.checkpoint.dir to a shared folder")
        root = checkpoint_dir.rstrip("/") + "/touchcredit-store"
    return TableStore(spark, root)


class TableStore:
    """Versioned Parquet or CSV tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- layout ---------------------------------------------------------------
    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[tuple[int, str], str, str, str | None, str]]:
        """Committed versions, oldest first: ((seq, nonce), kind, fmt, tag, path)."""
        folder = self._Path(self.folder(name))
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            if not status.isDirectory():
                continue
            m = _VERSION.match(status.getPath().getName())
            if not m:
                continue
            path = status.getPath().toString()
            if not self._fs.exists(self._Path(path + "/_SUCCESS")):
                continue
            found.append(((int(m.group(1)), m.group(2)), m.group(3), m.group(4), m.group(5), path))
        return sorted(found)

    def _next_seq(self, name: str) -> int:
        folder = self._Path(self.folder(name))
        if not self._fs.exists(folder):
            return 1
        seqs = [int(m.group(1)) for s in self._fs.listStatus(folder) if (m := _VERSION.match(s.getPath().getName()))]
        return max(seqs, default=0) + 1

    def _live(self, name: str) -> list[tuple[tuple[int, str], str, str, str | None, str]]:
        versions = self._versions(name)
        fulls = [i for i, v in enumerate(versions) if v[1] == "full"]
        return versions[fulls[-1]:] if fulls else versions

    # -- queries --------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self._live(name))

    def tags(self, name: str) -> set[str]:
        """Tags of the versions that make up the table now."""
        return {v[3] for v in self._live(name) if v[3]}

    def has_tag(self, name: str, tag: str) -> bool:
        return _TAG_SAFE.sub("_", tag) in self.tags(name)

    def paths(self, name: str) -> list[str]:
        return [v[4] for v in self._live(name)]

    def load(self, name: str, schema: T.StructType | None = None, **csv_options) -> DataFrame:
        """The table now: newest full snapshot plus later appends."""
        live = self._live(name)
        if not live:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        fmt = live[-1][2]
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        paths = [v[4] for v in live]
        if fmt == "csv":
            return reader.options(header=True, **csv_options).csv(paths)
        if len(paths) == 1:
            return reader.parquet(paths[0])
        return reader.parquet(*paths)

    # -- writes ---------------------------------------------------------------
    def _write(self, df: DataFrame, name: str, kind: str, fmt: str, tag: str | None,
               partition_by: list[str] | None, csv_options: dict | None) -> str:
        seq = self._next_seq(name)
        suffix = f".{_TAG_SAFE.sub('_', tag)}" if tag else ""
        # The nonce keeps two writers that race for one sequence number apart.
        path = f"{self.folder(name)}/{seq:08d}-{uuid.uuid4().hex[:8]}.{kind}.{fmt}{suffix}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if fmt == "csv":
            writer.options(header=True, **(csv_options or {})).csv(path)
        else:
            writer.parquet(path)
        qualified = self._fs.makeQualified(self._Path(path)).toString()
        _WRITTEN.setdefault(self.folder(name), []).append(qualified)
        return qualified

    def save(self, df: DataFrame, name: str, *, tag: str | None = None, partition_by: list[str] | None = None,
             fmt: str = "parquet", view: bool = True, **csv_options) -> DataFrame:
        """Replace the table with ``df``; returns the stored table read back."""
        self._write(df, name, "full", fmt, tag, partition_by, csv_options)
        stored = self.load(name, schema=df.schema if fmt == "csv" else None, **csv_options)
        if view and re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            stored.createOrReplaceTempView(name)
        return stored

    def append(self, df: DataFrame, name: str, *, tag: str) -> bool:
        """Append ``df`` once per tag; False when that tag is already in the table."""
        if self.has_tag(name, tag):
            return False
        if not self.exists(name):
            self._write(df, name, "full", "parquet", tag, None, None)
        else:
            self._write(df, name, "append", "parquet", tag, None, None)
        return True

    def retire(self, name: str, keep: int = 2) -> None:
        """Delete superseded versions of ``name`` that this process wrote, keeping the newest ``keep``."""
        live = set(self.paths(name))
        mine = _WRITTEN.get(self.folder(name), [])
        old = [p for p in mine[:-keep] if p not in live] if keep else [p for p in mine if p not in live]
        for path in old:
            self._fs.delete(self._Path(path), True)
            mine.remove(path)
