"""The versioned store: replace, append once per tag, ignore uncommitted versions."""

import os

from touchcredit.sources.store import TableStore


def test_replace_and_reload(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.save(spark.range(5), "t")
    store.save(spark.range(3), "t")
    assert store.load("t").count() == 3


def test_append_once_per_tag(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.save(spark.range(2), "t")
    assert store.append(spark.range(4), "t", tag="batch-1")
    assert not store.append(spark.range(4), "t", tag="batch-1")
    assert store.load("t").count() == 6
    store.save(spark.range(1), "t")
    assert store.load("t").count() == 1 and not store.has_tag("t", "batch-1")


def test_uncommitted_version_is_invisible(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.save(spark.range(2), "t")
    path = store.paths("t")[0].replace("file:", "")
    # A half-written later version: files present, no commit marker.
    broken = os.path.join(os.path.dirname(path), "99999999-0000abcd.full.parquet")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    assert store.load("t").count() == 2
    store.save(spark.range(7), "t")
    assert store.load("t").count() == 7


def test_retire_only_own_superseded_versions(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    for n in range(4):
        store.save(spark.range(n + 1), "t")
    store.retire("t", keep=1)
    folder = store.folder("t").replace("file:", "")
    assert len([d for d in os.listdir(folder) if d.endswith(".parquet")]) == 1
    assert store.load("t").count() == 4
