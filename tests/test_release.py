"""Releases: replaced as a whole, compared with their source, resumed after a stop."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from touchcredit.plans import jobs
from touchcredit.plans.workload import Workload
from touchcredit.sources.release import DamagedTable, Release, fingerprint
from touchcredit.sources.store import TableStore


def _release(spark, root, run, n, tables=("a", "b"), publish=True):
    to = Release(spark, root, run)
    for name in tables:
        to.save(spark.range(n), name)
    if publish:
        to.publish()
    return to


def test_two_runs_leave_one_dataset_at_the_same_path(spark, scratch_dir):
    first = _release(spark, scratch_dir, None, 3)
    assert first.load("a").count() == 3
    second = _release(spark, scratch_dir, None, 5)
    assert second.path("a") == first.path("a") and spark.read.parquet(first.path("a")).count() == 5
    assert spark.sql("select count(*) from b").first()[0] == 5


def test_a_stopped_run_shows_nothing_and_goes_on(spark, scratch_dir):
    _release(spark, scratch_dir, "one", 3)
    _release(spark, scratch_dir, "two", 5, tables=("a",), publish=False)
    assert [Release(spark, scratch_dir).load(name).count() for name in ("a", "b")] == [3, 3]
    finished = glob.glob(f"{scratch_dir}/runs/two/a/part-*")
    to = _release(spark, scratch_dir, "two", 5)
    assert [to.load(name).count() for name in ("a", "b")] == [5, 5]
    # The table that was finished before the stop was not written again.
    assert {os.path.basename(f) for f in finished} == {os.path.basename(f) for f in glob.glob(f"{scratch_dir}/current/a/part-*")}


def test_a_table_cut_off_by_a_stop_is_written_again(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/runs/one/a")
    with open(f"{scratch_dir}/runs/one/a/part-0.parquet", "wb") as file:
        file.write(b"cut off")
    assert _release(spark, scratch_dir, "one", 4).load("a").count() == 4


def test_a_swap_stopped_half_way_is_finished(spark, scratch_dir):
    _release(spark, scratch_dir, "one", 3)
    _release(spark, scratch_dir, "two", 5, publish=False)
    os.makedirs(f"{scratch_dir}/runs/two/_COMPLETE")
    os.makedirs(f"{scratch_dir}/earlier")
    os.rename(f"{scratch_dir}/current", f"{scratch_dir}/earlier/one")
    assert Release(spark, scratch_dir).load("a").count() == 5


def test_a_damaged_table_with_the_right_row_count_is_detected(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "x", None), (2, None, "x"), (2, None, "x")], "n long, a string, b string")
    to = Release(spark, scratch_dir, "one")
    to.save(rows, "t")
    expected = rows.agg(*fingerprint(rows.columns)).first().asDict()
    to.check(f"{scratch_dir}/runs/one/t", rows.schema, expected)
    for damaged in (rows.withColumn("n", F.lit(2)), rows.withColumns({"a": F.col("b"), "b": F.col("a")}), rows.limit(2).union(rows.limit(1))):
        damaged.select(*rows.columns).write.mode("overwrite").parquet(f"{scratch_dir}/damaged")
        with pytest.raises(DamagedTable):
            to.check(f"{scratch_dir}/damaged", rows.schema, expected)


def test_text_survives_csv(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 'say "hi", now'), (2, " two\nlines "), (3, ""), (4, None), (5, "NA"), (6, "back\\slash\\"), (7, '"'), (8, "a\r\nb")], "n long, text string")
    to = Release(spark, scratch_dir)
    to.save(rows, "t", fmt="csv")
    to.publish()
    assert sorted(to.load("t").collect()) == sorted(rows.collect())


def test_a_pipeline_stopped_between_stages_shows_the_last_run(spark, data_dir, scratch_dir):
    w = Workload(spark, f"{data_dir}/sf0.001", store=TableStore(spark, scratch_dir))
    jobs.end_to_end(w, "one").collect()
    early = Workload(spark, f"{data_dir}/sf0.001", store=w.store)
    early.raw._cache["t"] = w.raw.touch_logs.where("log_id % 2 = 0")
    before = w.spark.read.parquet(f"{scratch_dir}/pipeline/current/touchpoints").count()
    jobs.save_cleaned(early, jobs.release(early, "pipeline", "two"))
    assert spark.read.parquet(f"{scratch_dir}/pipeline/current/touchpoints").count() == before
    counts = {r.table_name: r.row_count for r in jobs.end_to_end(early, "two").collect()}
    assert counts["touchpoints"] < before and spark.table("user_journeys").count() == counts["fact_attribution"]
