"""Streaming jobs equal the batch results after a stop and restart."""

import pytest
from pyspark.sql import functions as F

from touchcredit.operators import profiling
from touchcredit.operators.cleaning import clean_conversions, clean_touchpoints
from touchcredit.sources import RawInputs
from touchcredit.sources.store import TableStore
from touchcredit.streaming import jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _arrivals(df, column, folder, pieces=4):
    """One writer per arrival slice of ``df`` (by ``column``); each adds a file to ``folder``."""
    m = F.unix_micros(column)
    qs = df.agg(F.percentile_approx(m, [i / pieces for i in range(1, pieces)], 100000)).first()[0]
    edges = [None, *qs, None]
    writers = []
    for i in range(pieces):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (m >= edges[i])
        if edges[i + 1] is not None:
            cond = cond & (m < edges[i + 1])
        writers.append(lambda c=cond: df.where(c).coalesce(1).write.mode("append").parquet(folder))
    return writers


def _two_runs(start, writers):
    """Land half the arrivals, run, stop; land the rest and restart from the checkpoint."""
    for w in writers[:2]:
        w()
    start().awaitTermination()
    for w in writers[2:]:
        w()
    start().awaitTermination()


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return RawInputs(spark, f"{data_dir}/sf0.001")


def test_touchpoints_stream(spark, raw, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    src = f"{scratch_dir}/in"
    _two_runs(lambda: jobs.maintain_touchpoints(jobs.touch_stream(spark, src, 1), store, f"{scratch_dir}/ck"),
              _arrivals(raw.touch_logs, "received_at", src))
    assert _same(store.load("touchpoints"), clean_touchpoints(raw.touch_logs))


def test_daily_conversions_stream(spark, raw, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    src = f"{scratch_dir}/in"
    _two_runs(lambda: jobs.maintain_daily_conversions(jobs.crm_stream(spark, src, 1), store, f"{scratch_dir}/ck"),
              _arrivals(raw.crm_records, "exported_at", src))
    assert _same(store.load("daily_conversions"), profiling.daily_conversions(clean_conversions(raw.crm_records)))


def test_landing_is_exactly_once(spark, raw, scratch_dir):
    src = f"{scratch_dir}/in"
    _two_runs(lambda: jobs.land_touches(jobs.touch_stream(spark, src, 1), f"{scratch_dir}/landed", f"{scratch_dir}/ck"),
              _arrivals(raw.touch_logs, "received_at", src))
    assert _same(spark.read.parquet(f"{scratch_dir}/landed"), raw.touch_logs)


def _with_exact(counts, exact):
    """Emitted counts beside the exact ones; a null channel matches a null channel."""
    e = exact.withColumnRenamed("window_start", "e_start").withColumnRenamed("channel", "e_channel")
    cond = (counts["window_start"] == e["e_start"]) & counts["channel"].eqNullSafe(e["e_channel"])
    return counts.join(e, cond, "left")


def _hourly_exact(raw):
    tp = clean_touchpoints(raw.touch_logs).where("timestamp IS NOT NULL")
    return tp.groupBy(F.window("timestamp", "1 hour").alias("w"), "channel").agg(F.count(F.lit(1)).alias("exact")).select(
        F.col("w.start").alias("window_start"), "channel", "exact")


def test_watermark_counts(spark, raw, scratch_dir):
    # Short arrival slices: a late touch lands several micro-batches after its hour.
    src = f"{scratch_dir}/in"
    for w in _arrivals(raw.touch_logs, "received_at", src, pieces=30):
        w()
    exact = _hourly_exact(raw)
    # Allowance longer than any lateness in the data: every closed hour is exact.
    jobs.hourly_touch_counts(jobs.touch_stream(spark, src, 1), f"{scratch_dir}/lenient", f"{scratch_dir}/ck1",
                             lateness="30 days").awaitTermination()
    lenient = _with_exact(spark.read.parquet(f"{scratch_dir}/lenient"), exact)
    assert lenient.count() > 0
    assert lenient.where("touches != exact OR exact IS NULL").count() == 0
    # A one-hour allowance closes hours early and drops touches that arrive after that.
    jobs.hourly_touch_counts(jobs.touch_stream(spark, src, 1), f"{scratch_dir}/strict", f"{scratch_dir}/ck2",
                             lateness="1 hour").awaitTermination()
    strict = _with_exact(spark.read.parquet(f"{scratch_dir}/strict"), exact)
    assert strict.where("touches > exact OR exact IS NULL").count() == 0
    assert strict.where("touches < exact").count() > 0
