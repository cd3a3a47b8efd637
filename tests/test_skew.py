"""Heavy visitors are split into slices; results must not change."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from touchcredit.config import DEFAULT_CONFIG
from touchcredit.operators import models
from touchcredit.operators.cleaning import sequence_touches
from touchcredit.operators.journeys import user_journeys
from touchcredit.operators.skew import TOUCH, heavy_layout, placed, with_slices
from touchcredit.operators.timeline import touch_credit, visitor_timeline
from touchcredit.plans.workload import Workload


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def pair(spark, data_dir):
    folder = f"{data_dir}/odd"
    plain = Workload(spark, folder)
    sliced = Workload(spark, folder, dataclasses.replace(DEFAULT_CONFIG, heavy_user_rows=7))
    return plain, sliced


def test_heavy_visitors_exist_at_small_threshold(pair):
    _, sliced = pair
    assert sliced.touchpoints.where("total_touches > 7").select("user_id").distinct().count() > 10


def test_sequencing_unchanged(pair):
    plain, sliced = pair
    assert _same(plain.touchpoints, sliced.touchpoints)


def test_journeys_unchanged(pair):
    plain, sliced = pair
    assert _same(plain.journeys, sliced.journeys)


def test_per_conversion_journeys_unchanged(pair):
    plain, sliced = pair
    assert _same(plain.journeys_per_conversion, sliced.journeys_per_conversion)


def test_models_unchanged(pair):
    plain, sliced = pair
    assert _same(plain.models, sliced.models)


def test_independent_of_partitioning(spark, data_dir):
    folder = f"{data_dir}/odd"
    w = Workload(spark, folder)
    shuffled = Workload(spark, folder)
    shuffled.raw._cache["t"] = w.raw.touch_logs.repartition(13)
    shuffled.raw._cache["c"] = w.raw.crm_records.repartition(5)
    assert _same(w.models, shuffled.models)


def test_shuffled_heavy_layout_unchanged(spark, data_dir, pair):
    """A heavy table over the broadcast limit is joined by shuffle, with the same results."""
    plain, _ = pair
    config = dataclasses.replace(DEFAULT_CONFIG, heavy_user_rows=7, heavy_broadcast_rows=0)
    shuffled = Workload(spark, f"{data_dir}/odd", config)
    assert _same(plain.touchpoints, shuffled.touchpoints)
    assert _same(plain.journeys, shuffled.journeys)
    assert _same(plain.models, shuffled.models)


def test_a_burst_is_cut_into_even_slices(spark):
    """One visitor (made up) with a quiet month, one hour of 20,000 touches, 3,000 at one second and 2,000 without a time."""
    start = 1_700_000_000
    seconds = [*range(0, 30 * 86400, 3600), *[700_000 + i // 6 for i in range(20_000)], *[900_000] * 3000]
    rows = [(i, 1, start + s) for i, s in enumerate(seconds)] + [(10**6 + i, 1, None) for i in range(2000)]
    touches = spark.createDataFrame(rows, "log_id long, user_id long, s long").select("log_id", "user_id", F.timestamp_seconds("s").alias("timestamp"))
    config = dataclasses.replace(DEFAULT_CONFIG, heavy_user_rows=500)
    layout = heavy_layout(touches, config=config)
    sizes = [r["count"] for r in with_slices(touches.select("*", *placed("timestamp", TOUCH, "log_id")), layout).groupBy("slice").count().collect()]
    assert sum(sizes) == len(rows) and len(sizes) > 40 and max(sizes) <= 1000


def test_many_conversions_of_one_id_are_spread(spark):
    """Made-up import: one visitor has one touch and 1,000 conversions at the same second."""
    touches = spark.createDataFrame([(1, 1, "x", "y")], "log_id long, user_id long, channel string, campaign string").withColumn("timestamp", F.timestamp_seconds(F.lit(5)))
    sales = spark.range(1000).select(F.col("id").alias("conversion_id"), F.lit(1).cast("long").alias("user_id"), F.timestamp_seconds(F.lit(9)).alias("converted_at"),
                                     F.lit(1).cast("decimal(18,2)").alias("revenue"), F.lit(2).cast("long").alias("copies"))
    config = dataclasses.replace(DEFAULT_CONFIG, heavy_user_rows=100)
    layout = heavy_layout(touches, sales, config)
    assert layout.first()["blocks"] == 10
    line = visitor_timeline(touches, sales, layout)
    assert line.groupBy("slice").count().agg(F.max("count")).first()[0] <= 200
    assert user_journeys(sequence_touches(touches, layout, keep_slice=True), sales, layout).count() == 2000
    credit = models.credit_sums(touch_credit(line, layout), ["channel"]).first()
    assert (credit["first_sum"], credit["conversions"]) == (2000, 1000)


def test_only_heavy_visitors_are_computed_twice(pair):
    """Totals of their slices read the touches again, but only those of heavy visitors."""
    _, sliced = pair
    plan = sliced.touchpoints._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in plan
    above = [line for line, scan in zip(plan.splitlines(), plan.splitlines()[1:]) if "Relation [log_id" in scan]
    assert len(above) == 2 and sum("Filter" in line and "IN" in line.replace("isnotnull", "") for line in above) == 1
