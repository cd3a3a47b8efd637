"""Approximate distinct counts stay within 5% of the exact counts they estimate."""

import pytest
from pyspark.sql import functions as F

from touchcredit.functions import local_date
from touchcredit.plans import queries
from touchcredit.plans.workload import Workload


def _within(estimates, exact, key, estimate):
    got = {r[key]: r[estimate] for r in estimates.collect()}
    want = {r[key]: r["exact"] for r in exact.collect()}
    assert got.keys() == want.keys()
    for k, n in want.items():
        assert got[k] == pytest.approx(n, rel=0.05, abs=0.0), k


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_users_by_channel(spark, folder):
    tp = Workload(spark, folder).touchpoints
    exact = tp.groupBy("channel").agg(F.count_distinct("user_id").alias("exact"))
    _within(queries.approx_unique_users_by_channel(spark, folder), exact, "channel", "users_estimate")


def test_conversions_by_channel(spark, folder):
    journeys = Workload(spark, folder).journeys
    exact = journeys.groupBy("channel").agg(F.count_distinct("conversion_id").alias("exact"))
    _within(queries.approx_conversions_by_channel(spark, folder), exact, "channel", "conversions_estimate")


def test_daily_visitors(spark, folder):
    w = Workload(spark, folder)
    day = local_date("timestamp", w.config.source_tz).alias("touch_date")
    exact = w.touchpoints.where("timestamp is not null").groupBy(day).agg(F.count_distinct("user_id").alias("exact"))
    _within(queries.approx_daily_visitors(spark, folder), exact, "touch_date", "visitors_estimate")
