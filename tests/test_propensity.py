"""The propensity model: no leak from after the cutoff, every visitor scored, better than chance."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchcredit.operators import propensity
from touchcredit.plans import queries
from touchcredit.plans.workload import Workload


@pytest.fixture(scope="module")
def case(spark, data_dir):
    return Workload(spark, f"{data_dir}/sf0.01")


def test_features_ignore_what_comes_after_the_cutoff(case):
    cutoff = dt.datetime(2025, 2, 1)
    touches, conversions = case.kept_touches, case.folded_conversions
    earlier = propensity.visitor_features(touches.where(F.col("timestamp").isNull() | (F.col("timestamp") < F.lit(cutoff))),
                                          conversions.where(F.col("converted_at") < F.lit(cutoff)), cutoff)
    whole = propensity.visitor_features(touches, conversions, cutoff)
    assert whole.count() > 100 and whole.exceptAll(earlier).count() == 0 == earlier.exceptAll(whole).count()


def test_ranks_held_out_visitors_better_than_chance(case):
    cutoff = propensity.last_touch_at(case.kept_touches) - dt.timedelta(days=30)
    rows = propensity.labelled(propensity.visitor_features(case.kept_touches, case.folded_conversions, cutoff), case.folded_conversions, cutoff)
    assert propensity.holdout_auc(propensity.fit(rows), rows) > 0.55


def test_learns_a_planted_signal(spark):
    # Made-up visitors: those who touched Email twice or more buy after the cutoff, others mostly do not.
    cutoff = dt.datetime(2024, 1, 1)
    visitors = spark.range(4000).select(F.col("id").alias("user_id"), (F.col("id") % 5).alias("emails"))
    touches = visitors.select("user_id", "emails", F.explode(F.sequence(F.lit(0), F.col("emails") + 1)).alias("k")).select(
        (F.col("user_id") * 100 + F.col("k")).alias("log_id"), "user_id", (F.lit(cutoff) - F.make_interval(hours=F.col("k") + 1)).alias("timestamp"),
        F.when(F.col("k") < F.col("emails"), "Email").otherwise("Display Ads").alias("channel"), F.lit("c").alias("campaign"))
    sales = visitors.where("emails >= 2 or user_id % 17 = 0").select(
        (F.col("user_id") + 10**9).alias("conversion_id"), "user_id", F.lit(cutoff + dt.timedelta(days=3)).alias("converted_at"))
    rows = propensity.labelled(propensity.visitor_features(touches, sales, cutoff), sales, cutoff)
    assert propensity.holdout_auc(propensity.fit(rows), rows) > 0.9


def test_every_visitor_is_scored_once(spark, data_dir):
    scored = queries.conversion_propensity(spark, f"{data_dir}/odd")
    visitors = spark.read.parquet(f"{data_dir}/odd/touch_logs.parquet").where("user_id is not null").select("user_id").distinct()
    assert sorted(scored.select("user_id").collect()) == sorted(visitors.collect())
    assert scored.where("propensity between 0 and 1").count() == scored.count()


def test_no_sales_give_no_chance(case):
    scored = propensity.conversion_propensity(case.kept_touches, case.folded_conversions.limit(0))
    assert scored.where("propensity != 0").count() == 0
