"""Merging a late touch batch equals cleaning every row at once.

Rows are made up for the test. Rows without a visitor id are merged by the
(timestamp, channel) they may duplicate, so the batch holds anonymous copies
with lower and higher log_ids, anonymous rows with unparseable times, and a
late touch that renumbers a known visitor.
"""

import datetime as dt

from pyspark.sql import functions as F

from touchcredit.operators.cleaning import clean_touchpoints
from touchcredit.operators.incremental import merge_touches
from touchcredit.sources.raw import TOUCH_LOGS_SCHEMA

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

STORED = [
    (10, 1, "2024-01-06 10:00:00", "Email", "Winter Sale"),
    (11, 1, "2024-01-06 12:00:00", "Referral", None),
    (12, None, "2024-01-06 10:00:00", "Email", "Retargeting"),
    (13, None, "2024-01-06 11:00:00", "Email", "Retargeting"),
    (14, None, "N/A", "Search Ads", None),
    (15, None, "2024-01-07 09:00:00", "Display Ads", "Brand Awareness"),
    (16, 2, "2024-01-07 09:00:00", "Display Ads", "Brand Awareness"),
]

BATCH = [
    (3, 1, "2024-01-06 11:00:00", "Search Ads", "Discount Offer"),
    (5, None, "2024-01-06 10:00:00", "Email", "Winter Sale"),
    (20, None, "2024-01-06 11:00:00", "Email", "Winter Sale"),
    (21, None, "N/A", "Search Ads", "Retargeting"),
    (22, None, None, None, None),
    (23, 3, "2024-01-08 09:00:00", "Email", None),
]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, None, None, None, None, AT) for r in rows], TOUCH_LOGS_SCHEMA)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_equals_cleaning_all(spark):
    stored = clean_touchpoints(_frame(spark, STORED))
    merged = merge_touches(stored, _frame(spark, BATCH))
    assert _same(merged, clean_touchpoints(_frame(spark, STORED + BATCH)))


def test_merge_twice_changes_nothing(spark):
    stored = clean_touchpoints(_frame(spark, STORED))
    once = merge_touches(stored, _frame(spark, BATCH))
    assert _same(merge_touches(once, _frame(spark, BATCH)), once)


def test_anonymous_rows_outside_the_batch_are_carried_over(spark):
    stored = clean_touchpoints(_frame(spark, STORED))
    merged = merge_touches(stored, _frame(spark, BATCH))
    kept = merged.where("log_id = 15").collect()
    assert len(kept) == 1 and kept[0]["touch_seq"] is None
    # The anonymous copy with the lower log_id replaces the stored one.
    assert merged.where("log_id in (5, 12)").select("log_id").collect()[0]["log_id"] == 5
    assert merged.where("log_id in (13, 20)").select("log_id").collect()[0]["log_id"] == 13


def test_each_row_moves_once(spark):
    """Visitors of a batch are found where their rows are, so the only shuffles are those of known and of anonymous rows."""
    stored = spark.createDataFrame(clean_touchpoints(_frame(spark, STORED)).collect(), clean_touchpoints(_frame(spark, STORED)).schema)
    plan = merge_touches(stored, _frame(spark, BATCH))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_visitors_outside_the_batch_keep_their_numbers(spark):
    """The stored number 7 is made up, to tell a carried-over row from a renumbered one."""
    stored = clean_touchpoints(_frame(spark, STORED)).withColumn("touch_seq", F.when(F.col("user_id") == 2, 7).otherwise(F.col("touch_seq")).cast("long"))
    merged = merge_touches(stored, _frame(spark, BATCH))
    assert merged.where("user_id = 2").first()["touch_seq"] == 7
    assert [r["touch_seq"] for r in merged.where("user_id = 1").orderBy("timestamp").collect()] == [1, 2, 3]
