"""Exact money, large ratios, and readers given text ids, missing values and display headers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from touchcredit.functions import exact_ratio, round_half_up
from touchcredit.operators import kpis, models
from touchcredit.operators.timeline import touch_credit, visitor_timeline
from touchcredit.sources.raw import read_crm_records, read_touch_logs
from touchcredit.streaming.jobs import touch_stream


def test_long_journey_keeps_its_revenue(spark):
    touches = spark.range(200_000).select(
        F.col("id").alias("log_id"), F.lit(1).alias("user_id"), F.timestamp_seconds("id").alias("timestamp"), F.lit("Email").alias("channel"), F.lit("x").alias("campaign"))
    sale = spark.range(1).select(F.col("id").alias("conversion_id"), F.lit(1).alias("user_id"), F.timestamp_seconds(F.lit(10**6)).alias("converted_at"),
                                 F.lit("90.09").cast("decimal(18,2)").alias("revenue"), F.lit(1).cast("long").alias("copies"))
    line = visitor_timeline(touches, sale, None)
    assert models.channel_revenue(touch_credit(line, None)).first().linear_revenue == Decimal("90.09")


def test_mean_is_rounded_once(spark):
    rows = spark.range(2000).select(F.when(F.col("id") < 999, F.lit("0.01")).otherwise("0.00").cast("decimal(18,2)").alias("revenue"))
    assert kpis.crm_kpis(rows).first().avg_order_value == Decimal("0.00")


def test_share_of_a_large_total(spark):
    row = spark.range(1).select(F.lit(2 * 10**14).cast("decimal(38,8)").alias("a"), F.lit(4 * 10**14).cast("decimal(38,8)").alias("b"))
    assert row.select(round_half_up(exact_ratio("a", "b", 100), 2)).first()[0] == 50


def test_csv_with_text_ids_and_missing_values(spark, scratch_dir):
    # Made-up exports with display headers.
    with open(f"{scratch_dir}/t.csv", "w") as f:
        f.write("User ID,Timestamp,Channel,Campaign\nU1001,2025-01-01 10:00:00,Email,NA\n17,2025-01-01 10:00:00,Email,Spring\n,2025-01-01 10:00:00,N/A,x\n")
    with open(f"{scratch_dir}/c.csv", "w") as f:
        f.write("User ID,conversion_timestamp,revenue\nU1001,2025-01-02 10:00:00,5\n")
    with open(f"{scratch_dir}/bad.csv", "w") as f:
        f.write("Timestamp,Channel\n2025-01-01 10:00:00,Email\n")
    touches = read_touch_logs(spark, f"{scratch_dir}/t.csv", "csv").collect()
    buyer = read_crm_records(spark, f"{scratch_dir}/c.csv", "csv").first()
    assert touches[0].user_id == buyer.user_id == "U1001" and touches[1].user_id == "17" and touches[2].user_id is None
    assert [t.campaign for t in touches] == [None, "Spring", "x"] and touches[2].channel is None
    with pytest.raises(ValueError, match="user_id"):
        read_touch_logs(spark, f"{scratch_dir}/bad.csv", "csv")


def test_quoted_cells_keep_their_text(spark, scratch_dir):
    # Made-up cells with quotes, commas, line breaks and outer spaces; ids that differ only in their zeros.
    with open(f"{scratch_dir}/t.csv", "w", newline="") as f:
        f.write('User ID,Timestamp,Channel,Campaign\n007,2025-01-01 10:00:00,Email,"say ""hi"", now"\n7,2025-01-01 10:00:00," Email ","two\nlines"\n"NA","",Email,""\n')
    rows = read_touch_logs(spark, f"{scratch_dir}/t.csv", "csv").collect()
    assert [(r.user_id, r.channel, r.campaign) for r in rows] == [("007", "Email", 'say "hi", now'), ("7", " Email ", "two\nlines"), (None, "Email", None)]


def test_stream_maps_display_headers(spark, scratch_dir):
    spark.createDataFrame([(5, "2025-01-01 10:00:00", "Email")], "`User ID` long, Timestamp string, Channel string").write.parquet(f"{scratch_dir}/in")
    query = touch_stream(spark, f"{scratch_dir}/in").writeStream.format("memory").queryName("headers").trigger(availableNow=True).start()
    query.awaitTermination()
    row = spark.table("headers").first()
    assert (row.user_id, row.touch_time, row.channel) == (5, "2025-01-01 10:00:00", "Email")
