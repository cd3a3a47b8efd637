"""Column functions: wall-time parsing, dates and exact rounding."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from touchcredit.functions import exact_ratio, local_date, parse_wall_time, round_half_even, round_half_up, utc_date


def test_parse_wall_time(spark):
    texts = ["2024-12-16 00:02:30", "2024-12-16T00:02:30", "2024-02-30 10:00:00", "0000-00-00 00:00:00",
             "31/12/2024 10:00", "N/A", "not set", "", None, " 2024-12-16 00:02:30", "2024-12-16 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_wall_time("t", "Asia/Kolkata"))).collect()]
    instant = int(dt.datetime(2024, 12, 15, 18, 32, 30, tzinfo=dt.timezone.utc).timestamp())
    assert got == [instant, instant] + [None] * 9


def test_dates_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-12-16 04:00:00",)], "t string").select(parse_wall_time("t", "Asia/Kolkata").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        rows = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows.append(df.select(utc_date("ts"), local_date("ts", "Asia/Kolkata")).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {tuple(map(str, r)) for r in rows} == {("2024-12-15", "2024-12-16")}


def test_rounding_modes_on_exact_ties(spark):
    df = spark.createDataFrame([(Decimal("0.01"), 8), (Decimal("2.50"), 2), (Decimal("1.00"), 0)],
                               "a decimal(18,2), b bigint")
    rows = df.select(round_half_even(exact_ratio("a", "b"), 4).cast("double"),
                     round_half_up(exact_ratio("a", "b"), 4).cast("double")).collect()
    assert rows[0] == (0.0012, 0.0013)
    assert rows[1] == (1.25, 1.25)
    assert rows[2] == (None, None)


def test_daylight_saving_guard(spark):
    texts = ["2024-03-10 02:30:00", "2024-11-03 01:30:00", "2024-07-01 12:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    lenient = [r[0] is not None for r in df.select(parse_wall_time("t", "America/New_York")).collect()]
    strict = [r[0] is not None for r in df.select(parse_wall_time("t", "America/New_York", reject_ambiguous=True)).collect()]
    assert lenient == [True, True, True]
    assert strict == [False, False, True]
