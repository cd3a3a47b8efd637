"""Visitors as a whole: profiles, cohorts by week of their first touch, and time from first touch to sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.config import DEFAULT_CONFIG, AttributionConfig
from touchcredit.functions import local_date
from touchcredit.operators.skew import TOUCH
from touchcredit.operators.timeline import later

_DAY = 86_400_000_000


def _money(revenue: Column) -> Column:
    return F.sum(revenue).cast("decimal(38,2)")


def _folded_revenue() -> Column:
    return F.col("revenue") * F.col("copies").cast("decimal(11,0)")


def first_touches(touches: DataFrame) -> DataFrame:
    """Each visitor's first touch with a time, ties by log_id: user_id, first_at, first_channel."""
    timed = touches.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    first = timed.groupBy("user_id").agg(F.min(F.struct("timestamp", "log_id", "channel")).alias("first"))
    return first.select("user_id", F.col("first.timestamp").alias("first_at"), F.col("first.channel").alias("first_channel"))


def conversion_lag(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Conversions and revenue by opening channel and full days since the visitor's first touch. ``conversions`` are folded."""
    rows = conversions.join(first_touches(touches), "user_id").where(F.col("first_at") <= F.col("converted_at"))
    days = F.floor((F.unix_micros("converted_at") - F.unix_micros("first_at")) / _DAY).cast("long")
    return rows.groupBy("first_channel", days.alias("lag_days")).agg(
        F.count("conversion_id").alias("conversions"), _money(_folded_revenue()).alias("revenue"))


def visitor_profiles(line: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row per visitor with a touch or an order.

    ``line`` is the visitors' time line, which tells the touches after the last
    order; ``conversions`` has all orders, also those without a time.
    """
    timed = (F.col("kind") == TOUCH) & F.col("timestamp").isNotNull()
    touch = F.when(timed, F.struct("timestamp", "log_id", "channel"))
    moves = line.groupBy("user_id").agg(
        F.count_if(timed).alias("touches"), F.min(touch).alias("first"), F.max(touch).alias("last"),
        F.count_if(timed & (later("conversions") == 0)).alias("touches_since_order"))
    orders = conversions.where("user_id is not null").groupBy("user_id", "conversion_id").agg(
        F.sum("revenue").alias("revenue"), F.max("converted_at").alias("converted_at")).groupBy("user_id").agg(
        F.count("conversion_id").alias("conversions"), _money(F.col("revenue")).alias("revenue"), F.max("converted_at").alias("last_order_at"))
    none = F.lit(0).cast("long")
    return moves.join(orders, "user_id", "full").select(
        "user_id", F.coalesce("touches", none).alias("touches"),
        F.col("first.timestamp").alias("first_touch_at"), F.col("last.timestamp").alias("last_touch_at"),
        F.col("first.channel").alias("first_channel"), F.col("last.channel").alias("last_channel"),
        F.coalesce("conversions", none).alias("conversions"), "revenue", "last_order_at",
        F.coalesce("touches_since_order", none).alias("touches_since_order"))


def acquisition_cohorts(touches: DataFrame, conversions: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """New visitors per week and opening channel, with the buyers among them and their revenue up to each later week.

    ``conversions`` are folded. The running totals go over one row per cohort and week.
    """
    cohort = ["cohort_week", "first_channel"]

    def monday(instant: str) -> Column:
        return F.date_trunc("week", local_date(instant, config.source_tz)).cast("date")

    visitors = first_touches(touches).withColumn("cohort_week", monday("first_at"))
    orders = conversions.join(visitors, "user_id").where(F.col("converted_at") >= F.col("first_at"))
    week = F.floor(F.datediff(monday("converted_at"), "cohort_week") / 7).cast("long")
    weekly = orders.groupBy("user_id", *cohort, week.alias("week_no")).agg(_money(_folded_revenue()).alias("revenue"))
    # A visitor is a new buyer in the first week it orders in.
    new = F.when(F.row_number().over(Window.partitionBy("user_id").orderBy("week_no")) == 1, 1).otherwise(0)
    bought = weekly.withColumn("new", new).select(*cohort, "week_no", F.lit(0).alias("visitors"), "new", "revenue")
    sizes = visitors.select(*cohort, F.lit(0).cast("long").alias("week_no"), F.lit(1).alias("visitors"), F.lit(0).alias("new"), F.lit(None).cast("decimal(38,2)").alias("revenue"))
    steps = bought.union(sizes).groupBy(*cohort, "week_no").agg(*[F.sum(c).alias(c) for c in ("visitors", "new", "revenue")])
    so_far = Window.partitionBy(*cohort).orderBy("week_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(*cohort, "week_no", *[F.sum(c).over(so_far).alias(name) for c, name in (("visitors", "visitors"), ("new", "buyers"))],
                        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
