"""Cleaning of the raw inputs: touchpoints, conversions and ad spend.

touchpoints: parse and zone touch times, fill missing campaigns, drop
duplicate touches, number each visitor's journey by time.
conversions: keep completed CRM records, zone their times, add the local date.
ad_spend: add cost per click and click-through rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.config import DEFAULT_CONFIG, AttributionConfig
from touchcredit.functions import exact_ratio, local_date, parse_wall_time, round_half_even
from touchcredit.operators.skew import TOUCH, heavy_layout, placed, with_slices
from touchcredit.operators.timeline import with_totals

TOUCHPOINT_COLUMNS = ["log_id", "user_id", "timestamp", "channel", "campaign", "touch_seq", "total_touches", "touch_position"]
CONVERSION_COLUMNS = ["conversion_id", "user_id", "converted_at", "revenue", "status", "converted", "date"]
AD_SPEND_COLUMNS = ["channel", "total_spend", "impressions", "clicks", "cpc", "ctr"]


def fill_campaign(c: Column, default: str) -> Column:
    """A missing or empty campaign becomes ``default``; other text is kept as is."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c)


def parse_touches(raw: DataFrame, config: AttributionConfig = DEFAULT_CONFIG, *more: Column) -> DataFrame:
    """One row per raw row: log_id, user_id, timestamp (instant), channel, filled campaign, and ``more`` columns."""
    return raw.select(
        "log_id",
        "user_id",
        parse_wall_time("touch_time", config.source_tz).alias("timestamp"),
        "channel",
        fill_campaign(F.col("campaign"), config.missing_campaign).alias("campaign"),
        *more,
    )


def dedupe_touches(touches: DataFrame) -> DataFrame:
    """Keep the lowest log_id among rows equal in user_id, timestamp and channel (null equals null).

    An aggregate rather than a window, so map-side partial aggregation absorbs
    replayed batches and heavy visitors before the shuffle.
    """
    kept = touches.groupBy("user_id", "timestamp", "channel").agg(F.min(F.struct("log_id", "campaign")).alias("k"))
    return kept.select(F.col("k.log_id").alias("log_id"), "user_id", "timestamp", "channel", F.col("k.campaign").alias("campaign"))


def touch_position(seq: Column, total: Column) -> Column:
    """'first' at seq 1, else 'last' at seq == total, else 'middle'; a lone touch is 'first'."""
    return F.when(seq == 1, "first").when(seq == total, "last").otherwise("middle")


def sequence_touches(kept: DataFrame, heavy: DataFrame | None = None, keep_slice: bool = False) -> DataFrame:
    """Number each visitor's deduplicated touches from 1 by time (nulls last), ties by log_id.

    Adds touch_seq, total_touches and touch_position. Rows without a visitor id
    get null numbers and position 'middle'. ``heavy`` is the layout of heavy
    visitors, whose rows are numbered slice by slice. With ``keep_slice`` the
    result keeps ``slice`` and ``is_heavy``, so a join with the same layout
    reuses this step's partitioning.
    """
    rows = with_slices(kept.select("*", *placed("timestamp", TOUCH, "log_id")), heavy)
    known = F.col("user_id").isNotNull()
    numbered = with_totals(rows, {"touches": (known.cast("int"), "long")}, heavy)
    seq, total = F.when(known, F.col("touches_so_far")), F.when(known, F.col("touches_in_all"))
    return numbered.select(
        "log_id", "user_id", "timestamp", "channel", "campaign",
        seq.alias("touch_seq"),
        total.alias("total_touches"),
        touch_position(seq, total).alias("touch_position"),
        *(["slice", "is_heavy"] if keep_slice else []),
    )


def clean_touchpoints(raw: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw touch logs -> sequenced touchpoints, one row per kept log_id."""
    parsed = parse_touches(raw, config)
    return sequence_touches(dedupe_touches(parsed), heavy_layout(parsed, config=config))


def clean_conversions(raw: DataFrame, config: AttributionConfig = DEFAULT_CONFIG, *more: Column) -> DataFrame:
    """Raw CRM records -> completed conversions, with ``more`` columns; repeated raw rows stay repeated.

    Status must equal the completed status exactly (case and spaces matter).
    """
    converted_at = parse_wall_time("conversion_time", config.source_tz)
    return raw.where(F.col("status") == F.lit(config.completed_status)).select(
        "conversion_id",
        "user_id",
        converted_at.alias("converted_at"),
        "revenue",
        "status",
        F.lit(1).alias("converted"),
        local_date(converted_at, config.source_tz).alias("date"),
        *more,
    )


def clean_spend(raw: DataFrame) -> DataFrame:
    """Spend summary plus cpc (spend per click) and ctr (clicks per 100 impressions).

    Both exact, rounded half-even to 4 places, as double; null for a zero divisor.
    """
    return raw.select(
        "channel", "total_spend", "impressions", "clicks",
        round_half_even(exact_ratio("total_spend", "clicks"), 4).cast("double").alias("cpc"),
        round_half_even(exact_ratio("clicks", "impressions", 100), 4).cast("double").alias("ctr"),
    )
