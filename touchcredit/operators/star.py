"""Star schema for BI tools: channel, campaign and date dimensions and the attribution fact.

Dimension keys follow natural-key order, so they are stable between runs. The
fact carries natural keys (channel, campaign, date_value); ``star_join`` shows
how a BI tool resolves them. Dates in the star are UTC calendar dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.config import DEFAULT_CONFIG, AttributionConfig
from touchcredit.functions import day_name, is_weekend, iso_week, local_date, month_name, round_half_up, utc_date
from touchcredit.operators.models import channel_table, credit_sums

FACT_COLUMNS = [
    "log_id", "user_id", "channel", "campaign", "date_value", "touch_seq", "total_touches", "touch_position",
    "conversion_id", "revenue", "linear_revenue", "first_touch_revenue", "last_touch_revenue",
]


def dim_channel(spark, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The listed channels with key, type and group; independent of the data."""
    return channel_table(spark, config.channels)


def funnel_stage(campaign, config: AttributionConfig = DEFAULT_CONFIG):
    """Funnel stage of a campaign by exact text; anything unmapped is the unknown stage."""
    mapping = F.create_map(*[F.lit(x) for kv in config.funnel_stages.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, campaign), F.lit(config.unknown_stage))


def dim_campaign(touchpoints: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each (channel, campaign) pair seen in the touches, keyed by channel then campaign."""
    pairs = touchpoints.select("channel", "campaign").distinct()
    key = F.row_number().over(Window.orderBy(F.asc_nulls_first("channel"), F.asc_nulls_first("campaign")))
    return pairs.select(
        key.cast("int").alias("campaign_key"), "channel", "campaign",
        funnel_stage(F.col("campaign"), config).alias("funnel_stage"),
    )


def star_date(ts, tz: str | None = None):
    """The star schema's calendar date of an instant: UTC by default, else the date in zone ``tz``."""
    return utc_date(ts) if tz is None else local_date(ts, tz)


def dim_date(touchpoints: DataFrame, tz: str | None = None) -> DataFrame:
    """Each date with a touch (UTC unless ``tz`` is given): weekday, ISO week, month and weekend flag."""
    dates = touchpoints.where(F.col("timestamp").isNotNull()).select(star_date("timestamp", tz).alias("date_value")).distinct()
    d = F.col("date_value")
    return dates.select(
        F.row_number().over(Window.orderBy("date_value")).cast("int").alias("date_key"),
        "date_value",
        day_name(d).alias("day_of_week"),
        iso_week(d).alias("week_number"),
        month_name(d).alias("month"),
        is_weekend(d).alias("is_weekend"),
    )


def fact_attribution(journeys: DataFrame, tz: str | None = None) -> DataFrame:
    """One row per journey row with each model's credit for that touch, rounded per row.

    date_value is the touch's date, UTC unless ``tz`` is given (use the same ``tz`` as dim_date).
    """
    rev = F.col("revenue")

    def credit(weight: str):
        return round_half_up(rev * F.col(weight), 2).cast("decimal(18,2)")

    return journeys.select(
        "log_id", "user_id", "channel", "campaign",
        star_date("touch_time", tz).alias("date_value"),
        "touch_seq", "total_touches", "touch_position", "conversion_id", "revenue",
        credit("linear_weight").alias("linear_revenue"),
        credit("first_touch_weight").alias("first_touch_revenue"),
        credit("last_touch_weight").alias("last_touch_revenue"),
    )


def star_join(fact: DataFrame, channels: DataFrame, campaigns: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows with their dimension attributes; row count equals the fact's.

    dim_channel has one row per listed channel and dim_date one row per day, so
    both are broadcast; the campaign dimension is left to the planner's
    runtime size check.
    """
    ch = F.broadcast(channels.select("channel", "channel_key", "channel_type", "channel_group"))
    dt = F.broadcast(dates.select("date_value", "date_key", "day_of_week", "is_weekend"))
    cp = campaigns.select(
        F.col("channel").alias("dc_channel"), F.col("campaign").alias("dc_campaign"), "campaign_key", "funnel_stage"
    )
    joined = (
        fact.join(ch, "channel", "left")
        .join(cp, F.col("channel").eqNullSafe(F.col("dc_channel")) & F.col("campaign").eqNullSafe(F.col("dc_campaign")), "left")
        .join(dt, "date_value", "left")
    )
    return joined.select(*FACT_COLUMNS, "channel_key", "channel_type", "channel_group", "campaign_key",
                         "funnel_stage", "date_key", "day_of_week", "is_weekend")


def dated_credit(credit: DataFrame, tz: str | None = None) -> DataFrame:
    """Credit per touch, in cents per conversion as the fact has it, with the touch's date."""
    return credit.withColumn("date_value", star_date("timestamp", tz))


def _credit_rollup(credit: DataFrame, by: list[str]) -> DataFrame:
    return credit_sums(credit, by).select(
        *by, *[F.col(f"{short}_sum").cast("decimal(38,2)").alias(name) for short, name in
               (("linear", "linear_revenue"), ("first", "first_touch_revenue"), ("last", "last_touch_revenue"))], "conversions")


def funnel_stage_revenue(credit: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Credited revenue per funnel stage under each model."""
    return _credit_rollup(credit.withColumn("funnel_stage", funnel_stage(F.col("campaign"), config)), ["funnel_stage"])


def daily_channel_revenue(credit: DataFrame) -> DataFrame:
    """Credited revenue per touch date and channel."""
    return _credit_rollup(credit, ["date_value", "channel"])


def weekend_revenue_split(credit: DataFrame) -> DataFrame:
    """Credited revenue of weekend against weekday touches."""
    return _credit_rollup(credit.withColumn("is_weekend", is_weekend("date_value")), ["is_weekend"])


def channel_group_revenue(credit: DataFrame, channels: DataFrame) -> DataFrame:
    """Credited revenue per channel group; unlisted channels form a null group."""
    grouped = credit.join(F.broadcast(channels.select("channel", "channel_group")), "channel", "left")
    return _credit_rollup(grouped, ["channel_group"])


def weekly_channel_revenue(credit: DataFrame) -> DataFrame:
    """Credited revenue per ISO week (without year) and channel."""
    return _credit_rollup(credit.withColumn("week_number", iso_week("date_value")), ["week_number", "channel"])
