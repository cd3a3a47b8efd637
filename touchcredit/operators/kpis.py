"""Channel and business KPIs: CPC, CTR, ROAS, CAC, conversion rate, rankings.

Ratios are computed on exact decimals and rounded once, then returned as
double. A zero or null divisor gives null, never infinity. The spend table has
one row per channel, so joins against it are joins of small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.config import DEFAULT_CONFIG, AttributionConfig
from touchcredit.functions import exact_ratio, round_half_even, round_half_up

KPI_COLUMNS = [
    "channel", "total_spend", "impressions", "clicks", "cpc", "ctr_pct",
    "linear_attributed_revenue", "attributed_conversions", "roas", "cac", "conv_rate",
]


def _cpc_ctr():
    return (
        round_half_up(exact_ratio("total_spend", "clicks"), 4).cast("double").alias("cpc"),
        round_half_up(exact_ratio("clicks", "impressions", 100), 4).cast("double").alias("ctr_pct"),
    )


def spend_kpis(spend: DataFrame) -> DataFrame:
    """Spend, impressions, clicks, cpc and ctr_pct per spend row, ranked by spend descending."""
    rank = F.row_number().over(Window.orderBy(F.desc("total_spend"), F.asc("channel")))
    return spend.select("channel", "total_spend", "impressions", "clicks", *_cpc_ctr(), rank.cast("int").alias("rank"))


def kpi_master(spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """One row per spend row, joined on exact channel text to (channel, linear_revenue, conversions).

    roas = revenue / spend (3 places), cac = spend / conversions (2 places),
    conv_rate = 100 * conversions / clicks (3 places), all rounded half-even.
    """
    # Both sides are per-channel tables; the planner broadcasts whichever
    # side its runtime size check allows.
    joined = spend.join(revenue, "channel", "left")
    return joined.select(
        "channel", "total_spend", "impressions", "clicks", *_cpc_ctr(),
        F.col("linear_revenue").cast("decimal(38,2)").alias("linear_attributed_revenue"),
        F.col("conversions").cast("long").alias("attributed_conversions"),
        round_half_even(exact_ratio("linear_revenue", "total_spend"), 3).cast("double").alias("roas"),
        round_half_even(exact_ratio("total_spend", "conversions"), 2).cast("double").alias("cac"),
        round_half_even(exact_ratio("conversions", "clicks", 100), 3).cast("double").alias("conv_rate"),
    )


def crm_kpis(conversions: DataFrame) -> DataFrame:
    """Count, total revenue and average order value of the conversion rows."""
    return conversions.agg(
        F.count(F.lit(1)).alias("total_conversions"),
        round_half_up(F.sum("revenue"), 2).cast("decimal(38,2)").alias("total_revenue"),
        round_half_up(exact_ratio(F.sum("revenue"), F.count("revenue")), 2).cast("decimal(38,2)").alias("avg_order_value"),
    )


def overall_kpis(spend: DataFrame, conversions: DataFrame) -> DataFrame:
    """Total spend, completed revenue, conversions, average order value and overall ROAS."""
    spend_total = spend.groupBy(F.lit(0).alias("scope")).agg(F.sum("total_spend").cast("decimal(38,2)").alias("total_spend"))
    crm = crm_kpis(conversions).withColumn("scope", F.lit(0))
    roas = round_half_up(exact_ratio("total_revenue", "total_spend"), 3).cast("double")
    # Both sides are single global aggregates, matched on a constant key.
    return crm.join(spend_total, "scope", "left").select(
        "total_spend", "total_revenue", F.col("total_conversions").cast("long").alias("total_conversions"),
        "avg_order_value", roas.alias("overall_roas"),
    )


def roas_ranking(kpi: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """ROAS rank and band; revenue at zero spend counts as infinite ROAS, best of all."""
    infinite = (F.col("total_spend") == 0) & (F.col("linear_attributed_revenue") > 0)
    band = (
        F.when(infinite, "target")
        .when(F.col("roas") >= config.roas_target, "target")
        .when(F.col("roas") >= config.roas_break_even, "break_even")
        .otherwise("below")
    )
    order = Window.orderBy(F.when(infinite, 0).otherwise(1), F.desc_nulls_last("roas"), F.asc("channel"))
    return kpi.select("channel", "roas", band.alias("band"), F.row_number().over(order).cast("int").alias("rank"))


def cac_ranking(kpi: DataFrame) -> DataFrame:
    """Channels with a CAC, cheapest first."""
    order = Window.orderBy(F.asc("cac"), F.asc("channel"))
    return kpi.where(F.col("cac").isNotNull()).select(
        "channel", "total_spend", "attributed_conversions", "cac", F.row_number().over(order).cast("int").alias("rank")
    )


def cpc_ranking(kpi: DataFrame) -> DataFrame:
    """Channels by cost per click, cheapest first, channels without clicks last."""
    order = Window.orderBy(F.asc_nulls_last("cpc"), F.asc("channel"))
    return kpi.select("channel", "cpc", F.row_number().over(order).cast("int").alias("rank"))


def spend_vs_clicks(spend: DataFrame) -> DataFrame:
    """Spend against clicks and impressions per channel."""
    return spend.select("channel", "total_spend", "clicks", "impressions")


def spend_vs_revenue(kpi: DataFrame) -> DataFrame:
    """Spend against linear revenue, with break-even (1x spend) and target (2x spend) lines."""
    return kpi.where(F.col("linear_attributed_revenue").isNotNull()).select(
        "channel", "total_spend", "linear_attributed_revenue", "attributed_conversions",
        F.col("total_spend").cast("decimal(18,2)").alias("break_even_revenue"),
        (F.col("total_spend") * F.lit(2)).cast("decimal(20,2)").alias("target_revenue"),
    )


def max_spend_or_revenue(spend_revenue: DataFrame) -> DataFrame:
    """The larger of the largest spend and the largest revenue, to scale a shared axis."""
    return spend_revenue.agg(
        F.greatest(F.max("total_spend").cast("decimal(38,2)"), F.max("linear_attributed_revenue").cast("decimal(38,2)"))
        .cast("decimal(38,2)").alias("max_value")
    )
