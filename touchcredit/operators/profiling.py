"""Data-quality profiles and the datasets behind the exploratory views.

Each profile is one aggregate pass; missing cells are counted with one
``count_if`` per column inside that same pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.config import DEFAULT_CONFIG, AttributionConfig
from touchcredit.functions import local_date, round_half_up


def _null_cells(df: DataFrame):
    counts = [F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns]
    return reduce(lambda a, b: a + b, counts).cast("long")


def missing_cells(df: DataFrame) -> DataFrame:
    """Missing cells over all columns, as one row."""
    return df.agg(_null_cells(df).alias("missing_cells"))


def _one_row(*frames: DataFrame) -> DataFrame:
    """Side-by-side columns of one-row aggregates, matched on a constant key."""
    keyed = [f.withColumn("_row", F.lit(0)) for f in frames]
    return reduce(lambda a, b: a.join(b, "_row", "inner"), keyed).drop("_row")


def profile_touchpoints(parsed: DataFrame, raw: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Sizes, duplicates, users, channels, campaigns, time range, depth and missing cells.

    ``parsed`` is the raw rows with parsed timestamps (one per raw row); touchpoints
    are what is left of them without duplicates.
    """
    raw_side = parsed.agg(F.count(F.lit(1)).alias("raw_rows"))
    clean_side = touchpoints.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("channel").alias("channels"),
        F.count_distinct("campaign").alias("campaigns"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
        F.avg("total_touches").alias("depth_per_touch"),
        _null_cells(touchpoints).alias("missing_cells"),
    )
    return _one_row(raw_side, clean_side).select(
        F.col("raw_rows").cast("long"),
        (F.col("raw_rows") - F.col("clean_rows")).cast("long").alias("duplicate_rows"),
        F.col("clean_rows").cast("long"),
        F.col("unique_users").cast("long"),
        F.col("channels").cast("long"),
        F.col("campaigns").cast("long"),
        "min_time", "max_time",
        F.col("depth_per_touch").cast("double"),
        "missing_cells",
    )


def profile_conversions(raw: DataFrame, conversions: DataFrame) -> DataFrame:
    """Raw and kept row counts, revenue range and total, time range and missing cells."""
    raw_side = raw.agg(F.count(F.lit(1)).cast("long").alias("raw_rows"))
    clean_side = conversions.agg(
        F.count(F.lit(1)).cast("long").alias("clean_rows"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.min("converted_at").alias("min_time"),
        F.max("converted_at").alias("max_time"),
        _null_cells(conversions).alias("missing_cells"),
    )
    return _one_row(raw_side, clean_side)


def profile_spend(ad_spend: DataFrame) -> DataFrame:
    """Rows, channels, totals and missing cells of the cleaned spend table."""
    return ad_spend.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("channel").cast("long").alias("channels"),
        F.sum("total_spend").cast("decimal(38,2)").alias("total_spend"),
        F.sum("clicks").cast("long").alias("total_clicks"),
        F.sum("impressions").cast("long").alias("total_impressions"),
        _null_cells(ad_spend).alias("missing_cells"),
    )


def channel_value_audit(raw: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each raw channel spelling with its row count and whether it is a listed channel."""
    listed = F.coalesce(F.col("channel").isin(*config.channel_names), F.lit(False))
    return raw.groupBy("channel").agg(F.count(F.lit(1)).alias("rows")).select(
        "channel", F.col("rows").cast("long"), listed.alias("listed")
    )


def raw_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its row count and null cells."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
        pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        parts.append(agg.select(
            F.lit(name).alias("table_name"),
            F.expr(f"stack({len(df.columns)}, {pairs}) as (column_name, null_cells)"),
            "rows",
        ))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select("table_name", "column_name", F.col("rows").cast("long"), F.col("null_cells").cast("long"))


def touches_by_channel(touchpoints: DataFrame, channels: DataFrame) -> DataFrame:
    """Touch count per listed channel with at least one touch."""
    counts = touchpoints.groupBy("channel").agg(F.count(F.lit(1)).alias("touches"))
    return F.broadcast(channels.select("channel_key", "channel")).join(counts, "channel", "inner").select(
        "channel_key", "channel", F.col("touches").cast("long")
    )


def campaign_share(touchpoints: DataFrame) -> DataFrame:
    """Touch count and percentage share (1 place, half up) per campaign."""
    counts = touchpoints.groupBy("campaign").agg(F.count(F.lit(1)).alias("touches"))
    total = F.sum("touches").over(Window.partitionBy())
    pct = round_half_up(F.col("touches").cast("decimal(38,0)") * 100 / total.cast("decimal(38,0)"), 1)
    return counts.select("campaign", F.col("touches").cast("long"), pct.cast("double").alias("pct"))


def _visitors(touchpoints: DataFrame) -> DataFrame:
    """One row per visitor with their journey length (the row with touch_seq 1)."""
    return touchpoints.where(F.col("touch_seq") == 1).select("user_id", "total_touches")


def journey_depth_distribution(touchpoints: DataFrame) -> DataFrame:
    """Visitors per journey length."""
    return (_visitors(touchpoints).groupBy("total_touches").agg(F.count(F.lit(1)).cast("long").alias("users"))
            .orderBy("total_touches"))


def journey_depth_means(touchpoints: DataFrame) -> DataFrame:
    """Mean depth weighted by touch and by visitor."""
    per_touch = touchpoints.where(F.col("total_touches").isNotNull()).agg(
        F.avg("total_touches").cast("double").alias("depth_per_touch")
    )
    per_user = _visitors(touchpoints).agg(
        F.avg("total_touches").cast("double").alias("depth_per_user"), F.count(F.lit(1)).cast("long").alias("visitors")
    )
    return _one_row(per_touch, per_user)


def first_last_frequency(touchpoints: DataFrame, channels: DataFrame) -> DataFrame:
    """Journey openings and closings per listed channel, 0 when none."""
    counts = touchpoints.groupBy("channel").agg(
        F.count_if(F.col("touch_position") == "first").alias("first_touches"),
        F.count_if(F.col("touch_position") == "last").alias("last_touches"),
    )
    return F.broadcast(channels.select("channel_key", "channel")).join(counts, "channel", "left").select(
        "channel_key", "channel",
        F.coalesce("first_touches", F.lit(0)).cast("long").alias("first_touches"),
        F.coalesce("last_touches", F.lit(0)).cast("long").alias("last_touches"),
    )


def daily_conversions(conversions: DataFrame) -> DataFrame:
    """Conversions and revenue per local date; days without conversions have no row."""
    return daily_conversion_totals(conversions).orderBy("date")


def daily_conversion_totals(conversions: DataFrame) -> DataFrame:
    """Unordered daily totals, the form a streaming aggregate keeps."""
    return conversions.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count("conversion_id").cast("long").alias("conversions"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def unique_users(touchpoints: DataFrame, conversions: DataFrame, followed: DataFrame) -> DataFrame:
    """Distinct visitors with a touch, with a conversion, and with a conversion that a touch came before."""
    return _one_row(
        touchpoints.agg(F.count_distinct("user_id").cast("long").alias("touch_users")),
        conversions.agg(F.count_distinct("user_id").cast("long").alias("buyer_users")),
        followed.agg(F.count_distinct("user_id").cast("long").alias("journey_users")),
    )


def repeat_buyers(conversions: DataFrame) -> DataFrame:
    """Visitors with two or more distinct conversions, with their count and revenue."""
    return (
        conversions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("conversion_id").alias("conversions"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
        .where(F.col("conversions") >= 2)
        .select("user_id", F.col("conversions").cast("long"), "revenue")
    )


def journey_rows() -> Column:
    """Number of journey rows that all conversions with earlier touches make."""
    return F.coalesce(F.sum(F.col("copies") * F.col("touches_before")), F.lit(0)).cast("long")


def heavy_journey_users(followed: DataFrame, touchpoints: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` visitors with the most journey rows, ties by user_id.

    ``followed`` has the folded conversions with the number of touches before each.
    """
    per_user = followed.groupBy("user_id").agg(journey_rows().alias("journey_rows"), F.count("conversion_id").alias("conversions"))
    top = per_user.orderBy(F.desc("journey_rows"), F.asc("user_id")).limit(n)
    touches = _visitors(touchpoints).select("user_id", F.col("total_touches").alias("touches"))
    ranked = top.join(touches, "user_id", "left")
    rank = F.row_number().over(Window.orderBy(F.desc("journey_rows"), F.asc("user_id")))
    return ranked.select(
        rank.cast("int").alias("rank"), "user_id", F.col("journey_rows").cast("long"),
        F.coalesce("touches", F.lit(0)).cast("long").alias("touches"), F.col("conversions").cast("long"),
    )


def approx_users_by_channel(touchpoints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per channel (HyperLogLog++, mergeable partial sketches)."""
    return touchpoints.groupBy("channel").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def approx_conversions_by_channel(conversions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct conversions touched per channel, from each conversion's path of channels."""
    return conversions.select("conversion_id", F.explode("path").alias("channel")).groupBy("channel").agg(
        F.approx_count_distinct("conversion_id", rsd).cast("double").alias("conversions_estimate")
    )


def approx_daily_visitors(touchpoints: DataFrame, config: AttributionConfig = DEFAULT_CONFIG, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per local day with a touch."""
    day = local_date("timestamp", config.source_tz)
    return touchpoints.where(F.col("timestamp").isNotNull()).groupBy(day.alias("touch_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors_estimate")
    )
