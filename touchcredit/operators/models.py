"""Rule-based attribution models over the credit of each touch.

All three models come from one aggregate: per group, the exact sums of credit
and the distinct conversions touched. The result is unpivoted into one row per
model and group, and each row's share of its model's total is taken over the
(small) aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.config import CHANNELS, FIRST_TOUCH, LAST_TOUCH, LINEAR, MODEL_LABELS
from touchcredit.functions import exact_ratio, round_half_up
from touchcredit.operators.journeys import user_journeys
from touchcredit.operators.skew import CONVERSION

_EXACT = "decimal(38,8)"
MODEL_COLUMNS = ["channel", "attributed_revenue", "conversions", "pct_credit", "model"]


def credit_sums(credit: DataFrame, by: list[str]) -> DataFrame:
    """Per group: the exact sum of each ``<model>_credit`` column as ``<model>_sum``, and distinct conversions touched.

    ``credit`` has one row per touch (see ``timeline``). A visitor's conversions
    that a group touched are those after its first touch in the group, so their
    number is the largest one on its rows, and numbers of different visitors
    add up. The first step stays in the partitions of the time line.
    """
    sums = {c.replace("_credit", "_sum"): c for c in credit.columns if c.endswith("_credit")}
    visitor = [c for c in ("user_id", "slice", "is_heavy") if c not in by]
    per_visitor = credit.groupBy(*visitor, *by).agg(
        *[F.sum(c).cast(_EXACT).alias(name) for name, c in sums.items()], F.max("later_conversions").alias("conversions"))
    # Only heavy visitors have several slices, whose numbers must not be added.
    one = F.when(F.col("is_heavy"), F.col("user_id")).alias("heavy_user")
    merged = per_visitor.groupBy(*by, one).agg(
        *[F.sum(name).cast(_EXACT).alias(name) for name in sums], F.sum("conversions").alias("added"), F.max("conversions").alias("most"))
    return merged.groupBy(*by).agg(
        *[F.sum(name).cast(_EXACT).alias(name) for name in sums],
        F.sum(F.when(F.col("heavy_user").isNull(), F.col("added")).otherwise(F.col("most"))).alias("conversions"))


def stack_models(sums: DataFrame, by: list[str], models=MODEL_LABELS) -> DataFrame:
    """One row per model and group: attributed_revenue, conversions, pct_credit, model.

    attributed_revenue is the exact sum rounded half up to 2 places; pct_credit
    is 100 * the group's exact sum / the model's total, rounded half up to 2
    places, null when the total is 0 or null.
    """
    column = {FIRST_TOUCH: "first_sum", LAST_TOUCH: "last_sum", LINEAR: "linear_sum"}
    pairs = ", ".join(f"'{m}', {column[m]}" for m in models)
    long = sums.select(*by, "conversions", F.expr(f"stack({len(models)}, {pairs}) as (model, exact_sum)"))
    total = F.sum("exact_sum").over(Window.partitionBy("model"))
    share = round_half_up(exact_ratio(F.col("exact_sum"), total, 100), 2).cast("double")
    return long.select(
        *by,
        round_half_up(F.col("exact_sum"), 2).cast("decimal(38,2)").alias("attributed_revenue"),
        F.col("conversions").cast("long").alias("conversions"),
        share.alias("pct_credit"),
        "model",
    )


def order_models(models: DataFrame, by: list[str]) -> DataFrame:
    """Models in label order, each by credited revenue descending (a sort of aggregated rows only)."""
    label_order = F.array_position(F.array(*[F.lit(m) for m in MODEL_LABELS]), F.col("model"))
    return models.orderBy(label_order, F.desc_nulls_last("attributed_revenue"), *[F.asc_nulls_first(c) for c in by])


def attribute(credit: DataFrame, by: list[str] | None = None, models=MODEL_LABELS) -> DataFrame:
    """The stacked model table: one row per model and group present in the journeys."""
    by = by or ["channel"]
    return order_models(stack_models(credit_sums(credit, by), by, models), by)


def single_model(credit: DataFrame, model: str) -> DataFrame:
    """One model's rows per channel."""
    return attribute(credit, ["channel"], (model,))


def channel_revenue(credit: DataFrame) -> DataFrame:
    """Linear revenue (exact sum, rounded half up to 2 places) and distinct conversions per channel."""
    return credit_sums(credit, ["channel"]).select(
        "channel", round_half_up("linear_sum", 2).cast("decimal(38,2)").alias("linear_revenue"), "conversions")


def linear_revenue(models: DataFrame) -> DataFrame:
    """The same from the stacked model table."""
    return models.where(F.col("model") == LINEAR).select("channel", F.col("attributed_revenue").alias("linear_revenue"), "conversions")


def channel_table(spark, channels=CHANNELS) -> DataFrame:
    """The listed channels as a small table: channel_key, channel, channel_type, channel_group."""
    return spark.createDataFrame(
        list(channels), "channel_key int, channel string, channel_type string, channel_group string"
    )


def model_comparison(models: DataFrame, channels: DataFrame, equal_share: float) -> DataFrame:
    """Channel-by-model grid of shares for listed channels with a model row; 0 where absent."""
    grid = models.groupBy("channel").pivot("model", list(MODEL_LABELS)).agg(F.first("pct_credit"))

    def pct(model: str) -> Column:
        return F.coalesce(F.col(f"`{model}`"), F.lit(0.0)).cast("double")

    return (
        F.broadcast(channels.select("channel_key", "channel"))
        .join(grid, "channel", "inner")
        .select(
            "channel_key", "channel",
            pct(FIRST_TOUCH).alias("first_touch_pct"),
            pct(LAST_TOUCH).alias("last_touch_pct"),
            pct(LINEAR).alias("linear_pct"),
            F.lit(equal_share).cast("double").alias("equal_share"),
        )
    )


def journey_preview(touches: DataFrame, followed: DataFrame, heavy: DataFrame | None, n: int = 8) -> DataFrame:
    """The first ``n`` journey rows by conversion_id, then log_id.

    Each conversion of ``followed`` has a journey row, so only the first ``n`` of them are paired.
    """
    rows = user_journeys(touches, followed.drop("touches_before").orderBy("conversion_id").limit(n), heavy)
    return rows.orderBy("conversion_id", "log_id").limit(n).select(
        "conversion_id", "log_id", "user_id", "channel", "campaign", "touch_seq", "total_touches",
        "touch_position", "revenue", "linear_weight", "first_touch_weight", "last_touch_weight",
    )


def attribution_reconciliation(models: DataFrame, followed: DataFrame) -> DataFrame:
    """Per model: credited total against the revenue of ``followed``, the folded conversions with a touch before them."""
    revenue = followed.groupBy(F.lit(0).alias("scope")).agg(
        F.sum(F.col("revenue") * F.col("copies").cast("decimal(11,0)")).cast("decimal(38,2)").alias("journey_revenue"),
        F.sum("copies").alias("journey_conversions"),
    )
    totals = models.groupBy("model").agg(F.sum("attributed_revenue").cast("decimal(38,2)").alias("attributed_total"))
    ratio = F.try_divide(F.col("attributed_total").cast("double"),
                         F.nullif(F.col("journey_revenue"), F.lit(0)).cast("double"))
    # The revenue side is one row (a global aggregate), matched to every model row.
    totals = totals.withColumn("scope", F.lit(0))
    return totals.join(F.broadcast(revenue), "scope", "left").select(
        "model", "attributed_total", "journey_revenue",
        F.coalesce(F.col("journey_conversions"), F.lit(0)).cast("long").alias("journey_conversions"),
        ratio.alias("credit_ratio"),
    )


def unattributed_conversions(conversions: DataFrame, line: DataFrame) -> DataFrame:
    """Conversion rows that no touch can be credited for, with the first reason that applies.

    ``line`` is the visitors' time line, which has all conversions with a visitor and a time.
    """
    columns = ["conversion_id", "user_id", "converted_at", "revenue"]
    unplaced = conversions.where(F.col("user_id").isNull() | F.col("converted_at").isNull()).select(
        *columns, F.when(F.col("user_id").isNull(), "no_user").otherwise("no_time").alias("reason"))
    untouched = line.where((F.col("kind") == CONVERSION) & (F.col("touches_so_far") == 0)).select(
        *columns, F.when(F.col("touches_in_all") == 0, "no_touch").otherwise("no_earlier_touch").alias("reason"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return unplaced.union(untouched.drop("copy"))
