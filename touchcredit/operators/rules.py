"""More rule-based models that credit every conversion in full, over the touches up to it.

position-based (U-shaped): a lone touch takes all the revenue, two touches
split it evenly, and longer journeys give ``ends_share`` each to the first and
last touch and split the rest evenly over the middle touches.

time-decay: a touch's weight halves with every ``half_life`` between the touch
and its conversion; weights are normalised per conversion.

Both are sums along each visitor's time line. A touch's weight is the same for
all conversions but for a factor of the conversion alone, so it is multiplied
with the total of what the later conversions have to give.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions import exact_ratio, round_half_up
from touchcredit.operators.models import credit_sums
from touchcredit.operators.skew import TOUCH
from touchcredit.operators.timeline import later, with_last, with_totals

POSITION_BASED = "Position Based"
TIME_DECAY = "Time Decay"
_CREDIT = "decimal(36,8)"


def _shares(credit: DataFrame, model: str) -> DataFrame:
    """Credit per touch -> the stacked-model columns for one model."""
    per_channel = credit_sums(credit, ["channel"])
    exact, total = F.col("model_sum"), F.sum("model_sum").over(Window.partitionBy())
    return per_channel.select(
        "channel",
        round_half_up(exact, 2).cast("decimal(38,2)").alias("attributed_revenue"),
        F.col("conversions").cast("long").alias("conversions"),
        round_half_up(exact_ratio(exact, total, 100), 2).cast("double").alias("pct_credit"),
        F.lit(model).alias("model"),
    ).orderBy(F.desc_nulls_last("attributed_revenue"), F.asc_nulls_first("channel"))


def _credit(rows: DataFrame, value: Column) -> DataFrame:
    return rows.select("user_id", "slice", "is_heavy", "channel", value.cast(_CREDIT).alias("model_credit"),
                       F.when(F.col("kind") == TOUCH, later("conversions")).alias("later_conversions"))


def position_based(line: DataFrame, heavy: DataFrame | None = None, ends_share: float = 0.4) -> DataFrame:
    """U-shaped credit per channel.

    Touches first take the opening or a middle share of all later conversions.
    What a conversion's last touch gets beyond a middle share stands on the
    conversion's own row, which knows that touch.
    """
    n = F.when((F.col("kind") != TOUCH) & (F.col("touches_so_far") > 0), F.col("touches_so_far"))
    revenue = F.col("revenue") * F.col("copies").cast("decimal(8,0)")
    ends, half = F.lit(ends_share).cast("decimal(5,4)"), F.lit(0.5).cast("decimal(5,4)")
    middle = F.when(n > 2, F.round(revenue * (F.lit(1).cast("decimal(5,4)") - ends * 2) / (n - 2).cast("decimal(12,0)"), 8)).otherwise(0)
    opening = revenue * F.when(n == 1, 1).when(n == 2, half).otherwise(ends)
    closing = revenue * F.when(n == 1, 0).when(n == 2, half).otherwise(ends)
    rows = with_last(line, F.when(F.col("kind") == TOUCH, F.struct("channel")), heavy)
    rows = with_totals(rows, {"opening": (F.when(n > 0, opening), _CREDIT), "middle": (F.when(n > 0, middle), _CREDIT)}, heavy)
    touch = F.when(later("priced") > 0, F.when(F.col("touches_so_far") == 1, later("opening")).otherwise(later("middle")))
    credited = rows.where(F.when(F.col("kind") == TOUCH, later("conversions") > 0).otherwise(F.col("touches_so_far") > 0))
    return _shares(_credit(credited.withColumn("channel", F.col("latest.channel")),
                           F.when(F.col("kind") == TOUCH, touch).otherwise(closing - middle)), POSITION_BASED)


def time_decay(line: DataFrame, since: dt.datetime, heavy: DataFrame | None = None, half_life_hours: float = 168.0) -> DataFrame:
    """Time-decay credit per channel. ``since`` is at or before the first touch, at most a thousand half-lives."""
    start = F.unix_micros(F.lit(since))
    weight = F.when((F.col("kind") == TOUCH) & F.col("timestamp").isNotNull(), F.pow(F.lit(2.0), (F.col("at") - start) / F.lit(half_life_hours * 3.6e9)))
    rows = with_totals(line, {"weight": (weight, "double")}, heavy)
    given = F.when((F.col("kind") != TOUCH) & (F.col("touches_so_far") > 0), F.col("revenue") * F.col("copies") / F.col("weight_so_far"))
    rows = with_totals(rows, {"given": (given, "double")}, heavy).where((F.col("kind") == TOUCH) & (later("conversions") > 0))
    return _shares(_credit(rows, F.when(later("priced") > 0, weight * later("given"))), TIME_DECAY)
