"""Journey rows: every touch paired with every later or simultaneous conversion of its visitor.

Two sequencing scopes:

* whole history: touch_seq, total_touches and touch_position describe all of the
  visitor's touches, so touches after a conversion still dilute its linear
  weight and can take its 'last' label.
* per conversion: only the touches up to each conversion are numbered, which
  gives the full-credit first, last and linear models. Their number comes from
  the visitor's time line, so pairs are built once.

Only datasets whose rows are these pairs are built here; sums over them come
from the time line. A heavy visitor's touches are split by slice and its
conversions into blocks, so a task holds one part of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.cleaning import touch_position
from touchcredit.operators.skew import CONVERSION, placed, with_slices
from touchcredit.operators.timeline import linear_weight

JOURNEY_COLUMNS = [
    "log_id", "user_id", "touch_time", "channel", "campaign", "touch_seq", "total_touches", "touch_position",
    "conversion_id", "converted_at", "revenue", "linear_weight", "first_touch_weight", "last_touch_weight",
]


def _pairs(touches: DataFrame, conversions: DataFrame, heavy: DataFrame | None) -> DataFrame:
    """Touches (t) joined with later conversions (c). Touches carry the slices of the layout ``heavy``."""
    touches = touches.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    conversions = with_slices(conversions.drop("slice", "is_heavy").select("*", *placed("converted_at", CONVERSION, "conversion_id")), heavy)
    keys = ["user_id", "slice"]
    if heavy is not None:
        # Each conversion meets all slices up to its own, in the one block that it falls into.
        blocks = heavy.select("user_id", "blocks")
        last = F.lit(0).cast("long")
        conversions = conversions.withColumn("slice", F.explode(F.sequence(last, F.col("slice")))).join(blocks, "user_id", "left").withColumn(
            "block", F.pmod(F.xxhash64("conversion_id"), F.coalesce("blocks", F.lit(1))))
        touches = touches.join(blocks, "user_id", "left").withColumn(
            "block", F.explode(F.sequence(last, F.coalesce("blocks", F.lit(1)) - 1)))
        keys.append("block")
    same = [F.col(f"t.{k}") == F.col(f"c.{k}") for k in keys]
    return touches.alias("t").join(conversions.alias("c"), [*same, F.col("t.timestamp") <= F.col("c.converted_at")])


def user_journeys(touches: DataFrame, conversions: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Journey rows with the three attribution weights, one per (touchpoint row, conversion row).

    ``touches`` are numbered and carry their slice; ``conversions`` are folded. If
    these have ``touches_before``, each is sequenced on its own, else over the
    whole history. A conversion row present twice pairs twice.
    """
    seq = F.col("t.touch_seq")
    if "touches_before" in conversions.columns:
        total = F.col("c.touches_before")
        position = touch_position(seq, total)
        first, last = seq == 1, seq == total
    else:
        total, position = F.col("t.total_touches"), F.col("t.touch_position")
        first, last = position == "first", position == "last"

    def flag(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0).cast("int")

    rows = _pairs(touches, conversions, heavy).select(
        F.col("t.log_id").alias("log_id"),
        F.col("t.user_id").alias("user_id"),
        F.col("t.timestamp").alias("touch_time"),
        F.col("t.channel").alias("channel"),
        F.col("t.campaign").alias("campaign"),
        seq.cast("long").alias("touch_seq"),
        total.cast("long").alias("total_touches"),
        position.alias("touch_position"),
        F.col("c.conversion_id").alias("conversion_id"),
        F.col("c.converted_at").alias("converted_at"),
        F.col("c.revenue").alias("revenue"),
        linear_weight(total).alias("linear_weight"),
        flag(first).alias("first_touch_weight"),
        flag(last).alias("last_touch_weight"),
        F.explode(F.sequence(F.lit(1), F.col("c.copies").cast("int"))).alias("copy"),
    )
    return rows.drop("copy")


def channel_openings(touches: DataFrame) -> DataFrame:
    """Per visitor: ``openings``, the first touch of each of its channels, in order of time, ties by log_id.

    The arrays hold as many entries as the visitor has channels, whatever the number of its touches.
    """
    firsts = touches.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).groupBy("user_id", "channel").agg(
        F.min(F.struct("timestamp", "log_id")).alias("first"))
    return firsts.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("first.timestamp", "first.log_id", "channel"))).alias("openings"))


def conversion_channels(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Folded conversions with ``path``: the channels touched up to each, in the order they joined the journey."""
    opened = conversions.join(channel_openings(touches), "user_id")
    path = F.transform(F.filter("openings", lambda o: o["timestamp"] <= F.col("converted_at")), lambda o: o["channel"])
    return opened.withColumn("path", path).drop("openings").where(F.size("path") > 0)


def conversion_paths(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Conversions and revenue per path of channels."""
    return conversion_channels(touches, conversions).groupBy("path").agg(
        F.count("conversion_id").alias("conversions"),
        F.sum(F.col("revenue") * F.col("copies").cast("decimal(11,0)")).cast("decimal(38,2)").alias("revenue"))
