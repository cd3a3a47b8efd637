"""Incremental maintenance: merge late touch batches, append CRM batches, refresh credit.

Only the visitors a batch touches are recomputed. A late touch renumbers its
visitor's whole journey (total_touches is on every row), so the unit of work is
the visitor: stored rows and the batch are brought together by visitor once,
and affected visitors are deduplicated and re-sequenced there; everyone else's
rows are carried over. Rows without a visitor id are never numbered, only
deduplicated.

Credit is kept per (visitor, channel) as exact sums. Conversions belong to one
visitor, so channel totals and distinct-conversion counts are sums over
visitors, and refreshing a visitor's rows refreshes the model table exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.config import DEFAULT_CONFIG, AttributionConfig
from touchcredit.operators.cleaning import (
    TOUCHPOINT_COLUMNS,
    clean_conversions,
    dedupe_touches,
    parse_touches,
    sequence_touches,
    touch_position,
)
from touchcredit.operators.models import credit_sums, stack_models
from touchcredit.operators.skew import heavy_layout, heavy_rows
from touchcredit.operators.timeline import fold_copies, touch_credit, visitor_timeline

_BASE = ["log_id", "user_id", "timestamp", "channel", "campaign"]
CREDIT_COLUMNS = ["user_id", "channel", "first_sum", "last_sum", "linear_sum", "conversions"]


def _matching(df: DataFrame, users: DataFrame, how: str) -> DataFrame:
    """Rows of ``df`` whose user_id is (semi) or is not (anti) in ``users``; null matches null."""
    return df.join(users, df["user_id"].eqNullSafe(users["affected_user"]), how)


def merge_touches(stored: DataFrame, batch_raw: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored touchpoints with a raw batch merged in, equal to cleaning all rows at once.

    A batch row duplicating a stored touch (same visitor, time and channel)
    keeps the lower log_id; merging the same batch twice changes nothing. Heavy
    visitors are renumbered whether or not the batch has rows of them.
    """
    batch = parse_touches(batch_raw, config)
    rows = stored.select(*TOUCHPOINT_COLUMNS, F.lit(0).alias("arrived")).unionByName(batch.select(*_BASE, F.lit(1).alias("arrived")), allowMissingColumns=True)
    known = rows.where("user_id is not null")
    anonymous = dedupe_touches(rows.where("user_id is null")).select(
        *_BASE, *[F.lit(None).cast("long").alias(c) for c in ("touch_seq", "total_touches")], F.lit("middle").alias("touch_position"))
    heavy = heavy_layout(known.select(*_BASE), config=config)
    if heavy is None:
        return _merge_visitors(known).unionByName(anonymous)
    shared = sequence_touches(dedupe_touches(heavy_rows(known, heavy)), heavy)
    return _merge_visitors(known.join(heavy, "user_id", "left_anti")).unionByName(shared).unionByName(anonymous)


def _merge_visitors(rows: DataFrame) -> DataFrame:
    """Touchpoints of visitors from stored rows and those that ``arrived``; visitors without any of the latter keep their rows.

    The first window brings each visitor's rows together, and the others find them there, so rows move once.
    """
    visitor = Window.partitionBy("user_id")
    same = Window.partitionBy("user_id", "timestamp", "channel").orderBy("log_id", "campaign", "arrived")
    merged = rows.withColumn("changed", F.max("arrived").over(visitor) == 1).withColumn("copy", F.row_number().over(same)).where(
        ~F.col("changed") | (F.col("copy") == 1))
    seq = F.row_number().over(visitor.orderBy(F.asc_nulls_last("timestamp"), "log_id")).cast("long")
    numbered = merged.withColumn("seq", seq).withColumn("total", F.count(F.lit(1)).over(visitor)).select(
        *_BASE, *[F.when(F.col("changed"), F.col(new)).otherwise(F.col(old)).alias(old) for old, new in (("touch_seq", "seq"), ("total_touches", "total"))])
    return numbered.withColumn("touch_position", touch_position(F.col("touch_seq"), F.col("total_touches")))


def conversions_of_batch(batch_raw: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The conversion rows a raw CRM batch contributes."""
    return clean_conversions(batch_raw, config)


def user_credit(touchpoints: DataFrame, conversions: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact credit per (visitor, channel) under the three models, with distinct conversions."""
    folded = fold_copies(conversions)
    heavy = heavy_layout(touchpoints, folded, config)
    credit = touch_credit(visitor_timeline(touchpoints, folded, heavy), heavy)
    return credit_sums(credit, ["user_id", "channel"]).select(*CREDIT_COLUMNS)


def refresh_credit(credit: DataFrame, touchpoints: DataFrame, conversions: DataFrame, affected: DataFrame,
                   config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Credit rows with those of ``affected`` visitors recomputed from the merged tables."""
    users = affected.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("affected_user")).distinct()
    fresh = user_credit(_matching(touchpoints, users, "left_semi").drop("affected_user"),
                        _matching(conversions, users, "left_semi").drop("affected_user"), config)
    return _matching(credit, users, "left_anti").select(*CREDIT_COLUMNS).unionByName(fresh)


def models_from_credit(credit: DataFrame) -> DataFrame:
    """The stacked model table from per-visitor credit."""
    per_channel = credit.groupBy("channel").agg(
        F.sum("first_sum").cast("decimal(38,8)").alias("first_sum"),
        F.sum("last_sum").cast("decimal(38,8)").alias("last_sum"),
        F.sum("linear_sum").cast("decimal(38,8)").alias("linear_sum"),
        F.sum("conversions").alias("conversions"),
    )
    return stack_models(per_channel, ["channel"])
