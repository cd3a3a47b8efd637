"""Heavy visitors: the few ids (shared defaults, bots) that hold a large share of all rows.

A window or join keyed by visitor alone would put a heavy visitor's whole
history into one task. Instead its time line is cut into slices of about
``heavy_user_rows`` rows, and windows and joins key on (user_id, slice). The
cuts are quantiles of the rows' order, taken from evenly spread marks: a burst
is cut as finely as it is dense, and rows at the same instant, or without any,
are cut by their id. Other visitors keep a single slice 0.

The layout has one row per heavy visitor, so at most (rows / heavy_user_rows)
rows. They are counted, and broadcast only within a row limit; beyond it, joins
with them shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.config import DEFAULT_CONFIG, AttributionConfig

#: Order of the rows of one visitor: instant, touches before conversions, id.
ORDER = ["at", "kind", "id"]
TOUCH, CONVERSION = 0, 1

# Rows without an instant come last.
_NEVER = 2**63 - 1
# Spread for rows without a visitor id: they are never numbered, so they only need to be evenly split.
_ANONYMOUS_SPREAD = 4096
# Marks per slice that the cuts are taken from; at 64, slices stay within a few eighths of their intended size.
_MARKS = 64
# Up to this many heavy visitors are named in filters.
_NAMED = 1000


def placed(instant: str, kind: int, id_column: str) -> list[Column]:
    """The columns of ``ORDER`` for touches or conversions."""
    return [F.coalesce(F.unix_micros(instant), F.lit(_NEVER)).alias("at"), F.lit(kind).alias("kind"), F.col(id_column).alias("id")]


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, if the session has a checkpoint folder."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return df
    # Cached while checkpointing, so writing the checkpoint does not compute it again.
    cached = df.persist()
    try:
        return cached.checkpoint()
    finally:
        cached.unpersist()


def heavy_rows(rows: DataFrame, heavy: DataFrame) -> DataFrame:
    """The rows of heavy visitors.

    If they are few, a filter names them. Spark moves it below windows, joins and
    aggregates down to the input, so what led to ``rows`` is computed for these
    visitors only. A join with ``heavy`` would stay above and compute it for all.
    """
    simple = not isinstance(heavy.schema["user_id"].dataType, T.StructType)
    # Without a checkpoint, asking for the ids would find the heavy visitors anew.
    if simple and rows.sparkSession.sparkContext.getCheckpointDir():
        ids = [r["user_id"] for r in heavy.select("user_id").limit(_NAMED + 1).collect()]
        if len(ids) <= _NAMED:
            return rows.where(F.col("user_id").isin(ids))
    return rows.join(heavy, "user_id", "left_semi")


def heavy_layout(touches: DataFrame, conversions: DataFrame | None = None, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame | None:
    """user_id, bounds and blocks of visitors with more than ``heavy_user_rows`` touches or conversions; None if there are none.

    ``bounds`` are the last rows of all slices but the last; ``blocks`` is the
    number of parts for the visitor's conversions. ``touches`` may be raw,
    deduplicated or numbered; numbered ones are counted from their total_touches.
    """
    limit = config.heavy_user_rows
    if "total_touches" in touches.columns:
        counts = touches.where((F.col("total_touches") > limit) & (F.col("touch_seq") == 1)).select("user_id", F.col("total_touches").alias("touches"))
    else:
        counts = touches.select("user_id", F.lit(1).cast("long").alias("touches"))
    rows = touches.select("user_id", *placed("timestamp", TOUCH, "log_id"))
    counts = counts.withColumn("orders", F.lit(0).cast("long"))
    if conversions is not None:
        counts = counts.union(conversions.select("user_id", F.lit(0).cast("long"), F.lit(1).cast("long")))
        rows = rows.union(conversions.select("user_id", *placed("converted_at", CONVERSION, "conversion_id")))
    heavy = (
        counts.where("user_id is not null").groupBy("user_id").agg(F.sum("touches").alias("touches"), F.sum("orders").alias("orders"))
        .where((F.col("touches") > limit) | (F.col("orders") > limit))
        .select("user_id", F.greatest(F.lit(1), F.ceil(F.col("orders") / limit)).cast("long").alias("blocks"))
    )
    few = heavy.limit(_NAMED + 1).collect()
    if not few:
        return None
    if len(few) <= _NAMED:
        found, heavy = len(few), heavy.sparkSession.createDataFrame(few, heavy.schema)
    else:
        found, heavy = heavy.count(), keep(heavy)
    if found <= config.heavy_broadcast_rows:
        heavy = F.broadcast(heavy)
    stride = max(1, limit // _MARKS)
    marks = heavy_rows(rows, heavy).where(F.pmod(F.xxhash64(*ORDER), F.lit(stride)) == 0)
    number = F.row_number().over(Window.partitionBy("user_id").orderBy(*ORDER))
    bounds = (
        marks.withColumn("number", number).where(F.col("number") % max(1, limit // stride) == 0)
        .groupBy("user_id").agg(F.collect_set(F.struct(*ORDER)).alias("bounds"))
    )
    layout = keep(heavy.join(bounds, "user_id", "left"))
    return F.broadcast(layout) if found <= config.heavy_broadcast_rows else layout


def with_slices(rows: DataFrame, heavy: DataFrame | None) -> DataFrame:
    """Adds ``slice`` and ``is_heavy`` to rows that have user_id and the columns of ``ORDER``."""
    anonymous = F.pmod(F.xxhash64("id"), F.lit(_ANONYMOUS_SPREAD))
    if heavy is None:
        return rows.select("*", F.when(F.col("user_id").isNull(), anonymous).otherwise(0).cast("long").alias("slice"), F.lit(False).alias("is_heavy"))
    key = F.struct(*ORDER)
    own = F.coalesce(F.size(F.filter("bounds", lambda bound: bound < key)), F.lit(0))
    return rows.join(heavy, "user_id", "left").select(
        *rows.columns,
        F.when(F.col("user_id").isNull(), anonymous).when(F.col("bounds").isNull(), 0).otherwise(own).cast("long").alias("slice"),
        F.col("blocks").isNotNull().alias("is_heavy"),
    )
