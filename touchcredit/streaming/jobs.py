"""Streaming jobs over arriving raw touch and CRM rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from touchcredit.config import DEFAULT_CONFIG, AttributionConfig
from touchcredit.functions import local_date
from touchcredit.operators import incremental as inc
from touchcredit.operators import profiling
from touchcredit.operators.cleaning import clean_conversions, clean_touchpoints, parse_touches
from touchcredit.sources.raw import CRM_HEADERS, CRM_RECORDS_SCHEMA, TOUCH_HEADERS, TOUCH_LOGS_SCHEMA
from touchcredit.sources.store import TableStore


def _stream(spark: SparkSession, folder: str, schema: T.StructType, headers: dict[str, str], files_per_batch: int | None) -> DataFrame:
    """Files of a folder as they land; each may name its columns canonically or by display headers."""
    shown = [T.StructField(header, schema[name].dataType) for header, name in headers.items() if header.lower() != name]
    reader = spark.readStream.schema(T.StructType([*schema.fields, *shown]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw, names = reader.parquet(folder), {headers[f.name]: f.name for f in shown}
    return raw.select([F.coalesce(raw[c], raw[f"`{names[c]}`"]).alias(c) if c in names else raw[c] for c in schema.names])


def touch_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw touch rows as they land in ``folder``, with canonical column names."""
    return _stream(spark, folder, TOUCH_LOGS_SCHEMA, TOUCH_HEADERS, files_per_batch)


def crm_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw CRM rows as they land in ``folder``, with canonical column names."""
    return _stream(spark, folder, CRM_RECORDS_SCHEMA, CRM_HEADERS, files_per_batch)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _once_per_batch(store: TableStore, name: str, job: str, batch_id: int) -> str | None:
    """The tag for this batch's version of ``name``, or None when it is already stored."""
    tag = f"{job}-b{batch_id}"
    return None if store.has_tag(name, tag) else tag


# -- landing ------------------------------------------------------------------
def land_touches(raw: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append raw touch rows unchanged to a Parquet table; the file sink's log makes it exactly once."""
    return _start(raw.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, available_now)


# -- touchpoints ------------------------------------------------------------
def maintain_touchpoints(raw: DataFrame, store: TableStore, checkpoint: str, config: AttributionConfig = DEFAULT_CONFIG,
                         name: str = "touchpoints", available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch into the stored touchpoints, re-sequencing the visitors it touches.

    Late rows are never dropped: they renumber their visitor's journey.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = _once_per_batch(store, name, "touchpoints", batch_id)
        if tag is None:
            return
        if store.exists(name):
            merged = inc.merge_touches(store.load(name), batch, config)
        else:
            merged = inc.merge_touches(_empty_touchpoints(batch, config), batch, config)
        store.save(merged, name, tag=tag, view=False)
        store.retire(name)

    return _start(raw.writeStream.foreachBatch(apply), checkpoint, available_now)


def _empty_touchpoints(batch: DataFrame, config: AttributionConfig) -> DataFrame:
    return clean_touchpoints(batch.limit(0), config)


# -- daily conversions ------------------------------------------------------
def maintain_daily_conversions(raw: DataFrame, store: TableStore, checkpoint: str,
                               config: AttributionConfig = DEFAULT_CONFIG, name: str = "daily_conversions",
                               available_now: bool = True) -> StreamingQuery:
    """Running daily conversions and revenue; late exports update the day they belong to.

    The aggregate state holds one row per day; each micro-batch upserts the days it changed.
    """
    daily = profiling.daily_conversion_totals(clean_conversions(raw, config))

    def apply(changed: DataFrame, batch_id: int) -> None:
        tag = _once_per_batch(store, name, "daily", batch_id)
        if tag is None:
            return
        if store.exists(name):
            kept = store.load(name).join(changed.select("date"), "date", "left_anti")
            changed = kept.unionByName(changed)
        store.save(changed, name, tag=tag, view=False)
        store.retire(name)

    return _start(daily.writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now)


# -- daily touches per channel ----------------------------------------------
def maintain_channel_daily_touches(raw: DataFrame, store: TableStore, checkpoint: str,
                                   config: AttributionConfig = DEFAULT_CONFIG, name: str = "channel_daily_touches",
                                   state_retention: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Deduplicated touch counts per local day and channel.

    A touch counts once per (visitor, time, channel), whenever it arrives. The
    dedupe keys live in the state store; ``state_retention`` (say '30 days')
    bounds that state by event time, at the price of recounting a duplicate
    that arrives later than the retention.
    """
    touches = parse_touches(raw, config).where(F.col("timestamp").isNotNull())
    if state_retention:
        touches = touches.withWatermark("timestamp", state_retention)
    fresh = touches.dropDuplicates(["user_id", "timestamp", "channel"])

    def apply(new_rows: DataFrame, batch_id: int) -> None:
        tag = _once_per_batch(store, name, "daily-touches", batch_id)
        if tag is None:
            return
        delta = new_rows.groupBy(local_date("timestamp", config.source_tz).alias("touch_date"), "channel").agg(
            F.count(F.lit(1)).alias("touches"))
        if store.exists(name):
            delta = store.load(name).unionByName(delta).groupBy("touch_date", "channel").agg(
                F.sum("touches").alias("touches"))
        store.save(delta.select("touch_date", "channel", F.col("touches").cast("long")), name, tag=tag, view=False)
        store.retire(name)

    return _start(fresh.writeStream.outputMode("append").foreachBatch(apply), checkpoint, available_now)


# -- linear attribution -----------------------------------------------------
def maintain_linear_attribution(touches: DataFrame, crm: DataFrame, store: TableStore, checkpoint: str,
                                config: AttributionConfig = DEFAULT_CONFIG, available_now: bool = True) -> StreamingQuery:
    """Per-channel linear credit kept current while touch and CRM rows both stream in.

    Both streams are combined into one, so each micro-batch sees both kinds of
    rows in arrival order and one writer updates the tables. Per batch: merge
    touches, append conversions, recompute the credit of the visitors the
    batch touched, and rebuild the small model table from per-visitor credit.
    """
    touch_type = touches.select(F.struct(*touches.columns).alias("s")).schema["s"].dataType
    crm_type = crm.select(F.struct(*crm.columns).alias("s")).schema["s"].dataType
    t = touches.select(F.struct(*touches.columns).alias("touch"), F.lit(None).cast(crm_type).alias("crm"))
    c = crm.select(F.lit(None).cast(touch_type).alias("touch"), F.struct(*crm.columns).alias("crm"))
    events = t.unionByName(c)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touch_rows = batch.where(F.col("touch").isNotNull()).select("touch.*")
        crm_rows = batch.where(F.col("crm").isNotNull()).select("crm.*")
        job = "linear"
        if tag := _once_per_batch(store, "touchpoints", job, batch_id):
            base = store.load("touchpoints") if store.exists("touchpoints") else _empty_touchpoints(touch_rows, config)
            store.save(inc.merge_touches(base, touch_rows, config), "touchpoints", tag=tag, view=False)
        if not store.has_tag("conversions", f"{job}-b{batch_id}"):
            store.append(clean_conversions(crm_rows, config), "conversions", tag=f"{job}-b{batch_id}")
        if tag := _once_per_batch(store, "user_channel_credit", job, batch_id):
            tp, conv = store.load("touchpoints"), store.load("conversions")
            if store.exists("user_channel_credit"):
                affected = touch_rows.select("user_id").unionByName(crm_rows.select("user_id"))
                credit = inc.refresh_credit(store.load("user_channel_credit"), tp, conv, affected, config)
            else:
                credit = inc.user_credit(tp, conv, config)
            store.save(credit, "user_channel_credit", tag=tag, view=False)
        if tag := _once_per_batch(store, "linear_attribution", job, batch_id):
            linear = inc.models_from_credit(store.load("user_channel_credit")).where("model = 'Linear'")
            store.save(linear, "linear_attribution", tag=tag, view=False)
        for name in ("touchpoints", "user_channel_credit", "linear_attribution"):
            store.retire(name)
        batch.unpersist()

    return _start(events.writeStream.foreachBatch(apply), checkpoint, available_now)


# -- watermarked hourly counts ----------------------------------------------
def hourly_touch_counts(raw: DataFrame, sink: str, checkpoint: str, lateness: str = "2 hours",
                        config: AttributionConfig = DEFAULT_CONFIG, available_now: bool = True) -> StreamingQuery:
    """Touches per channel and event-time hour, each hour closed once the watermark passes it.

    The watermark trails the latest touch time seen by ``lateness``; touches
    arriving after their hour has closed are dropped, as are touches without a
    parseable time. Double-fired and replayed touches count once.
    """
    touches = parse_touches(raw, config).where(F.col("timestamp").isNotNull()).withWatermark("timestamp", lateness)
    counts = (
        touches.dropDuplicates(["user_id", "timestamp", "channel"])
        .groupBy(F.window("timestamp", "1 hour").alias("w"), "channel")
        .agg(F.count(F.lit(1)).alias("touches"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "channel",
                F.col("touches").cast("long").alias("touches"))
    )
    return _start(counts.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint,
                  available_now)
