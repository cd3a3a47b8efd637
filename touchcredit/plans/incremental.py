"""Incremental runs: batches that arrive after a cut instant, merged into stored tables.

Each function takes a cut instant ``cut``: rows received (touches) or exported
(CRM) before it form the stored tables, the rest is the new batch. The query
functions pick the cut from the data (a late quantile of arrival times), so
the batch holds late touches and replayed copies, as real batches do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.config import DEFAULT_CONFIG, AttributionConfig
from touchcredit.operators import incremental as inc
from touchcredit.operators.cleaning import clean_conversions, clean_touchpoints
from touchcredit.plans.workload import Workload
from touchcredit.sources.store import TableStore


def arrival_cut(df: DataFrame, column: str, fraction: float = 0.8) -> dt.datetime:
    """The instant by which about ``fraction`` of the rows had arrived (one approximate quantile)."""
    micros = df.agg(F.percentile_approx(F.unix_micros(column), fraction).alias("q")).first()["q"]
    return dt.datetime.fromtimestamp(micros / 1e6, tz=dt.timezone.utc)


def _tag(prefix: str, cut: dt.datetime) -> str:
    return f"{prefix}-from-{int(cut.timestamp() * 1_000_000)}"


def merge_touch_batch_into(store: TableStore, touch_logs: DataFrame, cut: dt.datetime,
                           config: AttributionConfig = DEFAULT_CONFIG, name: str = "touchpoints") -> DataFrame:
    """Store touchpoints of rows received before ``cut``, then merge the later batch twice.

    The second merge shows the merge is idempotent; the result equals cleaning all rows.
    """
    at = F.lit(cut)
    store.save(clean_touchpoints(touch_logs.where(F.col("received_at") < at), config), name)
    batch = touch_logs.where(F.col("received_at") >= at)
    for _ in range(2):
        store.save(inc.merge_touches(store.load(name), batch, config), name)
    return store.load(name)


def append_crm_batch_into(store: TableStore, crm_records: DataFrame, cut: dt.datetime,
                          config: AttributionConfig = DEFAULT_CONFIG, name: str = "conversions") -> DataFrame:
    """Store conversions exported before ``cut``, then append the later batch, retried once."""
    at = F.lit(cut)
    store.save(clean_conversions(crm_records.where(F.col("exported_at") < at), config), name)
    batch = inc.conversions_of_batch(crm_records.where(F.col("exported_at") >= at), config)
    tag = _tag("crm", cut)
    store.append(batch, name, tag=tag)
    store.append(batch, name, tag=tag)
    return store.load(name)


def refresh_models_into(store: TableStore, touch_logs: DataFrame, crm_records: DataFrame, cut: dt.datetime,
                        config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Model table from stored tables before ``cut``, then refreshed after merging both batches."""
    at = F.lit(cut)
    touch_batch = touch_logs.where(F.col("received_at") >= at)
    crm_batch = crm_records.where(F.col("exported_at") >= at)
    tp = store.save(clean_touchpoints(touch_logs.where(F.col("received_at") < at), config), "touchpoints")
    conv = store.save(clean_conversions(crm_records.where(F.col("exported_at") < at), config), "conversions")
    credit = store.save(inc.user_credit(tp, conv, config), "user_channel_credit")
    store.save(inc.models_from_credit(credit), "attribution_models")

    tp = store.save(inc.merge_touches(tp, touch_batch, config), "touchpoints")
    store.append(inc.conversions_of_batch(crm_batch, config), "conversions", tag=_tag("crm", cut))
    conv = store.load("conversions")
    affected = touch_batch.select("user_id").unionByName(crm_batch.select("user_id"))
    credit = store.save(inc.refresh_credit(credit, tp, conv, affected, config), "user_channel_credit")
    return store.save(inc.models_from_credit(credit), "attribution_models")


def _store(w: Workload) -> TableStore:
    return TableStore(w.spark, f"{w.store.root}/incremental")


def merge_touch_batch(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return merge_touch_batch_into(_store(w), w.raw.touch_logs, arrival_cut(w.raw.touch_logs, "received_at"), w.config)


def append_crm_batch(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return append_crm_batch_into(_store(w), w.raw.crm_records, arrival_cut(w.raw.crm_records, "exported_at"), w.config)


def refresh_attribution_incremental(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    cut = arrival_cut(w.raw.touch_logs, "received_at")
    return refresh_models_into(_store(w), w.raw.touch_logs, w.raw.crm_records, cut, w.config)
