"""Properties on random small inputs (made up for the test) with nulls, copies, ties and a heavy visitor.

Each example is checked against the reference SQL and against invariants of the
models: numbering runs 1..n per visitor, shares sum to 100, per-conversion
models credit the same total, and results do not depend on partitioning.
"""

import dataclasses
import datetime as dt
from decimal import Decimal

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.oracle import compare
from touchcredit.config import DEFAULT_CONFIG
from touchcredit.plans import reference_sql as sql
from touchcredit.plans.workload import Workload
from touchcredit.sources.raw import CRM_RECORDS_SCHEMA, SPEND_SUMMARY_SCHEMA, TOUCH_LOGS_SCHEMA

BASE = dt.datetime(2024, 12, 30, 0, 0, 0)
CHANNELS = ["Email", "Search Ads", "Social Media", "email", None]
TIMES = st.one_of(
    st.integers(0, 40).map(lambda h: (BASE + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S")),
    st.integers(0, 40).map(lambda h: (BASE + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M:%S")),
    st.sampled_from(["N/A", "", "0000-00-00 00:00:00", None]),
)
USERS = st.one_of(st.integers(1, 5), st.just(99), st.none())

touch_rows = st.lists(st.tuples(USERS, TIMES, st.sampled_from(CHANNELS), st.sampled_from(["A", "", None, " B"])),
                      min_size=1, max_size=30)
crm_rows = st.lists(st.tuples(USERS, TIMES, st.sampled_from(["10.00", "0.01", "-5.00", None]),
                              st.sampled_from(["Completed", "Completed", "Refunded", "completed", None])),
                    min_size=0, max_size=10)


def _frames(spark, touches, crm, copies):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    t = [(i + 1, u, tt, c, camp, None, None, None, None, at) for i, (u, tt, c, camp) in enumerate(touches)]
    t += [t[i % len(t)] for i in range(copies)]
    c = [(1000 + i, u, ct, None if r is None else Decimal(r), s, None, at) for i, (u, ct, r, s) in enumerate(crm)]
    c += c[:copies]
    spend = [("Email", Decimal("10.00"), 100, 10), ("Referral", Decimal("0.00"), 0, 0)]
    return (spark.createDataFrame(t, TOUCH_LOGS_SCHEMA), spark.createDataFrame(c, CRM_RECORDS_SCHEMA),
            spark.createDataFrame(spend, SPEND_SUMMARY_SCHEMA))


def _duck(touch_df, crm_df, spend_df):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in (("touch_logs", touch_df), ("crm_records", crm_df), ("spend_summary", spend_df)):
        pdf = df.toPandas() if df.count() else pd.DataFrame(columns=df.columns)
        con.register(f"{name}_pd", pdf)
        casts = ", ".join(
            f"CAST({f.name} AS {'DECIMAL(18,2)' if f.dataType.typeName() == 'decimal' else 'TIMESTAMPTZ' if f.dataType.typeName() == 'timestamp' else 'BIGINT' if f.dataType.typeName() == 'long' else 'VARCHAR'}) AS {f.name}"
            for f in df.schema.fields)
        con.execute(f"CREATE VIEW {name} AS SELECT {casts} FROM {name}_pd")
    return con


def _workload(spark, touch_df, crm_df, spend_df, heavy_rows=DEFAULT_CONFIG.heavy_user_rows):
    w = Workload(spark, "/unused", dataclasses.replace(DEFAULT_CONFIG, heavy_user_rows=heavy_rows))
    w.raw._cache.update({"t": touch_df, "c": crm_df, "s": spend_df})
    return w


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(touches=touch_rows, crm=crm_rows, copies=st.integers(0, 3))
def test_random_inputs(spark, touches, crm, copies):
    touch_df, crm_df, spend_df = _frames(spark, touches, crm, copies)
    con = _duck(touch_df, crm_df, spend_df)
    w = _workload(spark, touch_df, crm_df, spend_df)
    sliced = _workload(spark, touch_df.repartition(3), crm_df, spend_df, heavy_rows=2)

    assert not compare(w.touchpoints, con, sql.CLEAN_TOUCHPOINTS_SQL)
    assert not compare(w.journeys, con, sql.USER_JOURNEYS_SQL)
    assert not compare(w.models, con, sql.ATTRIBUTION_MODELS_SQL)
    assert not compare(w.models_per_conversion, con, sql.ATTRIBUTION_MODELS_PER_CONVERSION_SQL)
    assert not compare(w.kpi_master, con, sql.KPI_MASTER_SQL)
    # Slicing heavy visitors and repartitioning the input change nothing.
    assert w.touchpoints.exceptAll(sliced.touchpoints).count() == 0
    assert sliced.journeys_per_conversion.exceptAll(w.journeys_per_conversion).count() == 0

    seqs = w.touchpoints.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.min("touch_seq").alias("lo"), F.max("touch_seq").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.max("total_touches").alias("total"))
    assert seqs.where("lo != 1 OR hi != n OR total != n").count() == 0

    for model, rows in _by_model(w.models).items():
        shares = [r["pct_credit"] for r in rows if r["pct_credit"] is not None]
        if shares:
            assert abs(sum(shares) - 100) <= 0.01 * len(shares) + 1e-9 or sum(r["attributed_revenue"] or 0 for r in rows) <= 0
    totals = {m: sum((r["attributed_revenue"] or 0) for r in rows) for m, rows in _by_model(w.models_per_conversion).items()}
    if totals:
        assert max(totals.values()) - min(totals.values()) <= Decimal("0.01") * max(1, len(touches) * (len(crm) + 3))


def _by_model(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["model"], []).append(r)
    return out
