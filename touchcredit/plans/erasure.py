"""Erase visitors from published tables and restate what was computed from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchcredit.operators.star import FACT_COLUMNS
from touchcredit.plans.jobs import release
from touchcredit.plans.workload import CleanedWorkload, Workload

VISITOR_TABLES = ("touchpoints", "conversions", "fact_attribution")


def save_visitor_tables(w: Workload, name: str, run: str | None = None) -> None:
    """Publish release ``name``: touchpoints, conversions, the attribution fact and the model table."""
    to = release(w, name, run)
    cleaned = CleanedWorkload(w, to.save(w.touchpoints, "touchpoints"), to.save(w.conversions, "conversions"), w.ad_spend)
    to.save(cleaned.fact, "fact_attribution", partition_by=["date_value"])
    to.save(cleaned.models, "attribution_models")
    to.publish()


def erase_visitors(w: Workload, name: str, visitors: DataFrame, run: str | None = None) -> tuple[DataFrame, list[str]]:
    """Publish release ``name`` again without any row of ``visitors`` (user_id).

    Visitors don't affect each other's numbers, so all other rows stay as they
    are; the model table is computed anew from what is left. A stopped run goes
    on under its name, and readers see the old tables until it is done.

    Returns the model table, and the folders of earlier releases that still hold
    erased rows but were made by another process, so that their owner deletes them.
    """
    to = release(w, name, run)
    gone = visitors.select("user_id").distinct()
    left = {}
    for table in VISITOR_TABLES:
        rows = to.load(table).join(gone, "user_id", "left_anti")
        by = ["date_value"] if table == "fact_attribution" else None
        left[table] = to.save(rows.select(*FACT_COLUMNS) if by else rows, table, partition_by=by)
    to.save(CleanedWorkload(w, left["touchpoints"], left["conversions"], w.ad_spend).models, "attribution_models")
    to.publish()
    return to.load("attribution_models"), to.remove_replaced()
