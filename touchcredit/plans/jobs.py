"""The pipeline's stages as jobs that publish their outputs.

ingest_clean -> attribution and kpi_star, or all three as end_to_end. Each job
publishes its tables as one release at fixed paths below the store's root, so a
job that is stopped at any point leaves the last release as it was, and started
again it ends like one uninterrupted run.

    cleaned/current      touchpoints, conversions, ad_spend and their profiles
    attribution/current  attribution_models, also as CSV
    star/current         kpi_master, overall_kpis, the dimensions and the fact, split by date
    campaigns/current    the cleaned tables and campaign_attribution
    labels/current       campaign_attribution over unified spellings, and the spellings
    pipeline/current     all of these, from one end_to_end run
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import kpis, labels, profiling
from touchcredit.operators.cleaning import AD_SPEND_COLUMNS, TOUCHPOINT_COLUMNS, parse_touches
from touchcredit.operators.models import attribute, linear_revenue
from touchcredit.plans.workload import CleanedWorkload, Workload
from touchcredit.sources.release import Release

CLEANED_TABLES = ("touchpoints", "conversions", "ad_spend")
STAR_TABLES = ("fact_attribution", "dim_channel", "dim_campaign", "dim_date", "kpi_master")
PIPELINE_TABLES = (*CLEANED_TABLES, "attribution_models", "kpi_master", "dim_channel", "dim_campaign", "dim_date", "fact_attribution")


def release(w: Workload, name: str, run: str | None = None) -> Release:
    return Release(w.spark, f"{w.store.root}/{name}", run)


def table_counts_of(tables: dict[str, DataFrame], with_columns: bool = False) -> DataFrame:
    """(table_name, row_count[, column_count]) of tables, counted by Spark."""
    parts = []
    for name, table in tables.items():
        cols = [F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count")]
        if with_columns:
            cols.append(F.lit(len(table.columns)).cast("int").alias("column_count"))
        parts.append(table.agg(*cols))
    return reduce(DataFrame.unionByName, parts)


# -- stages: each saves its tables to a release --------------------------------
def save_cleaned(w: Workload, to: Release) -> CleanedWorkload:
    """Clean the three raw inputs and save them with their profiles; returns a workload that goes on from there."""
    cleaned = CleanedWorkload(
        w,
        to.save(w.touchpoints.select(*TOUCHPOINT_COLUMNS), "touchpoints"),
        to.save(w.conversions, "conversions"),
        to.save(w.ad_spend.select(*AD_SPEND_COLUMNS), "ad_spend"),
    )
    to.save(profiling.profile_touchpoints(w.parsed_touches, w.raw.touch_logs, cleaned.touchpoints), "profile_touchpoints")
    to.save(profiling.profile_conversions(w.raw.crm_records, cleaned.conversions), "profile_conversions")
    to.save(profiling.profile_spend(cleaned.ad_spend), "profile_spend")
    return cleaned


def save_models(w: Workload, to: Release) -> None:
    """Save the stacked model table, also as CSV, and register the journey view."""
    w.journeys.createOrReplaceTempView("user_journeys")
    w.models = to.save(w.models, "attribution_models")
    w.channel_revenue = linear_revenue(w.models)
    to.save(w.models, "attribution_models_csv", fmt="csv")


def save_star(w: Workload, to: Release) -> None:
    """Save the dimensions, the fact (one folder per date) and the channel KPIs."""
    w.kpi_master = to.save(w.kpi_master, "kpi_master")
    to.save(w.channels, "dim_channel")
    to.save(w.dim_campaign, "dim_campaign")
    to.save(w.dim_date, "dim_date")
    to.save(w.fact, "fact_attribution", partition_by=["date_value"])


# -- jobs ------------------------------------------------------------------------
def ingest_clean(w: Workload, run: str | None = None) -> DataFrame:
    """Publish the cleaned tables and their profiles; one count row per cleaned table."""
    to = release(w, "cleaned", run)
    save_cleaned(w, to)
    to.publish()
    return table_counts_of({name: to.load(name) for name in CLEANED_TABLES}, with_columns=True)


def published_cleaned(w: Workload) -> CleanedWorkload:
    """A workload over the cleaned tables that were published last."""
    cleaned = release(w, "cleaned")
    return CleanedWorkload(w, *[cleaned.load(name) for name in CLEANED_TABLES])


def attribution(w: Workload, run: str | None = None) -> DataFrame:
    """Publish the model table, built from the published cleaned tables."""
    to = release(w, "attribution", run)
    save_models(published_cleaned(w), to)
    to.publish()
    return to.load("attribution_models")


def kpi_star(w: Workload, run: str | None = None) -> DataFrame:
    """Publish KPIs, business totals and the star schema, built from the published cleaned tables."""
    to = release(w, "star", run)
    cleaned = published_cleaned(w)
    save_star(cleaned, to)
    to.save(kpis.overall_kpis(cleaned.raw.spend_summary, cleaned.conversions), "overall_kpis")
    to.publish()
    return to.load("kpi_master")


def export_star(w: Workload, run: str | None = None) -> DataFrame:
    """Publish the star schema straight from the raw inputs; one count row per dataset as read back."""
    to = release(w, "star", run)
    save_star(w, to)
    to.publish()
    return table_counts_of({name: to.load(name) for name in STAR_TABLES})


def end_to_end(w: Workload, run: str | None = None) -> DataFrame:
    """All stages as one release; one count row per output."""
    to = release(w, "pipeline", run)
    cleaned = save_cleaned(w, to)
    save_models(cleaned, to)
    save_star(cleaned, to)
    to.save(kpis.overall_kpis(cleaned.raw.spend_summary, cleaned.conversions), "overall_kpis")
    to.publish()
    # The view reads the cleaned tables, which have moved to where they are published.
    CleanedWorkload(w, *[to.load(name) for name in CLEANED_TABLES]).journeys.createOrReplaceTempView("user_journeys")
    return table_counts_of({name: to.load(name) for name in PIPELINE_TABLES})


def campaign_run(w: Workload, run: str | None = None) -> DataFrame:
    """Publish the cleaned tables with the credit of each channel and campaign; returns the latter."""
    to = release(w, "campaigns", run)
    to.save(attribute(save_cleaned(w, to).credit, ["channel", "campaign"]), "campaign_attribution")
    to.publish()
    return to.load("campaign_attribution")


def unify_labels(w: Workload, run: str | None = None) -> DataFrame:
    """Publish the credit per campaign over unified spellings, with the mapping from each spelling to its label."""
    to = release(w, "labels", run)
    raw = w.raw.touch_logs
    mapping = to.save(labels.spellings(raw, "channel").union(labels.spellings(raw, "campaign", w.config.missing_campaign)), "spellings")
    unified = Workload(w.spark, w.folder, w.config, w.fmt, w.store)
    unified.parsed_touches = parse_touches(labels.with_labels(labels.with_labels(raw, mapping, "channel"), mapping, "campaign"), w.config)
    to.save(attribute(unified.credit, ["channel", "campaign"]), "campaign_attribution")
    to.publish()
    return to.load("campaign_attribution")


def export_csv(w: Workload, run: str | None = None) -> DataFrame:
    """Publish touchpoints as headed CSV with offset timestamps; returns them as read back with the declared schema."""
    to = release(w, "touchpoints_csv", run)
    to.save(w.touchpoints.select(*TOUCHPOINT_COLUMNS), "touchpoints_csv", fmt="csv")
    to.publish()
    return to.load("touchpoints_csv")


# -- query functions ----------------------------------------------------------
def ingest_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_clean(Workload(spark, folder))


def attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    ingest_clean(w)
    return attribution(w)


def kpi_star_job(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    ingest_clean(w)
    return kpi_star(w)


def end_to_end_run(spark: SparkSession, folder: str) -> DataFrame:
    return end_to_end(Workload(spark, folder))


def export_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    return export_star(Workload(spark, folder))


def export_cleaned_csv(spark: SparkSession, folder: str) -> DataFrame:
    return export_csv(Workload(spark, folder))


def unify_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return unify_labels(Workload(spark, folder))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the published cleaned tables and of the user_journeys view over them."""
    w = Workload(spark, folder)
    ingest_clean(w)
    cleaned = published_cleaned(w)
    cleaned.journeys.createOrReplaceTempView("user_journeys")
    counts = table_counts_of({"touchpoints": cleaned.touchpoints, "conversions": cleaned.conversions, "ad_spend": cleaned.ad_spend})
    view = cleaned.followed.agg(F.lit("user_journeys").alias("table_name"), profiling.journey_rows().alias("row_count"))
    return counts.unionByName(view)
