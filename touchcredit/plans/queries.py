"""One function per published dataset: (spark, data_folder) -> DataFrame.

Each builds its result from the raw tables of the folder through ``Workload``.
Functions whose dataset is a stored table write it to the folder's store
(replacing the earlier version) and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.config import FIRST_TOUCH, LAST_TOUCH, LINEAR
from touchcredit.operators import journeys, kpis, models, profiling, rules, star, validation, visitors
from touchcredit.operators.cleaning import AD_SPEND_COLUMNS
from touchcredit.plans.workload import Workload


# -- cleaning -----------------------------------------------------------------
def clean_touchpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Sequenced touchpoints, stored as table ``touchpoints``."""
    w = Workload(spark, folder)
    return w.store.save(w.touchpoints, "touchpoints")


def clean_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Completed conversions, stored as table ``conversions``."""
    w = Workload(spark, folder)
    return w.store.save(w.conversions, "conversions")


def clean_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend with cpc and ctr, stored as table ``ad_spend``."""
    w = Workload(spark, folder)
    return w.store.save(w.ad_spend.select(*AD_SPEND_COLUMNS), "ad_spend")


def validate_raw_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Touch rows that cannot enter a journey, written to the quarantine table."""
    w = Workload(spark, folder)
    return w.store.save(validation.validate_raw_touches(w.raw.touch_logs, w.config), "quarantine_touches")


def validate_crm_records(spark: SparkSession, folder: str) -> DataFrame:
    """CRM rows with a quality flag, written to the quarantine table."""
    w = Workload(spark, folder)
    return w.store.save(validation.validate_crm_records(w.raw.crm_records, w.config), "quarantine_crm")


# -- profiles -----------------------------------------------------------------
def profile_touchpoints(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return profiling.profile_touchpoints(w.parsed_touches, w.raw.touch_logs, w.touchpoints)


def profile_conversions(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return profiling.profile_conversions(w.raw.crm_records, w.conversions)


def profile_spend(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return profiling.profile_spend(w.ad_spend)


def channel_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return profiling.channel_value_audit(w.raw.touch_logs, w.config)


def raw_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return profiling.raw_null_counts(
        {"touch_logs": w.raw.touch_logs, "crm_records": w.raw.crm_records, "spend_summary": w.raw.spend_summary}
    )


def touches_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return profiling.touches_by_channel(w.touchpoints, w.channels)


def campaign_share(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.campaign_share(Workload(spark, folder).touchpoints)


def journey_depth_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.journey_depth_distribution(Workload(spark, folder).touchpoints)


def journey_depth_means(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.journey_depth_means(Workload(spark, folder).touchpoints)


def first_last_frequency(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return profiling.first_last_frequency(w.touchpoints, w.channels)


def daily_conversions(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.daily_conversions(Workload(spark, folder).conversions)


def unique_users(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return profiling.unique_users(w.touchpoints, w.conversions, w.followed)


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.repeat_buyers(Workload(spark, folder).conversions)


def heavy_journey_users(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return profiling.heavy_journey_users(w.followed, w.touchpoints)


def approx_unique_users_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_users_by_channel(Workload(spark, folder).touchpoints)


def approx_conversions_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return profiling.approx_conversions_by_channel(journeys.conversion_channels(w.kept_touches, w.folded_conversions))


def approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return profiling.approx_daily_visitors(w.touchpoints, w.config)


# -- journeys and models ------------------------------------------------------
def user_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Journey rows, registered as the view ``user_journeys``."""
    rows = Workload(spark, folder).journeys
    rows.createOrReplaceTempView("user_journeys")
    return rows


def user_journeys_per_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return Workload(spark, folder).journeys_per_conversion


def first_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return models.single_model(Workload(spark, folder).credit, FIRST_TOUCH)


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return models.single_model(Workload(spark, folder).credit, LAST_TOUCH)


def linear_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return models.single_model(Workload(spark, folder).credit, LINEAR)


def attribution_models(spark: SparkSession, folder: str) -> DataFrame:
    """The stacked model table, stored as table ``attribution_models``."""
    w = Workload(spark, folder)
    return w.store.save(w.models, "attribution_models")


def attribution_models_per_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return Workload(spark, folder).models_per_conversion


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return models.attribute(Workload(spark, folder).credit, ["channel", "campaign"])


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return models.model_comparison(w.models, w.channels, w.config.equal_share)


def journey_preview(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return models.journey_preview(w.sequenced, w.followed, w.heavy)


def attribution_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return models.attribution_reconciliation(w.models, w.followed)


def unattributed_conversions(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return models.unattributed_conversions(w.conversions, w.line)


def conversion_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions and revenue by the channels that led to them, in the order they joined the journey."""
    w = Workload(spark, folder)
    return journeys.conversion_paths(w.kept_touches, w.folded_conversions)


def conversion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from a visitor's first touch to each conversion, per opening channel."""
    w = Workload(spark, folder)
    return visitors.conversion_lag(w.kept_touches, w.folded_conversions)


def visitor_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per visitor from touches and orders."""
    w = Workload(spark, folder)
    return visitors.visitor_profiles(w.line, w.conversions)


def acquisition_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's new visitors per opening channel, and how they buy in later weeks."""
    w = Workload(spark, folder)
    return visitors.acquisition_cohorts(w.kept_touches, w.folded_conversions, w.config)


# -- KPIs -----------------------------------------------------------------------
def spend_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.spend_kpis(Workload(spark, folder).raw.spend_summary)


def channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return Workload(spark, folder).channel_revenue


def kpi_master(spark: SparkSession, folder: str) -> DataFrame:
    """Channel KPIs, stored as table ``kpi_master``."""
    w = Workload(spark, folder)
    return w.store.save(w.kpi_master, "kpi_master")


def kpi_master_per_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return Workload(spark, folder).kpi_master_per_conversion


def overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return kpis.overall_kpis(w.raw.spend_summary, w.conversions)


def crm_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.crm_kpis(Workload(spark, folder).conversions)


def roas_ranking(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return kpis.roas_ranking(w.kpi_master, w.config)


def cac_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.cac_ranking(Workload(spark, folder).kpi_master)


def cpc_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.cpc_ranking(kpis.spend_kpis(Workload(spark, folder).raw.spend_summary))


def spend_vs_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.spend_vs_clicks(Workload(spark, folder).raw.spend_summary)


def spend_vs_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.spend_vs_revenue(Workload(spark, folder).kpi_master)


def max_spend_or_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.max_spend_or_revenue(kpis.spend_vs_revenue(Workload(spark, folder).kpi_master))


# -- star schema ----------------------------------------------------------------
def dim_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign dimension, stored as table ``dim_campaign``."""
    w = Workload(spark, folder)
    return w.store.save(w.dim_campaign, "dim_campaign")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension, stored as table ``dim_date``."""
    w = Workload(spark, folder)
    return w.store.save(w.dim_date, "dim_date")


def fact_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribution fact, materialised as table ``fact_attribution``."""
    w = Workload(spark, folder)
    return w.store.save(w.fact, "fact_attribution")


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return star.star_join(w.fact, w.channels, w.dim_campaign, w.dim_date)


def funnel_stage_revenue(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return star.funnel_stage_revenue(w.dated_credit, w.config)


def daily_channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return star.daily_channel_revenue(Workload(spark, folder).dated_credit)


def weekend_revenue_split(spark: SparkSession, folder: str) -> DataFrame:
    return star.weekend_revenue_split(Workload(spark, folder).dated_credit)


def channel_group_revenue(spark: SparkSession, folder: str) -> DataFrame:
    w = Workload(spark, folder)
    return star.channel_group_revenue(w.dated_credit, w.channels)


def weekly_channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return star.weekly_channel_revenue(Workload(spark, folder).dated_credit)


# -- data-driven models ----------------------------------------------------------
def markov_channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Channel credit from removal effects in a Markov model of journeys."""
    from touchcredit.operators.markov import markov_attribution

    w = Workload(spark, folder)
    return markov_attribution(w.line, w.heavy)


def conversion_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's modelled chance of buying within the next 30 days."""
    from touchcredit.operators.propensity import conversion_propensity as propensity

    w = Workload(spark, folder)
    return propensity(w.kept_touches, w.folded_conversions, w.config)


def position_based_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """U-shaped credit (40% first, 40% last, 20% over the middle) per channel, each conversion in full."""
    w = Workload(spark, folder)
    return rules.position_based(w.line, w.heavy)


def time_decay_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Credit halving every 7 days before the conversion, normalised per conversion, per channel."""
    w = Workload(spark, folder)
    return rules.time_decay(w.line, w.first_touch_at, w.heavy)
