"""Every query with reference SQL equals it on the awkward tables and on sf0.01."""

import pytest

from tests.oracle import compare, duck
from touchcredit.plans import incremental, jobs, queries
from touchcredit.plans import reference_sql as sql

CASES = {
    "clean_touchpoints": (queries.clean_touchpoints, sql.CLEAN_TOUCHPOINTS_SQL),
    "clean_conversions": (queries.clean_conversions, sql.CLEAN_CONVERSIONS_SQL),
    "clean_spend": (queries.clean_spend, sql.CLEAN_SPEND_SQL),
    "validate_raw_touches": (queries.validate_raw_touches, sql.VALIDATE_RAW_TOUCHES_SQL),
    "validate_crm_records": (queries.validate_crm_records, sql.VALIDATE_CRM_RECORDS_SQL),
    "profile_touchpoints": (queries.profile_touchpoints, sql.PROFILE_TOUCHPOINTS_SQL),
    "profile_conversions": (queries.profile_conversions, sql.PROFILE_CONVERSIONS_SQL),
    "profile_spend": (queries.profile_spend, sql.PROFILE_SPEND_SQL),
    "channel_value_audit": (queries.channel_value_audit, sql.CHANNEL_VALUE_AUDIT_SQL),
    "raw_null_counts": (queries.raw_null_counts, sql.RAW_NULL_COUNTS_SQL),
    "touches_by_channel": (queries.touches_by_channel, sql.TOUCHES_BY_CHANNEL_SQL),
    "campaign_share": (queries.campaign_share, sql.CAMPAIGN_SHARE_SQL),
    "journey_depth_distribution": (queries.journey_depth_distribution, sql.JOURNEY_DEPTH_DISTRIBUTION_SQL),
    "journey_depth_means": (queries.journey_depth_means, sql.JOURNEY_DEPTH_MEANS_SQL),
    "first_last_frequency": (queries.first_last_frequency, sql.FIRST_LAST_FREQUENCY_SQL),
    "daily_conversions": (queries.daily_conversions, sql.DAILY_CONVERSIONS_SQL),
    "unique_users": (queries.unique_users, sql.UNIQUE_USERS_SQL),
    "repeat_buyers": (queries.repeat_buyers, sql.REPEAT_BUYERS_SQL),
    "heavy_journey_users": (queries.heavy_journey_users, sql.HEAVY_JOURNEY_USERS_SQL),
    "user_journeys": (queries.user_journeys, sql.USER_JOURNEYS_SQL),
    "user_journeys_per_conversion": (queries.user_journeys_per_conversion, sql.USER_JOURNEYS_PER_CONVERSION_SQL),
    "first_touch_attribution": (queries.first_touch_attribution, sql.FIRST_TOUCH_ATTRIBUTION_SQL),
    "last_touch_attribution": (queries.last_touch_attribution, sql.LAST_TOUCH_ATTRIBUTION_SQL),
    "linear_attribution": (queries.linear_attribution, sql.LINEAR_ATTRIBUTION_SQL),
    "attribution_models": (queries.attribution_models, sql.ATTRIBUTION_MODELS_SQL),
    "attribution_models_per_conversion": (queries.attribution_models_per_conversion,
                                          sql.ATTRIBUTION_MODELS_PER_CONVERSION_SQL),
    "campaign_attribution": (queries.campaign_attribution, sql.CAMPAIGN_ATTRIBUTION_SQL),
    "model_comparison": (queries.model_comparison, sql.MODEL_COMPARISON_SQL),
    "journey_preview": (queries.journey_preview, sql.JOURNEY_PREVIEW_SQL),
    "attribution_reconciliation": (queries.attribution_reconciliation, sql.ATTRIBUTION_RECONCILIATION_SQL),
    "unattributed_conversions": (queries.unattributed_conversions, sql.UNATTRIBUTED_CONVERSIONS_SQL),
    "conversion_paths": (queries.conversion_paths, sql.CONVERSION_PATHS_SQL),
    "conversion_lag": (queries.conversion_lag, sql.CONVERSION_LAG_SQL),
    "visitor_profiles": (queries.visitor_profiles, sql.VISITOR_PROFILES_SQL),
    "acquisition_cohorts": (queries.acquisition_cohorts, sql.ACQUISITION_COHORTS_SQL),
    "unify_labels_job": (jobs.unify_labels_job, sql.UNIFIED_CAMPAIGN_ATTRIBUTION_SQL),
    "spend_kpis": (queries.spend_kpis, sql.SPEND_KPIS_SQL),
    "channel_revenue": (queries.channel_revenue, sql.CHANNEL_REVENUE_SQL),
    "kpi_master": (queries.kpi_master, sql.KPI_MASTER_SQL),
    "kpi_master_per_conversion": (queries.kpi_master_per_conversion, sql.KPI_MASTER_PER_CONVERSION_SQL),
    "overall_kpis": (queries.overall_kpis, sql.OVERALL_KPIS_SQL),
    "crm_kpis": (queries.crm_kpis, sql.CRM_KPIS_SQL),
    "roas_ranking": (queries.roas_ranking, sql.ROAS_RANKING_SQL),
    "cac_ranking": (queries.cac_ranking, sql.CAC_RANKING_SQL),
    "cpc_ranking": (queries.cpc_ranking, sql.CPC_RANKING_SQL),
    "spend_vs_clicks": (queries.spend_vs_clicks, sql.SPEND_VS_CLICKS_SQL),
    "spend_vs_revenue": (queries.spend_vs_revenue, sql.SPEND_VS_REVENUE_SQL),
    "max_spend_or_revenue": (queries.max_spend_or_revenue, sql.MAX_SPEND_OR_REVENUE_SQL),
    "dim_campaign": (queries.dim_campaign, sql.DIM_CAMPAIGN_SQL),
    "dim_date": (queries.dim_date, sql.DIM_DATE_SQL),
    "fact_attribution": (queries.fact_attribution, sql.FACT_ATTRIBUTION_SQL),
    "star_join": (queries.star_join, sql.STAR_JOIN_SQL),
    "funnel_stage_revenue": (queries.funnel_stage_revenue, sql.FUNNEL_STAGE_REVENUE_SQL),
    "daily_channel_revenue": (queries.daily_channel_revenue, sql.DAILY_CHANNEL_REVENUE_SQL),
    "weekend_revenue_split": (queries.weekend_revenue_split, sql.WEEKEND_REVENUE_SPLIT_SQL),
    "channel_group_revenue": (queries.channel_group_revenue, sql.CHANNEL_GROUP_REVENUE_SQL),
    "weekly_channel_revenue": (queries.weekly_channel_revenue, sql.WEEKLY_CHANNEL_REVENUE_SQL),
    "ingest_clean_job": (jobs.ingest_clean_job, sql.INGEST_CLEAN_JOB_SQL),
    "attribution_job": (jobs.attribution_job, sql.ATTRIBUTION_MODELS_SQL),
    "kpi_star_job": (jobs.kpi_star_job, sql.KPI_MASTER_SQL),
    "end_to_end_run": (jobs.end_to_end_run, sql.END_TO_END_RUN_SQL),
    "export_star_schema": (jobs.export_star_schema, sql.EXPORT_STAR_SCHEMA_SQL),
    "export_cleaned_csv": (jobs.export_cleaned_csv, sql.CLEAN_TOUCHPOINTS_SQL),
    "table_counts": (jobs.table_counts, sql.TABLE_COUNTS_SQL),
    "merge_touch_batch": (incremental.merge_touch_batch, sql.CLEAN_TOUCHPOINTS_SQL),
    "append_crm_batch": (incremental.append_crm_batch, sql.CLEAN_CONVERSIONS_SQL),
    "refresh_attribution_incremental": (incremental.refresh_attribution_incremental, sql.ATTRIBUTION_MODELS_SQL),
}

# The core chain is also checked at a second scale.
CORE = ["clean_touchpoints", "user_journeys", "user_journeys_per_conversion", "attribution_models", "kpi_master",
        "fact_attribution", "profile_touchpoints"]


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    fn, reference = CASES[name]
    problems = compare(fn(spark, odd), duck(odd), reference, ordered=name == "journey_preview")
    assert not problems, problems


@pytest.mark.parametrize("name", CORE)
def test_sf001(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    fn, reference = CASES[name]
    assert not compare(fn(spark, folder), duck(folder), reference)
