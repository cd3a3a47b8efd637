"""Reference SQL (DuckDB dialect) stating what each query returns, over the raw
tables registered as views touch_logs, crm_records and spend_summary.

It is written straight from the definitions, with plain global windows and
joins, and serves as an independent check of the Spark jobs on small data.
"""

_WALL = r"'\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}'"


def _wall(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_WALL}) "
            f"THEN try_strptime(replace({col}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END")


BASE_CTES = f"""
WITH parsed AS (
  SELECT log_id, user_id, timezone('Asia/Kolkata', {_wall('touch_time')}) AS ts, channel,
         CASE WHEN campaign IS NULL OR campaign = '' THEN 'unknown' ELSE campaign END AS campaign
  FROM touch_logs),
kept AS (
  SELECT log_id, user_id, ts, channel, campaign FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, ts, channel ORDER BY log_id) AS rn FROM parsed) WHERE rn = 1),
numbered AS (
  SELECT log_id, user_id, ts, channel, campaign,
    CASE WHEN user_id IS NOT NULL THEN row_number() OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, log_id) END AS touch_seq,
    CASE WHEN user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_id) END AS total_touches
  FROM kept),
touchpoints AS (
  SELECT log_id, user_id, ts AS "timestamp", channel, campaign, CAST(touch_seq AS BIGINT) AS touch_seq,
    CAST(total_touches AS BIGINT) AS total_touches,
    CASE WHEN touch_seq = 1 THEN 'first' WHEN touch_seq = total_touches THEN 'last' ELSE 'middle' END AS touch_position
  FROM numbered),
conversions AS (
  SELECT conversion_id, user_id, timezone('Asia/Kolkata', {_wall('conversion_time')}) AS converted_at, revenue, status,
    CAST(1 AS INTEGER) AS converted, CAST({_wall('conversion_time')} AS DATE) AS date
  FROM crm_records WHERE status = 'Completed'),
ad_spend AS (
  SELECT channel, total_spend, impressions, clicks,
    round_even(CAST(total_spend AS DOUBLE) / NULLIF(clicks, 0), 4) AS cpc,
    round_even(100.0 * clicks / NULLIF(impressions, 0), 4) AS ctr
  FROM spend_summary),
journeys AS (
  SELECT t.log_id, t.user_id, t."timestamp" AS touch_time, t.channel, t.campaign, t.touch_seq, t.total_touches,
    t.touch_position, c.conversion_id, c.converted_at, c.revenue,
    CAST(round(1.0 / t.total_touches, 6) AS DECIMAL(7,6)) AS linear_weight,
    CASE WHEN t.touch_position = 'first' THEN 1 ELSE 0 END AS first_touch_weight,
    CASE WHEN t.touch_position = 'last' THEN 1 ELSE 0 END AS last_touch_weight
  FROM touchpoints t JOIN conversions c ON t.user_id = c.user_id AND t."timestamp" <= c.converted_at),
pc_pairs AS (
  SELECT t.log_id, t.user_id, t."timestamp" AS touch_time, t.channel, t.campaign, c.conversion_id, c.converted_at,
    c.revenue, c.rowid_c
  FROM touchpoints t JOIN (SELECT *, row_number() OVER () AS rowid_c FROM conversions) c
    ON t.user_id = c.user_id AND t."timestamp" <= c.converted_at),
pc_numbered AS (
  SELECT *, row_number() OVER (PARTITION BY rowid_c ORDER BY touch_time, log_id) AS touch_seq,
    count(*) OVER (PARTITION BY rowid_c) AS total_touches FROM pc_pairs),
journeys_pc AS (
  SELECT log_id, user_id, touch_time, channel, campaign, CAST(touch_seq AS BIGINT) AS touch_seq,
    CAST(total_touches AS BIGINT) AS total_touches,
    CASE WHEN touch_seq = 1 THEN 'first' WHEN touch_seq = total_touches THEN 'last' ELSE 'middle' END AS touch_position,
    conversion_id, converted_at, revenue,
    CAST(round(1.0 / total_touches, 6) AS DECIMAL(7,6)) AS linear_weight,
    CASE WHEN touch_seq = 1 THEN 1 ELSE 0 END AS first_touch_weight,
    CASE WHEN touch_seq = total_touches THEN 1 ELSE 0 END AS last_touch_weight
  FROM pc_numbered),
channels(channel_key, channel, channel_type, channel_group) AS (
  VALUES (1, 'Email', 'Owned', 'CRM'), (2, 'Search Ads', 'Paid', 'Performance'), (3, 'Social Media', 'Paid', 'Awareness'),
         (4, 'Display Ads', 'Paid', 'Awareness'), (5, 'Referral', 'Earned', 'Referral'), (6, 'Direct Traffic', 'Organic', 'Organic'))
"""


def over(query: str, inputs: dict[str, str]) -> str:
    """``query`` over other raw tables: each name of ``inputs`` stands for the rows that its SQL selects."""
    for name in inputs:
        query = query.replace(f"FROM {name}", f"FROM given_{name}")
    given = ", ".join(f"given_{name} AS ({rows})" for name, rows in inputs.items())
    return query.replace("WITH ", f"WITH {given}, ", 1)


def _model_cte(source: str, by: str, models: tuple[str, ...]) -> str:
    """CTE ``m``: stacked model rows of ``source`` journeys grouped by ``by``."""
    parts = []
    for label, weight in (("First Touch", "first_touch_weight"), ("Last Touch", "last_touch_weight"),
                          ("Linear", "linear_weight")):
        if label in models:
            parts.append(f"""
  SELECT {by}, CAST(sum(revenue * {weight}) AS DECIMAL(38,8)) AS s, count(DISTINCT conversion_id) AS n, '{label}' AS model
  FROM {source} GROUP BY {by}""")
    union = " UNION ALL ".join(parts)
    return f""", model_sums AS ({union}),
m AS (
  SELECT {by}, CAST(round(s, 2) AS DECIMAL(38,2)) AS attributed_revenue, CAST(n AS BIGINT) AS conversions,
    CAST(round(100 * s / NULLIF(sum(s) OVER (PARTITION BY model), 0), 2) AS DOUBLE) AS pct_credit, model
  FROM model_sums)"""


_ALL_MODELS = ("First Touch", "Last Touch", "Linear")


def _model_sql(source: str, by: str, models: tuple[str, ...]) -> str:
    return _model_cte(source, by, models) + " SELECT * FROM m"


CLEAN_TOUCHPOINTS_SQL = BASE_CTES + "SELECT * FROM touchpoints"
CLEAN_CONVERSIONS_SQL = BASE_CTES + "SELECT * FROM conversions"
CLEAN_SPEND_SQL = BASE_CTES + "SELECT * FROM ad_spend"
USER_JOURNEYS_SQL = BASE_CTES + "SELECT * FROM journeys"
USER_JOURNEYS_PER_CONVERSION_SQL = BASE_CTES + "SELECT * FROM journeys_pc"

FIRST_TOUCH_ATTRIBUTION_SQL = BASE_CTES + _model_sql("journeys", "channel", ("First Touch",))
LAST_TOUCH_ATTRIBUTION_SQL = BASE_CTES + _model_sql("journeys", "channel", ("Last Touch",))
LINEAR_ATTRIBUTION_SQL = BASE_CTES + _model_sql("journeys", "channel", ("Linear",))
ATTRIBUTION_MODELS_SQL = BASE_CTES + _model_sql("journeys", "channel", _ALL_MODELS)
ATTRIBUTION_MODELS_PER_CONVERSION_SQL = BASE_CTES + _model_sql(
    "(SELECT * FROM journeys_pc)", "channel", _ALL_MODELS)
CAMPAIGN_ATTRIBUTION_SQL = BASE_CTES + _model_sql("journeys", "channel, campaign", _ALL_MODELS)

MODEL_COMPARISON_SQL = BASE_CTES + _model_cte("journeys", "channel", _ALL_MODELS) + """
SELECT ch.channel_key, ch.channel,
  coalesce(max(CASE WHEN model = 'First Touch' THEN pct_credit END), 0.0) AS first_touch_pct,
  coalesce(max(CASE WHEN model = 'Last Touch' THEN pct_credit END), 0.0) AS last_touch_pct,
  coalesce(max(CASE WHEN model = 'Linear' THEN pct_credit END), 0.0) AS linear_pct,
  CAST(16.7 AS DOUBLE) AS equal_share
FROM channels ch JOIN m ON ch.channel = m.channel GROUP BY ch.channel_key, ch.channel"""

JOURNEY_PREVIEW_SQL = BASE_CTES + """
SELECT conversion_id, log_id, user_id, channel, campaign, touch_seq, total_touches, touch_position, revenue,
  linear_weight, first_touch_weight, last_touch_weight
FROM journeys ORDER BY conversion_id, log_id LIMIT 8"""

ATTRIBUTION_RECONCILIATION_SQL = BASE_CTES + _model_cte("journeys", "channel", _ALL_MODELS) + """,
covered AS (
  SELECT * FROM conversions c WHERE EXISTS (
    SELECT 1 FROM journeys j WHERE j.conversion_id = c.conversion_id AND j.user_id = c.user_id
      AND j.converted_at = c.converted_at)),
rev AS (SELECT CAST(sum(revenue) AS DECIMAL(38,2)) AS journey_revenue, count(*) AS journey_conversions FROM covered)
SELECT model, CAST(sum(attributed_revenue) AS DECIMAL(38,2)) AS attributed_total, any_value(journey_revenue) AS journey_revenue,
  CAST(any_value(journey_conversions) AS BIGINT) AS journey_conversions,
  CAST(sum(attributed_revenue) AS DOUBLE) / NULLIF(CAST(any_value(journey_revenue) AS DOUBLE), 0) AS credit_ratio
FROM m, rev GROUP BY model"""

UNATTRIBUTED_CONVERSIONS_SQL = BASE_CTES + """
SELECT c.conversion_id, c.user_id, c.converted_at, c.revenue,
  CASE WHEN c.user_id IS NULL THEN 'no_user' WHEN c.converted_at IS NULL THEN 'no_time'
       WHEN NOT EXISTS (SELECT 1 FROM touchpoints t WHERE t.user_id = c.user_id) THEN 'no_touch'
       ELSE 'no_earlier_touch' END AS reason
FROM conversions c
WHERE NOT EXISTS (SELECT 1 FROM journeys j WHERE j.conversion_id = c.conversion_id AND j.user_id = c.user_id
                  AND j.converted_at = c.converted_at)"""

_KPI_COLUMNS = """
  s.channel, s.total_spend, s.impressions, s.clicks,
  round(CAST(s.total_spend AS DOUBLE) / NULLIF(s.clicks, 0), 4) AS cpc,
  round(100.0 * s.clicks / NULLIF(s.impressions, 0), 4) AS ctr_pct"""

SPEND_KPIS_SQL = BASE_CTES + f"""
SELECT {_KPI_COLUMNS}, CAST(row_number() OVER (ORDER BY s.total_spend DESC, s.channel) AS INTEGER) AS rank
FROM spend_summary s"""

_CHANNEL_REVENUE = """, channel_revenue AS (
  SELECT channel, CAST(round(sum(revenue * linear_weight), 2) AS DECIMAL(38,2)) AS linear_revenue,
    CAST(count(DISTINCT conversion_id) AS BIGINT) AS conversions FROM journeys GROUP BY channel)"""

CHANNEL_REVENUE_SQL = BASE_CTES + _CHANNEL_REVENUE + " SELECT * FROM channel_revenue"


def _kpi_sql(revenue_cte: str) -> str:
    return BASE_CTES + revenue_cte + f""", kpi AS (
SELECT {_KPI_COLUMNS},
  r.linear_revenue AS linear_attributed_revenue, r.conversions AS attributed_conversions,
  round_even(CAST(r.linear_revenue AS DOUBLE) / NULLIF(CAST(s.total_spend AS DOUBLE), 0), 3) AS roas,
  round_even(CAST(s.total_spend AS DOUBLE) / NULLIF(r.conversions, 0), 2) AS cac,
  round_even(100.0 * r.conversions / NULLIF(s.clicks, 0), 3) AS conv_rate
FROM spend_summary s LEFT JOIN channel_revenue r ON s.channel = r.channel)"""


KPI_MASTER_SQL = _kpi_sql(_CHANNEL_REVENUE) + " SELECT * FROM kpi"
KPI_MASTER_PER_CONVERSION_SQL = _kpi_sql(""", channel_revenue AS (
  SELECT channel, CAST(round(sum(revenue * linear_weight), 2) AS DECIMAL(38,2)) AS linear_revenue,
    CAST(count(DISTINCT conversion_id) AS BIGINT) AS conversions
  FROM (SELECT * FROM journeys_pc) GROUP BY channel)""") + " SELECT * FROM kpi"

ROAS_RANKING_SQL = _kpi_sql(_CHANNEL_REVENUE) + """, flagged AS (
  SELECT *, (total_spend = 0 AND linear_attributed_revenue > 0) IS TRUE AS inf FROM kpi)
SELECT channel, roas,
  CASE WHEN inf THEN 'target' WHEN roas >= 2 THEN 'target' WHEN roas >= 1 THEN 'break_even' ELSE 'below' END AS band,
  CAST(row_number() OVER (ORDER BY CASE WHEN inf THEN 0 ELSE 1 END, roas DESC NULLS LAST, channel) AS INTEGER) AS rank
FROM flagged"""

CAC_RANKING_SQL = _kpi_sql(_CHANNEL_REVENUE) + """
SELECT channel, total_spend, attributed_conversions, cac,
  CAST(row_number() OVER (ORDER BY cac, channel) AS INTEGER) AS rank FROM kpi WHERE cac IS NOT NULL"""

CPC_RANKING_SQL = _kpi_sql(_CHANNEL_REVENUE) + """
SELECT channel, cpc, CAST(row_number() OVER (ORDER BY cpc ASC NULLS LAST, channel) AS INTEGER) AS rank FROM kpi"""

SPEND_VS_CLICKS_SQL = "SELECT channel, total_spend, clicks, impressions FROM spend_summary"

SPEND_VS_REVENUE_SQL = _kpi_sql(_CHANNEL_REVENUE) + """
SELECT channel, total_spend, linear_attributed_revenue, attributed_conversions,
  total_spend AS break_even_revenue, CAST(2 * total_spend AS DECIMAL(20,2)) AS target_revenue
FROM kpi WHERE linear_attributed_revenue IS NOT NULL"""

MAX_SPEND_OR_REVENUE_SQL = _kpi_sql(_CHANNEL_REVENUE) + """
SELECT CAST(greatest(max(total_spend), max(linear_attributed_revenue)) AS DECIMAL(38,2)) AS max_value
FROM kpi WHERE linear_attributed_revenue IS NOT NULL"""

CRM_KPIS_SQL = BASE_CTES + """
SELECT CAST(count(*) AS BIGINT) AS total_conversions, CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS total_revenue,
  CAST(round(avg(revenue), 2) AS DECIMAL(38,2)) AS avg_order_value FROM conversions"""

OVERALL_KPIS_SQL = BASE_CTES + """, crm AS (
  SELECT CAST(count(*) AS BIGINT) AS total_conversions, CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS total_revenue,
    CAST(round(avg(revenue), 2) AS DECIMAL(38,2)) AS avg_order_value FROM conversions),
sp AS (SELECT CAST(sum(total_spend) AS DECIMAL(38,2)) AS total_spend FROM spend_summary)
SELECT sp.total_spend, crm.total_revenue, crm.total_conversions, crm.avg_order_value,
  round(CAST(crm.total_revenue AS DOUBLE) / NULLIF(CAST(sp.total_spend AS DOUBLE), 0), 3) AS overall_roas
FROM crm, sp"""

_FUNNEL = """CASE campaign WHEN 'Brand Awareness' THEN 'Awareness' WHEN 'New Product Launch' THEN 'Awareness'
  WHEN 'Winter Sale' THEN 'Consideration' WHEN 'Discount Offer' THEN 'Conversion' WHEN 'Retargeting' THEN 'Conversion'
  WHEN 'Organic_Direct' THEN 'Organic' ELSE 'Unknown' END"""

_DIMS = f""", dim_campaign AS (
  SELECT CAST(row_number() OVER (ORDER BY channel ASC NULLS FIRST, campaign ASC NULLS FIRST) AS INTEGER) AS campaign_key,
    channel, campaign, {_FUNNEL} AS funnel_stage
  FROM (SELECT DISTINCT channel, campaign FROM touchpoints)),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY date_value) AS INTEGER) AS date_key, date_value,
    dayname(date_value) AS day_of_week, CAST(weekofyear(date_value) AS INTEGER) AS week_number,
    monthname(date_value) AS month, isodow(date_value) IN (6, 7) AS is_weekend
  FROM (SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE) AS date_value FROM touchpoints
        WHERE "timestamp" IS NOT NULL))"""

DIM_CAMPAIGN_SQL = BASE_CTES + _DIMS + " SELECT * FROM dim_campaign"
DIM_DATE_SQL = BASE_CTES + _DIMS + " SELECT * FROM dim_date"

_UTC_DATE = "CAST(timezone('UTC', {0}) AS DATE)"

_FACT = f""", fact AS (
  SELECT log_id, user_id, channel, campaign, {_UTC_DATE.format('touch_time')} AS date_value, touch_seq, total_touches,
    touch_position, conversion_id, revenue,
    CAST(round(revenue * linear_weight, 2) AS DECIMAL(18,2)) AS linear_revenue,
    CAST(round(revenue * first_touch_weight, 2) AS DECIMAL(18,2)) AS first_touch_revenue,
    CAST(round(revenue * last_touch_weight, 2) AS DECIMAL(18,2)) AS last_touch_revenue
  FROM journeys)"""

FACT_ATTRIBUTION_SQL = BASE_CTES + _FACT + " SELECT * FROM fact"

STAR_JOIN_SQL = BASE_CTES + _FACT + _DIMS + """
SELECT f.*, ch.channel_key, ch.channel_type, ch.channel_group, dc.campaign_key, dc.funnel_stage,
  dd.date_key, dd.day_of_week, dd.is_weekend
FROM fact f
LEFT JOIN channels ch ON f.channel = ch.channel
LEFT JOIN dim_campaign dc ON f.channel IS NOT DISTINCT FROM dc.channel AND f.campaign IS NOT DISTINCT FROM dc.campaign
LEFT JOIN dim_date dd ON f.date_value = dd.date_value"""

_ROLLUP = """CAST(sum(linear_revenue) AS DECIMAL(38,2)) AS linear_revenue,
  CAST(sum(first_touch_revenue) AS DECIMAL(38,2)) AS first_touch_revenue,
  CAST(sum(last_touch_revenue) AS DECIMAL(38,2)) AS last_touch_revenue,
  CAST(count(DISTINCT conversion_id) AS BIGINT) AS conversions"""

FUNNEL_STAGE_REVENUE_SQL = BASE_CTES + _FACT + f"""
SELECT {_FUNNEL} AS funnel_stage, {_ROLLUP} FROM fact GROUP BY 1"""
DAILY_CHANNEL_REVENUE_SQL = BASE_CTES + _FACT + f" SELECT date_value, channel, {_ROLLUP} FROM fact GROUP BY 1, 2"
WEEKEND_REVENUE_SPLIT_SQL = BASE_CTES + _FACT + f"""
SELECT isodow(date_value) IN (6, 7) AS is_weekend, {_ROLLUP} FROM fact GROUP BY 1"""
CHANNEL_GROUP_REVENUE_SQL = BASE_CTES + _FACT + f"""
SELECT ch.channel_group, {_ROLLUP} FROM fact f LEFT JOIN channels ch ON f.channel = ch.channel GROUP BY 1"""
WEEKLY_CHANNEL_REVENUE_SQL = BASE_CTES + _FACT + f"""
SELECT CAST(weekofyear(date_value) AS INTEGER) AS week_number, channel, {_ROLLUP} FROM fact GROUP BY 1, 2"""

PROFILE_TOUCHPOINTS_SQL = BASE_CTES + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM parsed) AS raw_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM parsed) - (SELECT count(*) FROM (SELECT DISTINCT user_id, ts, channel FROM parsed)) AS duplicate_rows,
  CAST(count(*) AS BIGINT) AS clean_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
  CAST(count(DISTINCT channel) AS BIGINT) AS channels, CAST(count(DISTINCT campaign) AS BIGINT) AS campaigns,
  min("timestamp") AS min_time, max("timestamp") AS max_time, avg(total_touches) AS depth_per_touch,
  CAST(count(*) * 8 - count(log_id) - count(user_id) - count("timestamp") - count(channel) - count(campaign)
       - count(touch_seq) - count(total_touches) - count(touch_position) AS BIGINT) AS missing_cells
FROM touchpoints"""

PROFILE_CONVERSIONS_SQL = BASE_CTES + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM crm_records) AS raw_rows, CAST(count(*) AS BIGINT) AS clean_rows,
  min(revenue) AS min_revenue, max(revenue) AS max_revenue, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
  min(converted_at) AS min_time, max(converted_at) AS max_time,
  CAST(count(*) * 7 - count(conversion_id) - count(user_id) - count(converted_at) - count(revenue) - count(status)
       - count(converted) - count(date) AS BIGINT) AS missing_cells
FROM conversions"""

PROFILE_SPEND_SQL = BASE_CTES + """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT channel) AS BIGINT) AS channels,
  CAST(sum(total_spend) AS DECIMAL(38,2)) AS total_spend, CAST(sum(clicks) AS BIGINT) AS total_clicks,
  CAST(sum(impressions) AS BIGINT) AS total_impressions,
  CAST(count(*) * 6 - count(channel) - count(total_spend) - count(impressions) - count(clicks) - count(cpc) - count(ctr)
       AS BIGINT) AS missing_cells
FROM ad_spend"""

CHANNEL_VALUE_AUDIT_SQL = """
SELECT channel, CAST(count(*) AS BIGINT) AS rows,
  coalesce(channel IN ('Email', 'Search Ads', 'Social Media', 'Display Ads', 'Referral', 'Direct Traffic'), false) AS listed
FROM touch_logs GROUP BY channel"""


def _null_counts(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS null_cells FROM {table}" for c in columns)


RAW_NULL_COUNTS_SQL = " UNION ALL ".join([
    _null_counts("touch_logs", ["log_id", "user_id", "touch_time", "channel", "campaign", "device", "session_id",
                                "user_agent", "landing_url", "received_at"]),
    _null_counts("crm_records", ["conversion_id", "user_id", "conversion_time", "revenue", "status", "order_ref",
                                 "exported_at"]),
    _null_counts("spend_summary", ["channel", "total_spend", "impressions", "clicks"]),
])

TOUCHES_BY_CHANNEL_SQL = BASE_CTES + """
SELECT ch.channel_key, ch.channel, CAST(count(*) AS BIGINT) AS touches
FROM touchpoints t JOIN channels ch ON t.channel = ch.channel GROUP BY ch.channel_key, ch.channel"""

CAMPAIGN_SHARE_SQL = BASE_CTES + """
SELECT campaign, CAST(count(*) AS BIGINT) AS touches,
  CAST(round(100 * CAST(count(*) AS DECIMAL(38,0)) / sum(count(*)) OVER (), 1) AS DOUBLE) AS pct
FROM touchpoints GROUP BY campaign"""

JOURNEY_DEPTH_DISTRIBUTION_SQL = BASE_CTES + """
SELECT total_touches, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM touchpoints WHERE user_id IS NOT NULL GROUP BY total_touches"""

JOURNEY_DEPTH_MEANS_SQL = BASE_CTES + """
SELECT (SELECT avg(total_touches) FROM touchpoints WHERE total_touches IS NOT NULL) AS depth_per_touch,
  avg(total_touches) AS depth_per_user, CAST(count(*) AS BIGINT) AS visitors
FROM (SELECT DISTINCT user_id, total_touches FROM touchpoints WHERE total_touches IS NOT NULL)"""

FIRST_LAST_FREQUENCY_SQL = BASE_CTES + """
SELECT ch.channel_key, ch.channel,
  CAST(count(*) FILTER (WHERE t.touch_position = 'first') AS BIGINT) AS first_touches,
  CAST(count(*) FILTER (WHERE t.touch_position = 'last') AS BIGINT) AS last_touches
FROM channels ch LEFT JOIN touchpoints t ON t.channel = ch.channel GROUP BY ch.channel_key, ch.channel"""

DAILY_CONVERSIONS_SQL = BASE_CTES + """
SELECT date, CAST(count(conversion_id) AS BIGINT) AS conversions, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM conversions WHERE date IS NOT NULL GROUP BY date"""

UNIQUE_USERS_SQL = BASE_CTES + """
SELECT (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM touchpoints) AS touch_users,
  (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM conversions) AS buyer_users,
  (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM journeys) AS journey_users"""

REPEAT_BUYERS_SQL = BASE_CTES + """
SELECT user_id, CAST(count(DISTINCT conversion_id) AS BIGINT) AS conversions, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM conversions WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT conversion_id) >= 2"""

HEAVY_JOURNEY_USERS_SQL = BASE_CTES + """, per_user AS (
  SELECT user_id, count(*) AS journey_rows, count(DISTINCT conversion_id) AS conversions FROM journeys GROUP BY user_id),
top AS (SELECT *, row_number() OVER (ORDER BY journey_rows DESC, user_id) AS rank FROM per_user)
SELECT CAST(rank AS INTEGER) AS rank, user_id, CAST(journey_rows AS BIGINT) AS journey_rows,
  CAST((SELECT count(*) FROM touchpoints t WHERE t.user_id = top.user_id) AS BIGINT) AS touches,
  CAST(conversions AS BIGINT) AS conversions
FROM top WHERE rank <= 20"""

VALIDATE_RAW_TOUCHES_SQL = BASE_CTES + f"""
SELECT DISTINCT log_id, touch_time AS raw_time, user_id IS NULL AS missing_user, ({_wall('touch_time')}) IS NULL AS bad_time
FROM touch_logs WHERE user_id IS NULL OR ({_wall('touch_time')}) IS NULL"""

VALIDATE_CRM_RECORDS_SQL = f"""
SELECT DISTINCT conversion_id, user_id IS NULL AS missing_user, ({_wall('conversion_time')}) IS NULL AS bad_time,
  revenue IS NULL AS missing_revenue,
  coalesce(status NOT IN ('Completed', 'Refunded', 'Pending', 'Cancelled'), true) AS bad_status
FROM crm_records
WHERE user_id IS NULL OR ({_wall('conversion_time')}) IS NULL OR revenue IS NULL
   OR coalesce(status NOT IN ('Completed', 'Refunded', 'Pending', 'Cancelled'), true)"""

STREAM_CHANNEL_DAILY_TOUCHES_SQL = BASE_CTES + """
SELECT CAST(timezone('Asia/Kolkata', "timestamp") AS DATE) AS touch_date, channel, CAST(count(*) AS BIGINT) AS touches
FROM touchpoints WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""

STREAM_TOUCH_LANDING_SQL = "SELECT * FROM touch_logs"

_COUNT = "(SELECT CAST(count(*) AS BIGINT) FROM {0})"

TABLE_COUNTS_SQL = BASE_CTES + f"""
SELECT 'touchpoints' AS table_name, {_COUNT.format('touchpoints')} AS row_count
UNION ALL SELECT 'conversions', {_COUNT.format('conversions')}
UNION ALL SELECT 'ad_spend', {_COUNT.format('ad_spend')}
UNION ALL SELECT 'user_journeys', {_COUNT.format('journeys')}"""

INGEST_CLEAN_JOB_SQL = BASE_CTES + f"""
SELECT 'touchpoints' AS table_name, {_COUNT.format('touchpoints')} AS row_count, 8 AS column_count
UNION ALL SELECT 'conversions', {_COUNT.format('conversions')}, 7
UNION ALL SELECT 'ad_spend', {_COUNT.format('ad_spend')}, 6"""

EXPORT_STAR_SCHEMA_SQL = BASE_CTES + _FACT + f"""
SELECT 'fact_attribution' AS table_name, {_COUNT.format('fact')} AS row_count
UNION ALL SELECT 'dim_channel', {_COUNT.format('channels')}
UNION ALL SELECT 'dim_campaign', (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT channel, campaign FROM touchpoints))
UNION ALL SELECT 'dim_date', (SELECT CAST(count(DISTINCT {_UTC_DATE.format('"timestamp"')}) AS BIGINT) FROM touchpoints)
UNION ALL SELECT 'kpi_master', {_COUNT.format('spend_summary')}"""

END_TO_END_RUN_SQL = BASE_CTES + _FACT + f"""
SELECT 'touchpoints' AS table_name, {_COUNT.format('touchpoints')} AS row_count
UNION ALL SELECT 'conversions', {_COUNT.format('conversions')}
UNION ALL SELECT 'ad_spend', {_COUNT.format('ad_spend')}
UNION ALL SELECT 'attribution_models', (SELECT CAST(count(*) AS BIGINT) * 3 FROM (SELECT DISTINCT channel FROM journeys))
UNION ALL SELECT 'kpi_master', {_COUNT.format('spend_summary')}
UNION ALL SELECT 'dim_channel', {_COUNT.format('channels')}
UNION ALL SELECT 'dim_campaign', (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT channel, campaign FROM touchpoints))
UNION ALL SELECT 'dim_date', (SELECT CAST(count(DISTINCT {_UTC_DATE.format('"timestamp"')}) AS BIGINT) FROM touchpoints)
UNION ALL SELECT 'fact_attribution', {_COUNT.format('fact')}"""

CONVERSION_PATHS_SQL = BASE_CTES + """, joined AS (
  SELECT conversion_id, channel, min(struct_pack(t := touch_time, l := log_id)) AS first FROM journeys GROUP BY ALL),
paths AS (SELECT conversion_id, list(channel ORDER BY first) AS path FROM joined GROUP BY ALL)
SELECT path, CAST(count(DISTINCT conversion_id) AS BIGINT) AS conversions, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM paths JOIN conversions USING (conversion_id) GROUP BY path"""

CONVERSION_LAG_SQL = BASE_CTES + """, opened AS (
  SELECT conversion_id, min(touch_time) AS t, any_value(converted_at) AS sold_at,
    arg_min(struct_pack(c := channel), struct_pack(t := touch_time, l := log_id)).c AS first_channel
  FROM journeys GROUP BY conversion_id)
SELECT first_channel, CAST(floor((epoch(sold_at) - epoch(t)) / 86400) AS BIGINT) AS lag_days, CAST(count(DISTINCT conversion_id) AS BIGINT) AS conversions,
  CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM opened JOIN conversions USING (conversion_id) GROUP BY 1, 2"""

VISITOR_PROFILES_SQL = BASE_CTES + """, orders AS (
  SELECT user_id, count(DISTINCT conversion_id) AS n, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, max(converted_at) AS last_order_at
  FROM conversions WHERE user_id IS NOT NULL GROUP BY user_id),
ranked AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.user_id ORDER BY "timestamp", log_id) AS up, row_number() OVER (PARTITION BY t.user_id ORDER BY "timestamp" DESC, log_id DESC) AS down,
    o.last_order_at
  FROM touchpoints t LEFT JOIN orders o USING (user_id) WHERE t.user_id IS NOT NULL AND "timestamp" IS NOT NULL),
moves AS (
  SELECT user_id, count(*) AS n, min("timestamp") AS first_at, max("timestamp") AS last_at, max(channel) FILTER (up = 1) AS first_channel,
    max(channel) FILTER (down = 1) AS last_channel, count(*) FILTER (last_order_at IS NULL OR "timestamp" > last_order_at) AS since
  FROM ranked GROUP BY user_id),
everyone AS (SELECT user_id FROM touchpoints WHERE user_id IS NOT NULL UNION SELECT user_id FROM orders)
SELECT user_id, CAST(coalesce(m.n, 0) AS BIGINT) AS touches, first_at AS first_touch_at, last_at AS last_touch_at, first_channel, last_channel,
  CAST(coalesce(o.n, 0) AS BIGINT) AS conversions, revenue, last_order_at, CAST(coalesce(since, 0) AS BIGINT) AS touches_since_order
FROM everyone LEFT JOIN moves m USING (user_id) LEFT JOIN orders o USING (user_id)"""

ACQUISITION_COHORTS_SQL = BASE_CTES + """, firsts AS (
  SELECT user_id, "timestamp" AS first_at, channel AS first_channel, CAST(date_trunc('week', timezone('Asia/Kolkata', "timestamp")) AS DATE) AS cohort_week
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", log_id) AS k FROM touchpoints WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL) WHERE k = 1),
sizes AS (SELECT cohort_week, first_channel, count(*) AS visitors FROM firsts GROUP BY ALL),
orders AS (
  SELECT f.*, revenue, date_diff('day', cohort_week, CAST(date_trunc('week', timezone('Asia/Kolkata', converted_at)) AS DATE)) // 7 AS week_no
  FROM conversions c JOIN firsts f ON c.user_id = f.user_id AND converted_at >= first_at),
weeks AS (SELECT cohort_week, first_channel, 0 AS week_no FROM sizes UNION SELECT cohort_week, first_channel, week_no FROM orders)
SELECT w.cohort_week, w.first_channel, CAST(w.week_no AS BIGINT) AS week_no, any_value(visitors) AS visitors, count(DISTINCT o.user_id) AS buyers,
  CAST(coalesce(sum(o.revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM weeks w JOIN sizes s ON w.cohort_week = s.cohort_week AND w.first_channel IS NOT DISTINCT FROM s.first_channel
LEFT JOIN orders o ON o.cohort_week = w.cohort_week AND o.first_channel IS NOT DISTINCT FROM w.first_channel AND o.week_no <= w.week_no
GROUP BY 1, 2, w.week_no"""


def _unified(column: str, blank: str) -> str:
    tidy = f"nullif(trim(regexp_replace({column}, '\\s+', ' ', 'g')), '')"
    return f"""(SELECT given, first_value(form) OVER (PARTITION BY lower(form) ORDER BY n DESC, form) AS label FROM (
      SELECT {column} AS given, coalesce({tidy}, {blank}) AS form, sum(count(DISTINCT log_id)) OVER (PARTITION BY coalesce({tidy}, {blank})) AS n
      FROM touch_logs GROUP BY {column}))"""


UNIFIED_CAMPAIGN_ATTRIBUTION_SQL = over(CAMPAIGN_ATTRIBUTION_SQL, {"touch_logs": f"""
  SELECT t.* REPLACE (a.label AS channel, b.label AS campaign) FROM touch_logs t
  JOIN {_unified("channel", "NULL")} a ON t.channel IS NOT DISTINCT FROM a.given
  JOIN {_unified("campaign", "'unknown'")} b ON t.campaign IS NOT DISTINCT FROM b.given"""})
