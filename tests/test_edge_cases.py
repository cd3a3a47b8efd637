"""A small hand-worked case covering the semantics that are easy to get wrong.

Inputs are CSV exports with display headers, as the tracking and CRM tools
write them; all rows are made up for this test.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from touchcredit.operators import kpis, models, profiling, star
from touchcredit.plans.workload import Workload

TOUCHES = """log_id,User ID,Timestamp,Channel,Campaign
1,1,2024-01-06 10:00:00,Email,Winter Sale
2,1,2024-01-06 10:00:00,Email,Retargeting
3,1,2024-01-06 11:00:00,Search Ads,
4,1,2024-01-06 12:00:00,Referral,Discount Offer
5,2,2024-01-07 03:00:00,Social Media,Brand Awareness
6,3,2024-01-08 09:00:00,Email,Spring Promo
7,3,2024-01-08 18:00:00,Display Ads,Retargeting
8,4,2024-01-08 09:00:00,Search Ads,Winter Sale
9,4,2024-01-08 09:00:00,Email,Winter Sale
10,5,2024-01-08 20:00:00,Search Ads,Retargeting
"""

CONVERSIONS = """conversion_id,User ID,conversion_timestamp,revenue,status
101,1,2024-01-06 12:00:00,90.00,Completed
102,2,2024-01-07 04:00:00,50.00,Completed
103,3,2024-01-08 12:00:00,40.01,Completed
104,3,2024-01-08 19:00:00,60.00,Completed
105,4,2024-01-08 10:00:00,70.00,Refunded
106,5,2024-01-08 08:00:00,30.00,Completed
"""

SPEND = """channel,total_spend,impressions,clicks
Email,20.00,1000,40
Search Ads,25.00,2000,50
Social Media,100.00,4000,80
Referral,0.00,0,0
Direct Traffic,0.00,0,0
"""


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    for name, text in (("touch_logs", TOUCHES), ("crm_records", CONVERSIONS), ("spend_summary", SPEND)):
        (folder / f"{name}.csv").mkdir()
        (folder / f"{name}.csv" / "part-0.csv").write_text(text)
    return Workload(spark, str(folder), fmt="csv")


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_dedupe_keeps_lowest_log_id(case):
    tp = _by(case.touchpoints, "log_id")
    assert sorted(tp) == [1, 3, 4, 5, 6, 7, 8, 9, 10]
    assert tp[3]["campaign"] == "unknown"


def test_positions_and_ties(case):
    tp = _by(case.touchpoints, "log_id")
    assert (tp[5]["touch_seq"], tp[5]["total_touches"], tp[5]["touch_position"]) == (1, 1, "first")
    assert tp[8]["touch_position"] == "first" and tp[9]["touch_position"] == "last"
    assert [tp[i]["touch_position"] for i in (1, 3, 4)] == ["first", "middle", "last"]


def test_journey_rows(case):
    rows = case.journeys.collect()
    assert len(rows) == 7
    pairs = {(r["log_id"], r["conversion_id"]) for r in rows}
    assert (4, 101) in pairs and (6, 103) in pairs and (6, 104) in pairs
    assert not any(r["conversion_id"] in (105, 106) for r in rows)


def test_model_totals_user_scope(case):
    got = {(r["model"], r["channel"]): r["attributed_revenue"] for r in case.models.collect()}
    assert got[("First Touch", "Email")] == Decimal("190.01")
    assert got[("Last Touch", "Referral")] == Decimal("90.00")
    assert got[("Last Touch", "Display Ads")] == Decimal("60.00")
    assert got[("Last Touch", "Social Media")] == Decimal("0.00")
    assert got[("Linear", "Email")] == Decimal("80.00")
    assert got[("Linear", "Search Ads")] == Decimal("30.00")
    conv = {r["channel"]: r["conversions"] for r in case.models.where("model = 'Linear'").collect()}
    assert conv == {"Email": 3, "Search Ads": 1, "Social Media": 1, "Display Ads": 1, "Referral": 1}


def test_model_totals_conversion_scope(case):
    got = {(r["model"], r["channel"]): r["attributed_revenue"] for r in case.models_per_conversion.collect()}
    assert got[("Last Touch", "Email")] == Decimal("40.01")
    assert got[("Last Touch", "Social Media")] == Decimal("50.00")
    assert got[("Linear", "Email")] == Decimal("100.01")
    assert got[("First Touch", "Email")] == Decimal("190.01")
    totals = {}
    for (m, _), v in got.items():
        totals[m] = totals.get(m, 0) + v
    assert len(set(totals.values())) == 1


def test_fact_rounds_per_row(case):
    fact = case.fact
    email = fact.where("channel = 'Email'").agg(F.sum("linear_revenue")).first()[0]
    assert email == Decimal("80.01")
    dates = _by(fact, "log_id")
    assert str(dates[5]["date_value"]) == "2024-01-06"
    daily = _by(profiling.daily_conversions(case.conversions), "date")
    assert any(str(d) == "2024-01-07" for d in daily)


def test_funnel_stages(case):
    dims = {r["campaign"]: r["funnel_stage"] for r in case.dim_campaign.collect()}
    assert dims["unknown"] == "Unknown" and dims["Spring Promo"] == "Unknown"
    assert dims["Winter Sale"] == "Consideration" and dims["Retargeting"] == "Conversion"


def test_depth_means(case):
    row = profiling.journey_depth_means(case.touchpoints).first()
    assert round(row["depth_per_touch"], 2) == 2.11
    assert round(row["depth_per_user"], 2) == 1.80


def test_kpis_and_bands(case):
    kpi = _by(case.kpi_master, "channel")
    assert "Display Ads" not in kpi
    s = kpi["Social Media"]
    assert (s["cpc"], s["ctr_pct"], s["roas"], s["cac"], s["conv_rate"]) == (1.25, 2.0, 0.5, 100.0, 1.25)
    e = kpi["Email"]
    assert (e["cpc"], e["ctr_pct"], e["roas"], e["cac"], e["conv_rate"]) == (0.5, 4.0, 4.0, 6.67, 7.5)
    assert kpi["Referral"]["cac"] == 0.0 and kpi["Referral"]["roas"] is None
    assert kpi["Direct Traffic"]["cac"] is None
    bands = {r["channel"]: (r["band"], r["rank"]) for r in kpis.roas_ranking(case.kpi_master).collect()}
    assert bands["Referral"] == ("target", 1)
    assert bands["Email"][0] == "target" and bands["Search Ads"][0] == "break_even"
    assert bands["Social Media"][0] == "below" and bands["Direct Traffic"][0] == "below"


def test_overall_kpis(case):
    row = kpis.overall_kpis(case.raw.spend_summary, case.conversions).first()
    assert row["total_spend"] == Decimal("145.00")
    assert row["total_revenue"] == Decimal("270.01")
    assert row["total_conversions"] == 5
    assert row["avg_order_value"] == Decimal("54.00")
    assert row["overall_roas"] == 1.862


def test_star_join_keeps_rows(case):
    joined = star.star_join(case.fact, case.channels, case.dim_campaign, case.dim_date)
    assert joined.count() == case.fact.count()


def test_unattributed_reasons(case):
    reasons = {r["conversion_id"]: r["reason"] for r in
               models.unattributed_conversions(case.conversions, case.line).collect()}
    assert reasons == {106: "no_earlier_touch"}
