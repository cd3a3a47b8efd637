"""Position-based and time-decay credit against a direct computation on the hand-worked case."""

import dataclasses
import datetime as dt
from decimal import Decimal

import pytest

from tests.test_edge_cases import CONVERSIONS, SPEND, TOUCHES
from touchcredit.config import DEFAULT_CONFIG
from touchcredit.operators.rules import position_based, time_decay
from touchcredit.plans.workload import Workload


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("rules")
    for name, text in (("touch_logs", TOUCHES), ("crm_records", CONVERSIONS), ("spend_summary", SPEND)):
        (folder / f"{name}.csv").mkdir()
        (folder / f"{name}.csv" / "part-0.csv").write_text(text)
    return Workload(spark, str(folder), fmt="csv")


def test_position_based(case):
    got = {r["channel"]: r["attributed_revenue"] for r in position_based(case.line).collect()}
    # 101: Email, Search Ads, Referral -> 40/20/40 of 90; 102: Social alone; 103: Email alone;
    # 104: Email and Display Ads, half each.
    assert got == {"Email": Decimal("106.01"), "Search Ads": Decimal("18.00"), "Referral": Decimal("36.00"),
                   "Social Media": Decimal("50.00"), "Display Ads": Decimal("30.00")}


def _hours(a, b):
    return (dt.datetime.fromisoformat(b) - dt.datetime.fromisoformat(a)).total_seconds() / 3600


def test_time_decay(case):
    half_life = 24.0
    journeys = {  # conversion: (revenue, time, [(channel, touch time)])
        101: (90.00, "2024-01-06 12:00:00", [("Email", "2024-01-06 10:00:00"), ("Search Ads", "2024-01-06 11:00:00"),
                                               ("Referral", "2024-01-06 12:00:00")]),
        102: (50.00, "2024-01-07 04:00:00", [("Social Media", "2024-01-07 03:00:00")]),
        103: (40.01, "2024-01-08 12:00:00", [("Email", "2024-01-08 09:00:00")]),
        104: (60.00, "2024-01-08 19:00:00", [("Email", "2024-01-08 09:00:00"), ("Display Ads", "2024-01-08 18:00:00")]),
    }
    expected = {}
    for revenue, at, touches in journeys.values():
        weights = [(c, 2 ** (-_hours(t, at) / half_life)) for c, t in touches]
        total = sum(w for _, w in weights)
        for c, w in weights:
            expected[c] = expected.get(c, 0.0) + revenue * w / total
    got = {r["channel"]: float(r["attributed_revenue"]) for r in
           time_decay(case.line, case.first_touch_at, half_life_hours=half_life).collect()}
    assert got == {c: pytest.approx(round(v, 2), abs=0.011) for c, v in expected.items()}
    assert sum(got.values()) == pytest.approx(240.01, abs=0.02)


def test_tables_fully_credited(spark, data_dir):
    w = Workload(spark, f"{data_dir}/odd")
    linear = sum(r["attributed_revenue"] for r in w.models_per_conversion.where("model = 'Linear'").collect()
                 if r["attributed_revenue"] is not None)
    for result in (position_based(w.line), time_decay(w.line, w.first_touch_at)):
        total = sum(r["attributed_revenue"] for r in result.collect() if r["attributed_revenue"] is not None)
        assert abs(total - linear) <= Decimal("1.00")


def test_heavy_visitors_change_nothing(spark, data_dir):
    plain = Workload(spark, f"{data_dir}/odd")
    sliced = Workload(spark, f"{data_dir}/odd", dataclasses.replace(DEFAULT_CONFIG, heavy_user_rows=7))
    assert sliced.heavy is not None
    assert position_based(plain.line).collect() == position_based(sliced.line, sliced.heavy).collect()
    pairs = [time_decay(w.line, w.first_touch_at, w.heavy).collect() for w in (plain, sliced)]
    assert all(abs(a.attributed_revenue - b.attributed_revenue) <= Decimal("0.01") and a.conversions == b.conversions for a, b in zip(*pairs, strict=True))
