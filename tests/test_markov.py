"""Markov removal effects against an independent computation on made-up journeys."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from touchcredit.operators.markov import CONVERSION, NULL, START, markov_attribution, removal_effects, transitions
from touchcredit.operators.timeline import fold_copies, visitor_timeline


def _conversion_probability(counts: dict, removed: str | None) -> float:
    """Absorption probability by fixed-point iteration over the transition counts."""
    out = {}
    for (f, t), n in counts.items():
        out.setdefault(f, {})
        out[f][t] = out[f].get(t, 0) + n
    p = {s: 0.0 for s in out}
    for _ in range(5000):
        nxt = {}
        for s, row in out.items():
            if s == removed:
                nxt[s] = 0.0
                continue
            total = sum(row.values())
            acc = 0.0
            for t, n in row.items():
                if t == CONVERSION:
                    acc += n / total
                elif t not in (NULL, removed):
                    acc += n / total * p.get(t, 0.0)
            nxt[s] = acc
        p = nxt
    return p[START]


def test_removal_effects_match_iteration():
    counts = {(START, "A"): 6, (START, "B"): 4, ("A", "B"): 3, ("A", CONVERSION): 2, ("A", NULL): 1,
              ("B", "A"): 1, ("B", CONVERSION): 3, ("B", NULL): 3, ("B", "C"): 1, ("C", NULL): 1}
    frame = pd.DataFrame([(f, t, n) for (f, t), n in counts.items()], columns=["from_state", "to_state", "n"])
    got = dict(zip(*removal_effects(frame).T.values))
    base = _conversion_probability(counts, None)
    for c in ("A", "B", "C"):
        assert got[c] == pytest.approx(1 - _conversion_probability(counts, c) / base, abs=1e-9)


def test_hand_computed_chain(spark):
    # Made-up journeys: every buyer touched Email last; Display opens three of four paths.
    # Starts: Display 3/4, Email 1/4; Display -> Email 2/3, -> null 1/3; Email -> conversion 1.
    # P(conversion) = 3/4 * 2/3 + 1/4 = 3/4; without Display 1/4 (effect 2/3); without Email 0 (effect 1).
    touches = spark.createDataFrame(
        [(1, 1, "2024-01-01 10:00:00", "Display", "x"), (2, 1, "2024-01-01 11:00:00", "Email", "x"),
         (3, 2, "2024-01-01 10:00:00", "Email", "x"), (4, 3, "2024-01-01 10:00:00", "Display", "x"),
         (5, 4, "2024-01-02 10:00:00", "Display", "x"), (6, 4, "2024-01-02 11:00:00", "Email", "x")],
        "log_id long, user_id long, t string, channel string, campaign string",
    ).select("log_id", "user_id", F.to_timestamp("t").alias("timestamp"), "channel", "campaign")
    conversions = spark.createDataFrame(
        [(10, 1, "2024-01-01 12:00:00", "100.00"), (11, 2, "2024-01-01 12:00:00", "50.00"),
         (12, 4, "2024-01-02 12:00:00", "25.00")],
        "conversion_id long, user_id long, t string, revenue string",
    ).select("conversion_id", "user_id", F.to_timestamp("t").alias("converted_at"),
             F.col("revenue").cast("decimal(18,2)").alias("revenue"))
    line = visitor_timeline(touches, fold_copies(conversions), None)
    edges = {(r["from_state"], r["to_state"]): r["n"] for r in transitions(line).collect()}
    assert edges[("Email", CONVERSION)] == 3 and edges[(START, "Display")] == 3
    result = {r["channel"]: r for r in markov_attribution(line).collect()}
    assert result["Email"]["removal_effect"] == pytest.approx(1.0)
    assert result["Display"]["removal_effect"] == pytest.approx(2 / 3)
    assert sum(r["attributed_revenue"] for r in result.values()) == 175
