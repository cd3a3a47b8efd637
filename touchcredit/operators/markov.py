"""Data-driven attribution: removal effects in a first-order Markov model of journeys.

Each visitor's touch sequence is cut into paths at purchases: a path runs from
the touch after the previous conversion (or the first touch) to the last touch
at or before a conversion and ends in the conversion state; touches after the
visitor's last conversion form a path that ends in the null state. The revenue
credited is that of the distinct conversions with at least one touch at or
before them. Transitions are read off the visitors' time lines, where each row
knows the one before it.

The chain's size is fixed by the number of distinct channel values, not by the
data, so the absorbing-chain algebra (one linear solve per removed channel)
runs with numpy inside a single ``applyInPandas`` group. A channel's removal
effect is the relative drop in the probability of reaching conversion from the
start when the channel is removed (its incoming transitions go to null); the
credited revenue of all converting paths is split in proportion to removal effects.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions import round_half_up
from touchcredit.operators.skew import TOUCH
from touchcredit.operators.timeline import followed_conversions, with_last

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"
# State name of touches whose channel is missing; reported back as a null channel.
NO_CHANNEL = "(no channel)"

MARKOV_COLUMNS = ["channel", "removal_effect", "attributed_revenue", "pct_credit", "model"]

# The chain solver runs inside a task; ship this module's code with it, so the
# workers need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def transitions(line: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Counts of state transitions, (from_state, to_state, n), from the visitors' time line."""
    own = F.struct("kind", F.coalesce("channel", F.lit(NO_CHANNEL)).alias("state"))
    rows = with_last(line, own, heavy, own=False)
    before, state = F.col("latest"), F.coalesce("channel", F.lit(NO_CHANNEL))
    came = F.when(before["kind"] == TOUCH, before["state"])

    def edge(start: Column, end: Column) -> Column:
        return F.struct(start.alias("from_state"), end.alias("to_state"))

    # A touch is entered from the one before it, or from the start if a purchase or nothing came before.
    entered = F.when(F.col("kind") == TOUCH, edge(F.coalesce(came, F.lit(START)), state))
    bought = F.when((F.col("kind") != TOUCH) & came.isNotNull(), edge(came, F.lit(CONVERSION)))
    over = (F.col("kind") == TOUCH) & (F.col("touches_so_far") == F.col("touches_in_all")) & (F.col("conversions_so_far") == F.col("conversions_in_all"))
    edges = rows.select(F.explode(F.array_compact(F.array(entered, bought, F.when(over, edge(state, F.lit(NULL)))))).alias("edge"))
    return edges.groupBy("edge.from_state", "edge.to_state").agg(F.count(F.lit(1)).cast("long").alias("n"))


def _conversion_probability(states: list[str], prob: np.ndarray, removed: int | None) -> float:
    """P(reach conversion from start) in the chain over ``states`` (transient first, then absorbing)."""
    k = len(states) - 2
    q = prob[:k, :k].copy()
    r = prob[:k, k].copy()
    if removed is not None:
        q[:, removed] = 0.0
        q[removed, :] = 0.0
        r[removed] = 0.0
    try:
        x = np.linalg.solve(np.eye(k) - q, r)
    except np.linalg.LinAlgError:
        x = np.linalg.lstsq(np.eye(k) - q, r, rcond=None)[0]
    return float(x[states.index(START)])


def removal_effects(counts: pd.DataFrame) -> pd.DataFrame:
    """Removal effect per channel state from transition counts (one pandas frame, a few hundred rows)."""
    channels = sorted(set(counts["from_state"]).union(counts["to_state"]) - {START, CONVERSION, NULL})
    states = [START, *channels, CONVERSION, NULL]
    index = {s: i for i, s in enumerate(states)}
    m = np.zeros((len(states), len(states)))
    for f, t, n in counts[["from_state", "to_state", "n"]].itertuples(index=False):
        m[index[f], index[t]] += n
    totals = m.sum(axis=1, keepdims=True)
    prob = np.divide(m, totals, out=np.zeros_like(m), where=totals > 0)
    base = _conversion_probability(states, prob, None)
    effects = []
    for c in channels:
        without = _conversion_probability(states, prob, index[c])
        effects.append(0.0 if base <= 0 else max(0.0, 1.0 - without / base))
    return pd.DataFrame({"channel": channels, "removal_effect": effects})


def markov_attribution(line: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Per channel: removal effect, its share of all effects, and that share of converting paths' revenue."""
    effects = transitions(line, heavy).groupBy(F.lit(0).alias("chain")).applyInPandas(
        lambda pdf: removal_effects(pdf), "channel string, removal_effect double"
    )
    # Credited revenue: distinct conversions with at least one touch at or before them.
    revenue = followed_conversions(line).groupBy(F.lit(0).alias("chain")).agg(F.sum("revenue").cast("decimal(38,2)").alias("credited"))
    shares = effects.withColumn("chain", F.lit(0)).join(revenue, "chain", "left")
    total_effect = F.sum("removal_effect").over(Window.partitionBy())
    share = F.try_divide(F.col("removal_effect"), F.nullif(total_effect, F.lit(0.0)))
    return shares.select(
        F.when(F.col("channel") == NO_CHANNEL, F.lit(None).cast("string")).otherwise(F.col("channel")).alias("channel"),
        "removal_effect",
        round_half_up(F.col("credited") * share.cast("decimal(20,18)"), 2).cast("decimal(38,2)").alias("attributed_revenue"),
        F.round(share * 100, 2).alias("pct_credit"),
        F.lit("Markov").alias("model"),
    )
