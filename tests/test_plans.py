"""Shape of the physical plans: what must hold for the jobs to scale."""

import pytest

from touchcredit.plans.workload import Workload


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    """Plan as at scale: no side is small enough to broadcast unless the code says so."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_journey_join_is_keyed_and_python_free(spark, data_dir, no_broadcast):
    plan = _plan(Workload(spark, f"{data_dir}/sf0.001").journeys)
    assert "SortMergeJoin [user_id" in plan and "slice" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


@pytest.mark.parametrize("name", ["models", "models_per_conversion", "channel_revenue", "followed", "dated_credit"])
def test_sums_pair_no_touches_with_conversions(spark, data_dir, name):
    plan = _plan(getattr(Workload(spark, f"{data_dir}/sf0.001"), name))
    assert "Union" in plan and "Window" in plan
    for bad in ("Join", "Expand", "PythonEval", "count(distinct"):
        assert bad not in plan


def test_touches_are_not_reshuffled_for_the_join(spark, data_dir, no_broadcast):
    plan = _plan(Workload(spark, f"{data_dir}/sf0.001").journeys)
    touch_side = plan.split("SortMergeJoin", 1)[1].split("Exchange hashpartitioning(user_id", 1)[0]
    assert "Window [" in touch_side


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(Workload(spark, f"{data_dir}/sf0.001").conversions)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Completed)]" in plan
    assert "order_ref" not in plan.split("ReadSchema:", 1)[1]


def test_dedupe_aggregates_before_the_shuffle(spark, data_dir):
    plan = _plan(Workload(spark, f"{data_dir}/sf0.001").touchpoints)
    assert "partial_min(struct(log_id" in plan
