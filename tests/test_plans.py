"""Physical plans: built-in queries stay in the JVM and avoid all-pairs joins."""

import os

import pytest

from tideline.plans.catalog import QUERIES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")
PAIRS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

PYTHON_QUERIES = {"udf_map", "udtf_flat_map", "map_with_setup", "custom_reduce", "custom_aggregate",
                  "ordered_process", "custom_sink"}
PLAN_QUERIES = sorted(n for n in QUERIES if n not in PYTHON_QUERIES)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_and_no_all_pairs(spark, data_root, name):
    plan = _plan(QUERIES[name](spark, os.path.join(data_root, "sf0.001")))
    for node in PYTHON_NODES + PAIRS_NODES:
        assert node not in plan, f"{name} plans {node}"


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = QUERIES["filter_equals"](spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    counts = QUERIES["next_viewed"](spark, os.path.join(data_root, "sf0.001"))
    assert "ReadSchema: struct<seq:bigint,user_id:bigint,product_id:bigint,behavior:string,timestamp:bigint>" in _plan(counts)


def test_top_n_limits_each_task_before_the_shuffle(spark, data_root):
    df = QUERIES["window_top_n"](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_ranking_adds_up_views_once(spark, data_root):
    # Views are added up per pane, in each task and then over all; their windows need no further aggregate.
    plan = _plan(QUERIES["window_top_n"](spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("HashAggregate") == 2


def test_products_are_ranked_before_stretches_become_windows(spark, data_root):
    plan = _plan(QUERIES["top_n_report"](spark, os.path.join(data_root, "sf0.001")))
    # Plans are printed from the last step to the first.
    assert "WindowGroupLimit [window_end" in plan.partition("Generate explode(sequence(")[2]


def test_session_join_shuffles_the_table_once(spark, data_root):
    df = QUERIES["session_join"](spark, os.path.join(data_root, "sf0.01"))
    df.toArrow()
    assert "ReusedExchange" in _plan(df)
