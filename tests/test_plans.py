"""Physical plans: everything stays in the JVM, nothing pairs rows blindly, filters reach the scans."""

import contextlib
import inspect
import io

import pytest

from peerlab.plans import jobs

JOBS = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cross_products(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in text]


def test_date_range_reaches_the_scan(spark, data_dir):
    text = plan(jobs.frequent_leavers(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-11-29), LessThanOrEqual(date,2024-12-28)" in text


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan(jobs.top_xp_peer(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<id:bigint,peer:string>" in text
    assert "ReadSchema: struct<check_id:bigint,xp_amount:int>" in text


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    text = plan(jobs.xp_leaderboard(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text
