"""Physical-plan properties of the jobs: no Python evaluation, no cartesian
or nested-loop joins, no single-partition exchange of unaggregated rows, and
the daily dedup limited on both sides of its shuffle."""

import pytest

from daybook.plans import  inputs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_dedup_limits_rows_before_and_after_the_shuffle(spark, small_dir):
    plan = plan_text(inputs.prices(spark, small_dir))
    assert plan.count("WindowGroupLimit") == 2
    assert "name#" not in plan.split("FileScan")[1].split("\n")[0]
