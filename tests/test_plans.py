"""Plan shape: dimensions broadcast, no Python UDF on the hot paths, filters pushed down."""

import pytest

from gridcast.plans import expected_sql, jobs
from tests.support import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_totals_broadcast_the_mappings_and_stay_in_the_jvm(spark):
    plan = _plan(jobs.substation_actual_totals(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feature_table_has_no_python_and_windowed_jobs_push_time_filters(spark):
    d = data_dir("sf0.001")
    plan = _plan(jobs.best_feature_per_substation(spark, d))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan or "GreaterThanOrEqual(ts" in plan


JOBS = sorted(n.lower() for n in dir(expected_sql) if n.isupper() and callable(getattr(jobs, n.lower(), None)))


@pytest.mark.parametrize("name", JOBS)
def test_no_job_pairs_everything_or_runs_python_per_row(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"
