"""Plan checks: transforms stay in the JVM, scans are pruned, shuffles are few."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from stratus.plans import archive_reports, forecast_reports, producer_reports, topic_reports

NETWORK = {"fetch_current_conditions", "fetch_hourly_forecast"}


def batch_jobs():
    for module in (archive_reports, topic_reports, producer_reports, forecast_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and not name.endswith("_of") and name not in NETWORK):
                yield name, fn


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


JOBS = dict(batch_jobs())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_transforms(spark, small_dir, name):
    plan = formatted(JOBS[name](spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, f"{name} runs Python: {marker}"


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_range_shuffle_below_aggregates(spark, small_dir):
    for name in ("city_summary", "daily_to_city_rollup", "hourly_city_rollup", "revision_report"):
        plan = _physical(JOBS[name](spark, small_dir))
        assert "rangepartitioning" not in plan.lower(), name


def keyed_shuffles(plan: str) -> int:
    """Exchanges that move rows by key (round-robin spreading is not one)."""
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", plan))


def test_shuffle_counts(spark, small_dir):
    expected = {"distinct_observations": 1, "city_summary": 2, "parse_observations": 0,
                "observation_points": 0, "forecast_rows": 0, "normalize_current": 0,
                "merged_points": 1, "latest_forecast_per_hour": 1, "batch_counts": 1}
    for name, n in expected.items():
        plan = _physical(JOBS[name](spark, small_dir))
        assert keyed_shuffles(plan) == n, (name, plan)


def test_scans_are_pruned_and_filtered(spark, small_dir):
    plan = formatted(JOBS["daily_coverage"](spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) == 3 for s in schemas)
    assert "IsNotNull(datetime)" in plan
    plan = formatted(JOBS["null_time_rows"](spark, small_dir))
    assert "PushedFilters: [IsNull(datetime)]" in plan
    plan = formatted(JOBS["parse_observations"](spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert [set(s.split(",")) for s in schemas] == [{"partition:int", "offset:bigint", "value:binary"}]
