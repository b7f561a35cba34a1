"""Plan shape: every job stays in native expressions (no Python UDF), and
reports aggregate the fact before joining dimensions."""

from __future__ import annotations

import contextlib
import io

import pytest

from racelake.operators import reports
from racelake.operators.star import build_star
from racelake.plans import jobs
from racelake.sources.tables import read_countries


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "parse_results",
        "clean_results",
        "rejected_results",
        "view_distance_top_countries",
        "view_duration_top_distance",
        "audit_integrity_report",
        "histogram_speed",
        "approx_distinct_athletes",
        "landing_manifest",
        "landing_header_check",
        "athlete_results_history",
        "event_course_records",
    ],
)
def test_no_python_udf_in_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


def test_report_aggregates_fact_before_join(spark, sf001):
    # The view job returns its stored copy, so check the plan that builds it.
    star = build_star(spark, jobs.clean_results(spark, sf001), read_countries(spark, sf001))
    plan = _plan(reports.view_distance_top_countries(star))
    assert "partial_count" in plan or "partial_sum" in plan
    assert "BroadcastHashJoin" in plan


def test_course_records_broadcast_the_records(spark, sf001):
    from racelake.operators import reports

    # The job returns its stored copy, so check the plan that builds it.
    plan = _plan(reports.event_course_records(jobs.clean_results(spark, sf001)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "Window" not in plan


def test_athlete_history_aggregates_by_hash(spark, sf001):
    from racelake.operators import reports

    plan = _plan(reports.athlete_results_history(jobs.clean_results(spark, sf001)))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
