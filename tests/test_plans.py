"""Physical plans: built-in operators only, filters and column pruning reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from crashlens import jobs

# Jobs that run Spark actions themselves (writes, streams, iterations, training)
# or decode archives in Python; the rest are single lazy plans.
ACTING = {
    "archive_units_scan", "archive_persons_scan", "archive_member_audit",
    "archive_schema_inference", "archive_incremental_merge", "clean_units_layer", "clean_persons_layer",
    "crash_report_run", "extract_report_run", "result_sink_roundtrip", "stream_units_dedup", "stream_make_casualties",
    "stream_female_licence_states", "stream_archive_ingest", "vin_crash_components",
    "fatality_risk_model", "injury_severity_model",
}
LAZY = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == "crashlens.jobs" and name not in ACTING
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_plans_use_built_in_operators_only(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin", "PythonUDF"):
        assert forbidden not in text, (name, forbidden)


def test_filters_reach_the_clean_layer_scan(spark, small):
    text = plan_text(jobs.male_fatalities(spark, small))
    assert "PushedFilters: [IsNotNull(PRSN_GNDR_ID), EqualTo(PRSN_GNDR_ID,MALE)]" in text


def test_only_needed_columns_are_read(spark, small):
    text = plan_text(jobs.casualty_make_band(spark, small))
    assert "ReadSchema: struct<VEH_MAKE_ID:string,TOT_INJRY_CNT:string,DEATH_CNT:string>" in text


def test_pairs_are_counted_after_aggregating_each_side(spark, small):
    text = plan_text(jobs.top_ethnicity_by_body_style(spark, small))
    join_at = text.index("SortMergeJoin") if "SortMergeJoin" in text else text.index("BroadcastHashJoin")
    # Both join inputs are per-crash aggregates, so aggregation appears below the join.
    assert text.count("HashAggregate") >= 4
    assert "Keys [2]: [CRASH_ID" in text[join_at:]


def test_top_lists_are_bounded_top_k(spark, small):
    text = plan_text(jobs.speeding_makes(spark, small))
    assert "TakeOrderedAndProject" in text
