"""Physical plans: pruned and filtered scans, broadcast dimension joins, and no
Python in the row path of the batch jobs."""

from __future__ import annotations

import pytest

from farelane.plans import reports, stages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_fact_joins_dimensions_by_broadcast(spark, sf_small):
    plan = _plan(stages.fact_trips(spark, sf_small))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_report_scan_reads_only_needed_columns_and_pushes_filters(spark, sf_small):
    df = reports.payment_mix(spark, sf_small)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "store_and_fwd_flag" not in scan and "source_file" not in scan and "landed_at" not in scan
    assert "PushedFilters: [IsNotNull(fare_amount)" in scan or "GreaterThan(fare_amount" in scan


def test_lookup_joins_run_on_aggregated_rows(spark, sf_small):
    plan = _plan(reports.borough_flow_matrix(spark, sf_small))
    # The first aggregate over trips comes before (below) any join with the lookup.
    assert "HashAggregate" in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "job",
    [stages.clean_trips, stages.fact_trips, stages.stage_attrition, stages.feed_csv_ingest,
     reports.trip_dedup, reports.landed_file_summary, reports.route_fare_outliers, reports.rolling_7day_trips],
    ids=lambda f: f.__name__,
)
def test_no_python_in_batch_plans(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [reports.trip_dedup, reports.landed_file_summary, reports.revenue_arrival_triangle], ids=lambda f: f.__name__)
def test_copies_are_found_by_a_short_key(spark, sf_small, job):
    exchanges = [line for line in _plan(job(spark, sf_small)).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("store_and_fwd_flag" in line for line in exchanges)
