"""Plan shapes: native expressions only, no all-pairs joins, pruned scans, and
per-partition group limits before the top-k shuffle."""

from __future__ import annotations

import pytest

from loglayers.operators import reports
from loglayers.plans import jobs
from loglayers.sources.tables import load_table
from tests.conftest import tables_dir

BATCH_JOBS = [
    "parse_access_lines",
    "strict_referrer_cleansing",
    "per_device_hourly",
    "across_devices_hourly",
    "chronological_across_devices",
    "hourly_method_counts",
    "hourly_status_classes",
    "hourly_bytes_served",
    "referrer_presence_hourly",
    "daily_distinct_clients",
    "agent_token_daily",
    "client_daily_activity",
    "subnet_daily_traffic",
    "error_prone_paths",
    "dense_hourly_series",
    "top_paths_per_day",
    "top_clients_per_hour",
    "busiest_hour_per_client",
    "new_clients_per_day",
    "client_traffic_spikes",
    "client_sessions",
    "drop_reshipped_lines",
    "file_manifest_check",
    "late_line_report",
    "utc_hourly_report",
    "deduped_per_device_hourly",
    "report_diff",
    "approx_clients_per_hour",
    "approx_top_paths",
    "approx_size_quantiles",
    "sampled_method_counts",
    "hourly_traffic_anomalies",
    "zone_mismatch_lines",
    "referrer_hosts_daily",
    "server_health_hourly",
    "visit_landing_pages",
    "client_retention_weekly",
    "request_latency_hourly",
    "route_latency_regressions",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_rows_and_no_all_pairs_joins(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


@pytest.mark.parametrize("name", ["top_paths_per_day", "top_clients_per_hour"])
def test_top_k_limits_groups_before_the_shuffle(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_reports_read_only_the_columns_they_use(spark):
    cleansed = load_table(spark, tables_dir("sf0.001"), "cleansed_rows")
    plan = _plan(reports.per_device_counts(cleansed))
    assert "ReadSchema: struct<ip:string,datetime:string,method:string>" in plan


def test_filters_reach_the_scan(spark):
    plan = _plan(jobs.error_prone_paths(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(request)]" in plan


@pytest.mark.parametrize(
    "name", ["parse_access_lines", "late_line_report", "utc_hourly_report", "zone_mismatch_lines", "drop_reshipped_lines"]
)
def test_each_line_is_split_once(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert plan.count("from_csv") <= 1
