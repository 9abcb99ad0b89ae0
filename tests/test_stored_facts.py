"""Test that reports on stored facts match the archive results and use partition pruning."""

import re

import pytest

from airtally.catalog import discover_queries
from airtally.jobs.ingest import recharge_facts
from airtally.plans.volume import daily_overview, province_daily_requests
from tests.builders import record, write_data_folder
from tests.compare import assert_results_equal, get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def stored_facts(spark, awkward_data, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("stored"))
    recharge_facts(spark, awkward_data, output_dir)
    return output_dir


@pytest.mark.parametrize(
    "name",
    [
        "daily_overview",
        "dashboard_table_export",
        "minute_running_totals",
        "province_hourly_failures",
        "request_notification_gap",
        "request_rollup",
        "top_provinces_by_failures",
    ],
)
def test_report_from_stored_facts_matches_archive(
    spark, awkward_data, stored_facts, name
):
    report = discover_queries()[name]
    archive_result = report(spark, awkward_data).toArrow()
    assert archive_result.num_rows
    assert_results_equal(report(spark, stored_facts), archive_result)


def test_prunes_partitions_by_stage_and_day(spark, stored_facts):
    plan = get_query_plan(
        province_daily_requests(spark, stored_facts).filter("day = '20240301'")
    )
    (partition_filters,) = re.findall(r"PartitionFilters: (.*)", plan)
    assert "sendRechargeReq" in partition_filters and "20240301" in partition_filters
    assert "Join" not in plan


def test_archive_takes_precedence_over_stale_facts(spark, data_folder, tmp_path):
    data_dir = data_folder([record(), record()])
    recharge_facts(spark, write_data_folder(tmp_path / "older", [record()]), data_dir)
    assert collect_sorted_rows(
        daily_overview(spark, data_dir).select("total_orders")
    ) == [(2,)]
