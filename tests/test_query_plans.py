"""Test physical plan properties that affect query scalability."""

import re

import pytest

from airtally.catalog import discover_queries
from airtally.operators.messages import notification_facts, validate_messages
from airtally.sources.archive import read_messages
from tests.compare import get_query_plan

QUERIES = discover_queries()


def test_report_uses_column_pruning_and_partial_aggregation(spark, sample_data):
    plan = get_query_plan(QUERIES["daily_overview"](spark, sample_data))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "bussinessrst",
        "chargefee",
        "receivenotifytime",
        "requestid",
        "servicename",
    ]
    assert "partial_sum" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_filters_do_not_duplicate_json_parsing(spark, sample_data):
    messages_df = read_messages(spark, sample_data)
    for df in notification_facts(messages_df), validate_messages(messages_df).filter(
        "reason IS NOT NULL"
    ):
        main_parse, decimal_parse = re.findall(r".*from_json\(.*", get_query_plan(df))
        assert main_parse.count("from_json(") == decimal_parse.count("from_json(") == 1
        assert "RLIKE" in decimal_parse.partition("from_json(")[0]


def test_deduplication_does_not_shuffle_wide_rows_after_table_write(spark, sample_data):
    plan = get_query_plan(QUERIES["repeated_record_removal"](spark, sample_data))
    shuffle_column_counts = re.findall(r"Exchange\nInput \[(\d+)\]", plan)
    assert shuffle_column_counts and max(map(int, shuffle_column_counts)) <= 4


def test_daily_top_n_applies_limit_before_shuffle(spark, sample_data):
    plan = get_query_plan(QUERIES["slowest_recharges"](spark, sample_data))
    assert re.search(r"row_number\(\), 20, Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "latency_percentiles",
        "stage_transition_times",
        "denomination_mix",
        "peak_orders_in_flight",
    ],
)
def test_two_stage_aggregations_scan_archive_once(spark, sample_data, name):
    result_df = QUERIES[name](spark, sample_data)
    result_df.collect()
    final_plan = get_query_plan(result_df, "simple").partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*servicename", final_plan)) == 1
