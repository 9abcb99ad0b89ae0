"""Test report business rules against manually calculated results."""

from datetime import datetime

from airtally.plans.latency import peak_orders_in_flight
from airtally.plans.reliability import (
    failure_rate_anomalies,
    province_outages,
    top_provinces_by_failures,
)
from airtally.plans.volume import daily_overview, province_daily_orders
from airtally.schema import Stage
from tests.builders import NOON, after_noon, record
from tests.compare import collect_sorted_rows


def failed_record(*args, **fields):
    return record(*args, bussinessrst="E1", **fields)


def test_daily_overview_counts_only_qualifying_orders(spark, data_folder):
    end_of_day = datetime(2024, 3, 1, 23, 59, 59, 900_000)
    included = [
        record(start=end_of_day, latency_ms=200, chargefee="16777217"),
        record(latency_ms=-500, chargefee="0.1"),
        record(latency_ms=-500, chargefee="0.1"),
        record(bussinessrst=None, chargefee="no number"),
    ]
    only_failures = [failed_record(start=after_noon(days=1))]
    excluded = [
        record(chargefee=None),
        failed_record(receivenotifytime=None),
        record(Stage.PAYMENT),
    ]
    assert collect_sorted_rows(
        daily_overview(spark, data_folder(included + only_failures + excluded))
    ) == [
        ("20240301", 4, 3, 16777217.2, -800, 0.75, -800 / 3),
        ("20240302", 1, 0, 0.0, 0, 0.0, None),
    ]


def test_unmatched_province_codes_are_grouped_under_empty_name(spark, data_folder):
    records = [record(provincecode=code) for code in ("010", "10", "999", None)]
    assert collect_sorted_rows(province_daily_orders(spark, data_folder(records))) == [
        ("20240301", "", 3, 3),
        ("20240301", "North", 1, 1),
    ]


def test_top_provinces_breaks_ties_by_name_ascending(spark, data_folder):
    records = [failed_record(Stage.REQUEST, provincecode=code) for code in "44321"]
    records += [record(Stage.REQUEST, provincecode=code) for code in "15"]
    data_dir = data_folder(records, provinces=["1 b", "2 B", "3 c", "4 z", "5 a"])
    assert collect_sorted_rows(top_provinces_by_failures(spark, data_dir)) == [
        ("20240301", 1, "z", 2, 2),
        ("20240301", 2, "B", 1, 1),
        ("20240301", 3, "b", 1, 2),
    ]


def test_outage_spans_midnight_but_splits_on_empty_hour(spark, data_folder):
    records = [
        failed_record(start=after_noon(hours=hours))
        for hours in (11, 11, 12, 12, 14, 14, 15)
    ]
    assert collect_sorted_rows(province_outages(spark, data_folder(records))) == [
        ("North", "2024030123", "2024030200", 2, 4, 4),
        ("North", "2024030202", "2024030202", 1, 2, 2),
    ]


def test_anomaly_score_is_exactly_zero_at_baseline(spark, data_folder):
    records = [
        row
        for start in (NOON, after_noon(hours=168), after_noon(hours=337))
        for row in [failed_record(start=start)] + 48 * [record(start=start)]
    ]
    scores = [
        row[-1]
        for row in collect_sorted_rows(
            failure_rate_anomalies(spark, data_folder(records))
        )
    ]
    assert scores == [None, 0.0, None]


def test_in_flight_interval_excludes_end_time(spark, data_folder):
    records = [
        record(start=after_noon(hours=-1), latency_ms=2 * 3_600_000),
        record(start=NOON, latency_ms=1000),
        record(start=after_noon(seconds=1), latency_ms=1000),
        record(start=after_noon(seconds=1), latency_ms=0),
    ]
    assert collect_sorted_rows(peak_orders_in_flight(spark, data_folder(records))) == [
        ("2024030111", 1, 1, after_noon(hours=-1)),
        ("2024030112", 2, 2, NOON),
    ]
