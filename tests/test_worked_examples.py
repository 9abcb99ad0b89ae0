"""Edge-case tests for each query, with hand-computed expected results. All data is synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from airtally.catalog import discover_queries
from airtally.schema import Stage
from tests.builders import NOON, after_noon, compact, line, message, record
from tests.compare import approx_row, collect_sorted_rows

CREATION, PAY_REQUEST, PAYMENT, REQUEST, NOTIFICATION = Stage
DAY = "20240301"
HOUR = "2024030112"
NEXT_DAY = "20240302"


@pytest.fixture
def run(spark, data_folder):
    """Return a function that runs a named query on the given data and collects sorted rows."""
    queries = discover_queries()
    return lambda query_name, *records, **tables: collect_sorted_rows(
        queries[query_name](spark, data_folder(records, **tables))
    )


def failed_record(*args, **fields):
    return record(*args, **{"bussinessrst": "E1", **fields})


def test_reports_aggregate_notifications_within_one_hour(run):
    notifications = [
        ("280", "1000", "20170412030020010", "20170412030039893"),
        ("200", "10500", "20170412030008471", "20170412030043760"),
        ("250", "2000", "20170412030033401", "20170412030046608"),
        ("270", "5000", "20170412030056110", "20170412030111313"),
        ("250", "5000", "20170412030035730", "20170412030112050"),
    ]
    fields = ("provincecode", "chargefee", "requestid", "receivenotifytime")
    records = [record(**dict(zip(fields, values))) for values in notifications]
    provinces = ["200 广东", "250 江苏", "270 湖北", "280 四川"]

    def run_report(query_name):
        return run(query_name, *records, provinces=provinces)

    assert [row[-1] for row in run_report("slowest_recharges")] == [
        36320,
        35289,
        19883,
        15203,
        13207,
    ]
    assert run_report("daily_overview") == [
        ("20170412", 5, 5, 23500.0, 119902, 1.0, 23980.4)
    ]
    assert [row[2] for row in run_report("top_provinces_by_orders")] == [
        "江苏",
        "四川",
        "广东",
        "湖北",
    ]
    assert ("2017041203", "江苏", 2, 7000.0) in run_report("province_hourly_amounts")


def test_paid_not_delivered_reports_furthest_stage_and_first_payment(run):
    payments = [
        record(PAYMENT, orderid=order_id, shouldfee="9.5") for order_id in "abcde"
    ]
    assert run(
        "paid_not_delivered",
        failed_record(PAYMENT, orderid="a", shouldfee="1"),
        record(PAYMENT, orderid="d", shouldfee="1e3"),
        *payments,
        failed_record(REQUEST, orderid="b"),
        failed_record(REQUEST, orderid="c"),
        record(REQUEST, orderid="c"),
        failed_record(orderid="d"),
        record(orderid="e", requestid="no time"),
    ) == [
        ("a", "phone-1", 9.5, "not_requested"),
        ("b", "phone-1", 9.5, "request_failed"),
        ("c", "phone-1", 9.5, "no_answer"),
        ("d", "phone-1", None, "delivery_failed"),
    ]


def test_delivered_not_paid_reports_missing_and_failed_payments(run):
    assert run(
        "delivered_not_paid",
        record(orderid="a", chargefee="free", provincecode="999"),
        record(orderid="a"),
        *(record(orderid=order_id) for order_id in ("b", "c", "")),
        failed_record(PAYMENT, orderid="b"),
        record(PAYMENT, after_noon(days=9), orderid="c"),
    ) == [
        ("a", "phone-1", "", None, "payment_missing"),
        ("b", "phone-1", "North", 1000.0, "payment_failed"),
    ]


def test_double_deliveries_require_distinct_timestamps(run):
    later_deliveries = [record(latency_ms=2001, chargefee=fee) for fee in ("3", "7.25")]
    assert run(
        "double_deliveries", record(), *later_deliveries, *2 * [record(orderid="once")]
    ) == [("order-1", 2, after_noon(seconds=2), after_noon(seconds=2.001), 7.25)]


def test_fees_are_compared_as_numbers(run):
    assert run(
        "fee_mismatches",
        record(PAYMENT, chargefee="001000.00"),
        record(),
        *(record(PAYMENT, orderid="b", chargefee=fee) for fee in ("0.3", "0.2")),
        record(orderid="b", chargefee="0.1"),
        failed_record(orderid="b", chargefee="0.3"),
    ) == [("b", 0.3, 0.1, -0.2)]


def test_settlement_counts_each_order_once_on_payment_date(run):
    last_second = after_noon(hours=12, seconds=-1)
    assert run(
        "gateway_settlement",
        record(PAYMENT, shouldfee="none"),
        record(PAYMENT, last_second, shouldfee="999.9"),
        record(PAYMENT, shouldfee="1"),
        record(PAYMENT, last_second, orderid="b", shouldfee="1001", gateway_id=""),
    ) == [(NEXT_DAY, "", "", 2, 2000.0, 2000.9, -0.9)]


def test_order_lifecycle_reports_for_two_orders(run):
    records = [
        record(CREATION, latency_ms=0),
        record(PAY_REQUEST, latency_ms=10),
        failed_record(PAY_REQUEST, latency_ms=10),
        record(NOTIFICATION, logouttime="no time"),
        record(CREATION, latency_ms=50, orderid="b"),
        failed_record(PAY_REQUEST, latency_ms=20, orderid="b"),
    ]
    timestamps = (NOON, NOON, after_noon(milliseconds=10), None, None, None)
    assert run("order_timeline", *records)[1] == ("order-1", *timestamps, 5, 2, True)
    assert [row[2:] for row in run("order_funnel", *records)] == [
        (2, 2, 2, 1.0),
        (2, 1, 1, 0.5),
        (0, 0, 0, 0.0),
        (0, 0, 0, 0.0),
        (1, 1, 0, 0.0),
    ]
    assert run("order_path_variants", *records) == [
        ("1+ 2- 2+", 1, 0.5, "order-1"),
        ("2- 1+", 1, 0.5, "b"),
    ]
    assert run("stage_transition_times", *records) == [(DAY, 1, 2, 1, -10.0, -30, 10)]


def test_slowest_recharges_top_twenty_breaks_ties_by_record_id(run):
    records = [record(record_id=n, latency_ms=5) for n in (*range(22), 0)]
    rows = run("slowest_recharges", *records, record(record_id=99, latency_ms=6))
    assert [row[1:3] for row in rows] == list(enumerate([99, *range(19)], start=1))


def test_consumer_lag_at_partition_offset_boundaries(run):
    messages = [message(None, after_noon(minutes=-n), msg_offset=n) for n in (5, 9)]
    offsets = [(f"at {n:02}", "topup-log-0", n) for n in (4, 9, 10, 11)] + [
        ("z", "gone-0", 0)
    ]
    assert [
        row[3:] for row in run("consumer_lag", messages=messages, offsets=offsets)
    ] == [
        (4, 2, after_noon(minutes=-9), "before_oldest"),
        (9, 1, after_noon(minutes=-9), "ok"),
        (10, 0, None, "ok"),
        (11, 0, None, "past_newest"),
        (None, 2, after_noon(minutes=-9), "untracked"),
    ]


def test_counter_expires_exactly_two_days_after_last_write(run):
    send_times = [NOON, after_noon(hours=48), after_noon(hours=96, microseconds=1)]
    rows = run("counter_expiry", messages=[message(line(), ts) for ts in send_times])
    assert rows[:2] == [
        (DAY, NOON, after_noon(hours=96), False, 2, 2, 2000.0, 4000),
        (
            DAY,
            send_times[2],
            after_noon(hours=144, microseconds=1),
            True,
            1,
            1,
            1000.0,
            2000,
        ),
    ]


def test_offset_gaps_do_not_count_toward_rate_limit(run):
    messages = [message(None, msg_offset=3 * n) for n in range(501)]
    assert run("stream_rate_limit", messages=messages) == [
        (0, "topup-log", 0, 0, 1498, 500),
        (1, "topup-log", 0, 1500, 1501, 1),
    ]


def test_messages_count_as_late_from_end_of_hourly_window(run):
    send_times = [
        after_noon(hours=hours, microseconds=delta_us)
        for hours in (1, 49)
        for delta_us in (-1, 0)
    ]
    assert run(
        "stream_late_data", messages=[message(line(), ts) for ts in send_times]
    ) == [(HOUR, 4, 4, 4000.0, 3, 1, 49 * 3_600_000)]


def test_rollup_distinguishes_unknown_province_from_grand_total(run):
    unknown_province_record = failed_record(
        REQUEST, after_noon(minutes=1), provincecode=""
    )
    rows = run("request_rollup", record(REQUEST), unknown_province_record)
    assert len(rows) == 3 + 3 + 3 + 4
    assert rows[:3] == [
        ("all", "", False, "", 1, 0, 0.0, 0),
        ("all", "", False, "North", 1, 1, 1000.0, 2000),
        ("all", "", True, "*", 2, 1, 1000.0, 2000),
    ]


def test_running_totals_fill_idle_minutes_and_reset_at_midnight(run):
    rows = run(
        "minute_running_totals", record(), failed_record(start=after_noon(hours=12))
    )
    assert len(rows) == 2 * 1440
    assert [rows[minute][1:] for minute in (719, 720, 1439, 1440)] == [
        (0, 0.0, 0, 0.0),
        (1, 1000.0, 1, 1000.0),
        (0, 0.0, 1, 1000.0),
        (1, 0.0, 1, 0.0),
    ]


def test_day_over_day_handles_leap_day(run):
    earlier_records = [
        record(start=after_noon(days=-7), chargefee="7"),
        failed_record(start=after_noon(days=-1)),
    ]
    rows = run(
        "province_day_over_day", *earlier_records, record(), record(provincecode="020")
    )
    assert rows[1:3] == [
        ("20240229", "North", 0.0, None, None, None, None),
        (DAY, "North", 1000.0, 0.0, 7.0, None, 0.5),
    ]


def test_request_notification_gap_counts_failed_notifications(run):
    records = [
        record(REQUEST),
        failed_record(REQUEST),
        failed_record(),
        failed_record(),
    ]
    assert run("request_notification_gap", *records) == [
        (DAY, "North", 1, 1000.0, 2, 0.0, -1)
    ]


def test_subscribers_are_deduplicated_across_channels(run):
    records = [
        record(channelcode="web"),
        failed_record(),
        record(phoneno="", gateway_id=""),
    ]
    assert run("channel_gateway_totals", *records)[:3] == [
        ("all", "*", "*", 3, 2, 2000.0, 1),
        ("both", "", "", 2, 1, 1000.0, 1),
        ("both", "web", "", 1, 1, 1000.0, 1),
    ]


def test_denominations_are_grouped_and_ordered_numerically(run):
    records = (record(chargefee=fee) for fee in ("10", " 10.00 ", "9", "-1"))
    assert run("denomination_mix", *records) == [
        ("North", Decimal(-1), 1, 0.25, 0.25),
        ("North", Decimal(9), 1, 0.25, 0.5),
        ("North", Decimal(10), 2, 0.5, 1.0),
    ]


def test_rolling_success_rate_uses_24_hour_range_window(run):
    records = [
        *3 * [failed_record()],
        record(start=after_noon(hours=23)),
        record(start=after_noon(hours=24)),
    ]
    assert [row[2:] for row in run("rolling_success_rate", *records)] == [
        (3, 3, 0, 0.0),
        (1, 4, 1, 0.25),
        (1, 2, 2, 1.0),
    ]


def test_failure_code_breakdown_reports_most_frequent_message(run):
    records = [failed_record(retmsg=text) for text in ("b", "a", None, None)] + [
        failed_record(bussinessrst=None)
    ]
    assert run("failure_code_breakdown", *records, record()) == [
        (NOTIFICATION.service, "", 1, 0.2, None),
        (NOTIFICATION.service, "E1", 4, 0.8, "a"),
    ]


def test_failure_patterns_require_one_percent_minimum_support(run):
    def get_patterns(num_other_failures):
        records = [
            failed_record(channelcode="web"),
            *num_other_failures * [failed_record()],
            *(num_other_failures + 1) * [record()],
        ]
        return run("failure_patterns", *records)

    assert get_patterns(99) == [
        ("", "web", "", "", 1, 1, 2.0),
        ("010", "", "", "", 200, 100, 1.0),
        ("010", "web", "", "", 1, 1, 2.0),
    ]
    assert len(get_patterns(100)) == 1


def test_interface_errors_are_not_counted_as_business_errors(run):
    request_fields = {"startreqtime": compact(after_noon(seconds=1))}
    assert run(
        "server_interface_health",
        failed_record(REQUEST, latency_ms=0, **request_fields),
        failed_record(REQUEST, latency_ms=4000, interfacrst="0000", **request_fields),
        record(REQUEST),
    ) == [(HOUR, "", 2, 1, 1, 1000.0, 3000)]


def test_subscriber_rank_ties_and_retention_cohorts(run):
    records = [
        record(phoneno="a"),
        record(phoneno="a", start=after_noon(days=2)),
        record(phoneno="b", chargefee="2000"),
        record(phoneno="c", chargefee="1999.99"),
        record(phoneno=""),
    ]
    assert run("subscriber_summary", *records) == [
        ("a", 2, 2000.0, NOON, after_noon(days=2), 2, 1),
        ("b", 1, 2000.0, NOON, NOON, 1, 1),
        ("c", 1, 1999.99, NOON, NOON, 1, 3),
    ]
    cohorts = run("subscriber_retention", *records)
    assert cohorts == [(DAY, 0, 3, 3, 1.0), approx_row((DAY, 2, 1, 3, 1 / 3))]


def test_field_quality_profile_distinguishes_null_from_empty_string(run):
    records = (record(retmsg=text) for text in (None, "", "𝒜𝒜", "a", "A", "a"))
    stats_by_field = {row[1]: row[2:] for row in run("field_quality_profile", *records)}
    assert len(stats_by_field) == 26
    assert (stats_by_field["retmsg"], stats_by_field["sysid"]) == (
        (6, 1, 1, 4, 2),
        (6, 6, 0, 0, None),
    )


def test_whitespace_padded_province_code_is_unknown(run):
    records = [record(), record(provincecode=" 010", requestid="x", orderid="")]
    records += [
        record(provincecode=None),
        record(provincecode="", start=after_noon(days=1)),
    ]
    assert run("unknown_province_codes", *records) == [
        ("", 2, 1, DAY, NEXT_DAY, 0.5),
        (" 010", 1, 0, None, None, 0.25),
    ]


def test_clock_skew_is_reported_only_for_negative_latency(run):
    records = [record(serverip="slow", latency_ms=ms) for ms in (-1, -45_000, 5)]
    assert run(
        "server_clock_skew", *records, record(serverip="exact", latency_ms=0)
    ) == [(HOUR, "slow", 3, 2, 45_000)]


def test_load_delays_count_calendar_days(run):
    load_times = [
        NOON,
        datetime(2024, 3, 1, 23, 59),
        datetime(2024, 3, 2),
        after_noon(days=9),
    ]
    rows = run("load_delay_profile", *(record(loaded_at=ts) for ts in load_times))
    assert [row[1:] for row in rows] == [(0, 2, 0.5), (1, 1, 0.75), (9, 1, 1.0)]


def test_deduplication_distinguishes_reloads_from_duplicate_log_entries(run):
    record_ids_by_order = {
        "a": (1, 1, 1),
        "b": (2, 3),
        "c": (4, 5, 5),
        "d": (6, 7, 8, 8),
    }
    records = [
        record(record_id=n, orderid=order_id)
        for order_id in record_ids_by_order
        for n in record_ids_by_order[order_id]
    ]
    records += [record(record_id=9, orderid="d", retmsg="")]
    counts = [row[2:] for row in run("repeated_record_removal", *records)]
    assert counts == [(3, 1), (2, 2), (3, 2), (4, 3), (1, 1)]


def test_undelivered_balance_carries_payments_until_delivery(run):
    assert run(
        "undelivered_balance_job",
        *(record(PAYMENT, orderid=fee, shouldfee=fee) for fee in ("0.1", "0.2", "5")),
        record(PAYMENT, after_noon(minutes=1), orderid="5", shouldfee="50"),
        record(orderid="5", start=after_noon(days=-3)),
        record(orderid="0.1", start=after_noon(days=1)),
    ) == [
        ("North", DAY, 0.0, 5.3, 5.0, 0.3, 2),
        ("North", NEXT_DAY, 0.3, 0.0, 0.1, 0.2, 1),
    ]


def test_quarantine_recovery_requires_consistent_values_within_order(run):
    log_lines = [
        line(requestid="x", receivenotifytime="x", chargefee="x"),
        line(orderid="b", chargefee="x"),
        line(orderid="", requestid="x", bussinessrst="E1"),
        *(line(PAYMENT, chargefee=fee) for fee in ("5", "5.00")),
        *(line(CREATION, orderid="b", chargefee=fee) for fee in ("5", "6")),
        line(CREATION, orderid=""),
    ]
    rows = run("quarantine_recovery_job", lines=[("a.log", text) for text in log_lines])
    assert [row[3:] for row in rows] == [
        (NOON, after_noon(seconds=2), 5.0, True),
        (NOON, after_noon(seconds=2), None, False),
        (None, after_noon(seconds=2), 0.0, False),
    ]
