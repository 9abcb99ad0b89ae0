"""Check sketch error bounds and sampling guarantees against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from airtally.plans.clients import approx_heavy_clients
from airtally.plans.latency import approx_latency_quantiles
from airtally.plans.revenue import order_audit_sample
from airtally.plans.subscribers import approx_rolling_subscribers
from airtally.schema import Stage
from airtally.streaming.provinces import stream_approx_subscribers
from tests.builders import after_noon, to_log_line, message, record, write_data_folder
from tests.compare import expected_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Build a dataset with high enough cardinality to force every sketch to approximate."""
    records = [
        record(
            start=after_noon(days=(0, 0, 0, 6, 7)[i % 5]),
            latency_ms=i * 7919 % 100_003,
            phoneno=f"phone-{i % 41_003}",
            clientip={0: "at-threshold", 1: "heavy", 2: "heavy"}.get(i % 200, str(i)),
        )
        for i in range(60_000)
    ]
    messages = [
        message(to_log_line(row), after_noon(seconds=i))
        for i, row in enumerate(records)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("crowded"), records, messages=messages
    )


@pytest.fixture(params=["sample_data", "awkward_data", "crowded_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_estimates(estimated, exact, keys):
    assert [row[:keys] for row in estimated] == [row[:keys] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[keys:] == pytest.approx(exact_row[keys:], rel=0.05, abs=2)


def test_rolling_subscribers(spark, data):
    exact = expected_rows(
        """WITH seen AS (
               SELECT DISTINCT day, start_ts::DATE AS date, province, phoneno
               FROM topups WHERE phoneno <> ''
           )
           SELECT today.day, today.province,
               count(*) FILTER (seen.day = today.day), count(DISTINCT phoneno)
           FROM (SELECT DISTINCT day, date, province FROM seen) AS today
           JOIN seen ON seen.province = today.province AND today.date - seen.date BETWEEN 0 AND 6
           GROUP BY ALL""",
        data,
    )
    assert_estimates(
        collect_sorted_rows(approx_rolling_subscribers(spark, data)), exact, keys=2
    )


def test_live_subscribers(spark, data):
    exact = expected_rows(
        """SELECT day, province, count(*), count(DISTINCT phoneno)
           FROM live_notifications WHERE is_success AND phoneno <> '' GROUP BY ALL""",
        data,
    )
    assert_estimates(
        collect_sorted_rows(stream_approx_subscribers(spark, data)), exact, keys=3
    )


def test_latency_quantiles(spark, data):
    exact = expected_rows(
        """SELECT day, coalesce(gateway_id, ''), count(*), list(latency_ms ORDER BY latency_ms)
           FROM topups GROUP BY ALL""",
        data,
    )
    estimated = collect_sorted_rows(approx_latency_quantiles(spark, data))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (_, _, count, *quantiles), (*_, latencies) in zip(estimated, exact):
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(
                bisect_left(latencies, value) + 1, bisect_right(latencies, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_heavy_clients(spark, data):
    counts_sql = "SELECT clientip, count(*) FROM recharge_records WHERE clientip <> '' GROUP BY 1"
    exact = dict(expected_rows(counts_sql, data))
    total = sum(exact.values())
    estimated = collect_sorted_rows(approx_heavy_clients(spark, data))
    heavy_hitters = {client for client, count in exact.items() if 200 * count >= total}
    assert heavy_hitters and heavy_hitters <= {client for client, _, _ in estimated}
    for client, count, total_records in estimated:
        assert total_records == total
        assert exact[client] >= 0.004 * total
        assert abs(count - exact[client]) <= math.ceil(0.001 * total)


def test_audit_sample_fills_every_stratum(spark, sample_data):
    orders = expected_rows(
        """SELECT order_id, province, is_success, count(*) OVER (PARTITION BY province, is_success)
           FROM (
               SELECT DISTINCT ON (order_id) * FROM order_records
               WHERE stage_no = 5 ORDER BY record_id DESC
           )""",
        sample_data,
    )
    sample = collect_sorted_rows(order_audit_sample(spark, sample_data))
    sample_sizes = Counter(row[1:4] for row in set(sample))
    assert {row[:4] for row in sample} <= set(orders)
    assert sample_sizes == {row[1:]: min(row[3], 20) for row in orders}
    assert all(row[4] == row[3] / sample_sizes[row[1:4]] for row in sample)


def test_audit_sample_is_deterministic_for_given_seed(spark, data_folder, tmp_path):
    records = [
        record(stage, orderid=f"order-{i}", record_id=10 * i + stage.number)
        for i in range(200)
        for stage in (Stage.CREATION, Stage.NOTIFICATION)
    ]
    sample = collect_sorted_rows(
        order_audit_sample(spark, data_folder(records), str(tmp_path))
    )
    audit_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "audit")).select("orderid")
    )
    assert audit_rows == sorted(2 * [row[:1] for row in sample])

    reordered_dir = data_folder(records[::-1] + records[:50])
    assert collect_sorted_rows(order_audit_sample(spark, reordered_dir)) == sample
    assert (
        collect_sorted_rows(order_audit_sample(spark, reordered_dir, seed=1)) != sample
    )
