"""Test operators that split skewed groups against brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from airtally.functions.times import MINUTE_MS
from airtally.operators import sizing
from airtally.operators.running import (
    cumulative_distribution,
    nearest_rank_percentile,
    with_running_total,
)
from airtally.operators.timeseries import (
    asof_join_forward,
    merge_sessions,
    build_partial_sessions,
    trailing_counts,
)
from airtally.plans.volume import province_daily_orders
from airtally.session import session_settings
from tests.builders import after_noon, make_df
from tests.compare import get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def events():
    """Generate events with one hot key, on a time grid that makes ties and exact gaps common."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", "hot", f"cold-{rng.randrange(9)}"]),
            after_noon(
                minutes=5 * rng.randrange(400), milliseconds=rng.choice([0, 0, 1, -1])
            ),
            rng.randrange(1000),
        )
        for _ in range(500)
    ]


def make_event_df(spark, events):
    return make_df(spark, "key string, time timestamp, value bigint", events)


def test_running_totals_carry_across_buckets(spark):
    rng = random.Random(1)
    rows = [
        (key, pos, rng.randint(-5, 9))
        for key in "ab"
        for pos in rng.sample(range(-90, 90), 70)
    ]
    totals_df = with_running_total(
        make_df(spark, "key string, at bigint, weight bigint", rows),
        ["key"],
        "at",
        "weight",
        7,
    )
    assert collect_sorted_rows(
        totals_df.select("key", "at", "weight", "running_total", "group_total")
    ) == sorted(
        (
            *row,
            sum(weight for key, pos, weight in rows if key == row[0] and pos <= row[1]),
            sum(weight for key, _, weight in rows if key == row[0]),
        )
        for row in rows
    )


def test_nearest_rank_percentile_rounds_rank_up(spark):
    rows = [
        (size, 3000 * value)
        for size in (1, 2, 20, 21, 100)
        for value in range(1, size + 1)
    ]
    distribution_df = cumulative_distribution(
        make_df(spark, "size bigint, value bigint", rows), ["size"], "value"
    )
    percentiles_df = distribution_df.groupBy("size").agg(
        *(nearest_rank_percentile("value", p) / 3000 for p in (50, 95))
    )
    assert collect_sorted_rows(percentiles_df) == [
        (1, 1, 1),
        (2, 1, 2),
        (20, 10, 19),
        (21, 11, 20),
        (100, 50, 95),
    ]


def test_sessionization(spark, events):
    expected = []
    for key, time, _ in sorted(events):
        if (
            expected
            and expected[-1][0] == key
            and time - expected[-1][2] <= timedelta(minutes=10)
        ):
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    gap_ms = 10 * MINUTE_MS
    count = F.count("*").alias("events")
    partial_df = build_partial_sessions(
        make_event_df(spark, events), ["key"], "time", gap_ms, count
    )
    assert (
        collect_sorted_rows(merge_sessions(partial_df, "key", gap_ms, F.sum("events")))
        == expected
    )


def test_trailing_counts(spark, events):
    window = timedelta(minutes=15)
    expected = sorted(
        (
            key,
            time,
            count,
            sum(
                key == other_key and time - window < ts <= time
                for other_key, ts, _ in events
            ),
        )
        for (key, time), count in Counter(event[:2] for event in events).items()
    )
    counts_df = trailing_counts(
        make_event_df(spark, events), "key", "time", 15 * MINUTE_MS
    )
    assert collect_sorted_rows(counts_df) == expected


def test_asof_join_forward(spark, events):
    left_rows, right_rows = events[:200], events[150:]
    expected = []
    for row in left_rows:
        candidates = [
            (time, value)
            for key, time, value in right_rows
            if key == row[0] and time > row[1]
        ]
        expected.append((*row, *min(candidates, default=(None, None))))
    dfs = make_event_df(spark, left_rows), make_event_df(spark, right_rows)
    assert collect_sorted_rows(
        asof_join_forward(*dfs, "key", "time", "value")
    ) == sorted(expected)


def test_large_province_file_is_not_broadcast(spark, awkward_data, monkeypatch):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_join_df = province_daily_orders(spark, awkward_data)
        monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 0)
        shuffle_join_df = province_daily_orders(spark, awkward_data)
        assert "BroadcastHashJoin" in get_query_plan(broadcast_join_df)
        assert "Broadcast" not in get_query_plan(shuffle_join_df)
        assert collect_sorted_rows(shuffle_join_df) == collect_sorted_rows(
            broadcast_join_df
        )
