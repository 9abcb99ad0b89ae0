"""Test streaming jobs with restarts, batch retries and late or out-of-order messages."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airtally.schema import Stage
from airtally.session import session_settings
from airtally.sources.archive import TABLE_SCHEMAS, read_provinces
from airtally.sql import get_sql_definition
from airtally.streaming.facts import DeadLetters, FactStream
from airtally.streaming.job import replay
from airtally.streaming.lateness import (
    ClosingHourlyTotals,
    LateArrivals,
    stream_bounded_state_totals,
)
from airtally.streaming.offsets import OffsetAudit, ResumedTotals
from airtally.streaming.orders import (
    RequestMatcher,
    StuckOrders,
    stream_request_matching,
    stream_stuck_orders,
)
from airtally.streaming.provinces import FailureAlerts, Leaderboard, SubscriberEstimates
from airtally.streaming.report import LiveReport
from airtally.streaming.sessions import SubscriberSessions, stream_subscriber_sessions
from airtally.streaming.totals import (
    BatchDeltas,
    RunningCounters,
    UniqueDailyTotals,
    stream_batch_deltas,
)
from tests.builders import NOON, StreamFeeder, after_noon, make_df, line, message
from tests.compare import (
    assert_results_equal,
    expected_rows,
    collect_sorted_rows,
    run_sql,
)

PLAIN_JOBS = [
    ClosingHourlyTotals,
    DeadLetters,
    LateArrivals,
    OffsetAudit,
    RequestMatcher,
    RunningCounters,
    StuckOrders,
    SubscriberSessions,
    UniqueDailyTotals,
]
PROVINCE_JOBS = [
    FactStream,
    FailureAlerts,
    Leaderboard,
    LiveReport,
    SubscriberEstimates,
]


@pytest.fixture
def provinces(spark, data_folder):
    return read_provinces(spark, data_folder())


@pytest.fixture
def feed_for(tmp_path):
    return lambda job: StreamFeeder(tmp_path / "broker", job)


def make_notification(minutes=0, **fields):
    """Build a notification whose order start and send time are both `minutes` after noon."""
    return message(
        line(start=after_noon(minutes=minutes), **fields), after_noon(minutes=minutes)
    )


def step(stage, order_id, minutes):
    return message(line(stage, orderid=order_id), after_noon(minutes=minutes))


@pytest.mark.parametrize(
    "job_type", PLAIN_JOBS + PROVINCE_JOBS, ids=lambda job: job.__name__
)
def test_crash_recovery_is_exactly_once(spark, provinces, feed_for, job_type):
    job_args = (spark, provinces) if job_type in PROVINCE_JOBS else (spark,)
    feeder = feed_for(job_type(*job_args))
    feeder.send(
        make_notification(),
        step(Stage.REQUEST, "b", 0),
        step(Stage.PAYMENT, "c", 0),
        message("{"),
    )
    failures = 2 * [make_notification(20, orderid="b", bussinessrst="E1")]
    feeder.put(
        make_notification(),
        *failures,
        make_notification(45, phoneno="phone-2"),
        message(None),
    )
    feeder.crash_after_writing()
    feeder.job = job_type(*job_args, feeder.job.folder)
    feeder.run()

    single_batch_feeder = feed_for(job_type(*job_args))
    single_batch_feeder.run()
    assert (
        collect_sorted_rows(feeder.job.result())
        == collect_sorted_rows(single_batch_feeder.job.result())
        != []
    )


@pytest.mark.parametrize(
    ("make_job", "query"),
    [
        (RequestMatcher, stream_request_matching),
        (StuckOrders, stream_stuck_orders),
        (SubscriberSessions, stream_subscriber_sessions),
    ],
    ids=["matching", "stuck orders", "sessions"],
)
def test_result_is_independent_of_arrival_order(spark, awkward_data, make_job, query):
    hashed_batch_id = F.expr("pmod(xxhash64(msg_offset), 5)")
    result_df = replay(make_job(spark), awkward_data, lambda _: hashed_batch_id)
    assert_results_equal(result_df, run_sql(get_sql_definition(query), awkward_data))


def test_live_report_quarantines_rejects_saves_offsets_and_writes_to_database(
    spark, provinces, feed_for, database
):
    job = LiveReport(spark, provinces, database=database)
    feeder = feed_for(job)
    feeder.send(make_notification(), message("{", partition_no=1))
    feeder.put(
        make_notification(bussinessrst="E1"), make_notification(chargefee="free")
    )
    feeder.crash_after_writing()
    feeder.run()
    rejected_df = job.quarantine.read().select("msg_offset", "reason")
    assert collect_sorted_rows(rejected_df) == [(1, "unreadable"), (3, "bad_fee")]
    assert collect_sorted_rows(job.positions.read()) == [
        ("topup-log-0", 4),
        ("topup-log-1", 2),
    ]
    orders_df = database.read(spark, "table13").drop("batch_label")
    assert collect_sorted_rows(orders_df) == [("North", 1, 0), ("North", 1, 1)]


def test_running_job_drains_backlog_within_batch_size_limit(spark, feed_for):
    feeder = feed_for(OffsetAudit(spark))
    for _ in range(3):
        feeder.put(*10 * [message("x")])
    query = feeder.job.start(
        feeder.job.subscribe(feeder.broker, batch_cap=25), interval_seconds=1
    )
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(
        feeder.job.audit.read().select("batch_id", "message_count")
    ) == [(0, 20), (1, 10)]


def test_starting_job_preserves_session_config(spark, feed_for):
    original_conf = spark.conf.getAll
    feed_for(LateArrivals(spark)).send(make_notification())
    assert spark.conf.getAll == original_conf


def test_only_changed_counters_are_written(spark, feed_for):
    feeder = feed_for(RunningCounters(spark))
    feeder.send(make_notification(0), make_notification(60))
    feeder.send(make_notification(5))
    written_keys_df = (
        feeder.job.counters.table.changes.read([1]).select("counter_key").distinct()
    )
    assert collect_sorted_rows(written_keys_df) == [("20240301",), ("2024030112",)]


def test_resuming_from_saved_offsets_does_not_reprocess_messages(spark, feed_for):
    offset_rows = [("reports", "topup-log-0", 1), ("other", "topup-log-1", 0)]
    job = ResumedTotals(
        spark, make_df(spark, TABLE_SCHEMAS["stored_offsets"], offset_rows), "reports"
    )
    feeder = feed_for(job)
    feeder.put(
        make_notification(),
        make_notification(),
        message(None),
        {**make_notification(), "partition_no": 1},
    )
    feeder.crash_after_writing()
    feeder.run()
    feeder.run()
    assert collect_sorted_rows(job.result()) == [("2024030112", 1, 1, 1000.0, 2000)]
    assert collect_sorted_rows(job.store.read()) == [
        offset_rows[1],
        ("reports", "topup-log-0", 3),
    ]

    resumed_job = ResumedTotals(spark, job.store.read(), "reports")
    feed_for(resumed_job).run()
    assert resumed_job.result().isEmpty()
    assert collect_sorted_rows(resumed_job.store.read()) == collect_sorted_rows(
        job.store.read()
    )


def test_consumer_group_without_offsets_reads_all_messages(spark, feed_for):
    offsets_df = make_df(
        spark, TABLE_SCHEMAS["stored_offsets"], [("Reports", "topup-log-0", 9)]
    )
    feeder = feed_for(ResumedTotals(spark, offsets_df, "reports"))
    feeder.send(make_notification())
    feeder.send({**make_notification(), "partition_no": 1})
    assert feeder.job.result().first().total_orders == 2


def test_compacted_deltas_match_batch_aggregation(spark, awkward_data):
    rows = collect_sorted_rows(stream_batch_deltas(spark, awkward_data))
    assert [row[:-1] for row in rows] == expected_rows(
        """SELECT hour, province, count(*), count(*) FILTER (is_success),
               sum(amount)::VARCHAR::DOUBLE, count(*) FILTER (NOT is_success)
           FROM live_notifications GROUP BY ALL""",
        awkward_data,
    )
    assert all(1 <= row[-1] <= row[2] for row in rows)
    assert any(row[-1] > 1 for row in rows)


def test_compaction_between_batches_preserves_totals(spark, provinces, feed_for):
    feeder = feed_for(BatchDeltas(spark, provinces))
    feeder.put(make_notification())
    feeder.crash_after_writing()
    feeder.job.table.compact()
    feeder.send(make_notification())
    feeder.job.table.compact()
    feeder.job.table.compact()
    assert collect_sorted_rows(feeder.job.result()) == [
        ("2024030112", "North", 2, 2, 2000.0, 0, 2)
    ]


def test_records_behind_watermark_are_dropped_and_counted(spark, feed_for):
    feeder = feed_for(ClosingHourlyTotals(spark))
    feeder.send(make_notification(0), make_notification(50 * 60))
    feeder.send(make_notification(50 * 60))
    feeder.send(make_notification(0), make_notification(1), make_notification(2 * 60))
    assert collect_sorted_rows(feeder.job.result()) == [
        ("2024030112", 1, 1),
        ("2024030114", 1, 1),
        ("2024030314", 2, 2),
    ]
    assert feeder.job.dropped_records() == 2
    state_df = spark.read.format("statestore").load(f"{feeder.job.folder}/checkpoint")
    assert collect_sorted_rows(state_df.select("key.hour")) == [
        (None,),
        ("2024030114",),
        ("2024030314",),
    ]


def test_future_dated_record_does_not_close_hourly_windows(spark, feed_for):
    feeder = feed_for(ClosingHourlyTotals(spark))
    feeder.send(message(line(start=after_noon(days=365))))
    feeder.send(make_notification(1))
    feeder.send(make_notification(2))
    assert collect_sorted_rows(feeder.job.result()) == [
        ("2024030112", 2, 2),
        ("2025030112", 1, 1),
    ]


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_watermarked_totals_include_all_on_time_records(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts_by_hour = {
        row[0]: row[1:]
        for row in collect_sorted_rows(stream_bounded_state_totals(spark, data_dir))
    }
    bounds = expected_rows(
        """SELECT hour, count(*) FILTER (timely), count(*),
               count(*) FILTER (timely AND is_success), count(*) FILTER (is_success)
           FROM (
               SELECT *,
                   start_ts >= max(start_ts) OVER (ORDER BY sent_at) - INTERVAL 48 HOURS AS timely
               FROM live_notifications
           )
           GROUP BY hour""",
        data_dir,
    )
    for hour, min_orders, max_orders, min_successes, max_successes in bounds:
        orders, successes = counts_by_hour.pop(hour, (0, 0))
        assert (
            min_orders <= orders <= max_orders
            and min_successes <= successes <= max_successes
        )
    assert not counts_by_hour


def test_leaderboard_removes_province_outside_top_n(spark, provinces, feed_for):
    feeder = feed_for(Leaderboard(spark, provinces, places=1))
    feeder.send(make_notification())
    assert collect_sorted_rows(feeder.job.result()) == [
        ("20240301", 1, "North", 1, 1.0)
    ]
    feeder.send(
        make_notification(provincecode="020"),
        make_notification(provincecode="020", bussinessrst="E1"),
    )
    assert collect_sorted_rows(feeder.job.result()) == [("20240301", 1, "南方", 2, 0.5)]


def test_late_successes_retract_failure_alerts(spark, provinces, feed_for):
    feeder = feed_for(FailureAlerts(spark, provinces))
    feeder.send(*2 * [make_notification(bussinessrst="E1")])
    assert feeder.job.result().count() == 4
    feeder.send(*3 * [make_notification(15)])
    assert collect_sorted_rows(feeder.job.result()) == [
        (after_noon(minutes=-45), "North", 2, 2)
    ]


def test_late_record_merges_two_sessions(spark, feed_for):
    feeder = feed_for(SubscriberSessions(spark))
    feeder.send(make_notification(0), make_notification(60), make_notification(200))
    assert feeder.job.result().count() == 3
    feeder.send(make_notification(30), make_notification(60))
    feeder.send(make_notification(90))
    feeder.send(make_notification(-30), make_notification(121))
    assert [row[1:4] for row in collect_sorted_rows(feeder.job.result())] == [
        (after_noon(minutes=-30), after_noon(minutes=90), 6),
        (after_noon(minutes=121), after_noon(minutes=121), 1),
        (after_noon(minutes=200), after_noon(minutes=200), 1),
    ]


def test_request_matcher_buffers_both_join_sides(spark, feed_for):
    feeder = feed_for(RequestMatcher(spark))
    feeder.send(step(Stage.NOTIFICATION, "a", 0), step(Stage.REQUEST, "b", 0))
    feeder.send(step(Stage.NOTIFICATION, "x", 9000), step(Stage.REQUEST, "y", 9000))
    feeder.send(
        step(Stage.REQUEST, "a", 30),
        step(Stage.NOTIFICATION, "b", 30),
        step(Stage.NOTIFICATION, "b", 30.001),
    )
    assert [row[:3] for row in collect_sorted_rows(feeder.job.result())] == [
        ("a", after_noon(minutes=30), NOON),
        ("b", NOON, after_noon(minutes=30)),
    ]


def test_request_matcher_handles_extreme_timestamps_and_prunes_old_partitions(
    spark, feed_for
):
    feeder = feed_for(RequestMatcher(spark))
    timestamps = [datetime(2999, 1, 1), NOON, datetime(1969, 6, 1)]
    for sent_at in timestamps:
        feeder.send(message(line(Stage.REQUEST), sent_at))
    feeder.send(*(message(line(), sent_at) for sent_at in timestamps))
    assert [row[1] for row in collect_sorted_rows(feeder.job.result())] == sorted(
        timestamps
    )
    input_files = feeder.job.waiting.versions(since_ms=10**13).inputFiles()
    assert len({Path(path).parent.name for path in input_files}) == 1


def test_hot_key_matches_are_written_by_multiple_tasks(spark, feed_for):
    feeder = feed_for(RequestMatcher(spark))
    feeder.send(
        *400 * [step(Stage.REQUEST, "hot", 0), step(Stage.NOTIFICATION, "hot", 1)]
    )
    rows_per_file_df = feeder.job.result().groupBy(F.input_file_name()).count()
    row_counts = [count for _, count in rows_per_file_df.collect()]
    assert sum(row_counts) == 400 * 400 and max(row_counts) < sum(row_counts) / 2


@pytest.mark.parametrize(("asked", "partitions"), [(None, 3), (5, 5)])
def test_checkpoint_uses_configured_state_partition_count(
    spark, feed_for, asked, partitions
):
    feeder = feed_for(UniqueDailyTotals(spark))
    feeder.put(make_notification())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        feeder.job.start(
            feeder.job.subscribe(feeder.broker), None, asked
        ).awaitTermination()
    metadata_df = spark.read.format("state-metadata").load(
        f"{feeder.job.folder}/checkpoint"
    )
    assert metadata_df.first().numPartitions == partitions


def test_stuck_order_alert_lifecycle(spark, feed_for):
    feeder = feed_for(StuckOrders(spark))
    payments = [
        step(Stage.PAYMENT, order_id, 0) for order_id in ("early", "late", "overtaken")
    ]
    feeder.send(
        step(Stage.NOTIFICATION, "early", -5),
        *payments,
        message(None, after_noon(minutes=30)),
    )
    assert feeder.job.result().isEmpty()

    feeder.send(message(None, after_noon(minutes=31)))
    assert collect_sorted_rows(feeder.job.result()) == [
        ("late", NOON, None),
        ("overtaken", NOON, None),
    ]

    notifications = [
        step(Stage.NOTIFICATION, "late", 90),
        step(Stage.NOTIFICATION, "overtaken", 30),
    ]
    feeder.send(*notifications, step(Stage.PAYMENT, "early", 40))
    assert collect_sorted_rows(feeder.job.result()) == [
        ("late", NOON, after_noon(minutes=90))
    ]
