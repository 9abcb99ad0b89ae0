"""Tests for the live report's entry point: rate limits, group takeover and dashboard tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from airtally.sinks import table_folders
from airtally.sinks.table_folders import ParquetTableStore
from airtally.sources.archive import TABLE_SCHEMAS, read_provinces
from airtally.sources.brokers import FolderBroker
from airtally.sources.replay import restore_backlog
from airtally.streaming.dashboards import DashboardFeed, stream_dashboard_append_job
from airtally.streaming.report import (
    LiveReport,
    TakeoverReport,
    start_live_report,
    stream_catchup_job,
)
from tests.builders import (
    PROVINCE_LINES,
    StreamFeeder,
    make_df,
    line,
    message,
    write_text,
)
from tests.compare import expected_rows, collect_sorted_rows


@pytest.fixture
def provinces(spark, data_folder):
    return read_provinces(spark, data_folder())


def test_default_rate_limit_applies_to_every_batch_across_restart(
    spark, data_folder, tmp_path, monkeypatch
):
    backlog = [message(line(), msg_offset=2 * n) for n in range(1100)]
    backlog += [message(None, partition_no=1, msg_offset=n) for n in range(501)]
    data_dir = data_folder(messages=backlog[::-1])
    broker = restore_backlog(spark, data_dir, str(tmp_path), 500)
    province_file = write_text(tmp_path / "p.txt", *PROVINCE_LINES)
    output = str(tmp_path / "out")
    original_write_batch = LiveReport.write_batch

    def write_batch_with_failure(job, batch_df, batch_id):
        original_write_batch(job, batch_df, batch_id)
        assert batch_id != 1, "lost the machine"

    def drain_backlog():
        query = start_live_report(
            spark, broker, province_file, output, interval_seconds=None
        )
        query.awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="lost the machine"
    ):
        patch.setattr(LiveReport, "write_batch", write_batch_with_failure)
        drain_backlog()
    drain_backlog()
    report = LiveReport(spark, read_provinces(spark, data_dir), output)
    intake_df = report.intake.read().select("batch_id", "partition_no", "message_count")
    assert collect_sorted_rows(intake_df) == [
        (0, 0, 500),
        (0, 1, 500),
        (1, 0, 500),
        (1, 1, 1),
        (2, 0, 100),
    ]
    assert collect_sorted_rows(report.positions.read(before=1)) == [
        ("topup-log-0", 999),
        ("topup-log-1", 500),
    ]
    assert report.result().filter("report = 'daily'").first().total_orders == 1100


def test_subscribe_rejects_files_exceeding_batch_cap(spark, tmp_path):
    lines_df = make_df(spark, "line_text string", [("x",)] * 501).coalesce(1)
    FolderBroker(str(tmp_path), file_messages=1000).publish(lines_df, "log")
    with pytest.raises(ValueError, match="501 messages cannot keep a cap of 500"):
        FolderBroker(str(tmp_path)).subscribe(spark, batch_cap=500)


def test_catchup_consumes_entire_backlog(spark, sample_data):
    assert collect_sorted_rows(stream_catchup_job(spark, sample_data)) == expected_rows(
        """SELECT topic, partition_no, count(*), count(*) FILTER (is_fact),
               count(*) FILTER (is_fact AND is_success), sum(if(is_fact, amount, 0))::DOUBLE,
               500, (count(*) + 499) // 500, least(count(*), 500)
           FROM (SELECT *, stage_no = 5 AND defect IS NULL AS is_fact FROM messages)
           GROUP BY topic, partition_no""",
        sample_data,
    )


def test_takeover_counts_history_once_and_commits_group_offsets(
    spark, provinces, tmp_path, database
):
    offsets = [
        ("reports", "topup-log-0", 2),
        ("reports", "gone-7", 3),
        ("other", "topup-log-0", 0),
    ]
    offsets_df = make_df(spark, TABLE_SCHEMAS["stored_offsets"], offsets)
    report_args = (
        spark,
        provinces,
        offsets_df,
        "reports",
        str(tmp_path / "out"),
        None,
        database,
    )
    feeder = StreamFeeder(tmp_path / "broker", TakeoverReport(*report_args))
    feeder.put(*3 * [message(line())], message(line(), partition_no=1))
    feeder.crash_after_writing()
    feeder.job = TakeoverReport(*report_args)
    feeder.send(message(line()))
    orders = [
        feeder.job.result(before).filter("report = 'orders'").first()
        for before in (1, None)
    ]
    assert [row.total_orders for row in orders] == [2, 4]
    expected_offsets = [*offsets[1:], ("reports", "topup-log-0", 5)]
    assert collect_sorted_rows(feeder.job.offsets.store.read()) == sorted(
        expected_offsets
    )
    assert collect_sorted_rows(database.read(spark, "table13")) == 2 * [("North", 1, 1)]


def test_dashboard_totals_are_independent_of_batch_boundaries(spark, awkward_data):
    rows = collect_sorted_rows(stream_dashboard_append_job(spark, awkward_data))
    expected = expected_rows(
        """SELECT 'table12', province, hour, NULL, NULL, count(*) FILTER (NOT is_success), NULL,
               1, count(*)
           FROM live_notifications GROUP BY province, hour
           UNION ALL
           SELECT 'table13', province, '*', count(*), count(*) FILTER (is_success), NULL, NULL,
               count(DISTINCT day), count(*)
           FROM live_notifications GROUP BY province
           UNION ALL
           SELECT 'table14', '*', hour, NULL, count(*) FILTER (is_success), NULL,
               sum(amount)::VARCHAR::DOUBLE, count(DISTINCT province), count(*)
           FROM live_notifications GROUP BY hour""",
        awkward_data,
    )
    assert [row[:-1] for row in rows] == [row[:-2] for row in expected]
    assert all(
        bounds[-2] <= row[-1] <= bounds[-1] for row, bounds in zip(rows, expected)
    )


def test_crash_between_table_writes_causes_no_loss_or_duplicates(
    spark, provinces, tmp_path, monkeypatch
):
    store = ParquetTableStore(str(tmp_path / "tables"))
    schema = "provience string, totalorder bigint, totalsuccessorder bigint"
    make_df(spark, schema, [("Earlier", 7, 7)]).write.parquet(f"{store.path}/table13")
    feeder = StreamFeeder(
        tmp_path / "broker", DashboardFeed(spark, provinces, destination=store)
    )
    original_move = table_folders.move

    def move_with_failure(session, source, target):
        assert Path(target).parent.name != "table13", "lost the machine"
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="lost the machine"
    ):
        patch.setattr(table_folders, "move", move_with_failure)
        feeder.send(message(line()))
    feeder.run()
    assert [
        collect_sorted_rows(spark.read.parquet(f"{store.path}/table{n}"))
        for n in (12, 13, 14)
    ] == [
        [("North", "2024030112", 0)],
        [("Earlier", 7, 7), ("North", 1, 1)],
        [("2024030112", 1, 1000)],
    ]


def test_database_append_preserves_existing_columns_and_rows(
    spark, provinces, tmp_path, database
):
    schema = "PROVIENCE string, TOTALORDER int, TOTALSUCCESSORDER int"
    database.overwrite("table13", make_df(spark, schema, [("North", 1, 1)]))
    feeder = StreamFeeder(
        tmp_path / "broker", DashboardFeed(spark, provinces, destination=database)
    )
    feeder.put(message(line()))
    feeder.crash_after_writing()
    feeder.send(message(line(bussinessrst="E1")))
    orders_df = database.read(spark, "table13")
    assert orders_df.columns == ["PROVIENCE", "TOTALORDER", "TOTALSUCCESSORDER"]
    assert collect_sorted_rows(orders_df) == [
        ("North", 1, 0),
        ("North", 1, 1),
        ("North", 1, 1),
    ]
    assert ("table13", "North", "*", 3, 2, None, None, 3) in collect_sorted_rows(
        feeder.job.result()
    )
