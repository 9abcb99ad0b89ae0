"""Tests for batch job outputs and idempotency."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from airtally.jobs.backfill import (
    dashboard_table_export,
    late_day_restatement,
    province_hourly_backfill,
)
from airtally.jobs.balances import (
    BalanceMismatchError,
    check_balances,
    undelivered_balance_job,
)
from airtally.jobs.batch_report import run_batch_report, write_to_database
from airtally.jobs.correction import CorrectedReport, live_report_correction_job
from airtally.jobs.file_load import IncrementalFileLoader, incremental_file_load
from airtally.jobs.ingest import (
    RejectedLinesError,
    log_quarantine,
    province_scan,
    recharge_facts,
    repeated_record_removal,
    stage_split,
)
from airtally.jobs.publishing import (
    COPIES_PER_ROW,
    publish_logs,
    publish_reconciliation,
)
from airtally.jobs.recovery import quarantine_recovery_job
from airtally.jobs.retention import (
    EXPIRED_TOTALS,
    apply_retention,
    archive_retention_job,
)
from airtally.jobs.upserts import DailyReport, OrderStatus
from airtally.schema import Stage
from airtally.sources.archive import read_log_lines, read_provinces, read_records
from airtally.sources.brokers import FolderBroker
from tests.builders import (
    NOON,
    PROVINCE_LINES,
    after_noon,
    line,
    message,
    record,
    write_text,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def list_folders(path, pattern):
    return sorted(str(folder.relative_to(path)) for folder in path.glob(pattern))


def test_batch_report_is_idempotent(spark, tmp_path, output, database):
    bad_fee = line(Stage.REQUEST, chargefee="free")
    requests = [
        line(Stage.REQUEST),
        line(Stage.REQUEST, after_noon(minutes=1), bussinessrst="E1"),
    ]
    log_file = write_text(
        tmp_path / "a.log", *requests, bad_fee, "", "", line(chargefee="other stage")
    )
    province_file = write_text(tmp_path / "provinces.txt", *PROVINCE_LINES)
    for _ in range(2):
        report = run_batch_report(spark, log_file, province_file, str(output))
        write_to_database(report, database)
    assert collect_sorted_rows(report.daily) == [("20240301", "North", 2, 1)]
    assert collect_sorted_rows(report.minute) == [
        ("20240301", "2024030112", "202403011200", "North", 1, 1, 1000),
        ("20240301", "2024030112", "202403011201", "North", 1, 0, 0),
    ]
    assert collect_sorted_rows(report.quarantine) == [
        ("a.log", "bad_fee", bad_fee, 1),
        ("a.log", "unreadable", "", 2),
    ]
    assert collect_sorted_rows(database.read(spark, "table21")) == collect_sorted_rows(
        report.daily
    )
    assert collect_sorted_rows(database.read(spark, "table22")) == collect_sorted_rows(
        report.minute
    )


def test_publish_error_fails_job(spark, tmp_path):
    log_file = write_text(tmp_path / "a.log", "x")
    with pytest.raises(Py4JJavaError):
        publish_logs(spark, log_file, "log", FolderBroker(f"{log_file}/not-a-folder"))


def test_reconciliation_writes_missing_messages_for_resend(spark, data_folder, output):
    texts = ["often"] * (COPIES_PER_ROW + 3) + ["", "sent"]
    data_dir = data_folder(
        lines=[("a.log", text) for text in texts],
        messages=map(message, ["often", "sent", "extra"]),
    )
    publish_reconciliation(spark, data_dir, str(output))
    resend_counts_df = spark.read.text(str(output / "resend")).groupBy("value").count()
    assert collect_sorted_rows(resend_counts_df) == [
        ("", 1),
        ("often", COPIES_PER_ROW + 2),
    ]


def test_conflicting_province_names_are_reported(spark, data_folder, output):
    province_scan(
        spark,
        data_folder(provinces=["1 Old", "2 Same", "2 Same", "1 New"]),
        str(output),
    )
    assert collect_sorted_rows(spark.read.parquet(str(output / "conflicts"))) == [
        ("1", "New", "Old", 1)
    ]


def test_accepted_and_rejected_lines_reconcile_with_input(spark, awkward_data, output):
    with pytest.raises(RejectedLinesError):
        log_quarantine(spark, awkward_data, str(output), strict=True)
    input_df = read_log_lines(spark, awkward_data)
    assert list_folders(output / "lines", "verdict=*") == [
        "verdict=accepted",
        "verdict=rejected",
    ]
    output_df = spark.read.parquet(str(output / "lines"))
    assert collect_sorted_rows(
        output_df.select(input_df.columns)
    ) == collect_sorted_rows(input_df)


def test_strict_validation_accepts_valid_log(spark, data_folder):
    assert log_quarantine(
        spark, data_folder(lines=[("a.log", line())]), strict=True
    ).isEmpty()


def test_stage_split_overwrites_previous_output(spark, data_folder, output):
    stage_split(spark, data_folder(lines=[("a.log", line(Stage.PAYMENT))]), str(output))
    stage_split(
        spark, data_folder(lines=[("a.log", line()), ("a.log", "{}")]), str(output)
    )
    assert list_folders(output / "records", "*/day=*") == [
        "stage=other/day=unknown",
        "stage=reChargeNotifyReq/day=20240301",
    ]


def test_invalid_records_are_quarantined_with_first_failure_reason(
    spark, data_folder, output
):
    records = [
        record(),
        record(requestid="x", receivenotifytime="x", chargefee="x"),
        record(Stage.REQUEST, endreqtime="x", chargefee="x"),
        record(chargefee="x"),
        record(Stage.PAYMENT, requestid="x"),
    ]
    recharge_facts(spark, data_folder(records), str(output))
    quarantine_df = spark.read.parquet(str(output / "quarantine")).select(
        "record_id", "reason"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (1, "bad_start"),
        (2, "bad_end"),
        (3, "bad_fee"),
    ]
    assert list_folders(output / "facts", "*/day=*") == [
        "stage=reChargeNotifyReq/day=20240301"
    ]


def test_deduplication_is_idempotent(spark, awkward_data, output):
    first_run_df = repeated_record_removal(spark, awkward_data, str(output))
    second_run_df = repeated_record_removal(spark, str(output))
    assert collect_sorted_rows(second_run_df) == [
        (*row[:2], 1, 1) for row in collect_sorted_rows(first_run_df)
    ]


def test_files_load_exactly_once_after_crash(spark, tmp_path, output, monkeypatch):
    def simulate_crash(*_):
        raise OSError("lost the machine")

    landing_dir = tmp_path / "landing"
    job = IncrementalFileLoader(spark, str(output))
    write_text(landing_dir / "new.log", line(), line(), "cut off")
    job.load(str(landing_dir))

    os.utime(write_text(landing_dir / "old.log", "{}"), (10**9, 10**9))
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="lost the machine"
    ):
        patch.setattr(job.manifest, "write", simulate_crash)
        job.load(str(landing_dir))
    job.load(str(landing_dir))
    job.load(str(landing_dir))

    logged_at = after_noon(seconds=2)
    assert collect_sorted_rows(job.result()) == [
        ("new.log", 3, 2, 1, logged_at, logged_at),
        ("old.log", 1, 1, 0, None, None),
    ]
    assert job.records().count() == 3
    assert collect_sorted_rows(job.quarantine()) == [("new.log", "cut off", 0)]


def test_same_file_name_in_different_folders_loads_separately(spark, tmp_path, output):
    for site in ("site-a", "site-b"):
        write_text(tmp_path / "new logs" / site / "app.log", "{}")
    job = IncrementalFileLoader(spark, str(output))
    job.load(str(tmp_path / "new logs"))
    assert [row[0] for row in collect_sorted_rows(job.result())] == [
        "site-a/app.log",
        "site-b/app.log",
    ]


def test_file_name_can_exceed_folder_name_length_limit(spark, data_folder):
    manifest_df = incremental_file_load(
        spark, data_folder(lines=[(300 * "志", "{}"), ("1", "x")])
    )
    assert [row[:4] for row in collect_sorted_rows(manifest_df)] == [
        ("1", 1, 0, 1),
        (300 * "志", 1, 1, 0),
    ]


def test_loads_apply_exactly_once_and_in_order(spark, data_folder, output):
    data_dir = data_folder([record(Stage.REQUEST)])
    report = DailyReport(spark, str(output), read_provinces(spark, data_dir))
    for load_no in (0, 1, 1, 0):
        report.apply(read_records(spark, data_dir), load_no)
    with pytest.raises(ValueError, match="before load 2"):
        report.apply(read_records(spark, data_dir), 3)
    assert collect_sorted_rows(report.read()) == [
        ("20240301", "North", 2, 2, 2000.0, NOON)
    ]


def test_upsert_writes_only_new_or_advanced_orders(spark, data_folder, output):
    first_load = [record(Stage.REQUEST, orderid=order_id) for order_id in "ab"]
    second_load = [
        record(Stage.PAYMENT, orderid="a"),
        record(orderid="b"),
        record(orderid="c"),
    ]
    records_df = read_records(spark, data_folder(first_load + second_load))
    status = OrderStatus(spark, str(output))
    status.apply(records_df.filter("record_id < 2"), 0)
    rows_before_failure = collect_sorted_rows(status.read())

    with pytest.raises(PySparkException, match="lost the machine"):
        status.apply(records_df.filter("raise_error('lost the machine') IS NULL"), 1)
    assert collect_sorted_rows(status.read()) == rows_before_failure

    status.apply(records_df.filter("record_id >= 2"), 1)
    assert [row[:2] for row in collect_sorted_rows(status.read())] == [
        ("a", 0),
        ("b", 3),
        ("c", 4),
    ]
    assert collect_sorted_rows(status.table.changes.read([1]).select("order_id")) == [
        ("b",),
        ("c",),
    ]


def test_backfill_overwrites_only_affected_day_partitions(spark, data_folder, output):
    province_hourly_backfill(
        spark, data_folder([record(), record(start=after_noon(days=1))]), str(output)
    )
    province_hourly_backfill(
        spark, data_folder([record(), record(bussinessrst="E")]), str(output)
    )
    tables = {
        name: collect_sorted_rows(spark.read.parquet(str(output / name)).drop("day"))
        for name in ("failures", "orders", "amounts")
    }
    assert tables == {
        "failures": [("2024030112", "North", 1), ("2024030212", "North", 0)],
        "orders": [("North", 1, 1), ("North", 2, 1)],
        "amounts": [("2024030112", "North", 1, 1000), ("2024030212", "North", 1, 1000)],
    }


def test_restatement_preserves_provinces_without_late_data(spark, data_folder, output):
    records = [
        record(loaded_at=after_noon(hours=12)),
        record(provincecode="020"),
        record(start=after_noon(days=1)),
    ]
    changes_df = late_day_restatement(spark, data_folder(records), str(output))
    assert collect_sorted_rows(changes_df) == [("20240301", "North", 0, 0.0, 1, 1000.0)]
    assert collect_sorted_rows(spark.read.parquet(str(output / "report"))) == [
        ("North", 1, 1000, 20240301),
        ("North", 1, 1000, 20240302),
        ("南方", 1, 1000, 20240301),
    ]


def test_dashboard_tables_have_only_expected_columns(spark, data_folder, output):
    data_dir = data_folder([record(), record(Stage.REQUEST)])
    dashboard_table_export(spark, data_dir, str(output))
    assert dashboard_table_export(spark, data_dir, str(output)).count() == 5
    columns = {
        path.name: " ".join(spark.read.parquet(str(path)).columns)
        for path in output.iterdir()
    }
    assert columns == {
        "table12": "provience hour failureamount",
        "table13": "provience totalorder totalsuccessorder",
        "table14": "hour totalsuccessorder money",
        "table21": "day provience totalorder totalsuccessorder",
        "table22": "day hour minute provience totalorder totalsuccessorder money",
    }


def test_database_export_matches_parquet_tables(spark, data_folder, output, database):
    data_dir = data_folder([record(), record(Stage.REQUEST)])
    for _ in range(2):
        dashboard_table_export(spark, data_dir, str(output), database)
    for path in output.iterdir():
        assert collect_sorted_rows(
            database.read(spark, path.name)
        ) == collect_sorted_rows(spark.read.parquet(str(path)))


def test_open_orders_must_reconcile_with_closing_balance(spark, awkward_data, output):
    first_run_rows = collect_sorted_rows(
        undelivered_balance_job(spark, awkward_data, str(output))
    )
    assert (
        collect_sorted_rows(undelivered_balance_job(spark, awkward_data, str(output)))
        == first_run_rows
    )
    balances_df, orders_df = (
        spark.read.parquet(f"{output}/{t}") for t in ("balances", "open_orders")
    )
    with pytest.raises(BalanceMismatchError):
        check_balances(balances_df, orders_df.filter("province <> 'Ab'"))


def test_incremental_retention_matches_single_run_and_drops_expired_pii(
    spark, awkward_data, output
):
    apply_retention(spark, awkward_data, "2024-01-02", f"{output}/1")
    single_run_rows = collect_sorted_rows(archive_retention_job(spark, awkward_data))
    for _ in range(2):
        assert (
            collect_sorted_rows(
                archive_retention_job(spark, f"{output}/1", f"{output}/2")
            )
            == single_run_rows
        )
    recent_df = read_records(spark, awkward_data).filter("loaded_at >= '2024-03-02'")
    assert collect_sorted_rows(
        read_records(spark, f"{output}/2")
    ) == collect_sorted_rows(recent_df)
    columns = spark.read.parquet(f"{output}/2/{EXPIRED_TOTALS}").columns
    assert columns == [
        "stage",
        "day",
        "province",
        "records",
        "successes",
        "success_amount",
    ]
    with pytest.raises(ValueError, match="folder of its own"):
        apply_retention(spark, f"{output}/2", "2024-04-01", f"file://{output}/2/")


def test_correction_is_appended_once_and_updates_counters(spark, data_folder, output):
    messages = [message(line()), message(line()), message(line(), topic="other")]
    data_dir = data_folder(lines=[("a.log", line())], messages=messages)
    for _ in range(2):
        changes_df = live_report_correction_job(spark, data_dir, str(output))
    assert collect_sorted_rows(changes_df) == [
        ("2024030112", "North", -1, -1, -1000, -2000, 2, 2, 2000, 4000)
    ]
    report = CorrectedReport(spark, str(output))
    stored_df = report.rows.read().select("is_adjustment", "total_orders")
    assert collect_sorted_rows(stored_df) == [(False, 3), (True, -1)]
    assert collect_sorted_rows(
        report.counters.read_totals().select("total_orders")
    ) == [(2,), (2,)]


def test_recovery_routes_records_to_facts_or_quarantine(spark, data_folder, output):
    unrecoverable_line = line(orderid="", requestid="x")
    texts = [
        line(),
        line(Stage.REQUEST, chargefee="x"),
        unrecoverable_line,
        line(Stage.PAYMENT),
        "{",
    ]
    data_dir = data_folder(lines=[("a.log", text) for text in texts])
    for _ in range(2):
        quarantine_recovery_job(spark, data_dir, str(output))
    facts_df, quarantine_df = (
        spark.read.parquet(f"{output}/{t}") for t in ("facts", "quarantine")
    )
    assert collect_sorted_rows(facts_df.select("line_no", "is_repaired")) == [
        (0, False),
        (1, True),
    ]
    assert collect_sorted_rows(quarantine_df.select("line_no", "line_text")) == [
        (2, unrecoverable_line)
    ]
