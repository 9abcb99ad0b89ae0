"""End-to-end tests for the CLI commands, from input files to output tables."""

import pytest

from airtally.cli import main
from airtally.schema import Stage
from tests.builders import PROVINCE_LINES, line, record, write_text
from tests.compare import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces ``{}`` with a folder of logs and a province file."""
    write_text(tmp_path / "logs" / "a.log", line(Stage.REQUEST), line(), "cut off")
    write_text(tmp_path / "provinces.txt", *PROVINCE_LINES)
    return lambda command: main(
        [arg.replace("{}", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def written(spark, tmp_path):
    return lambda table: collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / table))
    )


def test_batch_report(run, written):
    run("batch-report --logs {}/logs --provinces {}/provinces.txt --output {}/out")
    assert written("daily") == [("20240301", "North", 1, 1)]


def test_publish_then_stream_report(run, written):
    run("publish --logs {}/logs --folder {}/broker")
    run(
        "stream-report --folder {}/broker --provinces {}/provinces.txt --output {}/out --drain"
    )
    assert written("orders/deltas") == [("20240301", "North", 1, 1, 0)]


def test_stream_report_takes_over_from_consumer_group(run, written, data_folder):
    data_folder(offsets=[("reports", "topup-log-0", 2)])
    run("publish --logs {}/logs --folder {}/broker")
    run(
        "stream-report --folder {}/broker --provinces {}/provinces.txt --output {}/out --drain "
        "--group reports --offset-store {}/data/stored_offsets.parquet"
    )
    assert [(row[2], row[-1]) for row in written("intake")] == [(1, 1), (2, 0)]


def test_stream_dashboards(run, written):
    run("publish --logs {}/logs --folder {}/broker")
    run(
        "stream-dashboards --folder {}/broker --provinces {}/provinces.txt --output {}/out --drain"
    )
    assert written("tables/table13") == [("North", 1, 1)]


def test_retain(run, written, data_folder):
    data_folder([record()])
    run("retain --data {}/data --output {}/out --cutoff 2024-03-02")
    assert written("recharge_records.parquet") == []


def test_load_files(run, written):
    run("load-files --logs {}/logs --output {}/out")
    assert [row[:3] for row in written("manifest")] == [("a.log", 3, 2)]


def test_split(run, written):
    run("split --logs {}/logs --output {}/out")
    assert {row[-2] for row in written("records")} == {
        "sendRechargeReq",
        "reChargeNotifyReq",
    }


def test_stream_runs_job_by_name(run, written):
    run("publish --logs {}/logs --folder {}/broker")
    with pytest.raises(SystemExit, match="needs --provinces"):
        run("stream FactStream --folder {}/broker --output {}/out --drain")
    run(
        "stream FactStream --folder {}/broker --output {}/out --drain --provinces {}/provinces.txt"
    )
    assert [row[3:5] for row in written("table")] == [("2024030112", "North")]


def test_query_with_options(run, written, data_folder):
    data_folder([record(), record(provincecode="020")])
    with pytest.raises(SystemExit, match="no option 'size'"):
        run("query top_provinces_by_orders --data {}/data --set size=1")
    run("query top_provinces_by_orders --data {}/data --set count=1 --save {}/out/top")
    assert written("top") == [("20240301", 1, "North", 1, 1.0)]


def test_list(run, capsys):
    run("list")
    assert "daily_overview" in capsys.readouterr().out
