"""Batch report of daily and per-minute top-up requests by province, built from raw log files."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import in_stage
from airtally.functions.times import bucket
from airtally.operators.decoding import decode
from airtally.operators.facts import FACT_INPUT_COLUMNS, validate_records, with_measures
from airtally.operators.provinces import build_province_lookup, with_province
from airtally.operators.totals import VOLUME_COLUMNS, cast_amounts_to_double, totals
from airtally.schema import Stage
from airtally.session import cached
from airtally.sinks.dashboard import DAILY_REQUESTS, MINUTE_REQUESTS
from airtally.sinks.jdbc import Database
from airtally.sinks.tables import run_writes_concurrently, write_table
from airtally.sources.files import read_log_files, read_province_file
from airtally.sources.replay import restore_logs, restore_province_file
from airtally.workspace import new_folder_path, scratch_folder


class BatchReport(NamedTuple):
    """The report's output tables, each stored in a subdirectory of the same name."""

    daily: DataFrame
    minute: DataFrame
    quarantine: DataFrame


def run_batch_report(
    spark: SparkSession, log_path: str, province_file: str, output: str
) -> BatchReport:
    """Write the report for all files under ``log_path``, overwriting any report in ``output``.

    Malformed lines and invalid requests are quarantined with their rejection reason and
    occurrence count (``copies``).
    """
    provinces = build_province_lookup(read_province_file(spark, province_file))
    aggregated = _aggregate_totals_and_rejects(
        read_log_files(spark, log_path), provinces
    )
    rejects = aggregated.filter("reject IS NOT NULL").selectExpr(
        "reject.*", "total_orders AS copies"
    )
    buckets = [
        bucket("minute", grain).alias(grain) for grain in MINUTE_REQUESTS.buckets
    ]
    minute_totals = aggregated.filter("reject IS NULL").select(
        *buckets, "province", *VOLUME_COLUMNS
    )
    writes = [
        partial(write_table, DAILY_REQUESTS.report(minute_totals), f"{output}/daily"),
        partial(write_table, minute_totals, f"{output}/minute"),
        partial(write_table, rejects, f"{output}/quarantine"),
    ]
    with cached(aggregated):
        return BatchReport(*run_writes_concurrently(spark, writes))


def write_to_database(report: BatchReport, database: Database) -> None:
    """Write the report to the two dashboard request tables, replacing the days it covers."""
    days = report.daily.agg(F.collect_set("day")).first()[0]
    for layout, df in (
        (DAILY_REQUESTS, report.daily),
        (MINUTE_REQUESTS, report.minute),
    ):
        database.replace(layout.table, layout.project(df), "day", days)


def batch_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the batch report on the archived files and return the union of both report tables."""
    output = output or new_folder_path(spark, "batch-report")
    with scratch_folder(spark) as scratch:
        log_path = restore_logs(spark, data_dir, scratch)
        province_file = restore_province_file(spark, data_dir, scratch)
        report = run_batch_report(spark, log_path, province_file, output)
    minute = report.minute.selectExpr(
        "'minute' AS report", "minute AS bucket", "province", *VOLUME_COLUMNS
    )
    daily = report.daily.selectExpr(
        "'daily' AS report", "day AS bucket", "* EXCEPT (day)"
    )
    return cast_amounts_to_double(minute.unionByName(daily, allowMissingColumns=True))


def _aggregate_totals_and_rejects(lines: DataFrame, provinces: DataFrame) -> DataFrame:
    """Aggregate per-minute totals and rejected lines together, so the log is parsed only once."""
    validated = validate_records(
        decode(lines, "line_text", FACT_INPUT_COLUMNS), Stage.REQUEST
    )
    requests_and_rejects = validated.filter(
        F.col("reason").isNotNull() | in_stage(Stage.REQUEST)
    )
    return totals(
        with_province(with_measures(requests_and_rejects), provinces),
        F.expr("IF(reason IS NULL, minute, NULL) AS minute"),
        F.expr("IF(reason IS NULL, province, NULL) AS province"),
        F.expr(
            "IF(reason IS NULL, NULL, struct(file_name, reason, line_text)) AS reject"
        ),
    ).select("minute", "province", "reject", *VOLUME_COLUMNS)
