"""Backfill, restate and export report tables from the archive."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.times import time_bucket
from airtally.operators.facts import REPORTED_STAGES
from airtally.operators.totals import (
    VOLUME_COLUMNS,
    failed_orders,
    cast_amounts_to_double,
    totals,
)
from airtally.schema import Stage
from airtally.session import cached
from airtally.sinks.dashboard import NOTIFICATION_LAYOUTS, REQUEST_LAYOUTS, ReportLayout
from airtally.sinks.jdbc import Database
from airtally.sinks.tables import run_writes_concurrently, write_days, write_table
from airtally.sources.archive import read_province_facts, read_report_facts
from airtally.workspace import new_folder_path

_EXPORT_COLUMNS = (
    "table_name",
    "day",
    "hour",
    "minute",
    "provience",
    "totalorder",
    "totalsuccessorder",
    "failureamount",
    "money",
)


def province_hourly_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the live report's ``failures``, ``orders`` and ``amounts`` from the archive.

    The tables are partitioned by day; partitions the archive does not cover are left unchanged.
    Returns this run's hourly totals.
    """
    output = output or new_folder_path(spark, "backfill")
    notifications = read_report_facts(spark, data_dir, Stage.NOTIFICATION)
    keys = ["day", "hour", "province"]
    hourly = write_table(
        totals(notifications, *keys).select(*keys, *VOLUME_COLUMNS),
        f"{output}/last_run",
    )
    writes = [
        partial(write_days, layout.report(hourly), f"{output}/{layout.name}")
        for layout in NOTIFICATION_LAYOUTS
    ]
    run_writes_concurrently(spark, writes)
    return cast_amounts_to_double(
        hourly.select("hour", "province", *VOLUME_COLUMNS, failed_orders())
    )


def late_day_restatement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily ``report`` as of each day's close, then restate days with late data.

    A notification is late if it was loaded after its event day. Returns the ``changes`` caused by
    late-arriving notifications, per day and province.
    """
    output = output or new_folder_path(spark, "restatement")
    notifications = read_province_facts(spark, data_dir, Stage.NOTIFICATION).withColumn(
        "in_time", time_bucket("loaded_at", "day") <= F.col("day")
    )
    closed_and_final = notifications.groupBy("day", "province").agg(
        F.expr("count_if(in_time) AS closed_orders"),
        F.expr("sum(IF(in_time, amount, 0)) AS closed_amount"),
        F.expr("count(*) AS final_orders"),
        F.expr("sum(amount) AS final_amount"),
    )
    with cached(closed_and_final) as daily:
        write_days(
            _select_prefixed_totals(daily.filter("closed_orders > 0"), "closed"),
            f"{output}/report",
        )
        changes = write_table(
            daily.filter("final_orders > closed_orders"), f"{output}/changes"
        )
        write_days(
            _select_prefixed_totals(daily.join(changes, "day", "left_semi"), "final"),
            f"{output}/report",
        )
    return cast_amounts_to_double(changes)


def dashboard_table_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Write the five dashboard tables in a single scan of the archive and return their union.

    If ``database`` is given, also overwrite the database tables of the same names.
    """
    output = output or new_folder_path(spark, "dashboard")
    facts = read_report_facts(spark, data_dir, *REPORTED_STAGES)
    keys = ["stage", "day", "hour", "minute", "province"]
    minute_totals = totals(facts, *keys).select(*keys, *VOLUME_COLUMNS)

    def export_table(layout: ReportLayout, stage: Stage) -> DataFrame:
        report = layout.report(minute_totals.filter(F.col("stage") == stage.service))
        table = write_table(layout.project(report), f"{output}/{layout.table}")
        if database:
            database.overwrite(layout.table, table)
        return table.withColumn("table_name", F.lit(layout.table))

    writes = [
        partial(export_table, layout, Stage.NOTIFICATION)
        for layout in NOTIFICATION_LAYOUTS
    ]
    writes += [
        partial(export_table, layout, Stage.REQUEST) for layout in REQUEST_LAYOUTS
    ]
    with cached(minute_totals):
        tables = run_writes_concurrently(spark, writes)
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    return cast_amounts_to_double(combined.selectExpr(*_EXPORT_COLUMNS))


def _select_prefixed_totals(daily: DataFrame, prefix: str) -> DataFrame:
    return daily.selectExpr(
        "day",
        "province",
        f"{prefix}_orders AS total_orders",
        f"{prefix}_amount AS total_amount",
    )
