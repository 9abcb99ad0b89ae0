"""Tables updated incrementally, one load at a time, without reprocessing earlier loads."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.times import with_timestamps
from airtally.operators.facts import facts
from airtally.operators.orders import order_records
from airtally.operators.provinces import with_province
from airtally.operators.totals import (
    VOLUME_COLUMNS,
    VOLUME_SCHEMA,
    measures,
    cast_amounts_to_double,
    sum_columns,
)
from airtally.schema import Stage
from airtally.sinks.batch_tables import KeyedTable
from airtally.sources.archive import read_provinces, read_records
from airtally.sources.replay import build_period_filters
from airtally.workspace import materialize, new_folder_path, scratch_folder


class UpsertTarget(ABC):
    """A keyed table that applies each load exactly once, in sequence starting from 0."""

    def __init__(self, table: KeyedTable):
        self.table = table

    def apply(self, records: DataFrame, batch_id: int) -> None:
        """Merge a load. Already applied loads are ignored; a gap in the sequence is an error."""
        expected_id = self.table.next_batch_id()
        if batch_id > expected_id:
            raise ValueError(
                f"Load {batch_id} cannot be applied before load {expected_id}."
            )
        if batch_id == expected_id:
            self._merge(records, batch_id)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed load."""

    @abstractmethod
    def _merge(self, records: DataFrame, batch_id: int) -> None:
        """Write the changes from a new load."""


class DailyReport(UpsertTarget):
    """Request totals per day and province. Late-arriving records count toward their start day."""

    def __init__(self, spark: SparkSession, path: str, provinces: DataFrame):
        schema = (
            f"day string, province string, {VOLUME_SCHEMA}, last_loaded_at timestamp"
        )
        super().__init__(KeyedTable(spark, path, schema, ["day", "province"]))
        self.provinces = provinces

    def read(self) -> DataFrame:
        return cast_amounts_to_double(self.table.read())

    def _merge(self, records: DataFrame, batch_id: int) -> None:
        requests = with_province(facts(records, Stage.REQUEST), self.provinces)
        deltas = requests.groupBy("day", "province").agg(
            *measures(), F.expr("max(loaded_at) AS last_loaded_at")
        )
        self.table.merge(
            deltas,
            batch_id,
            *sum_columns(*VOLUME_COLUMNS),
            F.expr("max(last_loaded_at) AS last_loaded_at"),
        )


class OrderStatus(UpsertTarget):
    """The latest record for each order, ranked by stage, then log time, then record id."""

    def __init__(self, spark: SparkSession, path: str):
        schema = """order_id string, status struct<
            stage_no: int, logged_at: timestamp, record_id: bigint, is_success: boolean>"""
        super().__init__(KeyedTable(spark, path, schema, ["order_id"]))

    def read(self) -> DataFrame:
        stage = F.element_at(
            F.lit([stage.service for stage in Stage]), F.col("stage_no")
        )
        orders = (
            self.table.read().select("order_id", "status.*").withColumn("stage", stage)
        )
        return orders.select(
            "order_id", "record_id", "stage", "is_success", "logged_at"
        )

    def _merge(self, records: DataFrame, batch_id: int) -> None:
        # Structs compare field by field with nulls first, which matches the ranking order.
        latest_status = (
            with_timestamps(order_records(records), logged_at="logouttime")
            .groupBy("order_id")
            .agg(
                F.expr(
                    "max(struct(stage_no, logged_at, record_id, is_success)) AS status"
                )
            )
        )
        with scratch_folder(records.sparkSession) as scratch:
            incoming = materialize(latest_status, "load", scratch)
            versions = self.table.versions(before=batch_id).join(
                incoming, "order_id", "left_semi"
            )
            current = self.table.newest(versions).withColumnRenamed("status", "current")
            joined = incoming.join(current, "order_id", "left")
            self.table.upsert(
                joined.filter("current IS NULL OR status > current"), batch_id
            )


def daily_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the :class:`DailyReport` incrementally from the archive."""
    report = DailyReport(
        spark, new_folder_path(spark, "daily-report"), read_provinces(spark, data_dir)
    )
    return _upsert_in_batches(report, read_records(spark, data_dir))


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the :class:`OrderStatus` table incrementally from the archive."""
    status = OrderStatus(spark, new_folder_path(spark, "order-status"))
    return _upsert_in_batches(status, read_records(spark, data_dir))


def _upsert_in_batches(target: UpsertTarget, records: DataFrame) -> DataFrame:
    for batch_id, period_filter in enumerate(
        build_period_filters(records, "loaded_at")
    ):
        target.apply(records.filter(period_filter), batch_id)
    return target.read()
