"""Streaming job that populates the three existing dashboard tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.messages import notification_facts
from airtally.operators.provinces import with_province
from airtally.operators.totals import cast_amounts_to_double, sum_columns, totals
from airtally.schema import ALL_VALUES
from airtally.session import cached
from airtally.sinks.dashboard import (
    NOTIFICATION_LAYOUTS,
    ReportLayout,
    build_dashboard_tables,
)
from airtally.sinks.jdbc import Database
from airtally.sinks.table_folders import ParquetTableStore
from airtally.sources.archive import read_provinces
from airtally.sources.replay import wave_by_offset
from airtally.storage import make_folder
from airtally.streaming.job import PerBatchJob, replay


class DashboardFeed(PerBatchJob):
    """Appends each batch's totals to the three-column tables exactly once, with no batch ID column.

    ``destination`` is a database or a Parquet store. It defaults to a Parquet store under the
    job's directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        provinces: DataFrame,
        folder: str | None = None,
        destination: Database | ParquetTableStore | None = None,
    ):
        super().__init__(spark, folder)
        self.provinces = provinces
        self.destination = destination or ParquetTableStore(f"{self.folder}/tables")

    def transform(self, df: DataFrame) -> DataFrame:
        enriched_df = with_province(notification_facts(df), self.provinces)
        return enriched_df.select(
            "day", "hour", "province", "is_success", "amount", "latency_ms"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(totals(batch_df, "day", "hour", "province")) as hourly_df:
            self.destination.append_once(
                build_dashboard_tables(hourly_df), self.stream_name, batch_id
            )

    def result(self) -> DataFrame:
        """Aggregate each table as the dashboards do, with input row counts in ``appended_rows``."""
        tables = (
            self._read(layout).withColumn("table_name", F.lit(layout.table))
            for layout in NOTIFICATION_LAYOUTS
        )
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tables
        )
        keys = (
            F.coalesce(key, F.lit(ALL_VALUES)).alias(key)
            for key in ("provience", "hour")
        )
        totals_df = combined_df.groupBy("table_name", *keys).agg(
            *sum_columns("totalorder", "totalsuccessorder", "failureamount", "money"),
            F.expr("count(*) AS appended_rows"),
        )
        return cast_amounts_to_double(totals_df)

    def _read(self, layout: ReportLayout) -> DataFrame:
        if isinstance(self.destination, Database):
            return self.destination.read(self.spark, layout.table)
        path = f"{self.destination.path}/{layout.table}"
        make_folder(self.spark, path)
        return self.spark.read.schema(layout.shown_schema).parquet(path)


def stream_dashboard_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`DashboardFeed` in offset order."""
    return replay(
        DashboardFeed(spark, read_provinces(spark, data_dir)), data_dir, wave_by_offset
    )
