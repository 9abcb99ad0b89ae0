"""Streaming aggregates per province: totals, a leaderboard, failure alerts and subscriber counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import is_non_empty
from airtally.functions.sketches import distinct_sketch
from airtally.operators.messages import notification_facts
from airtally.operators.provinces import with_province
from airtally.operators.totals import (
    MEASURES_SCHEMA,
    busiest_provinces,
    is_high_failure_rate,
    totals,
)
from airtally.sinks.batch_tables import BatchTable
from airtally.sources.archive import read_provinces
from airtally.streaming.job import PerBatchJob, UpsertJob, replay
from airtally.streaming.settings import StateGrowth


class ProvinceAggregate(UpsertJob):
    """A running aggregate over notifications enriched with their province name."""

    def __init__(
        self, spark: SparkSession, provinces: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.provinces = provinces

    def _named_facts(self, messages: DataFrame, *extra_cols: str) -> DataFrame:
        return with_province(notification_facts(messages, *extra_cols), self.provinces)


class ProvinceDailyTotals(ProvinceAggregate):
    """Order counts, success counts, amounts and latency per day and province."""

    schema = f"day string, province string, {MEASURES_SCHEMA}"
    keys = ("day", "province")

    def transform(self, df: DataFrame) -> DataFrame:
        return totals(self._named_facts(df), *self.keys)


class FailureAlerts(ProvinceAggregate):
    """Alerts on one-hour sliding windows in which a province has a high top-up failure rate.

    An alert is retracted when late-arriving successes bring its window back under the threshold.
    """

    schema = "period_start timestamp, province string, total_orders bigint, failed_orders bigint"
    keys = ("period_start", "province")

    def transform(self, df: DataFrame) -> DataFrame:
        windowed_df = totals(
            self._named_facts(df),
            F.window("start_ts", "1 hour", "15 minutes"),
            "province",
        )
        return windowed_df.selectExpr(
            "window.start AS period_start", "province", "total_orders", "failed_orders"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id, remove_if=~is_high_failure_rate())


class SubscriberEstimates(ProvinceAggregate):
    """Top-up counts and approximate distinct subscribers per day and province.

    State holds one HyperLogLog sketch per group.
    """

    schema = "day string, province string, topups bigint, subscribers bigint"
    keys = ("day", "province")

    def transform(self, df: DataFrame) -> DataFrame:
        topups = self._named_facts(df, "phoneno").filter(
            F.col("is_success") & is_non_empty("phoneno")
        )
        return topups.groupBy(*self.keys).agg(
            F.count("*").alias("topups"),
            F.hll_sketch_estimate(distinct_sketch("phoneno")).alias("subscribers"),
        )


class Leaderboard(PerBatchJob):
    """Each day's top provinces by volume, re-ranked from the complete totals after every batch."""

    output_mode = "complete"
    state = StateGrowth.WITH_CALENDAR

    def __init__(
        self,
        spark: SparkSession,
        provinces: DataFrame,
        folder: str | None = None,
        places: int = 10,
    ):
        super().__init__(spark, folder)
        self.provinces = provinces
        self.places = places
        schema = "day string, rank int, province string, total_orders bigint, success_rate double"
        self.boards = BatchTable(spark, f"{self.folder}/boards", schema)

    def transform(self, df: DataFrame) -> DataFrame:
        daily_df = totals(
            with_province(notification_facts(df), self.provinces), "day", "province"
        )
        return daily_df.select("day", "province", "total_orders", "success_orders")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.boards.write(busiest_provinces(batch_df, self.places), batch_id)

    def result(self) -> DataFrame:
        return self.boards.read_last()


def stream_top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`Leaderboard`."""
    return replay(Leaderboard(spark, read_provinces(spark, data_dir)), data_dir)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`FailureAlerts`."""
    return replay(FailureAlerts(spark, read_provinces(spark, data_dir)), data_dir)


def stream_approx_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`SubscriberEstimates`."""
    return replay(SubscriberEstimates(spark, read_provinces(spark, data_dir)), data_dir)
