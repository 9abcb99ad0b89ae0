"""Running totals of notifications. Late-arriving records are always counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.facts import facts
from airtally.operators.messages import notification_facts
from airtally.operators.provinces import with_province
from airtally.operators.totals import (
    MEASURE_COLUMNS,
    MEASURES_SCHEMA,
    VOLUME_SCHEMA,
    cast_amounts_to_double,
    sum_columns,
    totals,
)
from airtally.schema import Stage
from airtally.sinks.batch_tables import TotalsTable
from airtally.sinks.counters import CounterTable, RedisCounters, with_counter_keys
from airtally.sources.archive import read_provinces
from airtally.sources.replay import wave_by_offset
from airtally.streaming.job import PerBatchJob, UpsertJob, replay
from airtally.streaming.settings import StateGrowth

# Notifications that match on all of these fields are duplicates.
NOTIFICATION_DEDUP_KEYS = (
    "orderid",
    "requestid",
    "receivenotifytime",
    "bussinessrst",
    "chargefee",
)


class RunningCounters(PerBatchJob):
    """Maintains the dashboard's daily and hourly counters, writing only changed keys per batch."""

    output_mode = "update"
    state = StateGrowth.WITH_CALENDAR

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        redis: RedisCounters | None = None,
    ):
        super().__init__(spark, folder)
        self.counters = CounterTable(spark, f"{self.folder}/counters", redis)

    def transform(self, df: DataFrame) -> DataFrame:
        return totals(with_counter_keys(notification_facts(df)), "counter_key")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counters.set(batch_df, batch_id)

    def result(self) -> DataFrame:
        return cast_amounts_to_double(self.counters.read())


class BatchDeltas(PerBatchJob):
    """Appends per-batch totals by hour and province, without using streaming state.

    Each delta is tagged with its ``batch_id`` and ``run`` name; ``delta_rows`` is the number of
    deltas merged into a compacted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        provinces: DataFrame,
        folder: str | None = None,
        run: str = "live",
    ):
        super().__init__(spark, folder)
        self.provinces = provinces
        self.run = run
        schema = (
            f"run string, hour string, province string, {VOLUME_SCHEMA}, "
            "failed_orders bigint, delta_rows bigint"
        )
        self.table = TotalsTable(
            spark, f"{self.folder}/table", schema, ["run", "hour", "province"]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        enriched_df = with_province(notification_facts(df), self.provinces)
        return enriched_df.select(
            "hour", "province", "is_success", "amount", "latency_ms"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata = {"run": F.lit(self.run), "delta_rows": F.lit(1)}
        self.table.append(
            totals(batch_df, "hour", "province").withColumns(metadata), batch_id
        )

    def result(self) -> DataFrame:
        return cast_amounts_to_double(self.table.read().drop("run"))


class UniqueDailyTotals(UpsertJob):
    """Daily totals that count each notification once, however late its duplicates arrive.

    Deduplication has no time limit, so every key stays in the state store. It uses an aggregation
    rather than ``dropDuplicates`` so that large numbers of duplicates are combined before the shuffle.
    """

    state = StateGrowth.WITH_TRAFFIC
    schema = f"day string, {MEASURES_SCHEMA}"
    keys = ("day",)

    def transform(self, df: DataFrame) -> DataFrame:
        # In a streaming query, now() is the micro-batch timestamp and is stable across retries.
        notifications_df = notification_facts(df, "orderid").withColumn(
            "batch_time", F.now()
        )
        deduplicated_df = notifications_df.groupBy(*NOTIFICATION_DEDUP_KEYS).agg(
            F.expr("min(batch_time) = max(batch_time) AS is_new")
        )
        return deduplicated_df.filter("is_new").withColumn(
            "servicename", F.lit(Stage.NOTIFICATION.service)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(
            totals(facts(batch_df, Stage.NOTIFICATION), "day"),
            batch_id,
            *sum_columns(*MEASURE_COLUMNS),
        )


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`RunningCounters`."""
    return replay(RunningCounters(spark), data_dir)


def stream_batch_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`BatchDeltas` in offset order, then compact the deltas."""
    job = BatchDeltas(spark, read_provinces(spark, data_dir), run="replay")
    replay(job, data_dir, wave_by_offset)
    job.table.compact()
    return job.result()


def stream_dedup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`UniqueDailyTotals`."""
    return replay(UniqueDailyTotals(spark), data_dir)
