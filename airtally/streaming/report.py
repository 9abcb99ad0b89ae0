"""Streaming report on top-up notifications: daily and hourly counters and three province tables."""

import math
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.fields import in_stage
from airtally.operators.facts import with_measures
from airtally.operators.messages import validate_messages
from airtally.operators.provinces import build_province_lookup, with_province
from airtally.operators.totals import (
    MEASURE_COLUMNS,
    VOLUME_COLUMNS,
    VOLUME_SCHEMA,
    measures,
    cast_amounts_to_double,
    sum_columns,
)
from airtally.schema import ALL_VALUES, Stage
from airtally.session import cached
from airtally.sinks.batch_tables import BatchTable, KeyedTable, TotalsTable
from airtally.sinks.counters import CounterTable, RedisCounters, with_counter_keys
from airtally.sinks.dashboard import NOTIFICATION_LAYOUTS, build_dashboard_tables
from airtally.sinks.jdbc import Database
from airtally.sinks.tables import run_writes_concurrently
from airtally.sources.archive import read_provinces, read_table
from airtally.sources.brokers import BATCH_CAP, BATCH_SECONDS, Broker, topic_partition
from airtally.sources.files import read_province_file
from airtally.sources.replay import (
    REPLAY_BATCHES,
    get_max_partition_size,
    restore_backlog,
    restore_province_file,
)
from airtally.streaming.facts import DeadLetters
from airtally.streaming.job import PerBatchJob
from airtally.streaming.offsets import GroupOffsets, get_next_offsets
from airtally.workspace import new_folder_path, scratch_folder

# Largest per-partition backlog replayed at the live rate limit; larger ones take about ten batches.
MAX_RATE_LIMITED_BACKLOG = 20_000

_RESULT_COLUMNS = (
    "report",
    "bucket",
    "province",
    "total_orders",
    "success_orders",
    "failed_orders",
    "total_amount",
    "total_latency_ms",
)


class LiveReport(PerBatchJob):
    """Parses each micro-batch once and derives all five outputs from its hourly province totals.

    The counters hold running totals, while per-batch totals are appended to the province tables.
    Rejected messages go to ``quarantine``, ``intake`` records each batch's volume per partition,
    and ``positions`` tracks the offsets reached by all outputs. Results are also written to
    ``redis`` and ``database`` for the dashboards.
    """

    def __init__(
        self,
        spark: SparkSession,
        provinces: DataFrame,
        folder: str | None = None,
        redis: RedisCounters | None = None,
        database: Database | None = None,
    ):
        super().__init__(spark, folder)
        self.provinces = provinces
        self.database = database
        self.counters = CounterTable(spark, f"{self.folder}/counters", redis)
        self.tables = {
            layout: TotalsTable(
                spark, f"{self.folder}/{layout.name}", layout.schema, layout.keys
            )
            for layout in NOTIFICATION_LAYOUTS
        }
        self.quarantine = BatchTable(
            spark, f"{self.folder}/quarantine", DeadLetters.schema
        )
        schema = (
            f"topic string, partition_no int, message_count bigint, {VOLUME_SCHEMA}"
        )
        self.intake = BatchTable(spark, f"{self.folder}/intake", schema)
        schema = "topic_partition string, next_offset bigint"
        self.positions = KeyedTable(
            spark, f"{self.folder}/positions", schema, ["topic_partition"]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        enriched_df = with_province(
            with_measures(validate_messages(df)), self.provinces
        )
        is_fact = F.col("reason").isNull() & in_stage(Stage.NOTIFICATION)
        return enriched_df.select(
            "topic",
            "partition_no",
            "msg_offset",
            F.when(is_fact, F.struct("day", "hour", "province")).alias("cell"),
            F.expr(
                "IF(reason IS NULL, NULL, struct(msg_offset, reason, msg_value)) AS reject"
            ),
            "is_success",
            *(
                F.when(is_fact, F.col(name)).alias(name)
                for name in ("amount", "latency_ms")
            ),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._write_outputs(batch_df, batch_id, self.database)

    def result(self, before: int | None = None) -> DataFrame:
        """Return the union of all five outputs' totals, with nulls for missing measures."""
        counters_df = self.counters.read_totals(before).selectExpr(
            "IF(length(counter_key) = 8, 'daily', 'hourly') AS report",
            "counter_key AS bucket",
            f"'{ALL_VALUES}' AS province",
            *MEASURE_COLUMNS,
        )
        table_dfs = (
            table.read(before).selectExpr(
                f"'{layout.name}' AS report", f"{layout.buckets[-1]} AS bucket", "*"
            )
            for layout, table in self.tables.items()
        )
        report_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            table_dfs,
            counters_df,
        )
        return cast_amounts_to_double(report_df.selectExpr(*_RESULT_COLUMNS))

    def _write_outputs(
        self, batch_df: DataFrame, batch_id: int, database: Database | None
    ) -> None:
        agg_df = batch_df.groupBy("topic", "partition_no", "cell", "reject").agg(
            *measures(), F.expr("max(msg_offset) AS msg_offset")
        )
        hourly_df = agg_df.filter("cell IS NOT NULL").selectExpr(
            "cell.*", *MEASURE_COLUMNS
        )
        rejected_df = agg_df.filter("reject IS NOT NULL").selectExpr(
            "topic", "partition_no", "reject.*"
        )
        intake_df = agg_df.groupBy("topic", "partition_no").agg(
            F.expr("sum(total_orders) AS message_count"),
            *(
                F.expr(f"sum(IF(cell IS NULL, 0, {name})) AS {name}")
                for name in VOLUME_COLUMNS
            ),
        )
        writes = [
            partial(self.quarantine.write, rejected_df, batch_id),
            partial(self.intake.write, intake_df, batch_id),
            partial(self.counters.add, with_counter_keys(hourly_df), batch_id),
        ]
        for layout, table in self.tables.items():
            writes.append(partial(table.append, layout.report(hourly_df), batch_id))
        if database:
            dashboard_tables = build_dashboard_tables(hourly_df)
            writes.append(
                partial(
                    database.append_once, dashboard_tables, self.stream_name, batch_id
                )
            )
        with cached(agg_df):
            run_writes_concurrently(self.spark, writes)
            self.positions.upsert(get_next_offsets(agg_df), batch_id)


class TakeoverReport(LiveReport):
    """A :class:`LiveReport` that resumes from a consumer group's stored offsets.

    Messages the group already consumed are backfilled once, as batch 0 of the outputs. That batch
    is not written to the database, because the group has already appended it there.
    """

    def __init__(
        self,
        spark: SparkSession,
        provinces: DataFrame,
        stored_offsets: DataFrame,
        group: str,
        folder: str | None = None,
        redis: RedisCounters | None = None,
        database: Database | None = None,
    ):
        super().__init__(spark, provinces, folder, redis, database)
        self.offsets = GroupOffsets(stored_offsets, group, self.folder)

    def subscribe(self, broker: Broker, batch_cap: int | None = None) -> DataFrame:
        """Backfill the group's history if needed, then return a stream starting at its offsets."""
        starting_offsets = self.offsets.starts()
        if self.positions.next_batch_id() == 0:
            offsets_df = self.offsets.first_copy.read().select(
                "topic_partition", "next_offset"
            )
            messages_df = broker.read(self.spark).select("*", topic_partition())
            # Safe to broadcast: starts() has already checked that the offsets table is small.
            history_df = messages_df.join(F.broadcast(offsets_df), "topic_partition")
            self._write_outputs(
                self.transform(history_df.filter("msg_offset < next_offset")), 0, None
            )
        return broker.subscribe(self.spark, batch_cap, starting_offsets)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id + 1)
        self.offsets.save(self.positions.changes.read([batch_id + 1]), batch_id)


def start_live_report(
    spark: SparkSession,
    broker: Broker,
    province_file: str,
    output: str,
    *,
    interval_seconds: int | None = BATCH_SECONDS,
    batch_cap: int | None = BATCH_CAP,
    group: str | None = None,
    stored_offsets: DataFrame | None = None,
    positions: Mapping[str, int] | None = None,
    redis: RedisCounters | None = None,
    database: Database | None = None,
) -> StreamingQuery:
    """Start or resume the :class:`LiveReport` in ``output``.

    ``batch_cap`` limits the messages per partition in each batch; None disables the limit. Pass
    ``group`` and ``stored_offsets`` to run a :class:`TakeoverReport` for that consumer group. To
    skip history instead, pass starting offsets as ``positions``, keyed by ``<topic>-<partition>``.
    """
    if (group is None) != (stored_offsets is None) or (group and positions):
        raise ValueError(
            "Give a group together with its offset store, or positions, or neither."
        )
    provinces = build_province_lookup(read_province_file(spark, province_file))
    if group is None:
        job = LiveReport(spark, provinces, output, redis, database)
        return job.start(
            broker.subscribe(spark, batch_cap, positions), interval_seconds
        )
    job = TakeoverReport(
        spark, provinces, stored_offsets, group, output, redis, database
    )
    return job.start(job.subscribe(broker, batch_cap), interval_seconds)


def stream_report_job(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Run the live report on archived messages, rate-limited to about ``num_batches`` batches."""
    batch_cap = math.ceil(get_max_partition_size(spark, data_dir) / num_batches) or 1
    return _drain_backlog(spark, data_dir, batch_cap).result()


def stream_catchup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog under a rate limit and return ingestion statistics per partition."""
    max_partition_size = get_max_partition_size(spark, data_dir)
    batch_cap = (
        BATCH_CAP
        if max_partition_size <= MAX_RATE_LIMITED_BACKLOG
        else max_partition_size // 10
    )
    intake_df = _drain_backlog(spark, data_dir, batch_cap).intake.read()
    partition_stats_df = intake_df.groupBy("topic", "partition_no").agg(
        *sum_columns("message_count", *VOLUME_COLUMNS),
        F.expr(f"{batch_cap}L AS intake_cap"),
        F.expr("count(*) AS batch_count"),
        F.expr("max(message_count) AS largest_batch"),
    )
    return cast_amounts_to_double(partition_stats_df)


def stream_takeover_job(
    spark: SparkSession,
    data_dir: str,
    group: str = "reports",
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Resume from a consumer group and return each measure's backfilled and final values."""
    batch_cap = math.ceil(get_max_partition_size(spark, data_dir) / num_batches) or 1
    offsets_df = read_table(spark, data_dir, "stored_offsets")
    report = _drain_backlog(
        spark, data_dir, batch_cap, group=group, stored_offsets=offsets_df
    )
    keys = ["report", "bucket", "province"]
    history_df = report.result(before=1).unpivot(keys, None, "measure", "history_value")
    final_df = report.result().unpivot(keys, None, "measure", "final_value").dropna()
    return history_df.join(final_df, [*keys, "measure"], "right").fillna(0)


def _drain_backlog(
    spark: SparkSession, data_dir: str, batch_cap: int, **kwargs
) -> LiveReport:
    """Run :func:`start_live_report` on all archived messages and return a report on its outputs."""
    output = new_folder_path(spark, "live-report")
    with scratch_folder(spark) as scratch_dir:
        broker = restore_backlog(spark, data_dir, scratch_dir, batch_cap)
        province_file = restore_province_file(spark, data_dir, scratch_dir)
        start_live_report(
            spark,
            broker,
            province_file,
            output,
            interval_seconds=None,
            batch_cap=batch_cap,
            **kwargs,
        ).awaitTermination()
    return LiveReport(spark, read_provinces(spark, data_dir), output)
