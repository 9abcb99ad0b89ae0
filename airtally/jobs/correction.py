"""Reconcile the live report with the log files, which are unaffected by message loss or resends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.times import bucket
from airtally.jobs.publishing import LOG_TOPIC
from airtally.operators.messages import notification_facts
from airtally.operators.provinces import with_province
from airtally.operators.totals import (
    MEASURE_COLUMNS,
    MEASURES_SCHEMA,
    cast_amounts_to_double,
    sum_columns,
    totals,
)
from airtally.session import cached
from airtally.sinks.batch_tables import BatchTable
from airtally.sinks.counters import CounterTable, RedisCounters, with_counter_keys
from airtally.sources.archive import (
    read_repartitioned_log_lines,
    read_repartitioned_messages,
    read_provinces,
)
from airtally.workspace import new_folder_path

_GROUP_KEYS = ("hour", "province")
_DELTA_COLUMNS = (
    "orders_change",
    "success_change",
    "amount_change",
    "latency_change_ms",
)


class CorrectedReport:
    """An append-only table of totals per hour and province, and its counters."""

    def __init__(
        self, spark: SparkSession, folder: str, redis: RedisCounters | None = None
    ):
        schema = (
            f"hour string, province string, {MEASURES_SCHEMA}, is_adjustment boolean"
        )
        self.rows = BatchTable(spark, f"{folder}/report", schema)
        self.counters = CounterTable(spark, f"{folder}/counters", redis)

    def begin(self, live_totals: DataFrame) -> None:
        """Write the message-based totals as the initial batch, unless it already exists."""
        if not self.rows.has(0):
            baseline = live_totals.groupBy(*_GROUP_KEYS).agg(
                *sum_columns(*MEASURE_COLUMNS)
            )
            self.rows.write(baseline.withColumn("is_adjustment", F.lit(False)), 0)
        self._update_counters()

    def correct(self, expected: DataFrame) -> None:
        """Append an adjustment for each hour and province whose totals differ from ``expected``."""
        negated = self.rows.read().selectExpr(
            *_GROUP_KEYS, *(f"-{measure}" for measure in MEASURE_COLUMNS)
        )
        deltas = (
            expected.select(*_GROUP_KEYS, *MEASURE_COLUMNS)
            .union(negated)
            .groupBy(*_GROUP_KEYS)
            .agg(*sum_columns(*MEASURE_COLUMNS))
        )
        with cached(deltas.filter(_any_nonzero(MEASURE_COLUMNS))) as adjustments:
            if not adjustments.isEmpty():
                flagged = adjustments.withColumn("is_adjustment", F.lit(True))
                self.rows.write(flagged, self.rows.next_batch_id())
        self._update_counters()

    def changes(self) -> DataFrame:
        """Return the net adjustments and corrected totals for each changed hour and province."""
        delta_exprs = (
            F.expr(f"sum(IF(is_adjustment, {measure}, 0)) AS {delta_column}")
            for measure, delta_column in zip(MEASURE_COLUMNS, _DELTA_COLUMNS)
        )
        hourly = (
            self.rows.read()
            .groupBy(*_GROUP_KEYS)
            .agg(*delta_exprs, *sum_columns(*MEASURE_COLUMNS))
        )
        return cast_amounts_to_double(hourly.filter(_any_nonzero(_DELTA_COLUMNS)))

    def _update_counters(self) -> None:
        """Apply pending report batches to the counters, including any from an interrupted run."""
        for batch_id in range(
            self.counters.table.next_batch_id(), self.rows.next_batch_id()
        ):
            batch = self.rows.read([batch_id]).withColumn("day", bucket("hour", "day"))
            self.counters.add(with_counter_keys(batch), batch_id)


def live_report_correction_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = LOG_TOPIC,
) -> DataFrame:
    """Build the report from the messages, then correct one topic's totals from the log files."""
    report = CorrectedReport(
        spark, output or new_folder_path(spark, "corrected-report")
    )
    messages = read_repartitioned_messages(spark, data_dir).select(
        "msg_value",
        F.lit(True).alias("is_live"),
        (F.col("topic") != topic).alias("is_true"),
    )
    payloads = messages.union(
        read_repartitioned_log_lines(spark, data_dir).selectExpr(
            "line_text", "false", "true"
        )
    )
    enriched = with_province(
        notification_facts(payloads), read_provinces(spark, data_dir)
    )
    with cached(
        totals(enriched, *_GROUP_KEYS, "is_live", "is_true")
    ) as totals_by_source:
        report.begin(totals_by_source.filter("is_live"))
        report.correct(totals_by_source.filter("is_true"))
    return report.changes()


def _any_nonzero(columns: tuple[str, ...]) -> str:
    return " OR ".join(f"{column} <> 0" for column in columns)
