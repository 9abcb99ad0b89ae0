"""Two strategies for late notifications: keep state indefinitely, or bound it with a watermark."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.times import millis_between
from airtally.operators.messages import notification_facts
from airtally.operators.totals import VOLUME_SCHEMA, measures, sum_columns
from airtally.streaming.job import UpsertJob, replay

logger = logging.getLogger(__name__)

VERY_LATE_HOURS = 48


class LateArrivals(UpsertJob):
    """Hourly totals with no watermark, including counts of records sent after their hour ended."""

    schema = (
        f"hour string, {VOLUME_SCHEMA}, "
        "late_orders bigint, very_late_orders bigint, max_delay_ms bigint"
    )
    keys = ("hour",)

    def transform(self, df: DataFrame) -> DataFrame:
        hour_end = "date_trunc('HOUR', start_ts) + INTERVAL 1 HOUR"
        very_late_cutoff = f"{hour_end} + INTERVAL {VERY_LATE_HOURS} HOURS"
        return (
            notification_facts(df)
            .groupBy("hour")
            .agg(
                *measures(),
                F.expr(f"count_if(sent_at >= {hour_end}) AS late_orders"),
                F.expr(f"count_if(sent_at >= {very_late_cutoff}) AS very_late_orders"),
                F.max(millis_between("start_ts", "sent_at")).alias("max_delay_ms"),
            )
            .drop("total_latency_ms")
        )


class ClosingHourlyTotals(UpsertJob):
    """Hourly totals in bounded memory: a watermark closes old windows and evicts their state.

    Event time is capped at the send time, so one record with clock skew cannot advance the
    watermark past every window. The grand total has no window and is never evicted, so it exceeds
    the sum of the hourly totals by exactly the number of dropped records.
    """

    schema = (
        "hour string, aged_from timestamp, total_orders bigint, success_orders bigint"
    )
    keys = ("hour", "aged_from")

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            notification_facts(df)
            .withColumn("event_time", F.least("start_ts", "sent_at"))
            .withWatermark("event_time", f"{VERY_LATE_HOURS} hours")
            .withColumn("window", F.window("event_time", "1 hour"))
            .groupingSets([["window", "hour"], []], "window", "hour")
            .agg(*measures())
            .selectExpr(
                "hour", "window.end AS aged_from", "total_orders", "success_orders"
            )
        )

    def result(self) -> DataFrame:
        by_hour = self.table.read().filter("hour IS NOT NULL").groupBy("hour")
        return by_hour.agg(*sum_columns("total_orders", "success_orders"))

    def dropped_records(self) -> int:
        """Return the number of valid notifications dropped by the watermark."""
        dropped_count = F.expr("sum(IF(hour IS NULL, total_orders, -total_orders))")
        return self.table.read().agg(dropped_count).first()[0] or 0


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`LateArrivals`."""
    return replay(LateArrivals(spark), data_dir)


def stream_bounded_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`ClosingHourlyTotals` and log the dropped count."""
    job = ClosingHourlyTotals(spark)
    hourly_df = replay(job, data_dir)
    logger.warning(
        "%d notifications came too late to be counted.", job.dropped_records()
    )
    return hourly_df
