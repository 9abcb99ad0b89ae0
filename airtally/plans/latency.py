"""Top-up latency and concurrency analyses."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import in_stage, null_to_empty
from airtally.functions.times import (
    MINUTE_BUCKET_DIVISOR,
    time_bucket,
    checked_digits,
    digits_to_timestamp,
    is_valid_time,
    millis_between,
)
from airtally.operators.facts import topups
from airtally.operators.orders import STAGE_TIME_COLUMNS, build_order_timelines
from airtally.operators.provinces import with_province
from airtally.operators.running import cumulative_distribution, nearest_rank_percentile
from airtally.operators.totals import sum_columns, top_n_per_day
from airtally.schema import Stage
from airtally.sources.archive import read_provinces, read_records

# This accuracy bounds a quantile's rank error to 0.1% of the group size.
QUANTILE_ACCURACY = 1000


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p95, p99 and maximum top-up latency per day and province."""
    enriched = with_province(
        topups(read_records(spark, data_dir)), read_provinces(spark, data_dir)
    )
    keys = ["day", "province"]
    return (
        cumulative_distribution(enriched, keys, "latency_ms")
        .groupBy(*keys)
        .agg(
            F.sum("occurrences").alias("success_orders"),
            *(
                nearest_rank_percentile("latency_ms", percent).alias(f"p{percent}_ms")
                for percent in (50, 95, 99)
            ),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 top-up latency per day and gateway with one small shuffle."""
    quantiles = (
        topups(read_records(spark, data_dir))
        .groupBy("day", null_to_empty("gateway_id"))
        .agg(
            F.count("*").alias("success_orders"),
            F.percentile_approx(
                "latency_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY
            ).alias("ms"),
        )
    )
    return quantiles.selectExpr(
        "* EXCEPT (ms)", "ms[0] AS p50_ms", "ms[1] AS p95_ms", "ms[2] AS p99_ms"
    )


def slowest_recharges(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the slowest completed top-ups per day, deduplicating reloaded records."""
    candidates = topups(read_records(spark, data_dir)).selectExpr(
        "day", "record_id", "orderid AS order_id", "provincecode", "latency_ms"
    )
    slowest = top_n_per_day(
        candidates.distinct(), count, F.desc("latency_ms"), "record_id"
    )
    return with_province(slowest, read_provinces(spark, data_dir)).select(
        "day", "rank", "record_id", "order_id", "province", "latency_ms"
    )


def stage_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time between consecutive stages per day; negative durations indicate clock skew."""
    transitions = [
        F.struct(
            time_bucket(start_col, "day").alias("day"),
            F.lit(stage.number).alias("from_stage"),
            millis_between(start_col, end_col).alias("duration_ms"),
        )
        for (stage, start_col), (_, end_col) in pairwise(STAGE_TIME_COLUMNS.items())
    ]
    durations = build_order_timelines(read_records(spark, data_dir)).select(
        F.inline(F.array(*transitions))
    )
    keys = ["day", "from_stage"]
    return (
        cumulative_distribution(
            durations.filter("duration_ms IS NOT NULL"), keys, "duration_ms"
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(occurrences) AS order_count"),
            F.expr("sum(IF(duration_ms < 0, occurrences, 0)) AS negative_count"),
            F.expr(
                "sum(double(duration_ms) * occurrences) / sum(occurrences) AS avg_ms"
            ),
            *(
                nearest_rank_percentile("duration_ms", percent).alias(f"p{percent}_ms")
                for percent in (50, 95)
            ),
        )
    )


def peak_orders_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of in-flight top-ups per hour and when it was first reached.

    Concurrency at any timestamp is the running total of starts minus ends, which avoids comparing
    orders pairwise. The peak increase is computed within each minute, so the global running total
    only needs one row per minute.
    """
    notifications = read_records(spark, data_dir).filter(
        in_stage(Stage.NOTIFICATION)
        & is_valid_time("requestid")
        & is_valid_time("receivenotifytime")
    )
    intervals = notifications.select(
        checked_digits("requestid").alias("began"),
        checked_digits("receivenotifytime").alias("ended"),
    ).filter("ended > began")
    deltas = (
        intervals.selectExpr(
            "stack(2, began, 1, 1, ended, -1, 0) AS (instant, change, started)"
        )
        .groupBy("instant")
        .agg(*sum_columns("change", "started"))
    )
    minute_window = "PARTITION BY minute ORDER BY instant ROWS UNBOUNDED PRECEDING"
    minute_stats = (
        deltas.selectExpr("*", f"instant DIV {MINUTE_BUCKET_DIVISOR} AS minute")
        .selectExpr("*", f"sum(change) OVER ({minute_window}) AS rise")
        .groupBy("minute")
        .agg(
            *sum_columns("change", "started"),
            F.expr(
                "max(struct(rise, -instant, instant)) FILTER (WHERE started > 0) AS peak"
            ),
        )
    )
    minute_peaks = minute_stats.selectExpr(
        "started",
        "peak.instant",
        "sum(change) OVER (ORDER BY minute) - change + peak.rise AS level",
    )
    return (
        minute_peaks.filter("started > 0")
        .withColumn("at", digits_to_timestamp("instant"))
        .groupBy(time_bucket("at", "hour").alias("hour"))
        .agg(
            *sum_columns("started"),
            F.expr("max(level) AS peak_in_flight"),
            F.expr("min(struct(-level, at)).at AS peak_at"),
        )
    )
