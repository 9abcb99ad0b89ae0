"""Volume reports: order counts and amounts by time period and province."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.fields import blank_to_null, null_to_empty, safe_divide
from airtally.functions.times import bucket, day_number
from airtally.operators.facts import REPORTED_STAGES, facts, topups
from airtally.operators.provinces import with_province
from airtally.operators.running import cumulative_distribution
from airtally.operators.totals import (
    MEASURE_COLUMNS,
    VOLUME_COLUMNS,
    busiest_provinces,
    cast_amounts_to_double,
    sum_columns,
    totals,
)
from airtally.schema import ALL_VALUES, Stage
from airtally.sources.archive import (
    read_network_facts,
    read_provinces,
    read_records,
    read_report_facts,
)

MINUTES_PER_DAY = 24 * 60


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide notification counts, amounts, success rate and mean latency per day."""
    return _build_overview(
        read_network_facts(spark, data_dir, Stage.NOTIFICATION), "day"
    )


def hourly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`daily_overview` metrics per hour, to validate or backfill hourly counters."""
    return _build_overview(
        read_network_facts(spark, data_dir, Stage.NOTIFICATION), "hour"
    )


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notification counts and success rate per hour."""
    overview = hourly_overview(spark, data_dir)
    return overview.select("hour", "total_orders", "success_orders", "success_rate")


def top_provinces_by_orders(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each day's top provinces by notification count, breaking ties by ascending name."""
    notifications = read_report_facts(spark, data_dir, Stage.NOTIFICATION)
    return busiest_provinces(totals(notifications, "day", "province"), count)


def province_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and successful notifications per day and province."""
    notifications = read_report_facts(spark, data_dir, Stage.NOTIFICATION)
    return _build_province_report(
        notifications, ["day"], "total_orders", "success_orders"
    )


def province_hourly_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of delivered top-ups per hour and province."""
    notifications = read_report_facts(spark, data_dir, Stage.NOTIFICATION)
    return _build_province_report(
        notifications, ["hour"], "success_orders", "total_amount"
    )


def province_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent and accepted requests per day and province."""
    requests = read_report_facts(spark, data_dir, Stage.REQUEST)
    return _build_province_report(requests, ["day"], "total_orders", "success_orders")


def province_hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sent and accepted request counts and the accepted amount per hour and province."""
    return _build_province_report(
        read_report_facts(spark, data_dir, Stage.REQUEST), ["hour"], *VOLUME_COLUMNS
    )


def province_minute_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sent and accepted request counts and the accepted amount per minute and province."""
    requests = read_report_facts(spark, data_dir, Stage.REQUEST)
    return _build_province_report(requests, ["day", "hour", "minute"], *VOLUME_COLUMNS)


def request_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up request totals by minute, hour, day and all time, per province and network-wide.

    The eight grouping sets are built from minute totals to avoid expanding each record eight times.
    """
    minutes = totals(
        read_report_facts(spark, data_dir, Stage.REQUEST), "minute", "province"
    )
    by_grain = minutes.withColumns(
        {grain: bucket("minute", grain) for grain in ("day", "hour")}
    )
    by_grain = by_grain.selectExpr(
        "province",
        *MEASURE_COLUMNS,
        "stack(4, 'minute', minute, 'hour', hour, 'day', day, 'all', '') AS (grain, bucket)",
    )
    by_scope = by_grain.selectExpr(
        "* EXCEPT (province)",
        f"stack(2, false, province, true, '{ALL_VALUES}') AS (is_network, province)",
    )
    return cast_amounts_to_double(
        by_scope.groupBy("grain", "bucket", "is_network", "province").agg(
            *sum_columns(*MEASURE_COLUMNS)
        )
    )


def minute_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, amounts and daily running totals for every minute of each active day."""
    per_minute = totals(
        read_network_facts(spark, data_dir, Stage.NOTIFICATION), "day", "minute"
    )
    # A day's 1,440 minutes fit in one row, so collect them into an array and zero-fill the gaps.
    per_day = per_minute.groupBy("day").agg(
        F.expr("collect_list(struct(minute, total_orders, total_amount)) AS busy")
    )
    zero_fill_sql = f"""transform(sequence(0, {MINUTES_PER_DAY - 1}), n -> struct(
        concat(day, lpad(100 * (n DIV 60) + n % 60, 4, '0')) AS minute,
        0 AS total_orders,
        0 AS total_amount))"""
    filled_minutes = (
        per_day.selectExpr("day", f"inline(concat(busy, {zero_fill_sql}))")
        .groupBy("day", "minute")
        .agg(*sum_columns("total_orders", "total_amount"))
    )
    window_sql = "OVER (PARTITION BY day ORDER BY minute ROWS UNBOUNDED PRECEDING)"
    return cast_amounts_to_double(
        filled_minutes.selectExpr(
            "* EXCEPT (day)",
            f"sum(total_orders) {window_sql} AS running_orders",
            f"sum(total_amount) {window_sql} AS running_amount",
        )
    )


def province_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's daily amount day over day, week over week and to the network total."""
    daily = totals(
        read_report_facts(spark, data_dir, Stage.NOTIFICATION), "day", "province"
    )
    province_window = Window.partitionBy("province").orderBy("day_number")
    amount = F.sum("total_amount")
    comparison = daily.withColumn("day_number", day_number("day")).select(
        "day",
        "province",
        "total_amount",
        amount.over(province_window.rangeBetween(-1, -1)).alias("day_before_amount"),
        amount.over(province_window.rangeBetween(-7, -7)).alias("week_before_amount"),
        amount.over(Window.partitionBy("day")).alias("network_amount"),
    )
    ratios = {
        "day_ratio": safe_divide("total_amount", "day_before_amount"),
        "network_share": safe_divide("total_amount", "network_amount"),
    }
    return cast_amounts_to_double(comparison.withColumns(ratios).drop("network_amount"))


def request_notification_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile accepted request totals with notification totals per day and province."""
    report_facts = read_report_facts(spark, data_dir, *REPORTED_STAGES)
    daily = (
        report_facts.withColumn("is_request", F.col("stage") == Stage.REQUEST.service)
        .groupBy("day", "province")
        .agg(
            F.expr("count_if(is_request AND is_success) AS accepted_requests"),
            F.expr("sum(IF(is_request, amount, 0)) AS requested_amount"),
            F.expr("count_if(NOT is_request) AS notifications"),
            F.expr("sum(IF(is_request, 0, amount)) AS delivered_amount"),
        )
    )
    return cast_amounts_to_double(
        daily.selectExpr("*", "accepted_requests - notifications AS order_gap")
    )


def channel_gateway_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, amounts and exact subscriber counts by channel and gateway, with subtotals."""
    per_subscriber = totals(
        facts(read_records(spark, data_dir), Stage.NOTIFICATION),
        null_to_empty("channelcode"),
        null_to_empty("gateway_id"),
        blank_to_null("phoneno"),
    )
    cube = per_subscriber.cube("channelcode", "gateway_id").agg(
        F.expr("array('both', 'channel', 'gateway', 'all')[grouping_id()] AS grain"),
        *sum_columns(*VOLUME_COLUMNS),
        F.count_distinct("phoneno").alias("subscribers"),
    )
    return cast_amounts_to_double(
        cube.selectExpr(
            "grain",
            f"coalesce(channelcode, '{ALL_VALUES}') AS channel_code",
            f"coalesce(gateway_id, '{ALL_VALUES}') AS gateway_id",
            *VOLUME_COLUMNS,
            "subscribers",
        )
    )


def denomination_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count top-ups per province and denomination, with individual and cumulative shares."""
    enriched = with_province(
        topups(read_records(spark, data_dir)), read_provinces(spark, data_dir)
    )
    return cumulative_distribution(enriched, ["province"], "amount").select(
        "province",
        "amount",
        F.col("occurrences").alias("topups"),
        safe_divide("occurrences", "group_total").alias("province_share"),
        safe_divide("running_total", "group_total").alias("cumulative_share"),
    )


def _build_overview(notifications: DataFrame, grain: str) -> DataFrame:
    overview = totals(notifications, grain).select(
        grain,
        *MEASURE_COLUMNS,
        safe_divide("success_orders", "total_orders").alias("success_rate"),
        safe_divide("total_latency_ms", "success_orders").alias("avg_latency_ms"),
    )
    return cast_amounts_to_double(overview)


def _build_province_report(
    report_facts: DataFrame, grains: list[str], *measures: str
) -> DataFrame:
    keys = [*grains, "province"]
    return cast_amounts_to_double(totals(report_facts, *keys).select(*keys, *measures))
