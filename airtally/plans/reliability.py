"""Reliability reports: top-up failures by province, time and cause."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.fields import (
    blank_to_null,
    in_stage,
    is_success,
    null_to_empty,
    safe_divide,
    stage_name,
)
from airtally.functions.times import (
    bucket,
    hour_number,
    filter_valid_timestamps,
    millis_between,
)
from airtally.operators.totals import (
    is_high_failure_rate,
    sum_columns,
    top_n_per_day,
    totals,
)
from airtally.schema import Stage
from airtally.sources.archive import read_records, read_report_facts

HOURS_PER_WEEK = 7 * 24

# Dimension columns for failure patterns, mapped to their output column names.
PATTERN_FIELDS = {
    "provincecode": "province_code",
    "channelcode": "channel_code",
    "gateway_id": "gateway_id",
    "serverip": "server_ip",
}


def top_provinces_by_failures(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each day's top provinces by failed requests, breaking ties by ascending name."""
    daily = totals(read_report_facts(spark, data_dir, Stage.REQUEST), "day", "province")
    top_provinces = top_n_per_day(
        daily.filter("failed_orders > 0"), count, F.desc("failed_orders"), "province"
    )
    return top_provinces.select(
        "day", "rank", "province", "failed_orders", "total_orders"
    )


def province_hourly_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed notifications per hour and province, including active hours with no failures."""
    return _get_province_hourly_totals(spark, data_dir).select(
        "hour", "province", "failed_orders"
    )


def rolling_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's trailing 24-hour success rate for each active hour."""
    window_24h = (
        Window.partitionBy("province").orderBy("hour_number").rangeBetween(-23, 0)
    )
    return (
        _get_province_hourly_totals(spark, data_dir)
        .select(
            "hour",
            "province",
            "total_orders",
            F.sum("total_orders").over(window_24h).alias("orders_24h"),
            F.sum("success_orders").over(window_24h).alias("successes_24h"),
        )
        .withColumn("success_rate_24h", safe_divide("successes_24h", "orders_24h"))
    )


def province_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which a province had a high failure rate."""
    # Gaps and islands: hour_number minus the row number is constant across consecutive hours.
    row_number = F.row_number().over(
        Window.partitionBy("province").orderBy("hour_number")
    )
    return (
        _get_province_hourly_totals(spark, data_dir)
        .filter(is_high_failure_rate())
        .withColumn("run", F.col("hour_number") - row_number)
        .groupBy("province", "run")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.expr("int(count(*)) AS hour_count"),
            *sum_columns("total_orders", "failed_orders"),
        )
        .drop("run")
    )


def failure_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a binomial z-score for each province's hourly failures against its previous week."""
    window = (
        Window.partitionBy("province")
        .orderBy("hour_number")
        .rangeBetween(-HOURS_PER_WEEK, -1)
    )
    baseline_columns = {
        "past_orders": F.sum("total_orders").over(window).cast("decimal(19,0)"),
        "past_failures": F.sum("failed_orders").over(window).cast("decimal(19,0)"),
    }
    # Scale both the numerator and the denominator by past_orders. This keeps the numerator an
    # integer, so an hour that matches its baseline scores exactly 0.
    deviation_sql = "failed_orders * past_orders - total_orders * past_failures"
    stddev_sql = (
        "sqrt(double(total_orders) * past_failures * (past_orders - past_failures))"
    )
    return (
        _get_province_hourly_totals(spark, data_dir)
        .withColumns(baseline_columns)
        .select(
            "hour",
            "province",
            "total_orders",
            "failed_orders",
            safe_divide("past_failures", "past_orders").alias("baseline_rate"),
            safe_divide(deviation_sql, stddev_sql).alias("z_score"),
        )
    )


def failure_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by stage and result code, with the most frequent message for each."""
    message_counts = (
        read_records(spark, data_dir)
        .filter(~is_success() & in_stage(*Stage))
        .groupBy(stage_name().alias("stage"), null_to_empty("bussinessrst"), "retmsg")
        .agg(F.count("*").alias("failures"))
    )
    code_counts = message_counts.groupBy(
        "stage", F.col("bussinessrst").alias("result_code")
    ).agg(
        *sum_columns("failures"),
        F.expr(
            "min(struct(-failures, retmsg)) FILTER (WHERE retmsg IS NOT NULL) AS commonest"
        ),
    )
    return code_counts.selectExpr(
        "* EXCEPT (commonest)",
        "failures / sum(failures) OVER (PARTITION BY stage) AS stage_share",
        "commonest.retmsg AS top_message",
    )


def failure_patterns(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Find frequent province, channel, gateway and server combinations in failed notifications.

    ``lift`` is a pattern's failure rate divided by the overall rate. With only four dimensions,
    a cube over the observed combinations enumerates every pattern exactly in a single pass.
    """
    fields = list(PATTERN_FIELDS)
    combinations = (
        read_records(spark, data_dir)
        .filter(in_stage(Stage.NOTIFICATION))
        .groupBy(*map(blank_to_null, fields))
        .agg(F.count("*").alias("records"), F.count_if(~is_success()).alias("failures"))
    )
    overall_totals = combinations.agg(
        F.struct(*sum_columns("records", "failures"))
    ).scalar()
    non_null_keys_sql = " AND ".join(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in fields
    )
    patterns = (
        combinations.cube(*fields)
        .agg(
            *sum_columns("records", "failures"),
            F.expr(f"{non_null_keys_sql} AS fixes_no_blank"),
        )
        .filter(f"fixes_no_blank AND coalesce({', '.join(fields)}) IS NOT NULL")
        .withColumn("overall", overall_totals)
        .filter(f"failures > 0 AND 100 * failures >= {min_percent} * overall.failures")
    )
    return patterns.selectExpr(
        *(f"coalesce({field}, '') AS {name}" for field, name in PATTERN_FIELDS.items()),
        "records",
        "failures",
        "(failures / records) / (overall.failures / overall.records) AS lift",
    )


def server_interface_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each server's hourly calls to the provinces: volume, errors by type and latency."""
    requests = read_records(spark, data_dir).filter(in_stage(Stage.REQUEST))
    calls = filter_valid_timestamps(
        requests, called_at="startreqtime", answered_at="endreqtime"
    ).select(
        bucket("startreqtime", "hour").alias("call_hour"),
        null_to_empty("serverip").alias("server_ip"),
        is_success("interfacrst").alias("got_through"),
        is_success().alias("is_success"),
        millis_between("called_at", "answered_at").alias("call_ms"),
    )
    return calls.groupBy("call_hour", "server_ip").agg(
        F.expr("count(*) AS calls"),
        F.expr("count_if(NOT got_through) AS interface_errors"),
        F.expr("count_if(got_through AND NOT is_success) AS business_errors"),
        F.expr("avg(call_ms) AS avg_call_ms"),
        F.expr("max(call_ms) AS max_call_ms"),
    )


def _get_province_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate notifications by hour and province, so windows scale with time span, not volume."""
    hourly = totals(
        read_report_facts(spark, data_dir, Stage.NOTIFICATION), "hour", "province"
    )
    return hourly.withColumn("hour_number", hour_number("hour"))
