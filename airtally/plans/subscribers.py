"""Subscriber reports: activity, spending and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import safe_divide
from airtally.functions.sketches import distinct_sketch
from airtally.functions.times import (
    day_number,
    digits_to_timestamp,
    millis_between,
    time_digits,
)
from airtally.operators.orders import order_records, succeeded_at
from airtally.operators.provinces import with_province
from airtally.operators.running import cumulative_distribution
from airtally.operators.timeseries import asof_join_forward
from airtally.operators.totals import cast_amounts_to_double
from airtally.schema import Stage
from airtally.sinks.tables import write_table
from airtally.sources.archive import (
    read_provinces,
    read_records,
    read_subscriber_topups,
)
from airtally.workspace import materialize, new_folder_path


def subscriber_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each subscriber's top-up recency, frequency and amount, ranked by total spend.

    Ranks come from a running count over the distinct totals to avoid a global sort of subscribers.
    """
    profiles = (
        read_subscriber_topups(spark, data_dir)
        .groupBy("phoneno")
        .agg(
            F.expr("count(*) AS topups"),
            F.expr("sum(amount) AS total_amount"),
            F.expr("min(start_ts) AS first_start"),
            F.expr("max(start_ts) AS last_start"),
            F.expr("int(count(DISTINCT day)) AS active_days"),
        )
    )
    profiles = materialize(profiles, "subscribers")
    ranks = cumulative_distribution(profiles, [], "total_amount").selectExpr(
        "total_amount", "group_total - running_total + 1 AS spend_rank"
    )
    # The join key is skewed because many subscribers share the same total. With both sides
    # materialized, Spark can either broadcast one or let AQE split the skewed partitions.
    ranked = profiles.join(materialize(ranks, "spend-ranks"), "total_amount")
    return cast_amounts_to_double(ranked.select(*profiles.columns, "spend_rank"))


def subscriber_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for subscriber cohorts defined by their first top-up day."""
    # The size of each collected set is bounded by the date range, not the number of top-ups.
    per_subscriber = read_subscriber_topups(spark, data_dir).groupBy("phoneno")
    active_days = per_subscriber.agg(F.collect_set("day").alias("days"))
    cohort_activity = (
        active_days.selectExpr("array_min(days) AS cohort_day", "days")
        .selectExpr("cohort_day", "explode(days) AS day")
        .groupBy("cohort_day", "day")
        .agg(F.count("*").alias("active_subscribers"))
    )
    return cohort_activity.select(
        "cohort_day",
        (day_number("day") - day_number("cohort_day")).alias("days_since"),
        "active_subscribers",
        F.expr("max(active_subscribers) OVER (PARTITION BY cohort_day) AS cohort_size"),
    ).withColumn("retention", safe_divide("active_subscribers", "cohort_size"))


def retry_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed order, find the subscriber's next delivered order and time to its start."""
    orders = (
        order_records(read_records(spark, data_dir))
        .groupBy("order_id")
        .agg(
            F.expr("min(nullif(phoneno, '')) AS phoneno"),
            F.min(time_digits("requestid")).alias("start"),
            F.bool_or(succeeded_at(Stage.NOTIFICATION)).alias("is_delivered"),
            F.expr("bool_or(NOT is_success) AS has_failure"),
        )
        .filter(
            "phoneno IS NOT NULL AND start IS NOT NULL AND (is_delivered OR has_failure)"
        )
        .select(
            "order_id",
            "phoneno",
            digits_to_timestamp("start").alias("start"),
            "is_delivered",
        )
    )
    orders = materialize(orders, "decided-orders")
    failed = orders.filter("NOT is_delivered")
    delivered = orders.filter("is_delivered")
    return asof_join_forward(failed, delivered, "phoneno", "start", "order_id").select(
        "order_id",
        "phoneno",
        F.col("next_value").alias("retry_order_id"),
        millis_between("start", "next_at").alias("wait_ms"),
    )


def approx_rolling_subscribers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an HLL sketch per day and province to ``sketches`` and estimate active subscribers."""
    output = output or new_folder_path(spark, "subscriber-sketches")
    enriched = with_province(
        read_subscriber_topups(spark, data_dir), read_provinces(spark, data_dir)
    )
    sketches = enriched.groupBy("day", "province").agg(
        distinct_sketch("phoneno").alias("sketch")
    )
    return active_subscribers(write_table(sketches, f"{output}/sketches"))


def active_subscribers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active subscribers from stored daily HLL sketches."""
    window_sql = "OVER (PARTITION BY province ORDER BY day_number RANGE 6 PRECEDING)"
    return sketches.withColumn("day_number", day_number("day")).selectExpr(
        "day",
        "province",
        "hll_sketch_estimate(sketch) AS daily_subscribers",
        f"hll_sketch_estimate(hll_union_agg(sketch) {window_sql}) AS weekly_subscribers",
    )
