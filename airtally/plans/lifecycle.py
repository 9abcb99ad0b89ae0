"""Order lifecycle analyses: timelines, funnels and path variants across the five stages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import safe_divide
from airtally.functions.times import (
    MINUTE_BUCKET_DIVISOR,
    time_bucket,
    checked_digits,
    digits_to_timestamp,
    is_valid_time,
    time_digits,
)
from airtally.operators.orders import order_records, build_order_timelines
from airtally.schema import Stage
from airtally.sources.archive import read_records
from airtally.workspace import materialize


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its stage times, first failed stage and delivery status."""
    return build_order_timelines(read_records(spark, data_dir))


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily orders that reached each stage, succeeded at it, and passed all stages up to it.

    Each order's stages are encoded as bitmasks, so a day aggregates to at most 243 combinations
    before being exploded across the five stages.
    """
    orders = (
        order_records(read_records(spark, data_dir))
        .withColumn("bit", F.expr("shiftleft(1, stage_no - 1)"))
        .groupBy("order_id")
        .agg(
            F.min(time_digits("requestid")).alias("start"),
            F.expr("bit_or(bit) AS seen"),
            F.expr("bit_or(IF(is_success, bit, 0)) AS won"),
        )
        .filter("start IS NOT NULL")
        .withColumn("start", digits_to_timestamp("start"))
    )
    bitmask_counts = orders.groupBy(
        time_bucket("start", "day").alias("day"), "seen", "won"
    ).agg(F.count("*").alias("orders"))
    funnel = (
        bitmask_counts.selectExpr(
            "*", f"explode(sequence(1, {len(Stage)})) AS stage_no"
        )
        .selectExpr("*", "shiftleft(1, stage_no) - 1 AS so_far")
        .groupBy("day", "stage_no")
        .agg(
            F.expr("sum(orders * getbit(seen, stage_no - 1)) AS reached"),
            F.expr("sum(orders * getbit(won, stage_no - 1)) AS succeeded"),
            F.expr("sum(IF(won & so_far = so_far, orders, 0)) AS passed"),
            F.expr("sum(orders) AS orders"),
        )
    )
    return funnel.withColumn("conversion", safe_divide("passed", "orders")).drop(
        "orders"
    )


def order_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by their sequence of stages and outcomes, such as ``1+ 2+ 3-``.

    Paths are built in per-minute segments first, so even for a very large order, a single task
    only collects the formatted segments.
    """
    events = (
        order_records(read_records(spark, data_dir))
        .filter(is_valid_time("logouttime"))
        .select(
            "order_id",
            checked_digits("logouttime").alias("logged"),
            F.expr("2 * stage_no + int(is_success) AS outcome"),
        )
    )
    # Encode each step as an integer that sorts by time, then stage, then failure before success.
    minute_steps = events.groupBy(
        "order_id", F.expr(f"logged DIV {MINUTE_BUCKET_DIVISOR} AS minute")
    ).agg(
        F.expr(
            f"collect_set(int(logged % {MINUTE_BUCKET_DIVISOR}) * 16 + outcome) AS steps"
        )
    )
    labels = tuple(f"{outcome // 2}{'-+'[outcome % 2]}" for outcome in range(16))
    segments = minute_steps.withColumn(
        "piece", _sort_and_join("steps", f"array{labels}[item % 16]")
    )
    orders = segments.groupBy("order_id").agg(
        F.expr("collect_list((minute, piece)) AS pieces")
    )
    paths = orders.groupBy(_sort_and_join("pieces", "item.piece").alias("path")).agg(
        F.count("*").alias("order_count"), F.min("order_id").alias("example_order_id")
    )
    paths = materialize(paths, "paths")
    share = F.col("order_count") / paths.agg(F.sum("order_count")).scalar()
    return paths.select(
        "path", "order_count", share.alias("order_share"), "example_order_id"
    )


def _sort_and_join(array_col: str, item_expr: str) -> Column:
    """Sort an array, apply ``item_expr`` to each ``item``, and join the results with spaces."""
    return F.expr(
        f"array_join(transform(sort_array({array_col}), item -> {item_expr}), ' ')"
    )
