"""Running totals and exact percentiles over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERCENTILE_BLOCK_WIDTH = 4096


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weight_col: str,
    block_width: int,
) -> DataFrame:
    """Add the inclusive ``running_total`` and the ``group_total`` of ``weight_col`` per group.

    ``order_col`` must be numeric and unique within a group. Its range is split into blocks of
    ``block_width``. Rows are summed within each block, so the group-wide window only processes
    one subtotal per block.
    """
    # A non-nullable block key avoids an inferred null filter on the join. Only one side could
    # push that filter down, which would prevent the two sides from reusing the upstream work.
    bucketed = df.withColumn(
        "_block", F.expr(f"coalesce(floor({order_col} / {block_width}), 0)")
    )
    group_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = bucketed.groupBy(*keys, "_block").agg(
        F.sum(weight_col).alias("_subtotal")
    )
    block_offsets = subtotals.select(
        *keys,
        "_block",
        F.coalesce(F.sum("_subtotal").over(preceding_blocks), F.lit(0)).alias(
            "_carried"
        ),
        F.sum("_subtotal").over(all_blocks).alias("group_total"),
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.withColumn("_inside", F.sum(weight_col).over(running_window))
        .join(block_offsets, [*keys, "_block"])
        .withColumn("running_total", F.expr("_carried + _inside"))
        .drop("_block", "_carried", "_inside")
    )


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with their ``occurrences`` and cumulative counts."""
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))
    return with_running_total(
        histogram, keys, value_col, "occurrences", PERCENTILE_BLOCK_WIDTH
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a :func:`cumulative_distribution` to a percentile, without interpolation."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE 100 * running_total >= {percent} * group_total)"
    )
