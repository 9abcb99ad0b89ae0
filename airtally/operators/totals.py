"""Aggregations and rankings over the four additive measures shared by all reports.

Sums use map-side partial aggregation, so a high-volume day or province shuffles only one row
per task regardless of its record count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from airtally.functions.fields import safe_divide

VOLUME_COLUMNS = ("total_orders", "success_orders", "total_amount")
MEASURE_COLUMNS = (*VOLUME_COLUMNS, "total_latency_ms")
MONEY_TOTAL_TYPE = "decimal(38,2)"
VOLUME_SCHEMA = (
    f"total_orders bigint, success_orders bigint, total_amount {MONEY_TOTAL_TYPE}"
)
MEASURES_SCHEMA = f"{VOLUME_SCHEMA}, total_latency_ms bigint"


def measures() -> list[Column]:
    """Return the aggregate expressions that compute :data:`MEASURE_COLUMNS` from facts."""
    return [
        F.expr("count(*) AS total_orders"),
        F.expr("count_if(is_success) AS success_orders"),
        F.expr("sum(amount) AS total_amount"),
        F.expr("sum(latency_ms) AS total_latency_ms"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def failed_orders() -> Column:
    """Return the ``failed_orders`` column, derived from aggregated totals."""
    return F.expr("total_orders - success_orders AS failed_orders")


def is_high_failure_rate() -> Column:
    """Return the alert condition: at least two failed orders and a failure rate of 50% or more."""
    return F.expr("failed_orders >= 2 AND 2 * failed_orders >= total_orders")


def totals(facts: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate facts into :data:`MEASURE_COLUMNS` and ``failed_orders`` per key."""
    return facts.groupBy(*keys).agg(*measures()).select("*", failed_orders())


def roll_up_totals(subtotals: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up totals to a coarser grain."""
    return (
        subtotals.groupBy(*keys)
        .agg(*sum_columns(*MEASURE_COLUMNS))
        .select("*", failed_orders())
    )


def top_n_per_day(df: DataFrame, n: int, *order_by: str | Column) -> DataFrame:
    """Return the top ``n`` rows per day in the given order, with their ``rank``.

    Spark applies the limit in each task before the shuffle, so no task receives a full day of rows.
    """
    rank = F.row_number().over(Window.partitionBy("day").orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def busiest_provinces(daily_totals: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` provinces per day by order count, with their success rates."""
    return top_n_per_day(daily_totals, n, F.desc("total_orders"), "province").select(
        "day",
        "rank",
        "province",
        "total_orders",
        safe_divide("success_orders", "total_orders").alias("success_rate"),
    )


def cast_amounts_to_double(report: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply last, so that all report arithmetic stays exact."""
    decimal_columns = [
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    ]
    return report.withColumns(
        {name: F.expr(f"double({name})") for name in decimal_columns}
    )
