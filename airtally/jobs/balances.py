"""Compute and reconcile daily balances for paid but undelivered orders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import fee, is_success
from airtally.functions.times import is_valid_time
from airtally.operators.orders import at_stage, order_records
from airtally.operators.provinces import with_province
from airtally.operators.totals import cast_amounts_to_double, sum_columns
from airtally.schema import Stage
from airtally.sinks.tables import run_writes_concurrently, write_table
from airtally.sources.archive import read_provinces, read_records
from airtally.workspace import materialize, new_folder_path, scratch_folder


class BalanceMismatchError(ValueError):
    """Raised when a province's open orders do not sum to its closing balance."""


def undelivered_balance_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each province's daily running balance of paid but undelivered orders.

    An order's first payment is collected on the payment day and released on the later of that day
    and the first delivery day. Writes the daily ``balances`` and ``open_orders``, which must
    reconcile.
    """
    output = output or new_folder_path(spark, "balances")
    paid_orders = _get_paid_orders(read_records(spark, data_dir))
    enriched = with_province(paid_orders, read_provinces(spark, data_dir))
    with scratch_folder(spark) as scratch:
        orders = materialize(enriched.drop("provincecode"), "paid-orders", scratch)
        undelivered = orders.filter("release_day IS NULL").drop("release_day")
        writes = [
            partial(write_table, _compute_daily_balances(orders), f"{output}/balances"),
            partial(write_table, undelivered, f"{output}/open_orders"),
        ]
        balances, open_orders = run_writes_concurrently(spark, writes)
    check_balances(balances, open_orders)
    return cast_amounts_to_double(balances)


def check_balances(balances: DataFrame, open_orders: DataFrame) -> None:
    """Raise if any province's open orders do not sum to its latest closing balance."""
    closing = balances.groupBy("province").agg(
        F.max_by("closing_balance", "book_day").alias("gap")
    )
    by_province = closing.union(open_orders.selectExpr("province", "-amount")).groupBy(
        "province"
    )
    if mismatch := by_province.agg(*sum_columns("gap")).filter("gap <> 0").first():
        raise BalanceMismatchError(
            f"The books of {mismatch.province!r} are off by {mismatch.gap}."
        )


def _get_paid_orders(records: DataFrame) -> DataFrame:
    valid_successes = records.filter(is_success() & is_valid_time("receivenotifytime"))
    events = order_records(
        valid_successes, Stage.PAYMENT, Stage.NOTIFICATION
    ).withColumns(
        {"received": F.expr("left(receivenotifytime, 17)"), "amount": fee("shouldfee")}
    )
    is_payment = at_stage(Stage.PAYMENT) & F.col("amount").isNotNull()
    payment = F.struct("received", "record_id", "provincecode", "amount")
    orders = events.groupBy("order_id").agg(
        F.min(F.when(is_payment, payment)).alias("payment"),
        F.min(F.when(at_stage(Stage.NOTIFICATION), F.col("received"))).alias(
            "delivered"
        ),
    )
    return orders.filter("payment IS NOT NULL").selectExpr(
        "order_id",
        "payment.provincecode",
        "payment.amount",
        "left(payment.received, 8) AS pay_day",
        "left(IF(delivered < payment.received, payment.received, delivered), 8) AS release_day",
    )


def _compute_daily_balances(orders: DataFrame) -> DataFrame:
    entries = orders.selectExpr(
        "province",
        "amount",
        "stack(2, pay_day, 1, release_day, -1) AS (book_day, opened)",
    )
    daily = (
        entries.filter("book_day IS NOT NULL")
        .groupBy("province", "book_day")
        .agg(
            F.expr("sum(IF(opened > 0, amount, 0)) AS collected"),
            F.expr("sum(IF(opened < 0, amount, 0)) AS released"),
            *sum_columns("opened"),
        )
    )
    window_sql = "OVER (PARTITION BY province ORDER BY book_day)"
    return daily.selectExpr(
        "*", f"sum(collected - released) {window_sql} AS closing"
    ).selectExpr(
        "province",
        "book_day",
        f"lag(closing, 1, 0) {window_sql} AS opening_balance",
        "collected AS collected_amount",
        "released AS released_amount",
        "closing AS closing_balance",
        f"sum(opened) {window_sql} AS open_orders",
    )
