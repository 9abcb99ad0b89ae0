"""Revenue assurance reports that reconcile payments with deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.fields import (
    fee,
    is_non_empty,
    is_success,
    is_valid_fee,
    null_to_empty,
)
from airtally.functions.times import bucket, is_valid_time
from airtally.operators.facts import topups
from airtally.operators.orders import (
    at_stage,
    first_success,
    order_records,
    succeeded_at,
)
from airtally.operators.provinces import with_province
from airtally.operators.totals import cast_amounts_to_double, sum_columns
from airtally.schema import Stage
from airtally.sinks.tables import write_compact_table, write_table
from airtally.sources.archive import read_provinces, read_records
from airtally.workspace import materialize, new_folder_path


def paid_not_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid but undelivered orders to refund, with the reason each was not delivered."""
    records = order_records(
        read_records(spark, data_dir), Stage.PAYMENT, Stage.REQUEST, Stage.NOTIFICATION
    )
    reason = (
        F.when(F.bool_or(at_stage(Stage.NOTIFICATION)), "delivery_failed")
        .when(F.bool_or(succeeded_at(Stage.REQUEST)), "no_answer")
        .when(F.bool_or(at_stage(Stage.REQUEST)), "request_failed")
        .otherwise("not_requested")
    )
    orders = records.groupBy("order_id").agg(
        first_success(Stage.PAYMENT, "phoneno", "shouldfee").alias("payment"),
        F.bool_or(succeeded_at(Stage.NOTIFICATION)).alias("is_delivered"),
        reason.alias("reason"),
    )
    return cast_amounts_to_double(
        orders.filter("payment IS NOT NULL AND NOT is_delivered").select(
            "order_id",
            "payment.phoneno",
            fee("payment.shouldfee").alias("paid_amount"),
            "reason",
        )
    )


def delivered_not_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders that have no successful payment."""
    records = order_records(
        read_records(spark, data_dir), Stage.PAYMENT, Stage.NOTIFICATION
    )
    has_payment_attempt = F.bool_or(at_stage(Stage.PAYMENT))
    reason = F.when(has_payment_attempt, "payment_failed").otherwise("payment_missing")
    orders = records.groupBy("order_id").agg(
        first_success(Stage.NOTIFICATION, "phoneno", "provincecode", "chargefee").alias(
            "delivery"
        ),
        F.bool_or(succeeded_at(Stage.PAYMENT)).alias("is_paid"),
        reason.alias("reason"),
    )
    unpaid = orders.filter("delivery IS NOT NULL AND NOT is_paid").select(
        "order_id", "delivery.*", "reason"
    )
    return cast_amounts_to_double(
        with_province(unpaid, read_provinces(spark, data_dir)).select(
            "order_id",
            "phoneno",
            "province",
            fee("chargefee").alias("delivered_amount"),
            "reason",
        )
    )


def double_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders delivered at multiple distinct timestamps, with the excess amount credited."""
    deliveries = (
        topups(read_records(spark, data_dir).filter(is_non_empty("orderid")))
        .groupBy(F.col("orderid").alias("order_id"), "end_ts")
        .agg(F.max("amount").alias("amount"))
    )
    orders = deliveries.groupBy("order_id").agg(
        F.expr("count(*) AS deliveries"),
        F.expr("min(end_ts) AS first_delivered_at"),
        F.expr("max(end_ts) AS last_delivered_at"),
        F.expr("sum(amount) - min_by(amount, end_ts) AS excess_amount"),
    )
    return cast_amounts_to_double(orders.filter("deliveries >= 2"))


def fee_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid orders whose delivered amount differs from the ordered amount."""
    successes = read_records(spark, data_dir).filter(is_success())
    records = order_records(successes, Stage.PAYMENT, Stage.NOTIFICATION)
    records_with_fee = records.withColumn("fee", fee("chargefee"))
    orders = records_with_fee.groupBy("order_id").agg(
        F.max(F.when(at_stage(Stage.PAYMENT), F.col("fee"))).alias("ordered_amount"),
        F.max(F.when(at_stage(Stage.NOTIFICATION), F.col("fee"))).alias(
            "delivered_amount"
        ),
    )
    mismatches = orders.filter("ordered_amount <> delivered_amount")
    return cast_amounts_to_double(
        mismatches.selectExpr("*", "delivered_amount - ordered_amount AS difference")
    )


def gateway_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum face value, collected amount and discount per day, gateway and promotion.

    Payments are deduplicated by order, keeping the first valid successful payment.
    """
    payments = order_records(read_records(spark, data_dir), Stage.PAYMENT).filter(
        is_success()
        & is_valid_time("receivenotifytime")
        & is_valid_fee("chargefee")
        & is_valid_fee("shouldfee")
    )
    payment_details = F.struct(
        bucket("receivenotifytime", "day").alias("pay_day"),
        null_to_empty("gateway_id"),
        null_to_empty("rateoperateid").alias("promotion"),
        fee("chargefee").alias("face_amount"),
        fee("shouldfee").alias("collected_amount"),
    )
    settlements = (
        payments.select("order_id", "record_id", payment_details.alias("terms"))
        .groupBy("order_id")
        .agg(F.min_by("terms", "record_id").alias("terms"))
        .select("terms.*")
        .groupBy("pay_day", "gateway_id", "promotion")
        .agg(
            F.count("*").alias("payments"),
            *sum_columns("face_amount", "collected_amount"),
        )
    )
    return cast_amounts_to_double(
        settlements.selectExpr("*", "face_amount - collected_amount AS discount_amount")
    )


def order_audit_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` orders per province and outcome, and write their records to ``audit``.

    Orders are sampled by a seeded hash of their ID, so the result is independent of row order
    and partitioning. ``weight`` is the number of orders that each sampled order represents.
    """
    output = output or new_folder_path(spark, "audit-sample")
    records = read_records(spark, data_dir)
    latest_notifications = (
        order_records(records, Stage.NOTIFICATION)
        .groupBy("order_id")
        .agg(F.expr("max_by(struct(provincecode, is_success), record_id) AS last_word"))
        .select("order_id", "last_word.*")
    )
    keys = ["province", "is_success"]
    enriched = with_province(latest_notifications, read_provinces(spark, data_dir))
    orders = materialize(enriched.select("order_id", *keys), "audit-orders")

    hash_window = Window.partitionBy(*keys).orderBy(
        F.xxhash64(F.lit(seed), "order_id"), "order_id"
    )
    selected = orders.withColumn("lot", F.row_number().over(hash_window)).filter(
        F.col("lot") <= size
    )
    stratum_counts = orders.groupBy(*keys).agg(F.count("*").alias("stratum_orders"))
    weighted = selected.join(stratum_counts, keys).selectExpr(
        "order_id",
        *keys,
        "stratum_orders",
        f"stratum_orders / least(stratum_orders, {size}) AS weight",
    )
    sample = write_table(weighted, f"{output}/sample")
    audit_records = records.join(
        sample, records["orderid"] == sample["order_id"], "left_semi"
    )
    write_compact_table(audit_records, f"{output}/audit")
    return sample
