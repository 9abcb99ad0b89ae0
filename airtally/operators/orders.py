"""Predicates and aggregates over log records grouped by order.

Order attributes are computed as aggregates, so each order is built in one shuffle. This avoids
self-joins between stages, which would fan out on duplicate records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.fields import in_stage, is_non_empty, is_success, stage_number
from airtally.functions.times import digits_to_timestamp, time_digits
from airtally.schema import Stage

# Timeline column holding the time an order reached each stage.
STAGE_TIME_COLUMNS = {
    Stage.CREATION: "created_at",
    Stage.PAY_REQUEST: "pay_requested_at",
    Stage.PAYMENT: "pay_notified_at",
    Stage.REQUEST: "requested_at",
    Stage.NOTIFICATION: "notified_at",
}


def order_records(records: DataFrame, *stages: Stage) -> DataFrame:
    """Return records that belong to an order, adding ``order_id``, ``stage_no`` and ``is_success``.

    If ``stages`` are given, only records in those stages are returned.
    """
    return records.filter(
        is_non_empty("orderid") & in_stage(*(stages or Stage))
    ).withColumns(
        {
            "order_id": F.col("orderid"),
            "stage_no": stage_number(),
            "is_success": is_success(),
        }
    )


def at_stage(stage: Stage) -> Column:
    """Return a predicate matching order records in the given stage."""
    return F.expr(f"stage_no = {stage.number}")


def succeeded_at(stage: Stage) -> Column:
    """Return a predicate matching successful order records in the given stage."""
    return F.expr(f"stage_no = {stage.number} AND is_success")


def first_success(stage: Stage, *columns: str) -> Column:
    """Aggregate to a struct of ``columns`` from the stage's first success by ``record_id``."""
    return F.min(F.when(succeeded_at(stage), F.struct("record_id", *columns)))


def build_order_timelines(records: DataFrame) -> DataFrame:
    """Return one row per order with its start time, earliest time at each stage, and outcome."""
    events = order_records(records).withColumn("logged", time_digits("logouttime"))
    log_time = F.col("logged")
    orders = events.groupBy("order_id").agg(
        F.min(time_digits("requestid")).alias("start_ts"),
        *(
            F.min(F.when(at_stage(stage), log_time)).alias(name)
            for stage, name in STAGE_TIME_COLUMNS.items()
        ),
        F.max("stage_no").alias("last_stage"),
        F.expr("min(stage_no) FILTER (WHERE NOT is_success) AS first_failed_stage"),
        F.bool_or(succeeded_at(Stage.NOTIFICATION)).alias("is_delivered"),
    )
    time_columns = ["start_ts", *STAGE_TIME_COLUMNS.values()]
    return orders.withColumns(
        {name: digits_to_timestamp(name) for name in time_columns}
    )
