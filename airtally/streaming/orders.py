"""Streaming jobs that track individual orders across stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import in_stage, is_success
from airtally.functions.times import (
    MINUTE_MS,
    millis_between,
    time_slot,
    with_timestamps,
)
from airtally.operators.decoding import decode, decode_stages, may_contain_stage
from airtally.operators.facts import REPORTED_STAGES, with_end_time
from airtally.operators.orders import at_stage, order_records
from airtally.operators.pairing import generate_pairs
from airtally.schema import Stage
from airtally.session import cached
from airtally.sinks.batch_tables import BatchTable, KeyedTable
from airtally.streaming.job import PerBatchJob, UpsertJob, replay
from airtally.streaming.settings import StateGrowth

NOTIFICATION_TIMEOUT_MINUTES = 30

_ORDER_COLUMNS = ("servicename", "orderid", "bussinessrst")
_NOTIFICATION_TIMEOUT_INTERVAL = f"INTERVAL {NOTIFICATION_TIMEOUT_MINUTES} MINUTES"


class RequestMatcher(PerBatchJob):
    """Joins accepted requests to the notifications sent within 30 minutes of them.

    Either side may arrive first or arbitrarily late. Messages are buffered in a table partitioned
    by day instead of in watermarked state, so none are dropped and each batch reads only the
    partitions that could contain a match.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.waiting = KeyedTable(
            spark,
            f"{self.folder}/waiting",
            "topic string, partition_no int, msg_offset bigint, order_id string, "
            "is_request boolean, sent_at timestamp, end_ts timestamp, is_success boolean",
            ["topic", "partition_no", "msg_offset"],
            dated_by="sent_at",
        )
        self.pairs = BatchTable(
            spark,
            f"{self.folder}/pairs",
            "order_id string, request_sent_at timestamp, notification_sent_at timestamp, "
            "is_success boolean, response_ms bigint",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        fields = [*_ORDER_COLUMNS, "endreqtime", "receivenotifytime"]
        records = decode_stages(df, "msg_value", REPORTED_STAGES, fields)
        events = with_end_time(order_records(records), *REPORTED_STAGES)
        return (
            with_timestamps(events, end_ts="end_time")
            .withColumn("is_request", at_stage(Stage.REQUEST))
            .filter("is_success OR NOT is_request")
            .select(*self.waiting.columns)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.waiting.upsert(batch_df, batch_id)
        new_df = self.waiting.changes.read([batch_id])
        earliest_ms = new_df.agg(F.unix_millis(F.min("sent_at"))).first()[0]
        if earliest_ms is None:
            return
        buffered_df = self.waiting.versions(
            batch_id, earliest_ms - NOTIFICATION_TIMEOUT_MINUTES * MINUTE_MS
        )
        messages = new_df.unionByName(buffered_df.join(new_df, "order_id", "left_semi"))
        with cached(_assign_time_buckets(messages)) as bucketed_df:
            pairs = generate_pairs(bucketed_df, ["order_id", "slot"]).toDF(
                "order_id", "slot", "ask", "answer"
            )
            matched_df = pairs.filter(
                f"""{batch_id} IN (ask.batch_id, answer.batch_id) AND answer.sent_at
                BETWEEN ask.sent_at - {_NOTIFICATION_TIMEOUT_INTERVAL} AND ask.sent_at + {_NOTIFICATION_TIMEOUT_INTERVAL}"""
            ).select(
                "order_id",
                F.expr("ask.sent_at AS request_sent_at"),
                F.expr("answer.sent_at AS notification_sent_at"),
                "answer.is_success",
                millis_between("ask.end_ts", "answer.end_ts").alias("response_ms"),
            )
            self.pairs.write(matched_df, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read().drop("batch_id")


class StuckOrders(UpsertJob):
    """Alerts on paid orders that receive no notification within 30 minutes.

    State holds each order's earliest payment and notification times, regardless of arrival order.
    A sentinel row with an empty order ID tracks stream time: the latest send time of any message.
    For each batch, ``ledger`` stores the updated orders and those that were still pending.
    """

    state = StateGrowth.WITH_TRAFFIC
    schema = "order_id string, paid_at timestamp, answered_at timestamp"
    keys = ("order_id",)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.ledger = BatchTable(
            spark, f"{self.folder}/ledger", f"{self.schema}, sent_at timestamp"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        should_parse = may_contain_stage(
            "msg_value", [Stage.PAYMENT, Stage.NOTIFICATION]
        )
        payloads = df.select(
            "sent_at", F.when(should_parse, F.col("msg_value")).alias("text")
        )
        events = decode(payloads, "text", _ORDER_COLUMNS).withColumns(
            {
                "paid_at": F.when(
                    in_stage(Stage.PAYMENT) & is_success(), F.col("sent_at")
                ),
                "answered_at": F.when(in_stage(Stage.NOTIFICATION), F.col("sent_at")),
            }
        )
        is_order_event = "orderid <> '' AND coalesce(paid_at, answered_at) IS NOT NULL"
        order_ids = F.expr(
            f"explode(IF({is_order_event}, array('', orderid), array('')))"
        )
        return self._per_order(events.withColumn("order_id", order_ids))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_sentinel = F.col("order_id") == ""
        deadline = F.expr(f"paid_at + {_NOTIFICATION_TIMEOUT_INTERVAL}")
        is_on_time = F.coalesce(F.col("answered_at") <= deadline, F.lit(False))
        previous_df = self.ledger.read([batch_id - 1]).drop("batch_id")
        previous_stream_time = (
            previous_df.filter(is_sentinel).select("sent_at").scalar()
        )
        pending_df = previous_df.filter(
            is_sentinel | (~is_on_time & (deadline >= previous_stream_time))
        )
        self.ledger.write(self._per_order(batch_df.unionByName(pending_df)), batch_id)

        orders = self.ledger.read([batch_id])
        stream_time = orders.filter(is_sentinel).select("sent_at").scalar()
        # An order notified on time can only have an alert to retract if an earlier batch raised it.
        is_past_deadline = deadline < F.when(
            is_on_time, previous_stream_time
        ).otherwise(stream_time)
        self.table.upsert(
            orders.filter(~is_sentinel & is_past_deadline),
            batch_id,
            remove_if=is_on_time,
        )

    @staticmethod
    def _per_order(events: DataFrame) -> DataFrame:
        return events.groupBy("order_id").agg(
            F.expr("min(paid_at) AS paid_at"),
            F.expr("min(answered_at) AS answered_at"),
            F.expr("max(sent_at) AS sent_at"),
        )


def stream_request_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`RequestMatcher`."""
    return replay(RequestMatcher(spark), data_dir)


def stream_stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`StuckOrders`."""
    return replay(StuckOrders(spark), data_dir)


def _assign_time_buckets(messages: DataFrame) -> DataFrame:
    """Assign notifications to one time bucket and requests to every bucket they could match in."""
    bucket_ms = 4 * NOTIFICATION_TIMEOUT_MINUTES * MINUTE_MS
    tolerance = f"int(is_request) * {_NOTIFICATION_TIMEOUT_INTERVAL}"
    buckets = F.sequence(
        *(time_slot(f"sent_at {sign} {tolerance}", bucket_ms) for sign in "-+")
    )
    return messages.select(
        "order_id",
        F.explode(buckets).alias("slot"),
        F.expr("is_request AS is_left"),
        F.expr(
            "struct(partition_no, msg_offset, batch_id, sent_at, end_ts, is_success) AS item"
        ),
    )
