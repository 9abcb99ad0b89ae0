"""Client IP activity analyses for distinguishing regular buyers from resellers and bots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import in_stage, is_non_empty
from airtally.functions.times import MINUTE_MS, time_bucket, filter_valid_timestamps
from airtally.operators.timeseries import (
    build_partial_sessions,
    trailing_counts,
    with_session_start,
)
from airtally.schema import Stage
from airtally.sources.archive import read_records
from airtally.workspace import materialize

# A frequent-items sketch with this many counters overcounts by about 0.02% of its input at most.
SKETCH_COUNTERS = 10_000
SKETCH_MERGE_PARTITIONS = 256


def client_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize order creations by client IP and count distinct subscribers per session.

    Session boundaries are computed from one row per time slot and then joined back, so the
    distinct count for a reseller is distributed across all tasks.
    """
    gap_ms = gap_minutes * MINUTE_MS
    subscriber_slots = build_partial_sessions(
        _get_order_creations(read_records(spark, data_dir)),
        ["client_ip", "phoneno"],
        "start_ts",
        gap_ms,
        F.expr("count(*) AS records"),
    )
    subscriber_slots = materialize(subscriber_slots, "client-visits")
    slot_keys = ["client_ip", "slot"]
    partial_sessions = subscriber_slots.groupBy(*slot_keys).agg(
        F.expr("min(first_at) AS first_at"), F.expr("max(last_at) AS last_at")
    )
    session_starts = with_session_start(partial_sessions, "client_ip", gap_ms).select(
        *slot_keys, "session_start"
    )
    return (
        subscriber_slots.join(session_starts, slot_keys)
        .groupBy("client_ip", "session_start")
        .agg(
            F.expr("max(last_at) AS session_end"),
            F.expr("sum(records) AS records"),
            F.expr("count(DISTINCT nullif(phoneno, '')) AS subscribers"),
        )
    )


def client_velocity(
    spark: SparkSession, data_dir: str, span_minutes: int = 10, min_orders: int = 5
) -> DataFrame:
    """Find days when a client IP created at least ``min_orders`` orders within ``span_minutes``."""
    orders = (
        _get_order_creations(
            read_records(spark, data_dir).filter(is_non_empty("orderid"))
        )
        .groupBy("client_ip", "orderid")
        .agg(F.min("start_ts").alias("start_ts"))
    )
    return (
        trailing_counts(orders, "client_ip", "start_ts", span_minutes * MINUTE_MS)
        .filter(F.col("trailing_events") >= min_orders)
        .groupBy("client_ip", time_bucket("start_ts", "day").alias("day"))
        .agg(
            F.expr("max(trailing_events) AS peak_velocity"),
            F.expr("min(struct(-trailing_events, start_ts)).start_ts AS peak_at"),
            F.expr("sum(events) AS flagged_orders"),
        )
    )


def approx_heavy_clients(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find client IPs with at least ``min_share`` of all records, in one pass and bounded memory.

    Each task builds a sketch, and the sketches are merged in two levels so that no task receives
    all of them. Estimates never undercount, so no heavy hitter is missed.
    """
    sketches = (
        read_records(spark, data_dir)
        .filter(is_non_empty("clientip"))
        .selectExpr(
            "clientip", f"spark_partition_id() % {SKETCH_MERGE_PARTITIONS} AS merger"
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(clientip, {SKETCH_COUNTERS}) AS sketch"),
            F.expr("count(*) AS records"),
        )
    )
    # Group by a constant so empty input returns no rows; a global aggregate would fail.
    merged = sketches.groupBy(F.lit(True).alias("everything")).agg(
        F.expr(f"approx_top_k_combine(sketch, {SKETCH_COUNTERS}) AS sketch"),
        F.expr("sum(records) AS total_records"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {SKETCH_COUNTERS})) AS (client_ip, records)",
        "total_records",
    ).filter(f"records >= {min_share} * total_records")


def _get_order_creations(records: DataFrame) -> DataFrame:
    creations = records.filter(in_stage(Stage.CREATION) & is_non_empty("clientip"))
    timestamped = filter_valid_timestamps(creations, start_ts="requestid")
    return timestamped.withColumnRenamed("clientip", "client_ip")
