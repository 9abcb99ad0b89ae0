"""Reports on broker, counter and consumer offset state, derived from a message dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.messages import notification_facts, with_batch_no
from airtally.operators.sizing import fits_broadcast
from airtally.operators.timeseries import merge_sessions, build_partial_sessions
from airtally.operators.totals import (
    MEASURE_COLUMNS,
    measures,
    cast_amounts_to_double,
    sum_columns,
)
from airtally.sinks.counters import TTL_SECONDS, with_counter_keys
from airtally.sources.archive import (
    read_repartitioned_messages,
    read_messages,
    read_table,
)
from airtally.sources.brokers import BATCH_CAP, topic_partition


def stream_rate_limit(
    spark: SparkSession, data_dir: str, partition_cap: int = BATCH_CAP
) -> DataFrame:
    """Compute each batch's offset ranges for a backlog read under a per-partition rate limit."""
    offsets = read_messages(spark, data_dir).select(
        "topic", "partition_no", "msg_offset"
    )
    return (
        with_batch_no(offsets, partition_cap)
        .groupBy("batch_no", "topic", "partition_no")
        .agg(
            F.expr("min(msg_offset) AS from_offset"),
            F.expr("max(msg_offset) + 1 AS until_offset"),
            F.expr("count(*) AS message_count"),
        )
    )


def counter_expiry(
    spark: SparkSession, data_dir: str, ttl_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Compute the lifetimes of increment-only counters whose TTL is refreshed on each write.

    A record that arrives after its key has expired restarts the counter from zero.
    """
    messages = read_messages(spark, data_dir)
    writes = with_counter_keys(
        notification_facts(read_repartitioned_messages(spark, data_dir))
    )
    partials = build_partial_sessions(
        writes, ["counter_key"], "sent_at", ttl_seconds * 1000, *measures()
    )
    sessions = merge_sessions(
        partials, "counter_key", ttl_seconds * 1000, *sum_columns(*MEASURE_COLUMNS)
    )
    expires_at = F.expr(f"timestampadd(SECOND, {ttl_seconds}, session_end)")
    return cast_amounts_to_double(
        sessions.select(
            "counter_key",
            F.col("session_start").alias("first_write"),
            expires_at.alias("expires_at"),
            (expires_at >= messages.agg(F.max("sent_at")).scalar()).alias("is_live"),
            *MEASURE_COLUMNS,
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag and oldest unread message time for each consumer group and partition."""
    messages = read_messages(spark, data_dir).select("*", topic_partition())
    offsets = read_table(spark, data_dir, "stored_offsets")
    lag = (
        messages.join(
            F.broadcast(offsets) if fits_broadcast(offsets) else offsets,
            "topic_partition",
        )
        .filter("msg_offset >= next_offset")
        .groupBy("group_name", "topic_partition")
        .agg(F.expr("count(*) AS unread"), F.expr("min(sent_at) AS unread_since"))
    )
    partitions = messages.groupBy("topic", "partition_no", "topic_partition").agg(
        F.expr("count(*) AS held"),
        F.expr("min(sent_at) AS held_since"),
        F.expr("min(msg_offset) AS oldest"),
        F.expr("max(msg_offset) AS newest"),
    )
    # Build the cross product of groups and partitions; neither grows with message volume.
    groups = offsets.agg(F.collect_set("group_name")).scalar()
    pairs = partitions.withColumn("groups", groups).withColumn(
        "group_name", F.explode("groups")
    )
    join_keys = ["group_name", "topic_partition"]
    return pairs.join(
        offsets.join(lag, join_keys, "left"), join_keys, "left"
    ).selectExpr(
        "group_name",
        "topic",
        "partition_no",
        "next_offset",
        "IF(next_offset IS NULL, held, coalesce(unread, 0)) AS unread_messages",
        "IF(next_offset IS NULL, held_since, unread_since) AS oldest_unread_at",
        """CASE WHEN next_offset IS NULL THEN 'untracked'
                WHEN next_offset < oldest THEN 'before_oldest'
                WHEN next_offset > newest + 1 THEN 'past_newest'
                ELSE 'ok' END AS status""",
    )
