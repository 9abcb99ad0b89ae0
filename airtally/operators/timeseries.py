"""Skew-tolerant sessionization, trailing counts and as-of joins.

A window partitioned only by key would send a reseller's entire history to one task. These operators
bucket events into time slots first, so per-key windows only process one summary row per slot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.times import MINUTE_MS, time_slot

MATCH_SLOT_MS = 10 * MINUTE_MS


def build_partial_sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_ms: int,
    *aggregates: Column,
) -> DataFrame:
    """Build one partial session per key and ``slot``, spanning ``first_at`` to ``last_at``.

    The slot width equals the session gap, so events in a slot always belong to the same session.
    """
    return events.groupBy(*keys, time_slot(time_col, gap_ms).alias("slot")).agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), *aggregates
    )


def with_session_start(partial_sessions: DataFrame, key: str, gap_ms: int) -> DataFrame:
    """Add ``session_start``; only inactivity longer than ``gap_ms`` splits a session."""
    key_window = Window.partitionBy(key).orderBy("first_at")
    previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_us = F.unix_micros("first_at") - F.unix_micros(previous_end)
    new_session_start = F.when(
        idle_us.isNull() | (idle_us > gap_ms * 1000), F.col("first_at")
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partial_sessions.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(running_window)
    )


def merge_sessions(
    partial_sessions: DataFrame, key: str, gap_ms: int, *aggregates: Column
) -> DataFrame:
    """Merge partial sessions, which may overlap, into ``session_start``, ``session_end`` rows."""
    return (
        with_session_start(partial_sessions, key, gap_ms)
        .groupBy(key, "session_start")
        .agg(F.max("last_at").alias("session_end"), *aggregates)
    )


def trailing_counts(
    events: DataFrame, key: str, time_col: str, span_ms: int
) -> DataFrame:
    """Count ``events`` per key and timestamp, and ``trailing_events`` over the last ``span_ms``.

    Rows near the end of a slot are replicated into the next slot as lookback context. The count is
    the difference of two cumulative sums, which is linear where a sliding frame would be quadratic.
    """
    slot_ms = 4 * span_ms
    event_counts = events.groupBy(key, time_col).agg(F.count("*").alias("events"))
    bucketed = event_counts.withColumn("_ms", F.unix_millis(time_col)).withColumn(
        "_slot",
        F.expr(
            f"explode(sequence(floor(_ms / {slot_ms}), floor((_ms + {span_ms}) / {slot_ms})))"
        ),
    )
    slot_window = Window.partitionBy(key, "_slot").orderBy("_ms")
    running_count = F.sum("events").over(
        slot_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = F.sum("events").over(
        slot_window.rangeBetween(Window.unboundedPreceding, -span_ms)
    )
    return (
        bucketed.withColumn(
            "trailing_events", running_count - F.coalesce(expired_count, F.lit(0))
        )
        .filter(F.col("_slot") == time_slot(time_col, slot_ms))
        .select(key, time_col, "events", "trailing_events")
    )


def asof_join_forward(
    probes: DataFrame, targets: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``next_at`` and ``next_value`` to each probe from its key's first strictly later target.

    Timestamp ties go to the smallest value. A sentinel row at the end of each time slot holds the
    first target from later slots, so one backward pass resolves every probe in the slot.
    """
    candidates = targets.selectExpr(
        key,
        time_col,
        f"struct({time_col} AS next_at, {value_col} AS next_value) AS _hit",
    )
    events = probes.unionByName(candidates, allowMissingColumns=True).withColumns(
        {
            "_slot": time_slot(time_col, MATCH_SLOT_MS),
            "_is_probe": F.expr("_hit IS NULL"),
        }
    )
    latest_first = Window.partitionBy(key).orderBy(F.desc("_slot"))
    later_slots = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    sentinels = (
        events.groupBy(key, "_slot")
        .agg(F.expr("min(_hit) AS _hit"), F.expr("any(_is_probe) AS _has_probe"))
        .withColumn("_hit", F.last("_hit", ignorenulls=True).over(later_slots))
        .filter("_has_probe AND _hit IS NOT NULL")
        .selectExpr(key, "_slot", f"_hit.next_at AS {time_col}", "_hit")
    )
    backfill_window = (
        f"PARTITION BY {key}, _slot ORDER BY {time_col} DESC, _hit DESC NULLS FIRST"
    )
    return (
        events.unionByName(sentinels, allowMissingColumns=True)
        .withColumn(
            "_next",
            F.expr(
                f"last(_hit, true) OVER ({backfill_window} ROWS UNBOUNDED PRECEDING)"
            ),
        )
        .filter("_is_probe")
        .select(*probes.columns, "_next.*")
    )
