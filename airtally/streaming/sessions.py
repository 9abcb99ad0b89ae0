"""Streaming sessionization of top-ups by phone number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import is_non_empty
from airtally.functions.times import MINUTE_MS
from airtally.operators.messages import notification_facts
from airtally.operators.timeseries import build_partial_sessions, with_session_start
from airtally.operators.totals import (
    VOLUME_COLUMNS,
    VOLUME_SCHEMA,
    measures,
    cast_amounts_to_double,
)
from airtally.session import cached
from airtally.sinks.batch_tables import KeyedTable
from airtally.streaming.job import PerBatchJob, replay


class SubscriberSessions(PerBatchJob):
    """Maintains a table of subscriber sessions, where a merged session replaces those it combines.

    Spark's session windows either drop late records or emit the full history in every batch. This
    job uses the table as its state instead: each batch is merged with the stored sessions it could
    extend, and only changed sessions are written.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, gap_minutes: int = 30
    ):
        super().__init__(spark, folder)
        self.gap_ms = gap_minutes * MINUTE_MS
        schema = f"phoneno string, session_start timestamp, session_end timestamp, {VOLUME_SCHEMA}"
        keys = ["phoneno", "session_start"]
        self.table = KeyedTable(
            spark, f"{self.folder}/table", schema, keys, dated_by="session_end"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        facts_df = notification_facts(df, "phoneno").filter(is_non_empty("phoneno"))
        return facts_df.select(
            "phoneno", "start_ts", "is_success", "amount", "latency_ms"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions_df = build_partial_sessions(
            batch_df, ["phoneno"], "start_ts", self.gap_ms, *measures()
        )
        new_df = partial_sessions_df.selectExpr(
            "phoneno", "first_at", "last_at", *VOLUME_COLUMNS, "true AS is_new"
        )
        with cached(new_df):
            changes_df = self._changes(
                new_df.union(self._reachable_sessions(new_df, batch_id))
            )
            self.table.upsert(changes_df, batch_id, remove_if=F.col("is_absorbed"))

    def result(self) -> DataFrame:
        return cast_amounts_to_double(self.table.read())

    def _reachable_sessions(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Return stored sessions of the batch's subscribers that end late enough to be extended.

        A session's end time never decreases, so it is safe to filter before selecting the latest
        versions. Days too early to merge with the batch are not read.
        """
        earliest_ms = new_df.agg(F.unix_millis(F.min("first_at"))).first()[0]
        if earliest_ms is None:
            return new_df
        versions_df = self.table.versions(batch_id, since_ms=earliest_ms - self.gap_ms)
        stored_df = self.table.newest(versions_df.join(new_df, "phoneno", "left_semi"))
        return stored_df.withColumn("is_new", F.lit(False))

    def _changes(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Return new or updated sessions, plus the stored ones to delete after being merged in."""
        session_window = "OVER (PARTITION BY phoneno, session_start)"
        merged_df = with_session_start(
            partial_sessions_df, "phoneno", self.gap_ms
        ).selectExpr(
            "phoneno",
            "first_at",
            "is_new",
            "first_at > session_start AS is_absorbed",
            f"any(is_new) {session_window} AS is_changed",
            f"max(last_at) {session_window} AS session_end",
            *(
                f"sum({measure}) {session_window} AS {measure}"
                for measure in VOLUME_COLUMNS
            ),
        )
        changes_df = merged_df.filter(
            "is_changed AND NOT (is_new AND is_absorbed)"
        ).drop("is_new")
        return changes_df.distinct().withColumnRenamed("first_at", "session_start")


def stream_subscriber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`SubscriberSessions`."""
    return replay(SubscriberSessions(spark), data_dir)
