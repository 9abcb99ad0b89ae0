"""Streaming jobs that audit consumed offsets and resume from a consumer group's stored offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.messages import notification_facts
from airtally.operators.totals import (
    MEASURE_COLUMNS,
    MEASURES_SCHEMA,
    cast_amounts_to_double,
    sum_columns,
    totals,
)
from airtally.sinks.batch_tables import BatchTable, KeyedTable
from airtally.sources.archive import TABLE_SCHEMAS, read_table
from airtally.sources.brokers import Broker, topic_partition
from airtally.sources.replay import wave_by_offset
from airtally.streaming.job import PerBatchJob, replay

# Limits the size of a subscription, which holds one offset per partition.
MAX_PARTITIONS = 100_000


def get_next_offsets(messages: DataFrame) -> DataFrame:
    """Return the ``next_offset`` to read in each ``topic_partition`` after these messages."""
    return messages.groupBy(topic_partition()).agg(
        F.expr("max(msg_offset) + 1 AS next_offset")
    )


class OffsetAudit(PerBatchJob):
    """Records the offset range that each batch consumed from each partition."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = (
            "topic string, partition_no int, "
            "from_offset bigint, next_offset bigint, message_count bigint"
        )
        self.audit = BatchTable(spark, f"{self.folder}/audit", schema)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "topic",
            "partition_no",
            "msg_offset AS from_offset",
            "msg_offset + 1 AS next_offset",
            "1 AS message_count",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.audit.write(self._merge_ranges(batch_df), batch_id)

    def result(self) -> DataFrame:
        """Return each partition's consumed offset range and its count of offsets with no message."""
        skipped = F.expr("next_offset - from_offset - message_count")
        return self._merge_ranges(self.audit.read()).withColumn(
            "skipped_offsets", skipped
        )

    @staticmethod
    def _merge_ranges(ranges: DataFrame) -> DataFrame:
        return ranges.groupBy("topic", "partition_no").agg(
            topic_partition(),
            F.expr("min(from_offset) AS from_offset"),
            F.expr("max(next_offset) AS next_offset"),
            *sum_columns("message_count"),
        )


class GroupOffsets:
    """A job's working copy of the offset store, created in its directory on the first run.

    The initial snapshot determines the starting offsets and assigned partitions; a group with no
    stored offsets reads everything. :attr:`store` then tracks the job's progress.
    """

    def __init__(self, stored_offsets: DataFrame, group: str, folder: str):
        spark = stored_offsets.sparkSession
        self.group = group
        schema = TABLE_SCHEMAS["stored_offsets"]
        key_cols = ["group_name", "topic_partition"]
        self.store = KeyedTable(spark, f"{folder}/offsets", schema, key_cols)
        self.first_copy = BatchTable(spark, f"{folder}/start_offsets", schema)
        if not self.first_copy.has(0):
            self.store.upsert(stored_offsets, 0)
            self.first_copy.write(
                stored_offsets.filter(F.col("group_name") == group), 0
            )

    def starts(self) -> dict[str, int]:
        """Return the job's initial starting offset for each ``topic_partition``."""
        offsets_df = self.first_copy.read().select("topic_partition", "next_offset")
        entries = offsets_df.take(MAX_PARTITIONS + 1)
        if len(entries) > MAX_PARTITIONS:
            raise ValueError(
                f"Group {self.group!r} has more than {MAX_PARTITIONS} stored offsets."
            )
        return dict(entries)

    def save(self, offsets_df: DataFrame, batch_id: int) -> None:
        """Commit the group's offsets from :func:`get_next_offsets` after a micro-batch."""
        # Batch 0 of the store is reserved for the initial snapshot.
        self.store.upsert(
            offsets_df.withColumn("group_name", F.lit(self.group)), batch_id + 1
        )


class ResumedTotals(PerBatchJob):
    """Hourly totals of the messages that a consumer group has not yet consumed.

    Each batch writes its totals before committing the group's new offsets to :attr:`store`.
    """

    def __init__(
        self,
        spark: SparkSession,
        stored_offsets: DataFrame,
        group: str,
        folder: str | None = None,
    ):
        super().__init__(spark, folder)
        self.offsets = GroupOffsets(stored_offsets, group, self.folder)
        self.store = self.offsets.store
        self.totals = KeyedTable(
            spark, f"{self.folder}/totals", f"hour string, {MEASURES_SCHEMA}", ["hour"]
        )

    def subscribe(self, broker: Broker, batch_cap: int | None = None) -> DataFrame:
        """Subscribe to messages starting at the group's stored offsets."""
        return broker.subscribe(self.spark, batch_cap, self.offsets.starts())

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select("topic", "partition_no", "msg_offset", "msg_value")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.merge(
            totals(notification_facts(batch_df), "hour"),
            batch_id,
            *sum_columns(*MEASURE_COLUMNS),
        )
        self.offsets.save(get_next_offsets(batch_df), batch_id)

    def result(self) -> DataFrame:
        return cast_amounts_to_double(self.totals.read())


def offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`OffsetAudit` in offset order."""
    return replay(OffsetAudit(spark), data_dir, wave_by_offset)


def stream_resume_job(
    spark: SparkSession, data_dir: str, group: str = "reports"
) -> DataFrame:
    """Replay the archive through :class:`ResumedTotals` for a consumer group in offset order."""
    job = ResumedTotals(spark, read_table(spark, data_dir, "stored_offsets"), group)
    return replay(job, data_dir, wave_by_offset)
