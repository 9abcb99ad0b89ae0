"""Base classes for streaming jobs: working directory, checkpointing and triggers."""

import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from airtally.operators.totals import cast_amounts_to_double
from airtally.session import session_settings, set_utc_timezone
from airtally.sinks.batch_tables import KeyedTable
from airtally.sources.archive import read_repartitioned_messages, read_messages
from airtally.sources.brokers import (
    BATCH_SECONDS,
    BULK_FILE_MESSAGES,
    Broker,
    FolderBroker,
)
from airtally.sources.replay import replay_messages, wave_by_time
from airtally.storage import make_folder
from airtally.streaming.settings import StateGrowth, build_query_settings
from airtally.workspace import new_folder_path, scratch_folder

_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    Restarting with the same directory resumes from the checkpoint. The default is a new directory
    under ``spark.checkpoint.dir``.
    """

    output_mode = "append"
    state = StateGrowth.NONE

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = set_utc_timezone(spark)
        self.folder = folder or new_folder_path(spark, type(self).__name__)

    @property
    def stream_name(self) -> str:
        """A short ID, stable across restarts, that identifies the job in shared sinks."""
        return uuid.uuid5(uuid.NAMESPACE_URL, self.folder).hex[:12]

    def subscribe(self, broker: Broker, batch_cap: int | None = None) -> DataFrame:
        """Subscribe to all messages, reading at most ``batch_cap`` per partition per batch."""
        return broker.subscribe(self.spark, batch_cap)

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the query's output sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far from the job's tables."""

    def start(
        self,
        df: DataFrame,
        interval_seconds: int | None = BATCH_SECONDS,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Trigger a batch every ``interval_seconds``; if None, process available input and stop."""
        return self._start(self.transform(df), interval_seconds, state_partitions)

    def drain(self, df: DataFrame, input_batches: Iterable[object] = (None,)) -> None:
        """Block until all available input is processed, once per item in ``input_batches``."""
        output_df = self.transform(df)
        for _ in input_batches:
            self._start(output_df, None, None).awaitTermination()

    def _start(
        self,
        output_df: DataFrame,
        interval_seconds: int | None,
        state_partitions: int | None,
    ) -> StreamingQuery:
        checkpoint = f"{self.folder}/checkpoint"
        writer = self.sink(output_df.writeStream.outputMode(self.output_mode))
        if interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
        settings = build_query_settings(
            self.spark, self.state, checkpoint, state_partitions
        )
        # A query copies the session config at startup, so the overrides can be reverted afterwards.
        with _START_LOCK, session_settings(self.spark, settings):
            return writer.start(checkpointLocation=checkpoint)


class AppendJob(StreamJob):
    """A job that appends rows matching ``schema`` to ``table`` via Spark's exactly-once file sink."""

    schema: str
    folders_by: Sequence[str] = ()

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        parquet_writer = writer.format("parquet").option("path", f"{self.folder}/table")
        return parquet_writer.partitionBy(*self.folders_by)

    def result(self) -> DataFrame:
        make_folder(self.spark, f"{self.folder}/table")
        table_df = self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")
        return cast_amounts_to_double(table_df.to(StructType.fromDDL(self.schema)))


class PerBatchJob(StreamJob):
    """A job that writes each micro-batch with ``foreachBatch``."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, as Spark retries the batch after a failure."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.write_batch)


class UpsertJob(PerBatchJob):
    """A running aggregate whose changed rows are upserted into a table keyed by ``keys``."""

    output_mode = "update"
    state = StateGrowth.WITH_CALENDAR
    schema: str
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{self.folder}/table", self.schema, self.keys)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return cast_amounts_to_double(self.table.read())


def replay(
    job: StreamJob,
    data_dir: str,
    assign_batch: Callable[[DataFrame], Column] = wave_by_time,
) -> DataFrame:
    """Replay the archived messages through a new job in batches and return its result.

    The job is restarted for each replay batch. By default, messages are batched by send time.
    """
    spark = job.spark
    batch_no = assign_batch(read_messages(spark, data_dir))
    with scratch_folder(spark) as scratch_dir:
        broker = FolderBroker(f"{scratch_dir}/messages", BULK_FILE_MESSAGES)
        input_batches = replay_messages(
            read_repartitioned_messages(spark, data_dir), batch_no, broker
        )
        job.drain(job.subscribe(broker), input_batches)
    return job.result()
