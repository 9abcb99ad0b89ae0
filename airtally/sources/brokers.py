"""Message brokers: Kafka, and a file-based broker for deployments and replays without Kafka.

Both return the schema of the archive's ``topic_messages`` table.
"""

import json
import re
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.session import set_utc_timezone
from airtally.sources.archive import TABLE_SCHEMAS
from airtally.sources.files import ALL_FILES_OPTIONS
from airtally.storage import make_folder

MESSAGE_SCHEMA = TABLE_SCHEMAS["topic_messages"]
BULK_FILE_MESSAGES = 500_000

# Live stream rate limit: a 5-second trigger interval and 100 messages per second per partition.
BATCH_SECONDS = 5
MESSAGES_PER_SECOND = 100
BATCH_CAP = BATCH_SECONDS * MESSAGES_PER_SECOND

_TOPIC_PARTITION = re.compile(r"(.+)-(0|[1-9][0-9]*)")
_ROWS_PER_TASK = 2**33


def topic_partition() -> Column:
    """Return the ``<topic>-<partition>`` key used by the offset store."""
    return F.expr("concat(topic, '-', partition_no) AS topic_partition")


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster. The session needs the ``spark-sql-kafka-0-10`` package.

    Without ``topics``, streams subscribe to every topic. ``options`` are passed to the connector.
    """

    servers: str
    topics: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, lines_df: DataFrame, topic: str) -> None:
        """Publish each ``line_text`` without a key. An unacknowledged send fails the job."""
        options = {**self._connection(), "kafka.acks": "all", "topic": topic}
        lines_df.selectExpr("line_text AS value").write.format("kafka").options(
            **options
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently retained messages as a batch."""
        reader = (
            set_utc_timezone(spark)
            .read.format("kafka")
            .options(**self.source_options(None, None))
        )
        return from_kafka_columns(reader.load())

    def subscribe(
        self,
        spark: SparkSession,
        batch_cap: int | None = None,
        start_offsets: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Stream the topics from their earliest offsets, or resume from ``start_offsets``.

        With ``start_offsets``, only the listed partitions are read. The connector can only limit
        a batch as a whole, so ``batch_cap`` applies to all partitions combined.
        """
        if start_offsets:
            start_offsets = clamp_offsets(start_offsets, self._held_offsets(spark))
        reader = set_utc_timezone(spark).readStream.format("kafka")
        messages_df = reader.options(
            **self.source_options(batch_cap, start_offsets)
        ).load()
        return from_kafka_columns(messages_df)

    def source_options(
        self, batch_cap: int | None, start_offsets: Mapping[str, int] | None
    ) -> dict[str, str]:
        """Build the connector options used by :meth:`subscribe`."""
        options = {**self._connection(), "startingOffsets": "earliest"}
        if start_offsets:
            offsets = self._offsets_by_topic(start_offsets)
            options["assign"] = json.dumps(
                {topic: sorted(partitions) for topic, partitions in offsets.items()}
            )
            options["startingOffsets"] = json.dumps(offsets)
        elif self.topics:
            options["subscribe"] = ",".join(self.topics)
        else:
            options["subscribePattern"] = ".*"
        if batch_cap:
            options["maxOffsetsPerTrigger"] = str(batch_cap)
        return options

    def _offsets_by_topic(
        self, start_offsets: Mapping[str, int]
    ) -> dict[str, dict[int, int]]:
        """Group offsets by topic and partition, skipping malformed keys and unsubscribed topics."""
        offsets = {}
        for name, offset in start_offsets.items():
            match = _TOPIC_PARTITION.fullmatch(name)
            if match and (not self.topics or match[1] in self.topics):
                offsets.setdefault(match[1], {})[int(match[2])] = offset
        if not offsets:
            raise ValueError(
                "None of the stored offsets names a partition of the topics."
            )
        return offsets

    def _held_offsets(self, spark: SparkSession) -> dict[str, tuple[int, int]]:
        """Fetch each partition's beginning and (exclusive) end offset from cluster metadata."""
        kafka = spark._jvm.org.apache.kafka
        consumer_config = {
            key.removeprefix("kafka."): value
            for key, value in self._connection().items()
            if key.startswith("kafka.")
        }
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(
                consumer_config, deserializer, deserializer
            )
        ) as consumer:
            partitions = [
                kafka.common.TopicPartition(info.topic(), info.partition())
                for partition_infos in consumer.listTopics().values()
                for info in partition_infos
            ]
            beginning_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            return {
                tp.toString(): (beginning_offsets[tp], end_offsets[tp])
                for tp in partitions
            }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderBroker:
    """A single-producer broker backed by a directory of Parquet files.

    Each file holds at most ``file_messages`` messages per partition. Streams consume whole files,
    so this is also the smallest supported ``batch_cap``.
    """

    path: str
    file_messages: int = BATCH_CAP

    def publish(self, lines_df: DataFrame, topic: str) -> None:
        """Append each ``line_text`` as a message without a key.

        Each task writes to its own partition, starting after the topic's highest existing offset.
        """
        existing_df = self.read(lines_df.sparkSession).filter(F.col("topic") == topic)
        first_offset = existing_df.agg(
            F.expr("coalesce(max(msg_offset) + 1, 0)")
        ).first()[0]
        task_row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK
        messages_df = lines_df.select(
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("partition_no"),
            (first_offset + task_row_index).alias("msg_offset"),
            F.current_timestamp().alias("sent_at"),
            F.lit(None).cast("string").alias("msg_key"),
            F.col("line_text").alias("msg_value"),
        )
        writer = messages_df.write.mode("append").option(
            "maxRecordsPerFile", self.file_messages
        )
        writer.parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently retained messages as a batch."""
        make_folder(spark, self.path)
        return (
            set_utc_timezone(spark)
            .read.schema(MESSAGE_SCHEMA)
            .options(**ALL_FILES_OPTIONS)
            .parquet(self.path)
        )

    def subscribe(
        self,
        spark: SparkSession,
        batch_cap: int | None = None,
        start_offsets: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Stream all topics from their earliest offsets, or resume from ``start_offsets``.

        With ``start_offsets``, only the listed partitions are returned. ``batch_cap`` is enforced
        in whole files, and a ``ValueError`` is raised if the files are too large for it.
        """
        make_folder(spark, self.path)
        reader = (
            set_utc_timezone(spark)
            .readStream.schema(MESSAGE_SCHEMA)
            .options(**ALL_FILES_OPTIONS)
        )
        if batch_cap:
            reader = reader.option(
                "maxFilesPerTrigger", self._files_per_batch(spark, batch_cap)
            )
        messages_df = reader.parquet(self.path)
        if not start_offsets:
            return messages_df
        offset_map = F.create_map(
            *(F.lit(item) for entry in start_offsets.items() for item in entry)
        )
        return messages_df.filter(F.col("msg_offset") >= offset_map[topic_partition()])

    def _files_per_batch(self, spark: SparkSession, batch_cap: int) -> int:
        counts_df = (
            self.read(spark)
            .groupBy("_metadata.file_path", "topic", "partition_no")
            .count()
        )
        max_file_messages = max(
            self.file_messages, counts_df.agg(F.max("count")).first()[0] or 0
        )
        if max_file_messages > batch_cap:
            raise ValueError(
                f"Files of {max_file_messages} messages cannot keep a cap of {batch_cap}."
            )
        return batch_cap // max_file_messages


Broker = KafkaBroker | FolderBroker


def clamp_offsets(
    start_offsets: Mapping[str, int], offset_ranges: Mapping[str, tuple[int, int]]
) -> dict[str, int]:
    """Clamp each offset to its partition's available range, dropping unknown partitions."""
    clamped_offsets = {
        name: min(max(offset, offset_ranges[name][0]), offset_ranges[name][1])
        for name, offset in start_offsets.items()
        if name in offset_ranges
    }
    if not clamped_offsets:
        raise ValueError("None of the stored offsets names a partition of the cluster.")
    return clamped_offsets


def from_kafka_columns(messages_df: DataFrame) -> DataFrame:
    """Map Kafka source columns to :data:`MESSAGE_SCHEMA`, decoding keys and values as UTF-8."""
    return messages_df.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS msg_offset",
        "timestamp AS sent_at",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
    )
