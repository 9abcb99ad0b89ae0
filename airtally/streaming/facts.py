"""Streaming jobs that write valid messages as facts and invalid ones to a dead-letter table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally.functions.fields import MONEY_TYPE
from airtally.operators.messages import notification_facts, validate_messages
from airtally.operators.provinces import with_province
from airtally.sources.archive import read_provinces
from airtally.streaming.job import AppendJob, replay

_POSITION_SCHEMA = "topic string, partition_no int, msg_offset bigint"


class FactStream(AppendJob):
    """Appends one typed fact per valid notification, with its topic, partition and offset."""

    schema = (
        f"{_POSITION_SCHEMA}, day string, hour string, province string, "
        f"is_success boolean, amount {MONEY_TYPE}, latency_ms bigint"
    )
    folders_by = ("day",)

    def __init__(
        self, spark: SparkSession, provinces: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.provinces = provinces

    def transform(self, df: DataFrame) -> DataFrame:
        enriched_df = with_province(notification_facts(df), self.provinces)
        return enriched_df.to(StructType.fromDDL(self.schema))


class DeadLetters(AppendJob):
    """Appends each message that fails validation, with its raw value and the rejection reason."""

    schema = f"{_POSITION_SCHEMA}, reason string, msg_value string"

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            validate_messages(df)
            .filter("reason IS NOT NULL")
            .to(StructType.fromDDL(self.schema))
        )


def stream_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`FactStream`."""
    return replay(FactStream(spark, read_provinces(spark, data_dir)), data_dir)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through :class:`DeadLetters`."""
    return replay(DeadLetters(spark), data_dir)
