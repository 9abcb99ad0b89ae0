"""Transform topic messages into notification facts, for both streams and batch dumps."""

from pyspark.sql import DataFrame

from airtally.operators.decoding import decode, decode_stages
from airtally.operators.facts import FACT_INPUT_COLUMNS, facts, validate_records
from airtally.operators.running import with_running_total
from airtally.schema import Stage

OFFSET_BLOCK_SIZE = 65_536


def notification_facts(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return facts for valid notifications, with the message columns and ``extra_columns``."""
    columns = [*FACT_INPUT_COLUMNS, *extra_columns]
    records = decode_stages(messages, "msg_value", [Stage.NOTIFICATION], columns)
    return facts(records, Stage.NOTIFICATION)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode all messages and add the ``reason`` the live reports reject them, if any."""
    return validate_records(
        decode(messages, "msg_value", FACT_INPUT_COLUMNS), Stage.NOTIFICATION
    )


def with_batch_no(messages: DataFrame, batch_size: int) -> DataFrame:
    """Add ``batch_no``, splitting each topic partition by offset into batches of ``batch_size``."""
    weighted = messages.selectExpr("*", "1 AS one")
    partition_keys = ["topic", "partition_no"]
    numbered = with_running_total(
        weighted, partition_keys, "msg_offset", "one", OFFSET_BLOCK_SIZE
    )
    return numbered.selectExpr(
        *messages.columns, f"(running_total - 1) DIV {batch_size} AS batch_no"
    )
