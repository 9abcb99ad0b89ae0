"""Builders for test records, log lines, messages and data directories. All data is synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airtally.schema import LOG_FIELDS, RECORD_COLUMNS, Stage
from airtally.sources.archive import TABLE_SCHEMAS
from airtally.sources.brokers import FolderBroker

NOON = datetime(2024, 3, 1, 12)
PROVINCE_LINES = ("010 North", "020 南方")

_JSON_KEYS = dict(zip(RECORD_COLUMNS, LOG_FIELDS))
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us"),
}


def after_noon(**delta: float) -> datetime:
    """Return :data:`NOON` shifted by the given ``timedelta`` arguments."""
    return NOON + timedelta(**delta)


def compact(moment: datetime) -> str:
    """Format a datetime as the log's 17-digit timestamp (``yyyyMMddHHmmssSSS``)."""
    return f"{moment.year:04}{moment:%m%d%H%M%S}{moment.microsecond // 1000:03}"


def record(
    stage: Stage = Stage.NOTIFICATION,
    start: datetime = NOON,
    latency_ms: int = 2000,
    **overrides,
) -> dict:
    """Build a valid, successful record for the stage, with optional field overrides."""
    end = compact(start + timedelta(milliseconds=latency_ms))
    return {
        "servicename": stage.service,
        "orderid": "order-1",
        "requestid": compact(start) + "0" * 15,
        "endreqtime" if stage is Stage.REQUEST else "receivenotifytime": end,
        "logouttime": end,
        "bussinessrst": "0000",
        "chargefee": "1000",
        "provincecode": "010",
        "phoneno": "phone-1",
        **overrides,
    }


def to_log_line(fields: dict, **json_kwargs) -> str:
    """Serialize a record as a JSON log line."""
    payload = {
        _JSON_KEYS[name]: value for name, value in fields.items() if name in _JSON_KEYS
    }
    return json.dumps(payload, **json_kwargs)


def line(*args, **kwargs) -> str:
    """Build a :func:`record` and serialize it as a JSON log line."""
    return to_log_line(record(*args, **kwargs))


def message(value: str | None, sent_at: datetime = NOON, **place) -> dict:
    """Build a broker message. Unless specified, its offset is assigned on write."""
    return {
        "topic": "topup-log",
        "partition_no": 0,
        "sent_at": sent_at,
        "msg_value": value,
        **place,
    }


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, treating naive timestamps as UTC."""
    arrow_schema = _arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def write_data_folder(
    folder: Path,
    records: Iterable[dict] = (),
    lines: Iterable[tuple[str, str]] = (),
    messages: Iterable[dict] = (),
    offsets: Iterable[tuple[str, str, int]] = (),
    provinces: Iterable[str] = PROVINCE_LINES,
) -> str:
    """Write the five input tables, filling in missing record IDs, line numbers and offsets."""
    tables = {
        "recharge_records": [
            {"record_id": record_id, "loaded_at": NOON, **row}
            for record_id, row in enumerate(records)
        ],
        "log_lines": [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for line_no, (name, text) in enumerate(lines)
        ],
        "topic_messages": [
            {"msg_offset": offset, **row} for offset, row in enumerate(messages)
        ],
        "stored_offsets": [
            {
                "group_name": group,
                "topic_partition": topic_partition,
                "next_offset": offset,
            }
            for group, topic_partition, offset in offsets
        ],
        "province_lines": [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(provinces)
        ][::-1],
    }
    for table_name, rows in tables.items():
        _write(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def write_text(path: Path, *lines: str) -> str:
    """Write a UTF-8 text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return str(path)


class StreamFeeder:
    """Sends messages to a streaming job through a :class:`FolderBroker`, one batch per call."""

    def __init__(self, folder: Path, job):
        self.folder = folder
        self.job = job
        self.broker = FolderBroker(str(folder), file_messages=10)
        self.sent = 0

    def put(self, *messages: dict) -> None:
        """Add one file of messages to the broker."""
        rows = [
            {"msg_offset": offset, **row}
            for offset, row in enumerate(messages, self.sent)
        ]
        _write(self.folder / f"{self.sent}.parquet", "topic_messages", rows)
        self.sent += len(rows)

    def run(self) -> None:
        """Run the job until all pending messages are processed."""
        self.job.drain(self.job.subscribe(self.broker))

    def crash_after_writing(self) -> None:
        """Run a batch, then delete its checkpoint commit file to simulate a crash before commit."""
        self.run()
        commits_dir = Path(self.job.folder, "checkpoint", "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def send(self, *messages: dict) -> None:
        """Add messages to the broker and run the job."""
        self.put(*messages)
        self.run()


def _write(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, _arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def _arrow_schema(schema: str) -> pa.Schema:
    columns = (column.split() for column in schema.split(", "))
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
