"""Replay archived rows in their live input formats, either all at once or in batches.

No rows are modified, added or dropped; only the storage format and arrival time differ.
"""

import math
import time
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from airtally.operators.messages import with_batch_no
from airtally.session import session_settings
from airtally.sources.archive import read_log_lines, read_messages, read_table
from airtally.sources.brokers import FolderBroker, topic_partition
from airtally.sources.files import PARTS_FOLDER
from airtally.storage import list_child_names, make_folder, move, set_modification_time
from airtally.workspace import materialize

REPLAY_BATCHES = 3
PART_LINES = 200_000
BACKLOG_FILE_MESSAGES = 50_000

_IS_FIRST_ROW_IN_PARTITION = f"monotonically_increasing_id() % {2**33} = 0"


def restore_logs(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Write all archived log lines as text files under ``output_dir`` and return their path."""
    return _write_lines(read_log_lines(spark, data_dir), f"{output_dir}/logs")


def restore_province_file(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Write the province lines to a single small file in their original order."""
    lines = read_table(spark, data_dir, "province_lines").coalesce(1)
    return _write_lines(
        lines.sortWithinPartitions("line_no"), f"{output_dir}/provinces"
    )


def restore_backlog(
    spark: SparkSession, data_dir: str, output_dir: str, batch_cap: int
) -> FolderBroker:
    """Return a broker preloaded with all archived messages for rate-limited reads in offset order.

    Each file holds the next offset range of every partition. Spark's file source reads the oldest
    files first, so modification times are set to match the file order.
    """
    files_per_batch = math.ceil(batch_cap / BACKLOG_FILE_MESSAGES)
    broker = FolderBroker(f"{output_dir}/messages", batch_cap // files_per_batch)
    batched_df = with_batch_no(read_messages(spark, data_dir), broker.file_messages)
    batched_df.repartition("batch_no").write.partitionBy("batch_no").parquet(
        broker.path
    )
    num_files = sum(
        name.startswith("batch_no=") for name in list_child_names(spark, broker.path)
    )
    base_mtime_s = int(time.time()) - num_files
    for batch_no in range(num_files):
        set_modification_time(
            spark,
            f"{broker.path}/batch_no={batch_no}",
            1000 * (base_mtime_s + batch_no),
        )
    return broker


def get_max_partition_size(spark: SparkSession, data_dir: str) -> int:
    """Return the message count of the largest topic partition in the archive."""
    sizes = read_messages(spark, data_dir).groupBy("topic", "partition_no").count()
    return sizes.agg(F.max("count")).first()[0] or 0


def assign_log_numbers(lines: DataFrame, output_dir: str) -> DataFrame:
    """Materialize a ``file_name`` to ``log_no`` mapping, since not all file names are path-safe."""
    file_names = lines.select("file_name").distinct()
    log_no = F.expr("row_number() OVER (ORDER BY file_name) - 1")
    return materialize(file_names.withColumn(PARTS_FOLDER, log_no), "names", output_dir)


def build_period_filters(df: DataFrame, time_col: str) -> list[Column]:
    """Build filters that split the rows into consecutive periods with similar row counts."""
    fractions = [i / REPLAY_BATCHES for i in range(1, REPLAY_BATCHES)]
    quantiles = df.agg(
        F.percentile_approx(F.unix_micros(time_col), fractions, 100)
    ).first()[0]
    boundaries = [F.timestamp_micros(F.lit(micros)) for micros in quantiles or [0]]
    timestamp = F.col(time_col)
    inner_filters = [
        (timestamp > start) & (timestamp <= end) for start, end in pairwise(boundaries)
    ]
    return [timestamp <= boundaries[0], *inner_filters, timestamp > boundaries[-1]]


def wave_by_time(messages: DataFrame) -> Column:
    """Return a column that assigns each message to a replay batch by send time."""
    indexed_filters = enumerate(build_period_filters(messages, "sent_at"))
    return F.coalesce(
        *(F.when(in_period, batch_no) for batch_no, in_period in indexed_filters)
    )


def wave_by_offset(messages: DataFrame) -> Column:
    """Return a column that splits each partition into replay batches of consecutive offsets."""
    offset_ranges = messages.groupBy(topic_partition()).agg(
        F.expr("struct(min(msg_offset) AS first, max(msg_offset) + 1 AS next) AS held")
    )
    by_partition = F.expr("map_from_entries(collect_list((topic_partition, held)))")
    bounds = offset_ranges.agg(by_partition).scalar()[topic_partition()]
    return F.floor(
        (F.col("msg_offset") - bounds["first"])
        / (bounds["next"] - bounds["first"])
        * REPLAY_BATCHES
    )


def replay_messages(
    messages: DataFrame, batch_no: Column, broker: FolderBroker
) -> Iterator[str]:
    """Publish messages to the broker one replay batch at a time, yielding after each."""
    writer = (
        messages.withColumn("wave", batch_no)
        .write.format("parquet")
        .partitionBy("wave")
    )
    writer.option("maxRecordsPerFile", broker.file_messages)
    return _stage_and_publish_batches(messages.sparkSession, writer, broker.path)


def replay_log_files(
    lines: DataFrame,
    log_numbers: DataFrame,
    landing_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> Iterator[str]:
    """Publish log files in round-robin batches, yielding each batch's directory.

    ``log_numbers`` is the mapping returned by :func:`assign_log_numbers`.
    """
    partition_cols = ["wave", PARTS_FOLDER, "part"]
    partitioned_df = (
        lines.join(log_numbers, "file_name")
        .selectExpr(
            "*",
            f"{PARTS_FOLDER} % {num_batches} AS wave",
            f"line_no DIV {PART_LINES} AS part",
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy("line_no")),
        )
        .sortWithinPartitions(*partition_cols, "line_no")
    )
    writer = partitioned_df.select(
        _escape_leading_bom("place = 1"), *partition_cols
    ).write.format("text")
    return _stage_and_publish_batches(
        lines.sparkSession, writer.partitionBy(*partition_cols), landing_dir
    )


def _write_lines(lines: DataFrame, path: str) -> str:
    lines.select(_escape_leading_bom(_IS_FIRST_ROW_IN_PARTITION)).write.option(
        "maxRecordsPerFile", 0
    ).text(path)
    return path


def _escape_leading_bom(is_first_line_sql: str) -> Column:
    """Double a byte order mark at the start of a file, since readers strip the first one."""
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    line = F.col("line_text")
    needs_escape = F.expr(is_first_line_sql) & line.startswith(bom)
    return (
        F.when(needs_escape, F.concat(F.lit(bom), line))
        .otherwise(line)
        .alias("line_text")
    )


def _stage_and_publish_batches(
    spark: SparkSession, writer: DataFrameWriter, destination: str
) -> Iterator[str]:
    """Stage all batches in a single write, then move them to ``destination`` one at a time."""
    staging_dir = f"{destination}-waiting"
    # Concurrent writers keep one file open per batch, so tasks can skip sorting their rows.
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "64"}):
        writer.save(staging_dir)
    make_folder(spark, destination)
    batch_dirs = [
        name
        for name in list_child_names(spark, staging_dir)
        if name.startswith("wave=")
    ]
    for batch_dir in sorted(
        batch_dirs, key=lambda name: int(name.removeprefix("wave="))
    ):
        move(spark, f"{staging_dir}/{batch_dir}", f"{destination}/{batch_dir}")
        yield f"{destination}/{batch_dir}"
