"""Incremental, exactly-once ingestion of log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.times import digits_to_timestamp, time_digits
from airtally.operators.decoding import decode
from airtally.schema import RECORD_SCHEMA
from airtally.sinks.batch_tables import BatchTable
from airtally.sources.archive import read_log_lines
from airtally.sources.files import stream_log_files
from airtally.sources.replay import replay_log_files, assign_log_numbers
from airtally.streaming.job import PerBatchJob
from airtally.workspace import scratch_folder


class IncrementalFileLoader(PerBatchJob):
    """Appends lines from new files to the record table or quarantine, and maintains a manifest.

    A single write produces both, as two ``verdict`` partitions. The streaming checkpoint tracks
    processed files, so a file must be complete when it appears. Call :meth:`load` on a schedule.
    ``names`` maps ``log_no`` to ``file_name`` for logs that arrive as a directory of part files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        names: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self.names = names
        self.lines = BatchTable(
            spark,
            f"{self.folder}/lines",
            f"file_name string, {RECORD_SCHEMA}, line_text string, verdict string",
            folders_by=["verdict"],
        )
        self.manifest = BatchTable(
            spark,
            f"{self.folder}/manifest",
            "file_name string, total_lines bigint, loaded_records bigint, "
            "first_logged timestamp, last_logged timestamp",
        )

    def load(self, landing_dir: str) -> None:
        """Ingest all files under ``landing_dir`` that have not been loaded yet."""
        self.drain(stream_log_files(self.spark, landing_dir))

    def transform(self, df: DataFrame) -> DataFrame:
        if self.names is not None:
            name_lookup = self.names.selectExpr(
                "string(log_no) AS file_name", "file_name AS own_name"
            )
            joined = df.join(name_lookup, "file_name", "left")
            df = joined.selectExpr(
                "coalesce(own_name, file_name) AS file_name", "line_text"
            )
        malformed_text = F.expr("IF(is_readable, NULL, line_text)")
        load_status = F.expr("IF(is_readable, 'loaded', 'quarantined')")
        decoded = decode(df, "line_text")
        return decoded.withColumns(
            {"line_text": malformed_text, "verdict": load_status}
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.lines.write(batch, batch_id)
        log_time = time_digits("logouttime")
        file_stats = (
            self.lines.read([batch_id])
            .groupBy("file_name")
            .agg(
                F.expr("count(*) AS total_lines"),
                F.expr("count_if(verdict = 'loaded') AS loaded_records"),
                F.min(log_time).alias("first_logged"),
                F.max(log_time).alias("last_logged"),
            )
        )
        timestamps = {
            name: digits_to_timestamp(name) for name in ("first_logged", "last_logged")
        }
        self.manifest.write(file_stats.withColumns(timestamps), batch_id)

    def records(self) -> DataFrame:
        """Return all loaded records with their source file name."""
        return (
            self.lines.read().filter("verdict = 'loaded'").drop("verdict", "line_text")
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their source file name."""
        quarantined = self.lines.read().filter("verdict = 'quarantined'")
        return quarantined.select("file_name", "line_text", "batch_id")

    def result(self) -> DataFrame:
        """Return the manifest, one row per file even if its parts were loaded in different runs."""
        return (
            self.manifest.read()
            .groupBy("file_name")
            .agg(
                F.expr("sum(total_lines) AS total_lines"),
                F.expr("sum(loaded_records) AS loaded_records"),
                F.expr("sum(total_lines - loaded_records) AS unreadable_lines"),
                F.expr("min(first_logged) AS first_logged"),
                F.expr("max(last_logged) AS last_logged"),
            )
        )


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived files in batches, load each batch, and return the manifest."""
    lines = read_log_lines(spark, data_dir)
    with scratch_folder(spark) as scratch:
        job = IncrementalFileLoader(spark, names=assign_log_numbers(lines, scratch))
        for _ in replay_log_files(lines, job.names, f"{scratch}/landing"):
            job.load(f"{scratch}/landing")
    return job.result()
