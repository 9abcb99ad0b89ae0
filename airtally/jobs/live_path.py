"""End-to-end streaming pipeline: land log files, publish them, and aggregate province totals."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.publishing import LOG_TOPIC, publish_logs
from airtally.sources.archive import read_log_lines, read_provinces
from airtally.sources.brokers import BULK_FILE_MESSAGES, FolderBroker
from airtally.sources.replay import replay_log_files, assign_log_numbers
from airtally.streaming.provinces import ProvinceDailyTotals
from airtally.workspace import scratch_folder


def publish_then_stream_job(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Publish the archive in ``waves`` batches, restart the stream after each, return totals."""
    job = ProvinceDailyTotals(spark, read_provinces(spark, data_dir))
    lines = read_log_lines(spark, data_dir)
    with scratch_folder(spark) as scratch:
        broker = FolderBroker(f"{scratch}/messages", BULK_FILE_MESSAGES)
        log_numbers = assign_log_numbers(lines, scratch)
        for new_files in replay_log_files(
            lines, log_numbers, f"{scratch}/landing", waves
        ):
            publish_logs(spark, new_files, LOG_TOPIC, broker)
            job.drain(job.subscribe(broker))
    return job.result()
