"""Publish log files to the log topic and reconcile the topic against the source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.totals import sum_columns
from airtally.sinks.tables import write_table
from airtally.sources.archive import read_log_lines, read_messages
from airtally.sources.brokers import BULK_FILE_MESSAGES, Broker, FolderBroker
from airtally.sources.files import read_log_files
from airtally.sources.replay import restore_logs
from airtally.workspace import materialize, new_folder_path, scratch_folder

LOG_TOPIC = "topup-log"
COPIES_PER_ROW = 10_000


def publish_logs(
    spark: SparkSession, logs_path: str, topic: str, broker: Broker
) -> None:
    """Publish each line under ``logs_path`` as a keyless message, without parsing it."""
    broker.publish(read_log_files(spark, logs_path), topic)


def log_publish_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the archived files to a folder broker and return all of the broker's messages."""
    broker = FolderBroker(
        f"{output or new_folder_path(spark, 'publish')}/messages", BULK_FILE_MESSAGES
    )
    with scratch_folder(spark) as scratch:
        publish_logs(spark, restore_logs(spark, data_dir, scratch), LOG_TOPIC, broker)
    return broker.read(spark).select("topic", "msg_key", "msg_value")


def publish_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = LOG_TOPIC,
) -> DataFrame:
    """Return the lines whose counts differ between the log files and the topic.

    Copies missing from the topic are written to ``resend`` as log files for the publisher.
    Lines are counted by SHA-256 digest, and the full text is joined back only for mismatches.
    """
    output = output or new_folder_path(spark, "reconciliation")
    file_lines = read_log_lines(spark, data_dir).selectExpr(
        "line_text", "1 AS file_count", "0 AS topic_count"
    )
    topic_lines = (
        read_messages(spark, data_dir)
        .filter((F.col("topic") == topic) & F.col("msg_value").isNotNull())
        .selectExpr("msg_value AS line_text", "0 AS file_count", "1 AS topic_count")
    )
    lines = file_lines.union(topic_lines).withColumn(
        "digest", F.expr("unhex(sha2(line_text, 256))")
    )
    counts = lines.groupBy("digest").agg(*sum_columns("file_count", "topic_count"))
    status = """CASE WHEN topic_count < file_count THEN 'lost'
                     WHEN file_count = 0 THEN 'foreign'
                     ELSE 'repeated' END AS status"""
    with scratch_folder(spark) as scratch:
        mismatched_counts = materialize(
            counts.filter("file_count <> topic_count"), "uneven", scratch
        )
        mismatched_lines = (
            lines.select("digest", "line_text")
            .join(mismatched_counts, "digest")
            .distinct()
        )
        report = mismatched_lines.selectExpr("* EXCEPT (digest)", status)
        differences = write_table(report, f"{output}/differences")
    _explode_missing_copies(differences).write.mode("overwrite").text(
        f"{output}/resend"
    )
    return differences


def _explode_missing_copies(differences: DataFrame) -> DataFrame:
    """Return one row per missing copy, splitting large counts across tasks to avoid skew."""
    missing_counts = differences.filter("status = 'lost'").selectExpr(
        "line_text", "file_count - topic_count AS missing"
    )
    chunks = missing_counts.selectExpr(
        "*", f"explode(sequence(1, missing, {COPIES_PER_ROW})) AS first_copy"
    )
    num_partitions = differences.sparkSession.sparkContext.defaultParallelism
    copies_expr = f"explode(sequence(first_copy, least(first_copy + {COPIES_PER_ROW - 1}, missing)))"
    repartitioned = chunks.repartition(num_partitions, "line_text", "first_copy")
    return repartitioned.selectExpr("line_text", copies_expr).select("line_text")
