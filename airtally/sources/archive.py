"""Readers for the Parquet tables in a data directory. Schemas are explicit, never inferred."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import MONEY_TYPE, is_non_empty, stage_name
from airtally.operators.facts import facts, topups
from airtally.operators.provinces import build_province_lookup, with_province
from airtally.operators.sizing import repartition_if_needed
from airtally.schema import RECORD_SCHEMA, Stage
from airtally.session import set_utc_timezone
from airtally.storage import exists

TABLE_SCHEMAS = {
    "recharge_records": f"record_id bigint, loaded_at timestamp, {RECORD_SCHEMA}",
    "log_lines": "file_name string, line_no bigint, line_text string",
    "topic_messages": (
        "topic string, partition_no int, msg_offset bigint, sent_at timestamp, "
        "msg_key string, msg_value string"
    ),
    "stored_offsets": "group_name string, topic_partition string, next_offset bigint",
    "province_lines": "line_no bigint, line_text string",
}
FACT_TYPES = {
    "record_id": "bigint",
    "stage": "string",
    "day": "string",
    "hour": "string",
    "minute": "string",
    "start_ts": "timestamp",
    "end_ts": "timestamp",
    "province": "string",
    "is_success": "boolean",
    "amount": MONEY_TYPE,
    "latency_ms": "bigint",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its schema from :data:`TABLE_SCHEMAS`."""
    return (
        set_utc_timezone(spark)
        .read.schema(TABLE_SCHEMAS[table])
        .parquet(f"{data_dir}/{table}.parquet")
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded log records as ingested, without cleaning."""
    return read_table(spark, data_dir, "recharge_records")


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log lines with their file names and line numbers."""
    return read_table(spark, data_dir, "log_lines")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived dump of broker messages."""
    return read_table(spark, data_dir, "topic_messages")


def read_repartitioned_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`read_log_lines`, but repartition if needed so parsing uses every core."""
    return repartition_if_needed(
        read_log_lines(spark, data_dir), "file_name", "line_no"
    )


def read_repartitioned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`read_messages`, but repartition if needed so parsing uses every core."""
    return repartition_if_needed(
        read_messages(spark, data_dir), "partition_no", "msg_offset"
    )


def read_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps province codes to names."""
    return build_province_lookup(read_table(spark, data_dir, "province_lines"))


def read_province_facts(
    spark: SparkSession, data_dir: str, *stages: Stage
) -> DataFrame:
    """Build facts for the given stages from the archive, enriched with the province."""
    facts_df = facts(read_records(spark, data_dir), *stages)
    return with_province(facts_df, read_provinces(spark, data_dir))


def read_report_facts(spark: SparkSession, data_dir: str, *stages: Stage) -> DataFrame:
    """Read facts for the given stages, with the columns in :data:`FACT_TYPES`.

    The directory may hold a materialized ``facts`` table instead of the archive. In that case,
    validation and joins are skipped and only the requested stage and day partitions are scanned.
    If both exist, the archive takes precedence because the materialized facts may be stale.
    """
    if not _has_only_facts(spark, data_dir):
        enriched_df = read_province_facts(spark, data_dir, *stages)
        return enriched_df.withColumn("stage", stage_name()).selectExpr(*FACT_TYPES)
    schema = ", ".join(map(" ".join, FACT_TYPES.items()))
    facts_df = (
        set_utc_timezone(spark)
        .read.schema(schema)
        .parquet(f"{data_dir}/facts")
        .selectExpr(*FACT_TYPES)
    )
    return facts_df.filter(F.col("stage").isin([stage.service for stage in stages]))


def read_network_facts(spark: SparkSession, data_dir: str, stage: Stage) -> DataFrame:
    """Like :func:`read_report_facts` for one stage, but without the province column or lookup."""
    if _has_only_facts(spark, data_dir):
        facts_df = read_report_facts(spark, data_dir, stage)
    else:
        facts_df = facts(read_records(spark, data_dir), stage)
    return facts_df.selectExpr(
        *(name for name in FACT_TYPES if name not in ("stage", "province"))
    )


def read_subscriber_topups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's completed top-ups that have a non-empty phone number."""
    return topups(read_records(spark, data_dir).filter(is_non_empty("phoneno")))


def _has_only_facts(spark: SparkSession, data_dir: str) -> bool:
    has_facts = exists(spark, f"{data_dir}/facts")
    return has_facts and not exists(spark, f"{data_dir}/recharge_records.parquet")
