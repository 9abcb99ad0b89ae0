"""Data quality reports on the raw log: decoding, schema drift and completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import (
    blank_to_null,
    null_to_empty,
    safe_divide,
    stage_name,
    stage_number,
)
from airtally.functions.times import (
    bucket,
    is_valid_time,
    filter_valid_timestamps,
    millis_between,
)
from airtally.operators.decoding import decode, with_json_shape
from airtally.operators.sizing import repartition_if_needed
from airtally.schema import LOG_FIELDS, RECORD_COLUMNS
from airtally.sources.archive import (
    read_repartitioned_log_lines,
    read_provinces,
    read_records,
)


def log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the 26 declared fields of each parseable line, keeping its file and position."""
    records = decode(read_repartitioned_log_lines(spark, data_dir), "line_text").filter(
        "is_readable"
    )
    return records.drop("line_text", "is_readable")


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stage's JSON keys and types to detect new or misspelled keys and type changes.

    Lines are first aggregated by JSON shape (keys and types), so only the few distinct shapes
    are exploded into keys.
    """
    shape_counts = (
        with_json_shape(read_repartitioned_log_lines(spark, data_dir), "line_text")
        .groupBy(stage_name().alias("stage"), "file_name", "json_keys", "json_types")
        .agg(F.count("*").alias("lines"))
    )
    keys = shape_counts.selectExpr(
        "*", "posexplode(json_keys) AS (place, field_name)"
    ).filter(
        "NOT array_contains(slice(json_keys, place + 2, size(json_keys)), field_name)"
    )
    return keys.groupBy(
        "stage", "field_name", F.expr("json_types[place] AS json_type")
    ).agg(
        F.sum("lines").alias("line_count"),
        F.expr(f"field_name IN {LOG_FIELDS} AS is_declared"),
        F.min("file_name").alias("first_file"),
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, empty and distinct value counts and maximum length per stage and field.

    Counts and lengths come from one wide aggregation. For exact distinct counts, non-null values
    are unpivoted into rows keyed by a compact integer that encodes the stage and field.
    """
    records = repartition_if_needed(read_records(spark, data_dir)).select(
        *RECORD_COLUMNS,
        stage_name().alias("stage"),
        (F.coalesce(stage_number(), F.lit(0)) * len(RECORD_COLUMNS)).alias(
            "first_cell"
        ),
    )
    profiles_sql = ", ".join(
        f"""struct(first_cell + {index} AS cell, '{name}' AS field_name, count(*) AS records,
            count(*) - count({name}) AS null_values, count_if({name} = '') AS empty_values,
            max(length({name})) AS max_length)"""
        for index, name in enumerate(RECORD_COLUMNS)
    )
    field_stats = (
        records.groupBy("stage", "first_cell")
        .agg(F.expr(f"array({profiles_sql}) AS profiles"))
        .selectExpr("stage", "inline(profiles)")
    )
    distinct_counts = (
        records.select("first_cell", F.posexplode(F.array(*RECORD_COLUMNS)))
        .filter("col IS NOT NULL")
        .groupBy(F.expr("first_cell + pos AS cell"))
        .agg(F.expr("count(DISTINCT col) AS found"))
    )
    return field_stats.join(distinct_counts, "cell", "left").selectExpr(
        "* EXCEPT (cell, found, max_length)",
        "coalesce(found, 0) AS distinct_values",
        "max_length",
    )


def unknown_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return province codes missing from the lookup table, with their share of all records."""
    records = read_records(spark, data_dir)
    provinces = read_provinces(spark, data_dir)
    unmatched = records.join(
        provinces, F.expr("provincecode = province_code"), "left_anti"
    ).select(
        null_to_empty("provincecode").alias("province_code"),
        blank_to_null("orderid"),
        F.when(is_valid_time("requestid"), bucket("requestid", "day")).alias("day"),
    )
    codes = unmatched.groupBy("province_code").agg(
        F.expr("count(*) AS records"),
        F.expr("count(DISTINCT orderid) AS distinct_orders"),
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
    )
    return codes.withColumn(
        "record_share", F.col("records") / records.agg(F.count("*")).scalar()
    )


def server_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a server's log timestamps precede the order start time.

    The server's clock is behind by at least ``max_lead_ms``, which explains the negative
    top-up latencies in the reports.
    """
    return (
        filter_valid_timestamps(
            read_records(spark, data_dir), start_ts="requestid", logged_at="logouttime"
        )
        .withColumn("lead_ms", millis_between("logged_at", "start_ts"))
        .groupBy(
            bucket("requestid", "hour").alias("hour"),
            null_to_empty("serverip").alias("server_ip"),
        )
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(lead_ms > 0) AS early_records"),
            F.expr("max(lead_ms) AS max_lead_ms"),
        )
        .filter("early_records > 0")
    )


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage's cumulative share of loaded records by days since order start.

    Use this to choose a daily report cutoff or a watermark delay for a target completeness.
    """
    delays = (
        filter_valid_timestamps(read_records(spark, data_dir), start_ts="requestid")
        .groupBy(
            stage_name().alias("stage"),
            F.datediff("loaded_at", "start_ts").alias("days_late"),
        )
        .agg(F.count("*").alias("records"))
    )
    running_total_sql = "sum(records) OVER (PARTITION BY stage ORDER BY days_late)"
    return delays.withColumn(
        "loaded_share",
        safe_divide(running_total_sql, "sum(records) OVER (PARTITION BY stage)"),
    )
