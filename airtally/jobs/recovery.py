"""Repair rejected requests and notifications using other log records for the same order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import (
    blank_to_null,
    fee,
    in_stage,
    is_success,
    stage_name,
)
from airtally.functions.times import with_timestamps
from airtally.operators.decoding import decode_stages
from airtally.operators.facts import (
    FACT_INPUT_COLUMNS,
    REPORTED_STAGES,
    validate_records,
)
from airtally.operators.totals import cast_amounts_to_double
from airtally.schema import Stage
from airtally.sinks.tables import run_writes_concurrently, write_table
from airtally.sources.archive import read_repartitioned_log_lines
from airtally.workspace import materialize, new_folder_path, scratch_folder

_OUTPUT_COLUMNS = ("file_name", "line_no", "stage", "start_ts", "end_ts", "amount")
_FACT_COLUMNS = (*_OUTPUT_COLUMNS, "orderid", "provincecode", "is_success")


def quarantine_recovery_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add repairable records to ``facts``, write the rest to ``quarantine``, and return both sets.

    A missing start time or fee is filled from the order's other records if they agree on a value.
    A missing end time falls back to the line's log time. Repaired facts are marked ``is_repaired``.
    """
    output = output or new_folder_path(spark, "recovery")
    with scratch_folder(spark) as scratch:
        records = materialize(
            _parse_stage_records(read_repartitioned_log_lines(spark, data_dir)),
            "steps",
            scratch,
        )
        repair_results = materialize(
            _repair_records(records, scratch), "mended", scratch
        )
        valid = records.filter("is_reported AND reason IS NULL")
        facts = valid.selectExpr(*_FACT_COLUMNS, "false AS is_repaired").union(
            repair_results.filter("is_recovered").selectExpr(*_FACT_COLUMNS, "true")
        )
        quarantined = repair_results.filter("NOT is_recovered").select(
            *_OUTPUT_COLUMNS, "reason", "line_text"
        )
        writes = [
            partial(write_table, facts, f"{output}/facts", "stage"),
            partial(write_table, quarantined, f"{output}/quarantine"),
        ]
        facts, quarantined = run_writes_concurrently(spark, writes)
    recovered = facts.filter("is_repaired").selectExpr(
        *_OUTPUT_COLUMNS, "true AS is_recovered"
    )
    return cast_amounts_to_double(
        recovered.union(quarantined.selectExpr(*_OUTPUT_COLUMNS, "false"))
    )


def _parse_stage_records(lines: DataFrame) -> DataFrame:
    """Parse and validate records of all stages, keeping the raw text only for rejected records."""
    records = decode_stages(
        lines, "line_text", Stage, [*FACT_INPUT_COLUMNS, "orderid", "logouttime"]
    )
    time_columns = {
        "start_ts": "requestid",
        "end_ts": "end_time",
        "logged_at": "logouttime",
    }
    return with_timestamps(
        validate_records(records, *REPORTED_STAGES), **time_columns
    ).select(
        "file_name",
        "line_no",
        stage_name().alias("stage"),
        in_stage(*REPORTED_STAGES).alias("is_reported"),
        blank_to_null("orderid"),
        "provincecode",
        *time_columns,
        is_success().alias("is_success"),
        fee("chargefee").alias("fee"),
        F.when(is_success(), fee("chargefee")).otherwise(0).alias("amount"),
        "reason",
        F.expr("IF(reason IS NULL, NULL, line_text) AS line_text"),
    )


def _repair_records(records: DataFrame, scratch: str) -> DataFrame:
    rejects = records.filter("reason IS NOT NULL")
    order_ids = materialize(rejects.select("orderid").distinct(), "orders", scratch)
    fill_values = (
        records.join(order_ids, "orderid", "left_semi")
        .groupBy("orderid")
        .agg(
            F.expr(
                "IF(min(start_ts) = max(start_ts), min(start_ts), NULL) AS agreed_start"
            ),
            F.expr("IF(min(fee) = max(fee), min(fee), NULL) AS agreed_fee"),
        )
    )
    repairs = {
        "start_ts": F.coalesce("start_ts", "agreed_start"),
        "end_ts": F.coalesce("end_ts", "logged_at"),
        "amount": F.coalesce("amount", "agreed_fee"),
    }
    is_recovered = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in repairs))
    enriched = rejects.join(
        materialize(fill_values, "agreed", scratch), "orderid", "left"
    )
    return enriched.withColumns(repairs).withColumn("is_recovered", is_recovered)
