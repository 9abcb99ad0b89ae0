"""Parse, validate and deduplicate raw log lines and records into clean tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import is_success, stage_name
from airtally.functions.times import bucket, is_valid_time
from airtally.operators.decoding import decode
from airtally.operators.facts import (
    FACT_INPUT_COLUMNS,
    REPORTED_STAGES,
    validate_records,
)
from airtally.operators.provinces import find_conflicting_names, build_province_lookup
from airtally.operators.totals import cast_amounts_to_double
from airtally.schema import RECORD_COLUMNS
from airtally.sinks.tables import (
    run_writes_concurrently,
    write_compact_table,
    write_table,
)
from airtally.sources.archive import (
    read_repartitioned_log_lines,
    read_records,
    read_report_facts,
)
from airtally.sources.files import read_log_files, read_province_file
from airtally.sources.replay import restore_logs, restore_province_file
from airtally.workspace import materialize, new_folder_path, scratch_folder


class RejectedLinesError(ValueError):
    """Raised when strict validation finds lines that the reports cannot use."""


def scan_logs(spark: SparkSession, log_path: str) -> DataFrame:
    """Return the 26 schema fields of every parseable line under ``log_path``."""
    records = decode(read_log_files(spark, log_path), "line_text").filter("is_readable")
    return records.selectExpr(*RECORD_COLUMNS)


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived log to text files and parse them into one row per record."""
    with scratch_folder(spark) as scratch:
        return materialize(
            scan_logs(spark, restore_logs(spark, data_dir, scratch)), "log-scan"
        )


def province_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the lookup from the province file, writing discarded names to ``conflicts``."""
    output = output or new_folder_path(spark, "province-scan")
    path = restore_province_file(
        spark, data_dir, new_folder_path(spark, "province-file")
    )
    lines = read_province_file(spark, path)
    write_table(find_conflicting_names(lines), f"{output}/conflicts")
    return build_province_lookup(lines)


def log_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine and return the lines that fail report validation, with the rejection reason.

    A single write produces ``lines/verdict=accepted`` and ``lines/verdict=rejected``, so they
    always add up to the input. With ``strict``, any rejected line raises
    :class:`RejectedLinesError` after the write, so the output can still be inspected.
    """
    output = output or new_folder_path(spark, "quarantine")
    lines = decode(
        read_repartitioned_log_lines(spark, data_dir), "line_text", FACT_INPUT_COLUMNS
    )
    validated = validate_records(lines, *REPORTED_STAGES).selectExpr(
        "file_name",
        "line_no",
        "reason",
        "line_text",
        "IF(reason IS NULL, 'accepted', 'rejected') AS verdict",
    )
    written = write_table(validated, f"{output}/lines", "verdict")
    rejects = written.filter("verdict = 'rejected'").drop("verdict")
    if strict and (count := rejects.count()):
        raise RejectedLinesError(f"{count} lines were rejected; see {output}/lines")
    return rejects


def split_by_stage(spark: SparkSession, log_path: str, output: str) -> DataFrame:
    """Write the records under ``log_path`` to ``records``, partitioned by stage and day."""
    day = F.when(is_valid_time("requestid"), bucket("requestid", "day")).otherwise(
        "unknown"
    )
    records = scan_logs(spark, log_path).withColumns(
        {"stage": stage_name(), "day": day}
    )
    return write_compact_table(records, f"{output}/records", "stage", "day")


def stage_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition the archived logs by stage and day, and return counts per partition."""
    output = output or new_folder_path(spark, "stages")
    with scratch_folder(spark) as scratch:
        records = split_by_stage(spark, restore_logs(spark, data_dir, scratch), output)
    return records.groupBy("stage", "day").agg(
        F.count("*").alias("records"),
        F.count_if(is_success()).alias("successes"),
        F.expr("count(DISTINCT nullif(orderid, '')) AS distinct_orders"),
    )


def recharge_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed request and notification ``facts``, partitioned by stage and day.

    Invalid records go to ``quarantine`` with the rejection reason and the checked fields. The
    volume and failure reports accept ``output`` as their data directory.
    """
    output = output or new_folder_path(spark, "facts")
    facts = read_report_facts(spark, data_dir, *REPORTED_STAGES)
    validated = validate_records(read_records(spark, data_dir), *REPORTED_STAGES)
    rejects = validated.filter("reason IS NOT NULL").selectExpr(
        "record_id", "reason", *FACT_INPUT_COLUMNS
    )
    writes = [
        partial(write_compact_table, facts, f"{output}/facts", "stage", "day"),
        partial(write_compact_table, rejects, f"{output}/quarantine"),
    ]
    fact_table, _ = run_writes_concurrently(spark, writes)
    return cast_amounts_to_double(fact_table)


def repeated_record_removal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate records and return how many times each was loaded and logged.

    The deduplicated rows are written to ``recharge_records.parquet``, so ``output`` can be used as
    a data directory. The wide rows are shuffled once. Distinct IDs are counted separately, using a
    record hash as the join key, and only where the min ID, max ID and row count do not already
    determine the result.
    """
    output = output or new_folder_path(spark, "unique-records")
    records = read_records(spark, data_dir)
    deduplicated = records.groupBy(*RECORD_COLUMNS).agg(
        F.expr("min(record_id) AS record_id"),
        F.expr("min(loaded_at) AS loaded_at"),
        F.expr("count(*) AS copies"),
        F.expr("min(record_id) < max(record_id) AS has_other_ids"),
    )
    written = write_table(deduplicated, f"{output}/recharge_records.parquet")

    # xxhash64 skips nulls, so include a null indicator for each field. Two seeds give 128 bits.
    hash_inputs = [*RECORD_COLUMNS, *map(F.isnull, RECORD_COLUMNS)]
    digest = F.array(*(F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2))).alias(
        "digest"
    )
    ambiguous_records = written.filter("has_other_ids AND copies > 2").select(
        digest, "record_id"
    )
    id_counts = (
        records.select(digest, F.col("record_id").alias("logged_as"))
        .join(materialize(ambiguous_records, "repeated-records"), "digest")
        .groupBy("record_id")
        .agg(F.expr("count(DISTINCT logged_as) AS ids"))
    )
    return written.join(id_counts, "record_id", "left").selectExpr(
        "record_id",
        "loaded_at AS first_loaded_at",
        "copies",
        "coalesce(ids, IF(has_other_ids, 2, 1)) AS times_logged",
    )
