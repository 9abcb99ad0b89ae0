"""Data retention: replace expired records, which hold phone numbers and addresses, with totals."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.fields import fee, is_success, stage_name
from airtally.functions.times import bucket, is_valid_time
from airtally.operators.provinces import with_province
from airtally.operators.totals import cast_amounts_to_double, sum_columns
from airtally.sinks.tables import run_writes_concurrently, write_table
from airtally.sources.archive import read_provinces, read_records, read_table
from airtally.storage import exists, qualify_path
from airtally.workspace import new_folder_path

EXPIRED_TOTALS = "expired_totals.parquet"

_GROUP_KEYS = ("stage", "day", "province")


def apply_retention(
    spark: SparkSession, archive: str, cutoff: str, output: str
) -> None:
    """Write a new archive generation, replacing records loaded before ``cutoff`` with totals.

    ``output`` becomes a data folder with the retained records, the province lines, and cumulative
    totals of all expired records. ``archive`` is never modified, so a run is safe to interrupt and
    retry. Delete the old archive once readers have switched to the new generation.
    """
    if qualify_path(spark, archive) == qualify_path(spark, output):
        raise ValueError("The next generation of an archive needs a folder of its own.")
    records = read_records(spark, archive)
    has_expired = F.col("loaded_at") < F.to_timestamp(
        F.lit(str(datetime.fromisoformat(cutoff)))
    )
    expired = _compute_record_measures(
        records.filter(has_expired), read_provinces(spark, archive)
    )
    if exists(spark, f"{archive}/{EXPIRED_TOTALS}"):
        expired = expired.unionByName(spark.read.parquet(f"{archive}/{EXPIRED_TOTALS}"))
    totals = expired.groupBy(*_GROUP_KEYS).agg(
        *sum_columns("records", "successes", "success_amount")
    )
    tables = {
        EXPIRED_TOTALS: totals,
        "recharge_records.parquet": records.filter(
            ~has_expired | F.isnull("loaded_at")
        ),
        "province_lines.parquet": read_table(spark, archive, "province_lines"),
    }
    run_writes_concurrently(
        spark,
        [partial(write_table, tables[name], f"{output}/{name}") for name in tables],
    )


def archive_retention_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2024-03-02 00:00",
) -> DataFrame:
    """Apply retention to a copy of the archive and count the expired and retained records."""
    output = output or new_folder_path(spark, "retained")
    apply_retention(spark, data_dir, cutoff, output)
    expired = spark.read.parquet(f"{output}/{EXPIRED_TOTALS}").withColumn(
        "is_kept", F.lit(False)
    )
    retained = _compute_record_measures(
        read_records(spark, output), read_provinces(spark, output)
    )
    grouped = expired.unionByName(retained.withColumn("is_kept", F.lit(True))).groupBy(
        *_GROUP_KEYS
    )
    return cast_amounts_to_double(
        grouped.agg(
            F.expr("sum(IF(is_kept, 0, records)) AS expired_records"),
            F.expr("sum(IF(is_kept, records, 0)) AS kept_records"),
            *sum_columns("successes", "success_amount"),
        )
    )


def _compute_record_measures(records: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return per-record measures to aggregate by stage, day and province."""
    day = F.when(is_valid_time("requestid"), bucket("requestid", "day")).otherwise(
        "unknown"
    )
    return with_province(records, provinces).select(
        stage_name().alias("stage"),
        day.alias("day"),
        "province",
        F.lit(1).alias("records"),
        is_success().cast("int").alias("successes"),
        F.coalesce(F.when(is_success(), fee("chargefee")), F.lit(0)).alias(
            "success_amount"
        ),
    )
