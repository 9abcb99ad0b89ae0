"""Build the province lookup table and enrich records with province names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.sizing import fits_broadcast
from airtally.schema import UNKNOWN_PROVINCE


def build_province_lookup(lines: DataFrame) -> DataFrame:
    """Return one ``province_code, province`` row per code, keeping the last line for duplicates.

    Files within the size limit get a broadcast hint. Larger files and files of unknown size
    fall back to a shuffle join, where adaptive query execution handles skewed codes.
    """
    if fits_broadcast(lines):
        return F.broadcast(_get_latest_names(lines.coalesce(1)))
    return _get_latest_names(lines)


def find_conflicting_names(lines: DataFrame) -> DataFrame:
    """Return names overridden by a later line with the same code, alongside the effective name."""
    entries = _parse_entries(lines).withColumnRenamed("province", "overridden_name")
    return (
        entries.join(build_province_lookup(lines), "province_code")
        .filter("overridden_name <> province")
        .select("province_code", "province", "overridden_name", "line_no")
    )


def with_province(records: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``province``, defaulting to ``UNKNOWN_PROVINCE`` for missing or unmatched codes."""
    lookup = provinces.withColumnRenamed("province_code", "provincecode")
    return records.join(lookup, "provincecode", "left").withColumn(
        "province", F.coalesce("province", F.lit(UNKNOWN_PROVINCE))
    )


def _parse_entries(lines: DataFrame) -> DataFrame:
    tokenized = lines.selectExpr(
        "line_no", r"regexp_extract_all(line_text, '[^ \t]+', 0) AS words"
    )
    return tokenized.filter("size(words) >= 2").selectExpr(
        "line_no", "get(words, 0) AS province_code", "get(words, 1) AS province"
    )


def _get_latest_names(lines: DataFrame) -> DataFrame:
    return (
        _parse_entries(lines)
        .groupBy("province_code")
        .agg(F.max_by("province", "line_no").alias("province"))
    )
