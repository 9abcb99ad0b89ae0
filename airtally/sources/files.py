"""Readers for UTF-8 log files and the province file."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.session import set_utc_timezone
from airtally.storage import qualify_path, matches_any, glob_paths

logger = logging.getLogger(__name__)

# A log too large for one writer may arrive as a directory of part files, named with this prefix
# and the log number. Any other file is treated as a separate log.
PARTS_FOLDER = "log_no"

# Metadata that Spark's writers create alongside the data files.
_WRITER_METADATA_PATTERN = re.compile(r"/_(?:SUCCESS|temporary|spark_metadata)(?:/|$)")
_GLOB_SUFFIX_PATTERN = re.compile(r"/[^/]*[*?\[{].*")

# By default, readers skip subdirectories and streams also skip files a week older than the newest.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, glob pattern or directory tree into one ``file_name, line_text`` row per line.

    File names are relative to the root directory. Any paths found by :func:`list_skipped_files`
    are logged as a warning.
    """
    return _select_lines_with_file_name(
        set_utc_timezone(spark).read.options(**ALL_FILES_OPTIONS).text(path), path
    )


def stream_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_log_files`, but as a stream that processes each new file once."""
    return _select_lines_with_file_name(
        set_utc_timezone(spark).readStream.options(**ALL_FILES_OPTIONS).text(path), path
    )


def list_skipped_files(spark: SparkSession, path: str) -> list[str]:
    """List the ``_``-prefixed paths that Spark skips under ``path``, excluding writer metadata."""
    skipped_paths, parent_glob = [], path.rstrip("/")
    while matches_any(spark, f"{parent_glob}/*"):
        skipped_paths += glob_paths(spark, f"{parent_glob}/_*")
        parent_glob += "/*"
    return [
        file_path
        for file_path in skipped_paths
        if not _WRITER_METADATA_PATTERN.search(file_path)
    ]


def read_province_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the province file as ``line_no, line_text``, using ``wholetext`` to preserve order."""
    text_df = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace("value", r"^\x{FEFF}", ""), r"\r\n|\r|\n")
    return text_df.select(F.posexplode(lines)).selectExpr(
        "pos + 1L AS line_no", "col AS line_text"
    )


def _select_lines_with_file_name(text_df: DataFrame, path: str) -> DataFrame:
    spark = text_df.sparkSession
    if skipped_paths := list_skipped_files(spark, path):
        logger.warning(
            "%d logs are not read until renamed: %s",
            len(skipped_paths),
            skipped_paths[:20],
        )
    root = _GLOB_SUFFIX_PATTERN.sub("", qualify_path(spark, path)) + "/"
    file_path = F.expr(
        "url_decode(replace(replace(_metadata.file_path, '+', '%2B'), ':///', ':/'))"
    )
    log_no = F.expr(
        f"nullif(regexp_extract(_metadata.file_path, '/{PARTS_FOLDER}=([0-9]+)/'), '')"
    )
    relative_path = F.when(
        file_path.startswith(root), F.substr(file_path, F.lit(len(root) + 1))
    )
    file_name = F.coalesce(log_no, relative_path, F.substring_index(file_path, "/", -1))
    return text_df.select(
        file_name.alias("file_name"), F.col("value").alias("line_text")
    )
