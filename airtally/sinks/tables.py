"""Parquet tables that batch jobs overwrite, so that reruns are idempotent."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def write_table(rows: DataFrame, path: str, *folders_by: str) -> DataFrame:
    """Overwrite the whole table, partitioned by ``folders_by``, and read it back."""
    return _write(rows, path, folders_by, "static")


def write_compact_table(rows: DataFrame, path: str, *folders_by: str) -> DataFrame:
    """Like :func:`write_table`, but rebalance first for a few evenly sized files per partition."""
    return write_table(rows.hint("rebalance", *folders_by), path, *folders_by)


def write_days(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite only the ``day`` partitions present in ``rows`` and return the whole table."""
    return _write(rows.hint("rebalance", "day"), path, ("day",), "dynamic")


def run_writes_concurrently(
    spark: SparkSession, writes: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent writes concurrently, since commit latency dominates small writes.

    Waits for all writes to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]


def _write(
    rows: DataFrame, path: str, folders_by: tuple[str, ...], overwrite_mode: str
) -> DataFrame:
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(*folders_by).parquet(path)
    # An explicit schema stops partition values such as day=20240301 from being inferred as numbers.
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )
