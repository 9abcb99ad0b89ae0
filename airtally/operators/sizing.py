"""Broadcast and repartitioning heuristics based on estimated input size."""

from pyspark.sql import DataFrame

BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024
ROW_GROUP_BYTES = 128 * 1024 * 1024
MIN_TASK_BYTES = 256 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: file size for files, a very large default if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast limit."""
    return estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES


def repartition_if_needed(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition ahead of expensive per-row work if the scan might leave cores idle.

    Each Parquet row group is read by one task. Tables with a row group per core are left unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    if (
        num_partitions <= 1
        or size_bytes >= num_cores * ROW_GROUP_BYTES
        or len(df.inputFiles()) >= num_partitions
    ):
        return df
    return df.repartition(num_partitions, *unique_key)
