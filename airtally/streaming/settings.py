"""Spark SQL settings applied when a streaming query starts."""

from enum import Enum, auto

from pyspark.sql import SparkSession

from airtally.storage import is_local_path

CORES_PER_CALENDAR_PARTITION = 4
MIN_CLUSTER_PARTITIONS = 200

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


class StateGrowth(Enum):
    """How a query's state grows, which determines its state store configuration."""

    NONE = auto()
    # Keyed by time and province. Input is pre-aggregated per task and the state stays small.
    WITH_CALENDAR = auto()
    # Keyed by order. Uses at least one partition per core and is stored on disk in RocksDB.
    WITH_TRAFFIC = auto()


def build_query_settings(
    spark: SparkSession,
    state: StateGrowth,
    checkpoint_dir: str,
    state_partitions: int | None = None,
) -> dict[str, str]:
    """Return Spark settings for a query's state growth and checkpoint file system.

    The number of state partitions cannot change after the first start. It is taken from
    ``state_partitions``, falling back to the session's ``spark.sql.shuffle.partitions`` if set.
    """
    # None of these jobs emits output when only the watermark advances.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if state is not StateGrowth.NONE:
        num_partitions = state_partitions or spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY, None
        )
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            num_partitions or _default_partitions(spark, state)
        )
    if state is StateGrowth.WITH_TRAFFIC:
        prefix = "spark.sql.streaming.stateStore"
        settings[f"{prefix}.providerClass"] = (
            f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
        )
        settings[f"{prefix}.rocksdb.changelogCheckpointing.enabled"] = "true"
        settings[f"{prefix}.rocksdb.trackTotalNumberOfRows"] = "false"
    if is_local_path(spark, checkpoint_dir):
        # Local renames are atomic, so avoid the subprocesses that Spark's default manager spawns.
        manager = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings["spark.sql.streaming.checkpointFileManagerClass"] = manager
    return settings


def _default_partitions(spark: SparkSession, state: StateGrowth) -> int:
    sc = spark.sparkContext
    if state is StateGrowth.WITH_CALENDAR:
        return max(2, sc.defaultParallelism // CORES_PER_CALENDAR_PARTITION)
    # Only a few of a cluster's executors may be running when the query first starts.
    min_partitions = 1 if sc.master.startswith("local") else MIN_CLUSTER_PARTITIONS
    return max(min_partitions, sc.defaultParallelism)
