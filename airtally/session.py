"""SparkSession setup shared by all jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Streaming and iterative jobs plan many small queries. They run faster with a larger codegen
    # cache and without PySpark recording the call site of every column expression.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; the master and resource settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return set_utc_timezone(builder.getOrCreate())


def set_utc_timezone(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC so timezone-naive log timestamps keep their date."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions, and unpersist it on exit.

    Small partitions are coalesced; set ``keep_partitioning`` if joins rely on the partitioning.
    """
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with session_settings(
        rows.sparkSession, {conf_key: str(not keep_partitioning).lower()}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
