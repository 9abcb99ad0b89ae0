"""Daily and hourly counters in the key-value layout that the live dashboard reads."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airtally.operators.totals import MONEY_TOTAL_TYPE, sum_columns
from airtally.sinks.batch_tables import KeyedTable

# The dashboard field name for each measure, the field name suffix for hourly keys, and the key
# TTL, measured from the last write.
COUNTER_FIELDS = {
    "total_orders": "totalOrder",
    "total_amount": "totalMoney",
    "success_orders": "totalSuccessOrder",
    "total_latency_ms": "totalMillisTime",
}
HOUR_SUFFIX = "_hour2"
TTL_SECONDS = 48 * 60 * 60


def with_counter_keys(df: DataFrame) -> DataFrame:
    """Explode each row into two, with its day and its hour as the ``counter_key``."""
    return df.withColumn("counter_key", F.expr("explode(array(day, hour))"))


def unpivot_counter_fields(totals_df: DataFrame) -> DataFrame:
    """Unpivot totals per ``counter_key`` into ``counter_key, field_name, field_value`` rows."""
    stack_args = ", ".join(
        f"'{name}', CAST({measure} AS {MONEY_TOTAL_TYPE})"
        for measure, name in COUNTER_FIELDS.items()
    )
    return totals_df.selectExpr(
        "counter_key",
        f"stack({len(COUNTER_FIELDS)}, {stack_args}) AS (name, field_value)",
    ).selectExpr(
        "counter_key",
        f"concat(name, IF(length(counter_key) = 8, '', '{HOUR_SUFFIX}')) AS field_name",
        "field_value",
    )


@dataclass(frozen=True)
class RedisCounters:
    """Counters stored as Redis hashes. ``connect`` is called in each task and returns a client."""

    connect: Callable[[], Any]

    @classmethod
    def from_url(cls, url: str) -> "RedisCounters":
        """Create a sink from a URL. The ``redis`` package must be installed on all executors."""
        try:
            import redis
        except ImportError as error:
            raise ImportError(
                "Writing counters to Redis needs the 'redis' package."
            ) from error
        return cls(partial(redis.Redis.from_url, url))

    def set(self, fields_df: DataFrame) -> None:
        """Write absolute values, so task retries are idempotent, and refresh each key's TTL."""
        connect = self.connect

        def write_partition(rows: Iterator[Row]) -> None:
            with connect() as client:
                pipeline = client.pipeline()
                for row in rows:
                    pipeline.hset(row.counter_key, mapping=row.fields)
                    pipeline.expire(row.counter_key, TTL_SECONDS)
                pipeline.execute()

        entry_expr = (
            r"struct(field_name, regexp_replace(string(field_value), r'\.00$', ''))"
        )
        hashes_df = fields_df.groupBy("counter_key").agg(
            F.expr(f"map_from_entries(collect_list({entry_expr})) AS fields")
        )
        hashes_df.foreachPartition(write_partition)


class CounterTable:
    """Counters stored in a keyed table, optionally copied to Redis after each write."""

    def __init__(
        self, spark: SparkSession, path: str, redis: RedisCounters | None = None
    ):
        schema = (
            f"counter_key string, field_name string, field_value {MONEY_TOTAL_TYPE}, "
            "ttl_seconds bigint, written_at timestamp"
        )
        self.table = KeyedTable(spark, path, schema, ["counter_key", "field_name"])
        self.redis = redis

    def set(self, totals_df: DataFrame, batch_id: int) -> None:
        """Upsert the running totals of the keys that a batch changed."""
        self.table.upsert(
            _with_write_metadata(unpivot_counter_fields(totals_df)), batch_id
        )
        self._copy_to_redis(batch_id)

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add a batch's deltas to the totals from earlier batches."""
        metadata_aggs = [
            F.max(column).alias(column) for column in ("ttl_seconds", "written_at")
        ]
        self.table.merge(
            _with_write_metadata(unpivot_counter_fields(deltas_df)),
            batch_id,
            *sum_columns("field_value"),
            *metadata_aggs,
        )
        self._copy_to_redis(batch_id)

    def read(self, now: Column | None = None, before: int | None = None) -> DataFrame:
        """Read the fields that have not expired as of ``now`` (default: the current time)."""
        expires_at = F.expr("timestampadd(SECOND, ttl_seconds, written_at)")
        is_unexpired = expires_at >= (F.current_timestamp() if now is None else now)
        return self.table.read(before).filter(is_unexpired).drop("written_at")

    def read_totals(self, before: int | None = None) -> DataFrame:
        """Pivot unexpired counters to one row per ``counter_key`` and one column per measure."""
        fields_df = self.read(before=before)
        return fields_df.groupBy("counter_key").agg(
            *map(_cast_field_to_measure, COUNTER_FIELDS)
        )

    def _copy_to_redis(self, batch_id: int) -> None:
        if self.redis:
            self.redis.set(self.table.changes.read([batch_id]))


def _with_write_metadata(fields_df: DataFrame) -> DataFrame:
    return fields_df.selectExpr(
        "*", f"{TTL_SECONDS} AS ttl_seconds", "now() AS written_at"
    )


def _cast_field_to_measure(measure: str) -> Column:
    name = COUNTER_FIELDS[measure]
    value_expr = f"max(field_value) FILTER (WHERE field_name IN ('{name}', '{name}{HOUR_SUFFIX}'))"
    return F.expr(
        value_expr if measure == "total_amount" else f"bigint({value_expr})"
    ).alias(measure)
