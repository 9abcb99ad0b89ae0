"""Test that table, counter and database sinks stay consistent on retried or interrupted writes."""

import json
import uuid
from datetime import UTC

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airtally.sinks.batch_tables import BatchTable, KeyedTable, TotalsTable
from airtally.sinks.counters import CounterTable, RedisCounters
from airtally.sinks.tables import run_writes_concurrently, write_days
from tests.builders import NOON, after_noon, make_df
from tests.compare import collect_sorted_rows

SCHEMA = "key string, value bigint"
TOTALS_SCHEMA = (
    "counter_key string, total_orders bigint, success_orders bigint, "
    "total_amount string, total_latency_ms bigint"
)


def get_input_folders(table):
    return {"/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()}


def test_retried_batch_overwrites_its_own_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id, rows in [(0, [("a", 1)]), (1, [("a", 2), ("b", 2)]), (1, [("a", 3)])]:
        table.write(make_df(spark, SCHEMA, rows), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 1, 0), ("a", 3, 1)]
    assert collect_sorted_rows(table.read_last()) == [("a", 3)]


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.write(make_df(spark, SCHEMA, [("a", 1)]), 0)
    table.write(make_df(spark, SCHEMA, [("b", 2)]), 1)
    (tmp_path / "batch_id=1" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [("a", 1, 0)]
    assert table.next_batch_id() == 1


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_interval=3)
    batches = [
        {"a": 1, "b": 1},
        {"a": None},
        {"c": 3},
        {"a": 4, "x": None},
        {},
        {"b": None},
        {"c": 7},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        previous_rows = sorted(expected.items())
        table.upsert(
            make_df(spark, SCHEMA, changes.items()), batch_id, F.col("value").isNull()
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert collect_sorted_rows(table.read(before=batch_id)) == previous_rows
    assert get_input_folders(table) == {"snapshots/batch_id=5", "changes/batch_id=6"}


def test_small_upserts_do_not_rewrite_large_base_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_interval=16)
    table.upsert(spark.range(100_000).selectExpr("string(id) AS key", "id AS value"), 0)
    for batch_id in range(1, 34):
        change_df = spark.range(0, 1, 1, 1).selectExpr(
            f"'{batch_id}' AS key", "-1L AS value"
        )
        table.upsert(change_df, batch_id, remove_if=F.lit(batch_id % 2 == 0))
    assert get_input_folders(table) >= {"changes/batch_id=0", "snapshots/batch_id=31"}
    assert (
        len(get_input_folders(table)) == 4 and table.snapshots.read().count() == 15 + 31
    )
    totals_df = table.read().selectExpr("count(*)", "count_if(value < 0)")
    assert collect_sorted_rows(totals_df) == [(100_000 - 16, 17)]


def test_keyed_table_prunes_date_partitions(spark, tmp_path):
    schema = "key string, at timestamp"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], snapshot_interval=2, dated_by="at"
    )
    old = after_noon(days=-30)
    new = after_noon(days=1)
    batches = [
        [("moved", old)],
        [("old", old), ("moved", new), ("new", new)],
        [("noon", NOON)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(make_df(spark, schema, rows), batch_id)
    recent_df = table.versions(
        since_ms=int(NOON.replace(tzinfo=UTC).timestamp()) * 1000 + 1
    )
    assert collect_sorted_rows(table.newest(recent_df)) == [
        ("moved", new),
        ("new", new),
    ]
    assert len(recent_df.inputFiles()) == 2 and table.read().count() == 4


def test_merge_is_idempotent_and_writes_only_changed_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id, rows in [(0, [("a", 1), ("b", 1)]), (1, [("a", 5)]), (1, [("a", 5)])]:
        table.merge(
            make_df(spark, SCHEMA, rows), batch_id, F.sum("value").alias("value")
        )
    assert collect_sorted_rows(table.read()) == [("a", 6), ("b", 1)]
    assert collect_sorted_rows(table.changes.read([1]).select("key")) == [("a",)]


def test_totals_table_compacts_periodically_on_append(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path), SCHEMA, ["key"], compact_interval=2)
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        table.append(make_df(spark, SCHEMA, [("a", 10**batch_id)]), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 11111)]
    assert get_input_folders(table) == {"compacted/batch_id=3", "deltas/batch_id=4"}


def test_write_days_preserves_other_partitions(spark, tmp_path):
    schema = "day string, value bigint"
    write_days(
        make_df(spark, schema, [("20240301", 1), ("20240302", 2)]), str(tmp_path)
    )
    result_df = write_days(make_df(spark, schema, [("20240302", 9)]), str(tmp_path))
    assert collect_sorted_rows(result_df) == [("20240301", 1), ("20240302", 9)]


def test_concurrent_writes_propagate_failure(spark):
    failing_df = spark.range(1).select(F.raise_error("disk full"))
    with pytest.raises(PySparkException, match="disk full"):
        run_writes_concurrently(spark, [spark.range(1).collect, failing_df.collect])


def test_counters_expire_two_days_after_last_write(spark, tmp_path):
    counters = CounterTable(spark, str(tmp_path))
    counters.set(make_df(spark, TOTALS_SCHEMA, [("20240301", 2, 1, "10", 7)]), 0)
    assert counters.read(now=F.expr("now() + INTERVAL 47 HOURS")).count() == 4
    assert counters.read(now=F.expr("now() + INTERVAL 49 HOURS")).count() == 0


def test_redis_receives_cumulative_totals_and_ttl(spark, tmp_path):
    log_dir = tmp_path / "journal"
    log_dir.mkdir()

    class RecordingClient:
        """Fake Redis client that writes the commands it receives to a file."""

        def __init__(self):
            self.commands = []

        def __enter__(self):
            return self

        def __exit__(self, *_):
            return False

        def pipeline(self):
            return self

        def hset(self, key, mapping):
            self.commands.append(["hset", key, mapping])

        def expire(self, key, seconds):
            self.commands.append(["expire", key, seconds])

        def execute(self):
            (log_dir / uuid.uuid4().hex).write_text(json.dumps(self.commands))

    deltas_df = make_df(spark, TOTALS_SCHEMA, [("2024030112", 2, 1, "10.25", -7)])
    CounterTable(spark, str(tmp_path / "table")).add(deltas_df, 0)
    CounterTable(spark, str(tmp_path / "table"), RedisCounters(RecordingClient)).add(
        deltas_df, 1
    )
    fields = {
        "totalOrder_hour2": "4",
        "totalSuccessOrder_hour2": "2",
        "totalMoney_hour2": "20.50",
        "totalMillisTime_hour2": "-14",
    }
    commands = [
        command
        for path in log_dir.iterdir()
        for command in json.loads(path.read_text())
    ]
    assert commands == [
        ["hset", "2024030112", fields],
        ["expire", "2024030112", 172_800],
    ]


def test_database_write_replaces_only_matching_keys(spark, database):
    database.replace(
        "totals", make_df(spark, SCHEMA, [("甲", 1), ("b'", 2)]), "key", ["甲", "b'"]
    )
    database.replace("totals", make_df(spark, SCHEMA, [("b'", 3)]), "key", ["b'"])
    assert collect_sorted_rows(database.read(spark, "totals")) == [("b'", 3), ("甲", 1)]
