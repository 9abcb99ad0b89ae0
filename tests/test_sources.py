"""Test file sources, brokers, replay and working directories."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airtally.operators.provinces import build_province_lookup
from airtally.sources.archive import read_log_lines, read_messages
from airtally.sources.brokers import (
    FolderBroker,
    KafkaBroker,
    from_kafka_columns,
    clamp_offsets,
)
from airtally.sources.files import (
    read_log_files,
    read_province_file,
    list_skipped_files,
)
from airtally.sources.replay import (
    replay_log_files,
    replay_messages,
    assign_log_numbers,
    restore_logs,
    wave_by_offset,
    wave_by_time,
)
from airtally.storage import list_child_names
from airtally.workspace import materialize, scratch_folder, get_shared_folder
from tests.builders import NOON, make_df, write_text
from tests.compare import collect_sorted_rows


def test_reads_log_files_recursively_with_relative_paths(spark, tmp_path):
    write_text(tmp_path / "a 1+1%.log", " 话费 ", "")
    write_text(tmp_path / "site" / "b.log", "x")
    assert collect_sorted_rows(read_log_files(spark, str(tmp_path))) == [
        ("a 1+1%.log", ""),
        ("a 1+1%.log", " 话费 "),
        ("site/b.log", "x"),
    ]
    assert collect_sorted_rows(read_log_files(spark, f"{tmp_path}/s*/*.log")) == [
        ("site/b.log", "x")
    ]


def test_reports_log_files_skipped_by_spark(spark, tmp_path, caplog):
    for name in ("a.log", "_SUCCESS", "deep/down/_site.log"):
        write_text(tmp_path / name, "x")
    assert list_skipped_files(spark, str(tmp_path)) == [
        f"file:{tmp_path}/deep/down/_site.log"
    ]
    read_log_files(spark, str(tmp_path))
    assert "_site.log" in caplog.text


def test_replays_three_logs_in_three_batches_with_lines_unchanged(
    spark, data_folder, tmp_path
):
    texts = 2 * ["\N{ZERO WIDTH NO-BREAK SPACE}{}"]
    data_dir = data_folder(
        lines=[(name, text) for name in ("a", "b", 300 * "c") for text in texts]
    )
    lines_df = read_log_lines(spark, data_dir)
    batch_dirs = replay_log_files(
        lines_df, assign_log_numbers(lines_df, str(tmp_path)), f"{tmp_path}/landing"
    )
    replayed_lines = [
        [text for _, text in collect_sorted_rows(read_log_files(spark, batch_dir))]
        for batch_dir in batch_dirs
    ]
    assert replayed_lines == 3 * [texts]
    restored_df = read_log_files(spark, restore_logs(spark, data_dir, str(tmp_path)))
    assert [text for _, text in collect_sorted_rows(restored_df)] == 3 * texts


def test_reads_province_file_with_bom_and_crlf(spark, tmp_path):
    path = tmp_path / "provinces.txt"
    path.write_bytes("010 北\r\n\r\n020 Old\r\n 020\t New x\r\n020".encode("utf-8-sig"))
    lookup_df = build_province_lookup(read_province_file(spark, str(path)))
    assert collect_sorted_rows(lookup_df) == [("010", "北"), ("020", "New")]


def test_published_offsets_are_unique_per_partition(spark, tmp_path):
    broker = FolderBroker(str(tmp_path))
    lines_df = make_df(spark, "line_text string", [("same",)] * 20)
    broker.publish(lines_df.repartition(3), "log")
    broker.publish(lines_df.repartition(2), "log")
    assert (
        broker.read(spark).select("partition_no", "msg_offset").distinct().count() == 40
    )


def test_kafka_subscribes_from_earliest_offsets():
    assert KafkaBroker("broker.invalid:9092", ["a", "b"]).source_options(
        7000, None
    ) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "7000",
    }


def test_kafka_resumes_topics_with_hyphenated_names():
    stored_offsets = {
        "topup-log-2": 5,
        "topup-log-2-0": 9,
        "topup-log-x": 1,
        "retired-0": 1,
    }
    broker = KafkaBroker("broker.invalid:9092", ["topup-log", "topup-log-2"])
    options = broker.source_options(None, stored_offsets)
    assert json.loads(options["assign"]) == {"topup-log": [2], "topup-log-2": [0]}
    assert json.loads(options["startingOffsets"]) == {
        "topup-log": {"2": 5},
        "topup-log-2": {"0": 9},
    }
    assert "subscribe" not in options


def test_stored_offsets_are_clamped_to_available_range():
    offset_ranges = dict.fromkeys(["log-0", "log-1", "log-2", "untracked-0"], (10, 20))
    stored_offsets = {"log-0": -2, "log-1": 15, "log-2": 99, "retired-0": 1}
    assert clamp_offsets(stored_offsets, offset_ranges) == {
        "log-0": 10,
        "log-1": 15,
        "log-2": 20,
    }


def test_kafka_columns_map_to_message_schema(spark, sample_data):
    metadata_fields = "topic string, partition int, offset bigint"
    schema = f"key string, value string, {metadata_fields}, timestamp timestamp"
    kafka_df = make_df(spark, schema, [(None, "话费", "log", 3, 8, NOON)])
    binary_columns = {name: F.encode(name, "utf-8") for name in ("key", "value")}
    messages_df = from_kafka_columns(kafka_df.withColumns(binary_columns))
    assert messages_df.dtypes == read_messages(spark, sample_data).dtypes
    assert collect_sorted_rows(messages_df) == [("log", 3, 8, NOON, None, "话费")]


def test_replay_by_time_delivers_messages_exactly_once_in_order(
    spark, sample_data, tmp_path
):
    messages_df = read_messages(spark, sample_data)
    broker = FolderBroker(str(tmp_path / "broker"))
    counts = []
    for _ in replay_messages(messages_df, wave_by_time(messages_df), broker):
        max_sent_at = broker.read(spark).agg(F.max("sent_at")).scalar()
        assert collect_sorted_rows(broker.read(spark)) == collect_sorted_rows(
            messages_df.filter(F.col("sent_at") <= max_sent_at)
        )
        counts.append(broker.read(spark).count())
    assert 0 < counts[0] < counts[1] < counts[2] == messages_df.count()


def test_replay_by_offset_preserves_order_within_partitions(spark, awkward_data):
    messages_df = read_messages(spark, awkward_data)
    batched_df = messages_df.withColumn("wave", wave_by_offset(messages_df))
    diff_expr = "wave - lag(wave, 1, 0) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset)"
    assert collect_sorted_rows(batched_df.selectExpr(diff_expr).distinct()) == [
        (0,),
        (1,),
    ]


def test_list_child_names(spark, tmp_path):
    folder = tmp_path / "logs, 100% [old]"
    assert list_child_names(spark, str(folder)) == []
    folder.mkdir()
    assert list_child_names(spark, str(folder)) == []
    for name in ("a, b", "c=1"):
        write_text(folder / name)
    assert sorted(list_child_names(spark, f"file://{folder}/")) == ["a, b", "c=1"]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = materialize(spark.range(0, 3, 1, 1), "example").inputFiles()
    assert path.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_scratch_folder_cleanup_deletes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3), "example")
    with pytest.raises(OSError), scratch_folder(spark) as scratch_dir:
        write_text(Path(scratch_dir, "a.log"), "x")
        raise OSError
    assert not Path(scratch_dir).exists()
    assert materialized_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
