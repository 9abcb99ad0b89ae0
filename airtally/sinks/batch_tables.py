"""Parquet tables that are written incrementally, one batch ID at a time.

Each batch writes to its own directory, and readers only load committed directories. Retrying a
batch therefore overwrites its own rows, and partial writes are never visible.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, count, filterfalse
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.functions.times import DAY_MS, time_slot
from airtally.operators.totals import sum_columns
from airtally.storage import list_child_names, exists, make_folder, get_size_bytes

SNAPSHOT_INTERVAL = 32
_BATCH_FOLDER = re.compile(r"batch_id=(\d+)")
_FIRST_BATCH = "_first_batch_"


class BatchTable:
    """An append-only table partitioned by ``batch_id``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        folders_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.folders_by = folders_by
        self.schema = StructType.fromDDL(schema)
        self._labelled_schema = StructType(list(self.schema)).add("batch_id", "long")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Conform ``df`` to the table schema and overwrite the batch's partition with it."""
        writer = df.to(self.schema).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.partitionBy(*self.folders_by).parquet(self.folder(batch_id))

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed, i.e. has a ``_SUCCESS`` marker."""
        return exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def next_batch_id(self) -> int:
        """Return the ID following the last committed batch."""
        return next(filter(self.has, reversed(self._started())), -1) + 1

    def first_missing(self, start: int) -> int:
        """Return the first uncommitted batch ID from ``start``, without listing older batches."""
        return next(filterfalse(self.has, count(start)))

    def read(
        self,
        batch_ids: Iterable[int] | None = None,
        partition_filter: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read all committed batches, or only those in ``batch_ids``.

        ``partition_filter`` selects partition directories by name. Files in pruned partitions are
        never listed.
        """
        candidate_ids = self._started() if batch_ids is None else batch_ids
        paths = [
            self.folder(batch_id) for batch_id in candidate_ids if self.has(batch_id)
        ]
        if partition_filter:
            children = (
                (parent, name)
                for parent in paths
                for name in list_child_names(self.spark, parent)
            )
            paths = [
                f"{parent}/{name}"
                for parent, name in children
                if "=" in name and partition_filter(name)
            ]
        if not paths:
            null_row = F.lit(None).cast(self._labelled_schema).alias("row")
            return self.spark.range(0).select(null_row).select("row.*").limit(0)
        reader = self.spark.read.schema(self._labelled_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*paths)

    def read_last(self) -> DataFrame:
        """Read only the latest committed batch, for tables where it supersedes earlier ones."""
        return self.read([self.next_batch_id() - 1]).drop("batch_id")

    def folder(self, batch_id: int) -> str:
        """Return the path of the batch's directory."""
        return f"{self.path}/batch_id={batch_id}"

    def _started(self) -> list[int]:
        matches = map(_BATCH_FOLDER.fullmatch, list_child_names(self.spark, self.path))
        return sorted(int(match[1]) for match in matches if match)


class _Segment(NamedTuple):
    """A directory of ``table`` holding the changes of batches ``first`` through ``last``."""

    table: BatchTable
    first: int
    last: int


class KeyedTable:
    """A merge-on-read table with one row per key, updated by consecutive batches starting at 0.

    Each batch writes only its changed rows, and readers take the latest version of each key. Every
    ``snapshot_interval`` batches, recent segments are compacted into a snapshot, after which they
    are no longer read and may be expired. An older segment is included only once at least its size
    in bytes has been written after it, so write and read amplification both grow logarithmically.

    If ``dated_by`` is set, rows are partitioned by the day of that timestamp column, which must
    never decrease for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_interval: int = SNAPSHOT_INTERVAL,
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.snapshot_interval = snapshot_interval
        self.dated_by = dated_by
        self.columns = StructType.fromDDL(schema).names
        storage_schema = f"{schema}, is_removed boolean" + (
            ", day_no bigint" if dated_by else ""
        )
        partition_cols = ["day_no"] if dated_by else []
        self.changes = BatchTable(
            spark, f"{path}/changes", storage_schema, partition_cols
        )
        self.snapshots = BatchTable(
            spark, f"{path}/snapshots", storage_schema, partition_cols
        )

    def upsert(
        self, df: DataFrame, batch_id: int, remove_if: Column | None = None
    ) -> None:
        """Upsert ``df`` (at most one row per key). Rows matching ``remove_if`` delete their key."""
        is_removed = F.lit(False) if remove_if is None else remove_if
        self.changes.write(
            self._dated(df.withColumn("is_removed", is_removed)), batch_id
        )
        if (batch_id + 1) % self.snapshot_interval == 0 and not self._snapshot_at(
            batch_id
        ):
            self._compact(batch_id)

    def merge(self, df: DataFrame, batch_id: int, *aggregates: Column) -> None:
        """Aggregate ``df`` with the prior state of the same keys and upsert the result."""
        existing_df = self.read(before=batch_id).selectExpr("*", "false AS is_touched")
        combined_df = existing_df.union(
            df.selectExpr(*self.columns, "true AS is_touched")
        )
        merged_df = combined_df.groupBy(*self.keys).agg(
            *aggregates, F.expr("any(is_touched) AS is_touched")
        )
        self.upsert(merged_df.filter("is_touched"), batch_id)

    def next_batch_id(self) -> int:
        """Return the ID following the last committed batch."""
        return self.changes.first_missing(self.snapshots.next_batch_id())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state at the start of batch ``before``."""
        return self.newest(self.versions(before))

    def versions(
        self, before: int | None = None, since_ms: int | None = None
    ) -> DataFrame:
        """Return all stored row versions, so callers can filter before deduplicating.

        If ``dated_by`` is set, ``since_ms`` filters out older rows and prunes earlier partitions.
        """
        segments = self._segments(self.next_batch_id() if before is None else before)
        if since_ms is None:
            return self._read(segments)
        first_day = since_ms // DAY_MS
        recent_df = self._read(
            segments, lambda name: int(name.removeprefix("day_no=")) >= first_day
        )
        return recent_df.filter(
            F.col(self.dated_by) >= F.timestamp_millis(F.lit(since_ms))
        )

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate :meth:`versions` to the latest row per key, dropping deleted keys."""
        return (
            self._last_changes(versions_df)
            .filter("NOT is_removed")
            .selectExpr(*self.columns)
        )

    def _last_changes(self, versions_df: DataFrame) -> DataFrame:
        value_cols = [column for column in self.columns if column not in self.keys]
        latest = F.expr(
            f"max_by(struct({', '.join([*value_cols, 'is_removed'])}), batch_id) AS newest"
        )
        return (
            versions_df.groupBy(*self.keys)
            .agg(latest)
            .selectExpr(*self.keys, "newest.*")
        )

    def _compact(self, batch_id: int) -> None:
        segments = self._segments(batch_id + 1)
        sizes = [
            get_size_bytes(self.spark, segment.table.folder(segment.last))
            for segment in segments
        ]
        newer_bytes = accumulate(sizes, initial=0)
        eligible_indices = [
            i
            for i, (size, total) in enumerate(zip(sizes, newer_bytes))
            if size <= total
        ]
        if not eligible_indices:
            return
        to_compact = segments[: eligible_indices[-1] + 1]
        df = self._last_changes(self._read(to_compact))
        first_batch_id = to_compact[-1].first
        # Retain tombstones for as long as an older segment may still contain the key.
        df = df if first_batch_id else df.filter("NOT is_removed")
        self.snapshots.write(self._dated(df), batch_id)
        make_folder(
            self.spark,
            f"{self.snapshots.folder(batch_id)}/{_FIRST_BATCH}{first_batch_id}",
        )

    def _snapshot_at(self, batch_id: int) -> _Segment | None:
        """Return the snapshot ending at ``batch_id``, provided its first-batch marker exists."""
        if (batch_id + 1) % self.snapshot_interval == 0:
            for name in list_child_names(self.spark, self.snapshots.folder(batch_id)):
                if name.startswith(_FIRST_BATCH):
                    return _Segment(
                        self.snapshots, int(name.removeprefix(_FIRST_BATCH)), batch_id
                    )
        return None

    def _segments(self, end: int) -> list[_Segment]:
        """Return the segments covering all batches before ``end``, newest first."""
        segments = []
        while end > 0:
            segments.append(
                self._snapshot_at(end - 1) or _Segment(self.changes, end - 1, end - 1)
            )
            end = segments[-1].first
        return segments

    def _read(
        self,
        segments: list[_Segment],
        partition_filter: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        df = self.changes.read(
            [s.last for s in segments if s.table is self.changes], partition_filter
        )
        snapshot_ids = [s.last for s in segments if s.table is self.snapshots]
        return (
            df.unionByName(self.snapshots.read(snapshot_ids, partition_filter))
            if snapshot_ids
            else df
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        if not self.dated_by:
            return df
        with_day_df = df.withColumn("day_no", time_slot(self.dated_by, DAY_MS))
        return with_day_df.hint("rebalance", "day_no").sortWithinPartitions(
            "day_no", self.dated_by
        )


class TotalsTable:
    """Running totals stored as deltas from consecutive batches starting at 0.

    All non-key columns are summed. Every ``compact_interval`` batches, the deltas are compacted
    into one row per key, after which older directories are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_interval: int = SNAPSHOT_INTERVAL,
    ):
        self.keys = list(keys)
        self.compact_interval = compact_interval
        self.deltas = BatchTable(spark, f"{path}/deltas", schema)
        self.compacted = BatchTable(spark, f"{path}/compacted", schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's deltas and compact the table if due."""
        self.deltas.write(df, batch_id)
        if (batch_id + 1) % self.compact_interval == 0:
            self.compact()

    def compact(self) -> None:
        """Write the cumulative totals under the ID of the last batch they include."""
        if pending_ids := self._pending():
            self.compacted.write(self._totals(pending_ids), pending_ids[-1])

    def read(self, before: int | None = None) -> DataFrame:
        """Return the totals of all committed batches, or of those with IDs below ``before``."""
        return self._totals(self._pending() if before is None else range(before))

    def _pending(self) -> range:
        start = self.compacted.next_batch_id()
        return range(start, self.deltas.first_missing(start))

    def _totals(self, pending_ids: range) -> DataFrame:
        df = self.compacted.read([pending_ids.start - 1]).unionByName(
            self.deltas.read(pending_ids)
        )
        measures = [name for name in self.deltas.schema.names if name not in self.keys]
        return df.groupBy(*self.keys).agg(*sum_columns(*measures))
