"""Parquet tables written incrementally in numbered batches.

Each batch attempt writes a new folder, called a *segment*, followed by a manifest listing the segments in the new
snapshot. Writes are therefore atomic and idempotent: an interrupted write leaves the table unchanged, and
rewriting a batch supersedes it instead of duplicating its rows.

Tiered compaction keeps overhead low as the table ages. Every :data:`MERGE_EVERY` segments of one tier are
merged into one segment of the next, so write and read amplification grow only logarithmically. With ``by_day``,
each segment is partitioned by date and reads can prune to the dates they need. Segments are grouped into folders
by batch range, so finding the latest snapshot normally lists only the newest range.

A table instance deletes the superseded segments it wrote after :data:`KEEP_BATCHES` batches, giving readers time
to finish. It never deletes segments from an earlier process; use :func:`find_unreferenced_segments` to list those.
"""

import json
import re
import uuid
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.operators.joins import broadcast_if_small, lookup_join
from runledger.sources import files

MERGE_EVERY = 8
KEEP_BATCHES = 60

_DAY = "day"
_BATCHES_PER_FOLDER = 1000
_BATCH = "batch_no"
_TOMBSTONE = "withdrawn"
_DAY_PARTITION = "of_day"
_MANIFEST, _MARKER = "_MANIFEST", "_COMPLETE"


class _Segment(NamedTuple):
    """One data folder of a table, with its partition dates if the table is partitioned by day."""

    name: str
    tier: int
    days: list[str]


class _Snapshot(NamedTuple):
    """The table state after a batch, with segments listed oldest first."""

    batch_no: int | None
    parts: list[_Segment]


@dataclass(frozen=True)
class BatchTable:
    """A table built by appending batches.

    ``fold`` compacts rows from several batches into a smaller, equivalent set of rows. With ``by_day``, the
    schema must have a non-null ``day`` column.
    """

    spark: SparkSession
    folder: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]
    by_day: bool = False
    _written: set[str] = field(default_factory=set, init=False)
    _recently_used: deque[set[str]] = field(
        default_factory=lambda: deque(maxlen=KEEP_BATCHES), init=False
    )

    def write(self, df: DataFrame, batch_no: int, alone: bool = False) -> DataFrame:
        """Commit one batch and return it as stored. Only the latest batch can be rewritten.

        With ``alone``, the batch replaces all previous batches.
        """
        if batch_no < (latest_batch := self.last_batch() or 0):
            raise ValueError(
                f"{self.folder} is already at batch {latest_batch}, past batch {batch_no}"
            )
        previous_segments = self._version(before=batch_no).parts
        segments = [] if alone else self._merged(previous_segments, batch_no)
        attempts = [
            attempt
            for number, attempt in self._attempts(batch_no // _BATCHES_PER_FOLDER)
            if number == batch_no
        ]
        new_segment = self._store(
            df, _batch_name(batch_no, max(attempts, default=0) + 1), tier=0
        )
        files.write_text(
            self.spark,
            f"{self.folder}/{new_segment.name}/{_MANIFEST}",
            json.dumps([*segments, new_segment]),
        )
        files.write_text(self.spark, f"{self.folder}/{new_segment.name}/{_MARKER}")
        self._tidy(
            {segment.name for segment in (*previous_segments, *segments, new_segment)}
        )
        return self._scan([new_segment])

    def read(
        self, before: int | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read all committed batches, or those numbered below ``before``, optionally limited to ``days``."""
        return self._scan(self._version(before).parts, days)

    def days(self, last_batch_only: bool = False) -> set[date]:
        """Return the dates that have rows, using only the manifest. No data is scanned."""
        segments = self._version().parts
        return {
            date.fromisoformat(day)
            for segment in (segments[-1:] if last_batch_only else segments)
            for day in segment.days
        }

    def last_batch(self) -> int | None:
        """Return the latest committed batch number."""
        return self._version().batch_no

    def unused(self) -> list[str]:
        """List folders not needed by the table or a retry of its last batch. Call only while no job is writing."""
        snapshot = self._version()
        referenced = {
            segment.name
            for segment in (*snapshot.parts, *self._version(snapshot.batch_no).parts)
        }
        names = (
            f"{batch_range}/{name}"
            for batch_range in self._spans()
            for name in self._names(batch_range)
        )
        return sorted(
            f"{self.folder}/{name}" for name in names if name not in referenced
        )

    def _merged(self, segments: list[_Segment], batch_no: int) -> list[_Segment]:
        while (
            len(to_merge := segments[-MERGE_EVERY:]) == MERGE_EVERY
            and to_merge[0].tier == to_merge[-1].tier
        ):
            name = f"{batch_no // _BATCHES_PER_FOLDER}/merged-{uuid.uuid4().hex}"
            segments = [
                *segments[:-MERGE_EVERY],
                self._store(
                    self.fold(self._scan(to_merge)), name, to_merge[0].tier + 1
                ),
            ]
        return segments

    def _store(self, df: DataFrame, name: str, tier: int) -> _Segment:
        df = df.to(StructType.fromDDL(self.schema))
        partition_cols = [_DAY_PARTITION] if self.by_day else []
        if self.by_day:
            df = df.withColumn(_DAY_PARTITION, F.col(_DAY))
        files.rebalance_for_write(df, partition_cols).write.parquet(
            f"{self.folder}/{name}", partitionBy=partition_cols
        )
        self._written.add(name)
        folders = (
            files.list_names(self.spark, f"{self.folder}/{name}") if self.by_day else []
        )
        return _Segment(
            name,
            tier,
            [
                folder.partition("=")[2]
                for folder in folders
                if folder.startswith(_DAY_PARTITION)
            ],
        )

    def _tidy(self, referenced: set[str]) -> None:
        self._recently_used.append(referenced)
        for name in self._written.difference(*self._recently_used):
            files.remove(self.spark, f"{self.folder}/{name}")
            self._written.remove(name)

    def _scan(
        self, segments: Sequence[_Segment], days: Collection[date] | None = None
    ) -> DataFrame:
        paths = [segment.name for segment in segments]
        if self.by_day:
            partitions = (
                (segment.name, day)
                for segment in segments
                for day in map(date.fromisoformat, segment.days)
            )
            paths = [
                f"{name}/{_DAY_PARTITION}={day}"
                for name, day in partitions
                if days is None or day in days
            ]
        if not paths:
            return files.empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.folder}/{path}" for path in paths]
        )

    def _version(self, before: int | None = None) -> _Snapshot:
        """Load the latest committed snapshot, optionally limited to batches numbered below ``before``."""
        for batch_no, attempt in (
            pair
            for batch_range in self._spans()
            for pair in self._attempts(batch_range)
        ):
            segment_path = f"{self.folder}/{_batch_name(batch_no, attempt)}"
            if (before is None or batch_no < before) and files.exists(
                self.spark, f"{segment_path}/{_MARKER}"
            ):
                manifest = json.loads(
                    files.read_text(self.spark, f"{segment_path}/{_MANIFEST}")
                )
                return _Snapshot(batch_no, [_Segment(*entry) for entry in manifest])
        return _Snapshot(None, [])

    def _spans(self) -> list[int]:
        return sorted(
            map(int, filter(str.isdigit, files.list_names(self.spark, self.folder))),
            reverse=True,
        )

    def _names(self, batch_range: int) -> list[str]:
        return files.list_names(self.spark, f"{self.folder}/{batch_range}")

    def _attempts(self, batch_range: int) -> list[tuple[int, int]]:
        matches = filter(
            None,
            (
                re.fullmatch(r"batch-(\d+)\.(\d+)", name)
                for name in self._names(batch_range)
            ),
        )
        return sorted(
            ((int(match[1]), int(match[2])) for match in matches), reverse=True
        )


class KeyedTable:
    """A merge-on-read table with one row per key, where later batches upsert or delete rows.

    If ``day`` is part of the key, the table is partitioned by day.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ) -> None:
        self._key = list(key)
        versioned_schema = f"{schema}, {_BATCH} bigint, {_TOMBSTONE} boolean"
        self.batches = BatchTable(
            spark, folder, versioned_schema, self._newest, by_day=_DAY in key
        )

    def upsert(
        self, df: DataFrame, batch_no: int, keep: Column | bool = True
    ) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return its rows as stored.

        A row for which ``keep`` is false or null is written as a tombstone that deletes its key.
        """
        versions = df.withColumns(
            {_BATCH: F.lit(batch_no), _TOMBSTONE: ~F.lit(keep).eqNullSafe(True)}
        )
        return self.batches.write(versions, batch_no).drop(_BATCH, _TOMBSTONE)

    def replace(self, stale_df: DataFrame, new_df: DataFrame, batch_no: int) -> None:
        """Upsert ``new_df`` and delete the keys in ``stale_df`` that it does not contain."""
        changes = new_df.withColumn("fresh", F.lit(True)).unionByName(
            stale_df.select(self._key), allowMissingColumns=True
        )
        self.upsert(
            self._first_per_key(changes, F.desc_nulls_last("fresh")),
            batch_no,
            keep=F.col("fresh"),
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the snapshot preceding batch ``before``.

        Keys with multiple versions are found without the value columns. While there are few enough to broadcast,
        full rows are not shuffled.
        """
        versions = self.batches.read(before)
        key = F.struct(*self._key)
        latest = versions.groupBy(self._key).agg(
            F.max(_BATCH).alias("_latest"), F.count("*").alias("_versions")
        )
        updated_keys = broadcast_if_small(
            latest.filter(F.col("_versions") > 1).select(key.alias("_key"), "_latest")
        )
        is_superseded = (key == F.col("_key")) & (F.col(_BATCH) < F.col("_latest"))
        return _drop_tombstones(versions.join(updated_keys, is_superseded, "left_anti"))

    def read_matching(
        self, keys_df: DataFrame, days: Collection[date], before: int | None = None
    ) -> DataFrame:
        """Read the current rows for ``days`` that match ``keys_df``, which has a subset of the key columns."""
        return _drop_tombstones(
            self._newest(
                lookup_join(
                    self.batches.read(before, days),
                    keys_df,
                    keys_df.columns,
                    "left_semi",
                )
            )
        )

    def last_batch(self) -> int | None:
        """Return the latest committed batch number."""
        return self.batches.last_batch()

    def _newest(self, versions: DataFrame) -> DataFrame:
        return self._first_per_key(versions, F.desc(_BATCH))

    def _first_per_key(self, versions: DataFrame, order_by: Column) -> DataFrame:
        # Each key has at most one row per segment, so window partitions stay small.
        row_number = F.row_number().over(
            Window.partitionBy(self._key).orderBy(order_by)
        )
        return (
            versions.withColumn("_place", row_number)
            .filter(F.col("_place") == 1)
            .drop("_place")
        )


def find_unreferenced_segments(spark: SparkSession, job_folder: str) -> list[str]:
    """List the segment folders no longer referenced by a stopped job's tables. Nothing is deleted."""
    folders = [
        f"{job_folder}/{name}" for name in sorted(files.list_names(spark, job_folder))
    ]
    return [
        path
        for folder in folders
        for path in BatchTable(spark, folder, "", lambda df: df).unused()
    ]


def _drop_tombstones(versions: DataFrame) -> DataFrame:
    return versions.filter(~F.col(_TOMBSTONE)).drop(_BATCH, _TOMBSTONE)


def _batch_name(batch_no: int, attempt: int) -> str:
    return f"{batch_no // _BATCHES_PER_FOLDER}/batch-{batch_no}.{attempt}"
