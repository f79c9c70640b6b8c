"""Streaming aggregations of application activity.

Exact deduplication in Spark requires keeping every poll in the state store. Instead, each batch
writes bitmaps of its poll sequence numbers, which can be merged without double counting. Only the
results affected by the batch are recomputed from these bitmaps.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.states import RUN_KEY, poll_bitmask, poll_word_index
from runledger.functions.times import DAY, calendar_date, floor_time
from runledger.operators.joins import lookup_join
from runledger.operators.polls import is_late
from runledger.operators.sequences import PRECEDING
from runledger.sources.batch_tables import BatchTable, KeyedTable
from runledger.streaming.monitor import Monitor, RunHistoryMonitor
from runledger.workspace import cached

_BITMAP_SCHEMA = "day date, job_run_id string, word bigint, bits bigint"


class StateWindows(Monitor):
    """Counts on-time ``polls``, their ``runs``, and ``late_polls`` per application, five-minute window and state."""

    _WIDTH = timedelta(minutes=5)
    _KEY = ["application_id", "window_start", "state"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key_schema = "application_id string, window_start timestamp_ntz, state string"
        seen_schema = f"{key_schema}, late boolean, {_BITMAP_SCHEMA}"
        self._seen = BatchTable(
            spark, f"{folder}/seen", seen_schema, self._merge, by_day=True
        )
        windows_schema = f"{key_schema}, polls bigint, runs bigint, late_polls bigint"
        self._windows = KeyedTable(
            spark, f"{folder}/windows", windows_schema, self._KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        windowed_polls = batch_df.withColumns(
            {"window_start": floor_time("polled_at", self._WIDTH), "late": is_late()}
        )
        new_bitmaps = self._seen.write(
            self._merge(_as_bitmaps(windowed_polls, "window_start")), batch_id
        )
        affected_windows = new_bitmaps.select(
            "application_id", "window_start"
        ).distinct()
        same_day_bitmaps = self._seen.read(days=self._seen.days(last_batch_only=True))
        affected_bitmaps = lookup_join(
            same_day_bitmaps, affected_windows, affected_windows.columns, "left_semi"
        )
        late = F.col("late")
        poll_count = F.bit_count("bits")
        windows = (
            self._merge(affected_bitmaps)
            .groupBy(self._KEY)
            .agg(
                F.sum(F.when(late, 0).otherwise(poll_count)).alias("polls"),
                F.count_distinct(F.when(~late, F.col("job_run_id"))).alias("runs"),
                F.sum(F.when(late, poll_count).otherwise(0)).alias("late_polls"),
            )
        )
        self._windows.upsert(windows, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()

    def _merge(self, bitmaps: DataFrame) -> DataFrame:
        return _merge_bitmaps(bitmaps, [*self._KEY, "late"])


class ActivitySessions(RunHistoryMonitor):
    """Sessionizes each application's polls, splitting on inactivity longer than ``gap``, and counts polls and runs.

    A late poll can extend a session or merge two. Time is bucketed into slices of length ``gap``, so all polls in a
    slice belong to one session. A run is counted once per session: in the slice where its previous active slice, if
    any, precedes the session. Each session stores these counts in ``entries``, keyed by that previous slice, so its
    totals can be corrected or merged with another session's without rescanning its polls, regardless of its length.
    """

    _SLICE = ["application_id", "slice"]

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=15)
    ) -> None:
        super().__init__(spark, folder)
        self._gap = gap
        bounds_schema = "application_id string, first_polled_at timestamp_ntz, last_polled_at timestamp_ntz"
        seen_schema = f"{bounds_schema}, slice timestamp_ntz, {_BITMAP_SCHEMA}"
        self._seen = BatchTable(
            spark, f"{folder}/seen", seen_schema, self._merge, by_day=True
        )
        entries_schema = "entries array<struct<previous: timestamp_ntz, runs: bigint>>"
        sessions_schema = (
            f"{bounds_schema}, polls bigint, runs bigint, {entries_schema}, day date"
        )
        self._sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            sessions_schema,
            ["application_id", "first_polled_at", "day"],
        )

    def apply_polls(self, polls: DataFrame, days: set[date], batch_id: int) -> None:
        polled_at = F.col("polled_at")
        sliced_polls = polls.withColumns(
            {
                "slice": floor_time(polled_at, self._gap),
                "first_polled_at": polled_at,
                "last_polled_at": polled_at,
            }
        )
        new_bitmaps = self._seen.write(
            self._merge(_as_bitmaps(sliced_polls, "polled_at")), batch_id
        )
        existing_bitmaps = lookup_join(
            self._seen.read(batch_id, days),
            new_bitmaps.select(RUN_KEY).distinct(),
            RUN_KEY,
            "left_semi",
        )
        # Sessions are partitioned by end date, and none that this batch can affect ends before this date.
        min_end_day = (
            min(self._seen.days(last_batch_only=True), default=date.max)
            - self._gap
            - DAY
        )
        recent_days = {
            day for day in self._sessions.batches.days() if day >= min_end_day
        }
        sessions = self._sessions.read_matching(
            new_bitmaps.select("application_id").distinct(), recent_days, batch_id
        )
        with cached(
            self._regroup(sessions, self._changes(existing_bitmaps, new_bitmaps))
        ) as sessionized:
            self._sessions.replace(
                sessionized.filter(F.isnotnull("day")),
                self._add_up(sessionized),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self._sessions.read().drop("entries", "day")

    def _changes(
        self, existing_bitmaps: DataFrame, new_bitmaps: DataFrame
    ) -> DataFrame:
        """Compute the batch's poll and run count deltas (after minus before) per slice and previous slice."""
        sign = F.col("sign")
        signed_bitmaps = existing_bitmaps.withColumn(
            "sign", F.explode(F.lit([-1, 1]))
        ).unionByName(
            new_bitmaps.withColumns({"sign": F.lit(1), "arrived": F.lit(True)}),
            allowMissingColumns=True,
        )
        common_aggs = [*_poll_time_bounds(), F.bool_or("arrived").alias("arrived")]
        return (
            _merge_bitmaps(signed_bitmaps, [*self._SLICE, "sign"], *common_aggs)
            .groupBy(*RUN_KEY, "sign", "slice")
            .agg(*common_aggs, F.sum(F.bit_count("bits")).alias("polls"))
            .withColumn(
                "previous",
                F.lag("slice").over(
                    Window.partitionBy(*RUN_KEY, "sign").orderBy("slice")
                ),
            )
            .groupBy(*self._SLICE, "previous")
            .agg(
                *common_aggs,
                F.sum(sign * F.col("polls")).alias("polls"),
                F.sum(sign).alias("runs"),
            )
            .filter("arrived OR polls != 0 OR runs != 0")
        )

    def _regroup(self, sessions: DataFrame, deltas: DataFrame) -> DataFrame:
        """Assign session numbers to the deltas and stored session entries, keeping only the affected sessions.

        The row count per application is bounded by the time range covered, regardless of poll volume.
        """
        entries = sessions.drop("runs").select(
            "*", F.posexplode("entries").alias("place", "entry")
        )
        entries = entries.withColumn(
            "polls", F.when(F.col("place") == 0, F.col("polls"))
        ).select("*", "entry.*")
        application_window = Window.partitionBy("application_id").orderBy(
            "first_polled_at"
        )
        previous_end = F.max("last_polled_at").over(
            application_window.rowsBetween(*PRECEDING)
        )
        session_window = Window.partitionBy("application_id", "session_no")
        return (
            entries.drop("entries", "entry", "place")
            .unionByName(deltas, allowMissingColumns=True)
            .withColumn(
                "opens", F.col("first_polled_at") > previous_end + F.lit(self._gap)
            )
            .withColumn("session_no", F.count_if("opens").over(application_window))
            .withColumn("session_start", F.min("first_polled_at").over(session_window))
            .withColumn("changed", F.count("slice").over(session_window) > 0)
            .filter("changed")
        )

    def _add_up(self, sessionized: DataFrame) -> DataFrame:
        previous, runs = F.col("previous"), F.col("runs")
        is_entry = (
            previous.isNull() | (previous < floor_time("session_start", self._gap))
        ) & (runs != 0)
        entries = F.collect_list(F.when(is_entry, F.struct("previous", "runs"))).alias(
            "entries"
        )
        poll_count = F.sum("polls").alias("polls")
        return (
            sessionized.groupBy("application_id", "session_start", "previous")
            .agg(*_poll_time_bounds(), poll_count, F.sum(runs).alias("runs"))
            .groupBy("application_id", "session_start")
            .agg(
                *_poll_time_bounds(),
                poll_count,
                entries,
                F.sum(F.when(is_entry, runs)).alias("runs"),
            )
            .withColumn("day", calendar_date("last_polled_at"))
        )

    def _merge(self, bitmaps: DataFrame) -> DataFrame:
        return _merge_bitmaps(bitmaps, self._SLICE, *_poll_time_bounds())


def _as_bitmaps(polls: DataFrame, time_column: str) -> DataFrame:
    return polls.withColumns(
        {
            "day": calendar_date(time_column),
            "word": poll_word_index(),
            "bits": poll_bitmask(),
        }
    )


def _merge_bitmaps(
    bitmaps: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return bitmaps.groupBy(*keys, "day", "job_run_id", "word").agg(
        F.bit_or("bits").alias("bits"), *extra_aggs
    )


def _poll_time_bounds() -> list[Column]:
    return [
        F.min("first_polled_at").alias("first_polled_at"),
        F.max("last_polled_at").alias("last_polled_at"),
    ]
