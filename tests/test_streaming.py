"""Tests for streaming jobs with late, duplicate and out-of-order polls, restarts and crashes before commit."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from runledger.streaming.activity import ActivitySessions, StateWindows
from runledger.streaming.ingest import PollIngest
from runledger.streaming.lag import FeedLag
from runledger.streaming.monitor import read_feed
from runledger.streaming.outcomes import (
    FailureAlerts,
    FailureLogs,
    RunOutcomes,
    TaskProgress,
)
from runledger.streaming.silences import SilentRuns
from tests.awkward import write_rows
from tests.compare import assert_rows
from tests.rows import BASE_TIME, timestamp_at, make_df, make_poll, make_row


class MonitorHarness:
    """Delivers input files to a monitor, recreating it for each delivery to simulate a restart."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = itertools.count()

    def watch(self, monitor_cls, *args):
        self.build = lambda: monitor_cls(
            self.spark, str(self.folder / "monitor"), *args
        )

    def feed(self, table, *rows):
        file = self.folder / table / f"{next(self.numbers)}.parquet"
        write_rows(file, table, [make_row(table, **values) for values in rows])
        return read_feed(self.spark, str(file.parent), table)

    def deliver(self, *polls):
        self.build().catch_up(self.feed("run_polls", *polls))
        return self.build().result()

    def deliver_with_crash(self, *polls):
        """Apply a micro-batch and crash before the commit, so the restarted job replays it."""
        stream_df = self.feed("run_polls", *polls)
        monitor = self.build()
        original_apply = monitor.apply

        def apply_and_crash(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            raise OSError("lost before the commit")

        monitor.apply = apply_and_crash
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            monitor.catch_up(stream_df)
        self.build().catch_up(stream_df)
        return self.build().result()


@pytest.fixture
def live(spark, tmp_path):
    return MonitorHarness(spark, tmp_path)


def test_earlier_terminal_poll_corrects_outcome(live):
    live.watch(RunOutcomes)
    initial_df = live.deliver(
        make_poll(0), make_poll(2, "CANCELLED"), make_poll(0, "success", run="open")
    )
    assert_rows(initial_df, [("app", "run", "CANCELLED", timestamp_at(20), 2)])
    corrected_df = live.deliver_with_crash(
        make_poll(1, "CANCELLING"), make_poll(2, "CANCELLED"), make_poll(3, "FAILED")
    )
    assert_rows(corrected_df, [("app", "run", "CANCELLING", timestamp_at(10), 1)])


def test_running_monitor_processes_new_files(live):
    live.watch(RunOutcomes)
    query = live.build().start(
        live.feed("run_polls", make_poll(0)), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_rows(
            live.folder / "next.parquet",
            "run_polls",
            [make_row("run_polls", **make_poll(1, "SUCCESS"))],
        )
        (live.folder / "run_polls" / "next.parquet").hardlink_to(
            live.folder / "next.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(live.build().result(), [("app", "run", "SUCCESS", timestamp_at(10), 1)])


def test_polls_are_ingested_exactly_once(live):
    live.watch(PollIngest)
    assert live.deliver().count() == 0
    live.deliver(make_poll(0), make_poll(0), make_poll(1, "running"))
    counts_df = live.deliver_with_crash(
        make_poll(0),
        make_poll(1, "running"),
        make_poll(2, None),
        make_poll(3, seconds=86_400),
    )
    assert_rows(
        counts_df,
        [("app", BASE_TIME.date(), 1, 2), ("app", timestamp_at(86_400).date(), 1, 0)],
    )
    expected_quarantined = [
        make_row("run_polls", **values)
        for values in (make_poll(1, "running"), make_poll(2, None))
    ]
    assert_rows(live.build().quarantined().drop("poll_date"), expected_quarantined)


def test_state_windows_deduplicate_and_count_late_polls_separately(live):
    live.watch(StateWindows)
    live.deliver(make_poll(0), make_poll(1), make_poll(30, None))
    late_poll = {**make_poll(2, run="other"), "received_at": timestamp_at(620.000001)}
    on_time_poll = {**make_poll(2), "received_at": timestamp_at(620)}
    windows_df = live.deliver_with_crash(make_poll(1), late_poll, on_time_poll)
    assert_rows(
        windows_df,
        [
            ("app", BASE_TIME, "RUNNING", 3, 1, 1),
            ("app", timestamp_at(300), None, 1, 1, 0),
        ],
    )


def test_late_poll_merges_two_sessions(live):
    live.watch(ActivitySessions)
    initial_df = live.deliver(
        make_poll(0), make_poll(2, seconds=1800), make_poll(3, seconds=2700.000001)
    )
    assert initial_df.count() == 3
    merged_df = live.deliver_with_crash(
        make_poll(0), make_poll(1, seconds=900, run="other")
    )
    assert_rows(
        merged_df,
        [
            ("app", BASE_TIME, timestamp_at(1800), 3, 2),
            ("app", timestamp_at(2700.000001), timestamp_at(2700.000001), 1, 1),
        ],
    )


def test_corrected_outcome_retracts_alert_even_when_days_apart(live):
    live.watch(FailureAlerts)
    window_starts = [timestamp_at(-900 * i) for i in range(4)]
    initial_df = live.deliver(*[make_poll(5, "FAILED", run=run) for run in "abc"])
    assert_rows(initial_df, [("app", start, 3, 3, True) for start in window_starts])
    corrected_df = live.deliver_with_crash(
        make_poll(4, "SUCCESS", -5 * 86_400, "a"), make_poll(6, "FAILED", 9000, "b")
    )
    assert_rows(corrected_df, [("app", start, 2, 2, False) for start in window_starts])
    assert (
        live.deliver(
            make_poll(4, "SUCCESS", run="b"), make_poll(4, "CANCELLED", run="c")
        ).count()
        == 0
    )


def test_logs_join_failures_regardless_of_arrival_order(live):
    def make_log_object(run, seconds):
        uri = f"s3://logs/applications/app/jobs/{run}/SPARK_DRIVER/stderr.gz"
        return {"uri": uri, "modified_at": timestamp_at(seconds), "body": b"12345"}

    columns = ["job_run_id", "delay_seconds", "body_bytes"]
    live.watch(FailureLogs, live.feed("log_objects", make_log_object("early", -600)))
    unmatched_df = live.deliver(
        *[make_poll(1, "FAILED", 0, run) for run in ("late", "too late", "mended")]
    )
    assert_rows(
        unmatched_df.select(columns),
        [(run, None, None) for run in ("late", "too late", "mended")],
    )
    live.feed(
        "log_objects",
        make_log_object("late", 3600),
        make_log_object("too late", 3600.5),
    )
    joined_df = live.deliver_with_crash(
        make_poll(0, "FAILED", run="early"), make_poll(0, "SUCCESS", run="mended")
    )
    assert_rows(
        joined_df.select(columns),
        [("early", -600.0, 5), ("late", 3600.0, 5), ("too late", None, None)],
    )


def test_task_progress_tracks_step_outcomes(spark, live):
    tasks_df = make_df(
        spark,
        "task_runs",
        *[{"task_id": task_id, "step_labels": ["a", "b"]} for task_id in (1, 2)],
    )
    step_by_run = {"first": 0, "second": 1, "unplanned": 2}
    runs_df = make_df(
        spark,
        "job_runs",
        *[
            {"job_run_id": run, "task_id": 1, "step_no": step}
            for run, step in step_by_run.items()
        ],
    )
    live.watch(TaskProgress, runs_df, tasks_df)
    assert_rows(
        live.deliver(make_poll(0, "SUCCESS", run="first")), [(1, 1, 0, 1, "running")]
    )
    assert_rows(
        live.deliver(make_poll(5, "CANCELLED", run="second")), [(1, 1, 1, 0, "failed")]
    )
    corrected_df = live.deliver_with_crash(
        make_poll(4, "SUCCESS", run="second"), make_poll(0, "FAILED", run="unplanned")
    )
    assert_rows(corrected_df, [(1, 2, 0, 0, "succeeded")])


def test_polling_gap_is_detected_without_next_poll_and_retracted_by_late_polls(live):
    live.watch(SilentRuns)
    assert live.deliver(make_poll(0), make_poll(1), make_poll(2)).count() == 0
    assert_rows(
        live.deliver(make_poll(0, "SUCCESS", 81, "other")),
        [("app", "run", 2, timestamp_at(20), None)],
    )
    corrected_df = live.deliver_with_crash(
        make_poll(1),
        make_poll(3, seconds=80),
        make_poll(9, "FAILED", 200),
        make_poll(10, seconds=900),
    )
    assert_rows(corrected_df, [("app", "run", 3, timestamp_at(80), timestamp_at(200))])


def test_sessions_merged_across_midnight_count_each_run_once(live):
    live.watch(ActivitySessions)
    before_midnight = 43_200 - 600
    after_midnight = 43_200 + 1200
    initial_df = live.deliver(
        make_poll(0, seconds=before_midnight),
        make_poll(1, seconds=after_midnight),
        make_poll(0, seconds=after_midnight, run="other"),
    )
    assert_rows(
        initial_df,
        [
            ("app", timestamp_at(before_midnight), timestamp_at(before_midnight), 1, 1),
            ("app", timestamp_at(after_midnight), timestamp_at(after_midnight), 2, 2),
        ],
    )
    assert_rows(
        live.deliver(make_poll(0, seconds=before_midnight + 900, run="third")),
        [("app", timestamp_at(before_midnight), timestamp_at(after_midnight), 4, 3)],
    )


def test_feed_lag_includes_file_delivered_days_late(live):
    live.watch(FeedLag)
    live.deliver(make_poll(0), make_poll(0), make_poll(2, seconds=3 * 86_400))
    windows_df = live.deliver_with_crash(
        {**make_poll(1, seconds=-3600), "received_at": timestamp_at(60)}
    )
    earlier_windows = [
        ("app", timestamp_at(start), 3, 1, 3660.0) for start in (-1800, 0)
    ]
    assert_rows(
        windows_df,
        [
            *earlier_windows,
            *[
                ("app", timestamp_at(3 * 86_400 + start), 1, 0, 0.0)
                for start in (-1800, 0)
            ],
        ],
    )


@pytest.mark.parametrize(
    "kind",
    [
        RunOutcomes,
        TaskProgress,
        FailureAlerts,
        FailureLogs,
        StateWindows,
        ActivitySessions,
        SilentRuns,
        FeedLag,
    ],
)
def test_state_rows_read_by_small_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, kind
):
    def count_state_rows_read(history_days):
        harness = MonitorHarness(spark, tmp_path / str(history_days))
        start_by_run = {
            f"{day}.{hour}": 3600 * hour - 86_400 * day
            for day in range(history_days)
            for hour in range(3)
        }
        tasks = [
            {"task_id": start, "step_labels": ["a"], "started_at": timestamp_at(start)}
            for start in start_by_run.values()
        ]
        runs = [
            {"job_run_id": run, "task_id": start, "step_no": 0}
            for run, start in start_by_run.items()
        ]
        static_dfs = [
            make_df(spark, "job_runs", *runs),
            make_df(spark, "task_runs", *tasks),
        ]
        harness.watch(
            kind,
            *{TaskProgress: static_dfs, FailureLogs: [harness.feed("log_objects")]}.get(
                kind, []
            ),
        )
        poll_specs = [(0, "RUNNING", 0), (5, "FAILED", 200)]
        harness.deliver(
            *[
                make_poll(seq, state, start_by_run[run] + offset, run)
                for run in start_by_run
                for seq, state, offset in poll_specs
            ]
        )
        read_paths = []
        original_parquet = DataFrameReader.parquet
        with monkeypatch.context() as patch:
            patch.setattr(
                DataFrameReader,
                "parquet",
                lambda reader, *paths: read_paths.extend(paths)
                or original_parquet(reader, *paths),
            )
            harness.build().catch_up(
                harness.feed("run_polls", make_poll(3, "SUCCESS", 100, "0.0"))
            )
        state_files = [
            file
            for path in read_paths
            if "/batch-" in path
            for file in Path(path).rglob("*.parquet")
        ]
        return sum(pq.read_metadata(file).num_rows for file in state_files)

    assert count_state_rows_read(30) == count_state_rows_read(2) > 0
