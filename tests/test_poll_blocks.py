"""Tests that the previous-poll lookup matches a lag window and costs little more than one shuffle."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from runledger.functions.states import RUN_KEY
from runledger.operators.poll_blocks import with_previous_poll
from runledger.operators.polls import feed_quality
from runledger.sources.tables import read_table
from tests.awkward import write_tables
from tests.compare import assert_rows, collect_plan_metrics
from tests.rows import BASE_TIME, make_df, make_poll, make_row


def test_complete_blocks_are_shuffled_only_once(spark, tmp_path):
    rows = [
        make_row("run_polls", **make_poll(seq, run=str(run_id)))
        for run_id in range(20)
        for seq in range(160)
    ]
    polls_df = read_table(
        spark, write_tables(tmp_path, {"run_polls": rows}), "run_polls"
    )
    plan_metrics = collect_plan_metrics(feed_quality(polls_df))
    *other_shuffle_sizes, max_shuffle_size = sorted(
        metrics["dataSize"] for name, metrics in plan_metrics if name == "Exchange"
    )
    assert max_shuffle_size < 40 * len(rows) and sum(other_shuffle_sizes) < 40 * len(
        rows
    )


def test_previous_poll_matches_lag_window(spark):
    poll_seqs = [
        -70_000,
        -17,
        -1,
        0,
        1,
        15,
        16,
        31,
        80,
        65_535,
        65_536,
        65_540,
        300_000,
    ]
    runs = [{"job_run_id": "one"}, {"job_run_id": None}, {"application_id": None}]
    rows = [make_poll(seq) | run for run in runs for seq in poll_seqs] + [
        make_poll(7, run="alone") | {"received_at": None}
    ]
    polls_df = make_df(spark, "run_polls", *rows, *rows[::2]).repartition(3)
    expected_df = (
        polls_df.distinct()
        .select(
            *RUN_KEY, F.struct("poll_seq", "polled_at", "received_at").alias("poll")
        )
        .withColumn(
            "previous",
            F.lag("poll").over(Window.partitionBy(RUN_KEY).orderBy("poll.poll_seq")),
        )
    )
    assert_rows(with_previous_poll(polls_df, ["received_at"]), expected_df.collect())


def test_feed_quality_handles_incomplete_and_duplicate_polls(spark):
    rows = [
        make_poll(14, None),
        make_poll(15) | {"polled_at": None},
        make_poll(16, "", 100) | {"received_at": None},
        make_poll(40),
        make_poll(40),
        make_poll(3, run=None),
        make_poll(20, seconds=0, run=None),
        make_poll(0) | {"application_id": None},
    ]
    assert_rows(
        feed_quality(make_df(spark, "run_polls", *rows)),
        [("app", BASE_TIME.date(), 6, 5, 2, 0, 40, 2, 1)],
    )
    assert_rows(feed_quality(make_df(spark, "run_polls")), [])
