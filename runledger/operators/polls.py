"""Analyze the poll feed: state timelines, data quality and polling intervals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.states import RUN_KEY, is_terminal
from runledger.functions.times import (
    MICROS_PER_SECOND,
    MICROSECOND,
    calendar_date,
    micros_between,
    seconds_between,
)
from runledger.operators.poll_blocks import group_consecutive_polls, with_previous_poll
from runledger.operators.sequences import Sequences
from runledger.operators.spread import DispersionMeasure, median_absolute_deviation
from runledger.workspace import materialize

LATE_AFTER = timedelta(minutes=10)
SLOW_INTERVAL = timedelta(seconds=20)


def is_late() -> Column:
    """Check whether the collector received the poll more than :data:`LATE_AFTER` after ``polled_at``."""
    return F.col("received_at") > F.col("polled_at") + F.lit(LATE_AFTER)


def state_spans(polls: DataFrame) -> DataFrame:
    """Build each run's timeline up to its outcome, with one row per span of consecutive polls in the same state.

    Polls with a null or empty state are ignored and do not split a span.
    """
    state_groups = group_consecutive_polls(
        polls.filter(F.col("state") != ""), by=["state"]
    )
    poll_count = F.when(is_terminal(), 1).otherwise(F.col("polls"))
    spans = Sequences.of_polls().spans(
        state_groups, "state", at="polled_at", weight=poll_count, until=is_terminal()
    )
    return spans.select(
        *RUN_KEY,
        F.col("span_no").cast("int"),
        "state",
        F.col("rows").alias("polls"),
        "entered_at",
        "left_at",
        seconds_between("entered_at", "left_at").alias("seconds"),
    )


def feed_quality(polls: DataFrame) -> DataFrame:
    """Compute metrics for duplicate, blank, late, lost and out-of-order polls per application and day.

    Lost polls are gaps in ``poll_seq``. Compared with the previous poll, a clock reversal has an
    earlier ``polled_at`` and an overtake has an earlier ``received_at``.
    """
    flagged_polls = polls.withColumn("blank", F.coalesce("state", F.lit("")) == "")
    poll_pairs = with_previous_poll(flagged_polls, ["received_at", "blank"]).select(
        "application_id", "poll.*", "previous"
    )
    group_keys = ["application_id", calendar_date("polled_at").alias("poll_date")]
    metrics = poll_pairs.groupBy(group_keys).agg(
        F.count("*").alias("polls"),
        F.count_if("blank").alias("blank_states"),
        F.count_if(is_late()).alias("late_polls"),
        F.zeroifnull(F.sum(F.col("poll_seq") - F.col("previous.poll_seq") - 1)).alias(
            "lost_polls"
        ),
        F.count_if(F.col("polled_at") < F.col("previous.polled_at")).alias(
            "clock_reversals"
        ),
        F.count_if(F.col("received_at") < F.col("previous.received_at")).alias(
            "overtakes"
        ),
    )
    return (
        polls.groupBy(group_keys)
        .agg(F.count("*").alias("raw_rows"))
        .join(metrics, ["application_id", "poll_date"])
    )


def interval_dispersion(
    polls: DataFrame, measure: DispersionMeasure = median_absolute_deviation
) -> DataFrame:
    """Summarize the intervals between consecutively numbered polls per application, using ``measure``.

    Returns ``intervals``, ``center_seconds``, ``spread_seconds`` and ``slow_intervals``, the number
    of intervals longer than :data:`SLOW_INTERVAL`.
    """
    keys = ["application_id"]
    frequencies = (
        with_previous_poll(polls)
        .filter(F.col("previous.poll_seq") + 1 == F.col("poll.poll_seq"))
        .groupBy(
            *keys, micros_between("previous.polled_at", "poll.polled_at").alias("value")
        )
        .agg(F.count("*").alias("weight"))
    )
    frequencies = materialize(frequencies, "poll-intervals")
    slow_count = F.when(
        F.col("value") > SLOW_INTERVAL // MICROSECOND, F.col("weight")
    ).otherwise(0)
    counts = frequencies.groupBy(keys).agg(
        F.sum("weight").alias("intervals"), F.sum(slow_count).alias("slow_intervals")
    )
    return counts.join(measure(frequencies, keys), keys).select(
        *keys,
        "intervals",
        (F.col("center") / MICROS_PER_SECOND).alias("center_seconds"),
        (F.col("spread") / MICROS_PER_SECOND).alias("spread_seconds"),
        "slow_intervals",
    )
