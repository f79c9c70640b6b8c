"""Derive run outcomes from polls.

A run's outcome is its terminal poll with the lowest ``poll_seq``, because that is where the client
stops waiting. Timestamps and later polls do not affect it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.states import (
    CANCELLED_STATES,
    FAILED,
    KNOWN_STATES,
    RUN_KEY,
    SUCCESS,
    first_terminal_poll,
    is_terminal,
    aggregate_known_state,
    poll_bitmask,
    poll_word_index,
    count_polls_through,
)
from runledger.operators.sequences import Sequences


def deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Return one row per run. Duplicates are combined before the shuffle, which a join on the run key then reuses."""
    return runs.dropDuplicates(RUN_KEY)


def finished_runs(polls: DataFrame) -> DataFrame:
    """Return ``status``, ``finished_at`` and ``terminal_seq`` for each finished run. Supports streaming input."""
    return polls.filter(is_terminal()).groupBy(RUN_KEY).agg(*first_terminal_poll())


def run_progress(polls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize run progress, grouped by the run key and the ``by`` columns.

    Returns the columns of :func:`finished_runs` (null for unfinished runs), plus ``last_seq``,
    ``last_state`` and ``last_polled_at`` from the poll with the highest ``poll_seq``.
    """
    # Put the rare unknown states in the grouping key so that aggregating all polls needs no sort.
    unknown_state = F.when(~F.col("state").isin(KNOWN_STATES), F.col("state")).alias(
        "unknown_state"
    )
    partial_aggs = polls.groupBy(*RUN_KEY, *by, unknown_state).agg(
        *first_terminal_poll(),
        F.max("poll_seq").alias("last_seq"),
        aggregate_known_state(F.max_by, "poll_seq").alias("known_state"),
        F.max_by("polled_at", "poll_seq").alias("last_polled_at"),
    )
    return partial_aggs.groupBy(*RUN_KEY, *by).agg(
        *[
            F.max(name).alias(name)
            for name in ("status", "finished_at", "terminal_seq", "last_seq")
        ],
        F.max_by(F.coalesce("known_state", "unknown_state"), "last_seq").alias(
            "last_state"
        ),
        F.max_by("last_polled_at", "last_seq").alias("last_polled_at"),
    )


def with_outcomes(runs: DataFrame, polls: DataFrame) -> DataFrame:
    """Deduplicate submitted runs and add the columns of :func:`finished_runs`, which are null for unfinished runs."""
    return deduplicate_runs(runs).join(finished_runs(polls), RUN_KEY, "left")


def filter_succeeded_or_failed(runs: DataFrame) -> DataFrame:
    """Keep runs that succeeded or failed. Cancelled and unfinished runs do not indicate job health."""
    return runs.filter(F.col("status").isin(SUCCESS, FAILED))


def run_outcomes(polls: DataFrame) -> DataFrame:
    """Return ``status``, ``finished_at``, ``success`` and ``polls_needed`` for each polled run.

    ``polls_needed`` counts distinct polls up to the outcome, or all of them if the run is unfinished.
    Polls are aggregated into bitmap words during the scan, then by chunk and finally by run, so even a
    heavily skewed run is distributed across many tasks.
    """
    bitmap_words = polls.groupBy(*RUN_KEY, poll_word_index()).agg(
        F.min("poll_seq").alias("poll_seq"),
        F.bit_or(poll_bitmask()).alias("bits"),
        *first_terminal_poll(),
    )
    polls_needed = F.coalesce(
        count_polls_through("bits", "terminal_seq"), F.bit_count("bits")
    )
    bitmap_words = bitmap_words.withColumns(
        {"polls_needed": polls_needed, "chunk": Sequences.of_polls().chunk}
    )
    runs = _merge_until_terminal(
        _merge_until_terminal(bitmap_words, [*RUN_KEY, "chunk"]), RUN_KEY
    )
    is_success = F.col("status").eqNullSafe(SUCCESS)
    return runs.select(
        *RUN_KEY, "status", "finished_at", is_success.alias("success"), "polls_needed"
    )


def contradicted_outcomes(polls: DataFrame) -> DataFrame:
    """Return runs whose last terminal state differs from the outcome their client acted on.

    For example, a run treated as cancelled may still have succeeded and written its output.
    ``CANCELLING`` and ``CANCELLED`` are considered equivalent.
    """
    outcomes = polls.filter(is_terminal()).groupBy(RUN_KEY)
    outcomes = outcomes.agg(
        *first_terminal_poll(),
        aggregate_known_state(F.max_by, "poll_seq").alias("final_status"),
        F.max_by("polled_at", "poll_seq").alias("final_polled_at"),
    )
    status = F.col("status")
    final_status = F.col("final_status")
    both_cancelled = status.isin(CANCELLED_STATES) & final_status.isin(CANCELLED_STATES)
    return outcomes.filter((status != final_status) & ~both_cancelled).drop(
        "terminal_seq"
    )


def _merge_until_terminal(partial_aggs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge a run's partial aggregates, each starting at its ``poll_seq``, through the first terminal poll."""
    first_terminal_seq = F.min("terminal_seq").over(Window.partitionBy(keys))
    return (
        partial_aggs.withColumn("too_late", F.col("poll_seq") > first_terminal_seq)
        .filter(~F.col("too_late").eqNullSafe(True))
        .groupBy(keys)
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("poll_seq", "status", "finished_at", "terminal_seq")
            ],
            F.sum("polls_needed").alias("polls_needed"),
        )
    )
