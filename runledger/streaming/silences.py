"""Streaming detection of unfinished runs that a client has stopped polling."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.states import RUN_KEY, is_terminal
from runledger.functions.times import MINUTE, calendar_date, timestamp_literal
from runledger.operators.joins import lookup_join
from runledger.operators.poll_blocks import poll_at_offset, poll_blocks, explode_blocks
from runledger.operators.sequences import Sequences
from runledger.sources.batch_tables import BatchTable, KeyedTable
from runledger.streaming.monitor import RunHistoryMonitor
from runledger.workspace import cached

_POLL_KEY = [*RUN_KEY, "poll_seq", "day"]
_POLL_KEY_SCHEMA = "application_id string, job_run_id string, poll_seq bigint, day date"


class SilentRuns(RunHistoryMonitor):
    """Detects polling gaps longer than ``timeout`` before a run's first terminal poll.

    ``resumed_at`` is the time of the run's next poll. If there is none yet, it is null and the gap is
    measured against the latest poll in the whole feed. A late poll that fills a gap retracts it.
    The latest poll of each healthy run is held in a small pending table until it is superseded or times out.

    Polls with consecutive sequence numbers at most ``timeout`` apart form a chain, which can never
    contain a gap. Only each chain's endpoints are kept, marked +1 and -1, so the job stores a small
    fraction of the polls. Where the running sum of a run's marks is zero, no chain continues.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = MINUTE
    ) -> None:
        super().__init__(spark, folder)
        self._patience = timeout
        ends_schema = f"{_POLL_KEY_SCHEMA}, polled_at timestamp_ntz, terminal boolean, mark bigint"
        self._ends = BatchTable(
            spark, f"{folder}/chain_ends", ends_schema, _sum_marks, by_day=True
        )
        gaps_schema = (
            f"{_POLL_KEY_SCHEMA}, silent_from timestamp_ntz, resumed_at timestamp_ntz"
        )
        self._silences = KeyedTable(spark, f"{folder}/silences", gaps_schema, _POLL_KEY)
        self._waiting = BatchTable(
            spark, f"{folder}/waiting", gaps_schema, DataFrame.distinct
        )

    def apply_polls(self, polls: DataFrame, days: set[date], batch_id: int) -> None:
        affected_runs = (
            self._ends.write(self._chain_ends(polls), batch_id)
            .select(RUN_KEY)
            .distinct()
        )
        max_polled_at = (
            self._ends.read(days=sorted(self._ends.days())[-1:])
            .agg(F.max("polled_at"))
            .first()[0]
        )
        is_timed_out = self._overdue(
            F.coalesce("resumed_at", timestamp_literal(max_polled_at or datetime.min))
        )
        gaps = self._pauses(
            lookup_join(self._ends.read(days=days), affected_runs, RUN_KEY, "left_semi")
        )
        pending_gaps = self._waiting.read(before=batch_id).join(
            affected_runs, RUN_KEY, "left_anti"
        )
        with cached(
            pending_gaps.unionByName(gaps.select(pending_gaps.columns))
        ) as candidates:
            existing_gaps = self._silences.read_matching(
                affected_runs, days, before=batch_id
            )
            self._silences.replace(
                existing_gaps, candidates.filter(is_timed_out), batch_id
            )
            self._waiting.write(candidates.filter(~is_timed_out), batch_id, alone=True)

    def result(self) -> DataFrame:
        return self._silences.read().drop("day")

    def _pauses(self, ends: DataFrame) -> DataFrame:
        """Return the polls before a run's outcome whose next poll exceeded the timeout or has not arrived."""
        sequences = Sequences.of_polls()
        ends = sequences.carry(
            _sum_marks(ends),
            earlier={"ended_before": (F.max, "terminal")},
            later={"next_chunk": (F.min, F.struct("poll_seq", "polled_at"))},
        )
        annotated_ends = ends.withColumns(
            {
                "silent_from": F.col("polled_at"),
                "resumed_at": F.coalesce(
                    F.lead("polled_at").over(sequences.inside), "next_chunk.polled_at"
                ),
                "leads_on": F.sum("mark").over(sequences.inside) > 0,
                "ended": F.greatest(
                    "ended_before", F.max("terminal").over(sequences.inside)
                ),
            }
        )
        is_gap = F.col("resumed_at").isNull() | self._overdue(F.col("resumed_at"))
        return annotated_ends.filter(is_gap & ~F.col("leads_on") & ~F.col("ended"))

    def _overdue(self, timestamp: Column) -> Column:
        return timestamp > F.col("silent_from") + F.lit(self._patience)

    def _chain_ends(self, polls: DataFrame) -> DataFrame:
        """Return the polls in a batch that start or end a chain, or are terminal.

        A timestamp that moves backwards also ends a chain, so the feed's latest poll is always included.
        """
        poll = F.col("poll")
        terminal = is_terminal().eqNullSafe(True)
        linked_to_previous = self._linked(poll_at_offset(-1), poll)
        linked_to_next = self._linked(poll, poll_at_offset(1))
        return (
            explode_blocks(
                poll_blocks(polls.withColumn("terminal", terminal), ["terminal"])
            )
            .filter(poll["terminal"] | ~(linked_to_previous & linked_to_next))
            .select(
                *RUN_KEY,
                "poll.*",
                (linked_to_next.cast("int") - linked_to_previous.cast("int")).alias(
                    "mark"
                ),
            )
            .withColumn("day", calendar_date("polled_at"))
        )

    def _linked(self, previous_poll: Column, next_poll: Column) -> Column:
        interval = next_poll["polled_at"] - previous_poll["polled_at"]
        within_timeout = interval.between(F.lit(timedelta()), F.lit(self._patience))
        return (
            (previous_poll["poll_seq"] + 1 == next_poll["poll_seq"]) & within_timeout
        ).eqNullSafe(True)


def _sum_marks(ends: DataFrame) -> DataFrame:
    return ends.groupBy(*_POLL_KEY, "polled_at", "terminal").agg(
        F.sum("mark").alias("mark")
    )
