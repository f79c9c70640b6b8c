"""Maintain a table of current run statuses by incrementally merging weekly batches of polls."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.states import RUN_KEY
from runledger.functions.times import start_of_week
from runledger.operators.outcomes import run_progress
from runledger.sources.batch_tables import KeyedTable
from runledger.workspace import materialize

_SCHEMA = (
    "application_id string, job_run_id string, status string, finished_at timestamp_ntz, first_status string, "
    "last_seq bigint, last_state string, last_batch date, terminal_seq bigint"
)


class RunStatusTable:
    """Table with one row per run: its current status, initial status and latest poll by sequence number.

    A batch contains the polls received in one calendar week and is identified by that week's Monday. A
    late-arriving poll can correct ``status``; ``first_status`` preserves the first published value.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, _SCHEMA, RUN_KEY)

    def read(self) -> DataFrame:
        """Return the table as of the last merged batch."""
        return self._table.read().drop("terminal_seq")

    def merged_through(self) -> date | None:
        """Return the date of the latest merged batch. Batches are merged in order, so this is a high-water mark."""
        batch_id = self._table.last_batch()
        return None if batch_id is None else date.fromordinal(batch_id)

    def catch_up(self, polls: DataFrame, before: date | None = None) -> list[date]:
        """Merge pending batches that start earlier than ``before``, oldest first, and return their dates.

        The latest merged week may have received new polls, so it is merged again into the preceding snapshot.
        """
        polls = polls.withColumn("week", start_of_week("received_at"))
        if last_merged_week := self.merged_through():
            polls = polls.filter(F.col("week") >= last_merged_week)
        if before:
            polls = polls.filter(F.col("week") < before)
        # Aggregate all pending weeks in one pass. The collected list has only one entry per calendar week.
        progress_df = materialize(
            run_progress(polls, by=["week"]), "weekly-progress", partition_by=["week"]
        )
        weeks = sorted(progress_df.agg(F.collect_set("week")).first()[0])
        for week_start in weeks:
            self._upsert(progress_df.filter(F.col("week") == week_start), week_start)
        return weeks

    def merge(self, polls: DataFrame, week_start: date) -> None:
        """Merge all polls received so far for one batch. This is a no-op if a later batch is already merged."""
        if week_start >= (self.merged_through() or date.min):
            self._upsert(run_progress(polls), week_start)

    def _upsert(self, updates_df: DataFrame, week_start: date) -> None:
        keep_old_outcome = F.col("new.terminal_seq").isNull() | (
            F.col("old.terminal_seq") < F.col("new.terminal_seq")
        )
        keep_old_poll = F.col("old.last_seq") > F.col("new.last_seq")
        joined_df = updates_df.alias("new").join(
            self._table.read(before=week_start.toordinal()).alias("old"),
            RUN_KEY,
            "left",
        )
        merged_df = joined_df.select(
            *RUN_KEY,
            *_select_old_or_new(
                keep_old_outcome, "status", "finished_at", "terminal_seq"
            ),
            *_select_old_or_new(keep_old_poll, "last_seq", "last_state"),
            F.coalesce("old.first_status", "new.status").alias("first_status"),
            F.lit(week_start).alias("last_batch"),
        )
        self._table.upsert(merged_df, week_start.toordinal())


def _select_old_or_new(keep_old: Column, *columns: str) -> list[Column]:
    return [
        F.when(keep_old, F.col(f"old.{name}"))
        .otherwise(F.col(f"new.{name}"))
        .alias(name)
        for name in columns
    ]
