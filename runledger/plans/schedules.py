"""Scheduled jobs: window loads, backfills, and reports on tasks and their data coverage."""

from pyspark.sql import DataFrame, SparkSession

from runledger import samples
from runledger.jobs.schedules import PARTITION_COLUMN, backfill, load_window
from runledger.operators import tasks
from runledger.plans.inputs import read_runs_with_status, read_finished_runs
from runledger.sources.catalog import table_scan
from runledger.sources.tables import read_table, read_tables
from runledger.workspace import create_scratch_database, new_unique_path, publish


def scheduled_window_load(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Load six hours of events into one run's partition, reload to simulate a retry, and return the partition."""
    table = table or f"{create_scratch_database(spark, 'loads')}.event_windows"
    events = read_table(spark, data_dir, "events")
    params = {"scheduleTime": "2024-01-15 12:00:00", "offsetHour": "6"}
    load_window(events, "ts", table, params)
    return load_window(events, "ts", table, params)


def schedule_backfill(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Backfill all pending midnight runs of the daily event summary and return its table."""
    table = table or f"{create_scratch_database(spark, 'backfill')}.daily_events"
    backfill(read_table(spark, data_dir, "events"), "ts", samples.events_by_type, table)
    summary_df = table_scan(spark, table)
    return summary_df.select(
        PARTITION_COLUMN, *summary_df.drop(PARTITION_COLUMN).columns
    )


def task_rollup(
    spark: SparkSession, data_dir: str, folder: str | None = None, replace: bool = False
) -> DataFrame:
    """Write each task's success flag, failed steps and exit code."""
    return publish(
        _task_results(spark, data_dir),
        folder or new_unique_path(spark, "task-results"),
        replace,
    )


def premature_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find task steps that were submitted before the preceding step had succeeded."""
    return tasks.premature_steps(read_runs_with_status(spark, data_dir))


def rerun_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every task back to its first attempt."""
    return tasks.rerun_chains(read_table(spark, data_dir, "task_runs"))


def schedule_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the data intervals that each recurring task has not yet covered."""
    return tasks.coverage_gaps(
        read_table(spark, data_dir, "task_runs"), _task_results(spark, data_dir)
    )


def schedule_window_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each scheduled task run's window."""
    return tasks.window_volumes(*read_tables(spark, data_dir, "task_runs", "events"))


def _task_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.task_rollup(
        *read_tables(spark, data_dir, "task_runs", "job_runs"),
        read_finished_runs(spark, data_dir),
    )
