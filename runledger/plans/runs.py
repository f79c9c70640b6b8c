"""Reports on runs and their polls: outcomes, history, health, durations and concurrency."""

from pyspark.sql import DataFrame, SparkSession

from runledger.jobs.run_status import RunStatusTable
from runledger.operators import (
    activity,
    concurrency,
    durations,
    history,
    outcomes,
    polls,
    reliability,
)
from runledger.operators.spread import DispersionMeasure, median_absolute_deviation
from runledger.plans.inputs import read_runs_with_status, read_finished_runs
from runledger.sources.catalog import table_scan, write_table
from runledger.sources.files import write_and_read_back
from runledger.sources.tables import read_table, read_tables
from runledger.workspace import create_scratch_database, new_unique_path, publish


def run_outcomes(
    spark: SparkSession, data_dir: str, folder: str | None = None, replace: bool = False
) -> DataFrame:
    """Write each polled run's outcome and the number of polls to reach it, for use by downstream jobs."""
    outcomes_df = outcomes.run_outcomes(read_table(spark, data_dir, "run_polls"))
    return publish(outcomes_df, folder or new_unique_path(spark, "outcomes"), replace)


def contradicted_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where the service later reported a different outcome from the one the client observed."""
    return outcomes.contradicted_outcomes(read_table(spark, data_dir, "run_polls"))


def incremental_run_status(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the run status table in weekly batches of received polls."""
    status_table = RunStatusTable(spark, folder or new_unique_path(spark, "run-status"))
    status_table.catch_up(read_table(spark, data_dir, "run_polls"))
    return status_table.read()


def run_history_table(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Rebuild the catalog table of all runs with application, task, outcome and timings, partitioned by day."""
    table = table or f"{create_scratch_database(spark, 'history')}.run_history"
    history_df = history.run_history(
        *read_tables(
            spark, data_dir, "job_runs", "run_polls", "applications", "task_runs"
        )
    )
    write_table(history_df, table, "replace", ["run_date"])
    return table_scan(spark, table).select(history_df.columns)


def reconcile_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile submissions, polls, archived logs and tasks for each run."""
    return history.reconcile(
        *read_tables(
            spark, data_dir, "job_runs", "run_polls", "driver_logs", "task_runs"
        )
    )


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that are unfinished after an hour and report whether they are still being polled."""
    return history.stuck_runs(*read_tables(spark, data_dir, "job_runs", "run_polls"))


def run_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that overwrote tables or used custom JARs during business hours."""
    return history.risky_daytime_runs(read_table(spark, data_dir, "job_runs"))


def application_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run counts by outcome, success rate and durations per application and day."""
    return history.daily_health(read_runs_with_status(spark, data_dir))


def outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs and jobs by runtime release, kind and outcome, with all subtotals."""
    return history.outcome_cube(
        read_runs_with_status(spark, data_dir),
        read_table(spark, data_dir, "applications"),
    )


def active_job_estimates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save a sketch per application and day, then estimate distinct jobs per day and trailing week."""
    sketches = activity.daily_job_sketches(read_table(spark, data_dir, "job_runs"))
    return activity.estimate_distinct_jobs(
        write_and_read_back(sketches, folder or new_unique_path(spark, "job-sketches"))
    )


def slowest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest finished runs per application."""
    return durations.slowest_runs(read_runs_with_status(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 durations of successful runs per application and kind."""
    return durations.duration_percentiles(read_runs_with_status(spark, data_dir))


def duration_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each successful run with its job's previous ten, flagging durations over twice their mean."""
    return durations.duration_regressions(read_runs_with_status(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failures per job, with the time to recovery."""
    return reliability.failure_streaks(read_runs_with_status(spark, data_dir))


def unrecovered_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that have not succeeded since their last failure."""
    return reliability.unrecovered_jobs(read_runs_with_status(spark, data_dir))


def failing_jobs_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report jobs that started, continued or stopped failing, week over week."""
    return reliability.failing_jobs_by_week(
        read_table(spark, data_dir, "job_runs"), read_finished_runs(spark, data_dir)
    )


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started while another run of the same job was still active."""
    return concurrency.overlapping_runs(read_runs_with_status(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent runs and busy time per application and day."""
    return concurrency.peak_concurrency(read_runs_with_status(spark, data_dir))


def run_state_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's state history with the time spent in each state."""
    return polls.state_spans(read_table(spark, data_dir, "run_polls"))


def poll_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, blank, late, missing and out-of-order polls per application and day."""
    return polls.feed_quality(read_table(spark, data_dir, "run_polls"))


def poll_interval_spread(
    spark: SparkSession,
    data_dir: str,
    measure: DispersionMeasure = median_absolute_deviation,
) -> DataFrame:
    """Compute the median poll interval and median absolute deviation, or a custom ``measure``, per application."""
    interval_stats = polls.interval_dispersion(
        read_table(spark, data_dir, "run_polls"), measure
    )
    return interval_stats.withColumnsRenamed(
        {"center_seconds": "median_seconds", "spread_seconds": "mad_seconds"}
    )
