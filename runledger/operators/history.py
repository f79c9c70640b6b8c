"""The denormalized run history table, audit checks and rollups."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.states import (
    CANCELLED_STATES,
    FAILED,
    RUN_KEY,
    RUNNING,
    SUCCESS,
    TERMINAL_STATES,
    first_terminal_poll,
    poll_bitmask,
    poll_word_index,
)
from runledger.functions.times import HOUR, MINUTE, calendar_date, seconds_between
from runledger.operators.joins import lookup_join
from runledger.operators.outcomes import deduplicate_runs, run_progress


def run_history(
    runs: DataFrame, polls: DataFrame, applications: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Enrich every submitted run with its application, task, outcome, wait time and duration.

    ``wait_seconds`` is the time from submission to the first ``RUNNING`` poll, or null if none preceded the outcome.
    """
    running_seq = F.when(F.col("state") == RUNNING, F.col("poll_seq"))
    progress = (
        polls.filter(F.col("state").isin(RUNNING, *TERMINAL_STATES))
        .groupBy(RUN_KEY)
        .agg(
            *first_terminal_poll(),
            F.min(running_seq).alias("running_seq"),
            F.min_by("polled_at", running_seq).alias("running_at"),
        )
    )
    joined = deduplicate_runs(runs).join(progress, RUN_KEY, "left")
    joined = lookup_join(joined, _application_lookup(applications), ["application_id"])
    joined = lookup_join(
        joined, tasks.select("task_id", "workflow", "task_name"), ["task_id"]
    )
    ran_before_terminal = F.col("terminal_seq").isNull() | (
        F.col("running_seq") < F.col("terminal_seq")
    )
    return joined.select(
        *RUN_KEY,
        calendar_date("submitted_at").alias("run_date"),
        "job_name",
        "kind",
        "scope",
        "release_label",
        "workflow",
        "task_name",
        "status",
        F.when(
            ran_before_terminal, seconds_between("submitted_at", "running_at")
        ).alias("wait_seconds"),
        seconds_between("submitted_at", "finished_at").alias("total_seconds"),
    )


def reconcile(
    runs: DataFrame, polls: DataFrame, logs: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return every run referenced by any source, with its ``polls`` and ``logs`` counts and a ``finding``.

    The finding is the first match among ``unregistered`` (never submitted), ``never_polled``,
    ``unknown_task``, ``double_submission`` (another run exists for the same step) and ``ok``.
    """
    partial_poll_counts = polls.groupBy(*RUN_KEY, poll_word_index()).agg(
        F.bit_count(F.bit_or(poll_bitmask())).alias("polls")
    )
    all_records = (
        partial_poll_counts.select(*RUN_KEY, "polls")
        .unionByName(logs.select(*RUN_KEY, "log_type"), allowMissingColumns=True)
        .unionByName(
            runs.select(*RUN_KEY, "task_id", "step_no", "submitted_at"),
            allowMissingColumns=True,
        )
    )
    per_run = all_records.groupBy(RUN_KEY).agg(
        F.zeroifnull(F.sum("polls")).alias("polls"),
        F.count("log_type").alias("logs"),
        *[F.max(name).alias(name) for name in ("task_id", "step_no", "submitted_at")],
    )
    finding = (
        F.when(F.col("submitted_at").isNull(), "unregistered")
        .when(F.col("polls") == 0, "never_polled")
        .when(
            F.col("task_id").isNotNull() & F.col("started_at").isNull(), "unknown_task"
        )
        .when(F.col("submissions").isNotNull(), "double_submission")
        .otherwise("ok")
    )
    runs_by_step = (
        deduplicate_runs(runs)
        .dropna(subset=["task_id", "step_no"])
        .groupBy("task_id", "step_no")
    )
    duplicate_submissions = runs_by_step.agg(F.count("*").alias("submissions")).filter(
        F.col("submissions") > 1
    )
    per_run = lookup_join(per_run, tasks.select("task_id", "started_at"), ["task_id"])
    return lookup_join(per_run, duplicate_submissions, ["task_id", "step_no"]).select(
        *RUN_KEY, "polls", "logs", finding.alias("finding")
    )


def stuck_runs(
    runs: DataFrame,
    polls: DataFrame,
    max_run_age: timedelta = HOUR,
    poll_timeout: timedelta = MINUTE,
) -> DataFrame:
    """Find unfinished runs submitted more than ``max_run_age`` before the latest poll across all runs.

    ``diagnosis`` is ``never_polled``, ``abandoned`` if the run's last poll is older than ``poll_timeout``, or
    ``still_polled``.
    """
    as_of_time = F.col("present")
    diagnosis = (
        F.when(F.col("last_polled_at").isNull(), "never_polled")
        .when(F.col("last_polled_at") < as_of_time - F.lit(poll_timeout), "abandoned")
        .otherwise("still_polled")
    )
    return (
        deduplicate_runs(runs)
        .join(run_progress(polls), RUN_KEY, "left")
        .withColumn("present", polls.agg(F.max("polled_at")).scalar())
        .filter(
            F.col("terminal_seq").isNull()
            & (F.col("submitted_at") < as_of_time - F.lit(max_run_age))
        )
        .select(
            *RUN_KEY,
            seconds_between("submitted_at", as_of_time).alias("age_seconds"),
            "last_state",
            "last_polled_at",
            diagnosis.alias("diagnosis"),
        )
    )


def risky_daytime_runs(
    runs: DataFrame, first_hour: int = 8, last_hour: int = 17
) -> DataFrame:
    """Find runs that rewrite a table or use custom JARs during weekday business hours, excluding ad-hoc runs."""
    rewrites_table = (F.col("kind") == "sql") & F.col("sql_text").rlike(
        "(?i)insert overwrite|create table"
    )
    reason = F.when(rewrites_table, "rewrites_table").when(
        F.col("spark_conf").contains("--jars"), "own_jars"
    )
    is_weekday = F.weekday(calendar_date("submitted_at")) < 5
    return (
        runs.filter(is_weekday & F.hour("submitted_at").between(first_hour, last_hour))
        .filter(~F.col("job_name").rlike(r"(?i)\Aadhoc") & reason.isNotNull())
        .select(*RUN_KEY, "job_name", "submitted_at", reason.alias("reason"))
        .distinct()
    )


def daily_health(runs_with_status: DataFrame) -> DataFrame:
    """Aggregate run counts by outcome, success rate and successful run durations per application and submission date."""
    status = F.col("status")
    success_seconds = F.when(
        status == SUCCESS, seconds_between("submitted_at", "finished_at")
    )
    return runs_with_status.groupBy(
        "application_id", calendar_date("submitted_at").alias("run_date")
    ).agg(
        F.count("*").alias("runs"),
        F.count_distinct("job_name").alias("jobs"),
        F.count_if(status == SUCCESS).alias("succeeded"),
        F.count_if(status == FAILED).alias("failed"),
        F.count_if(status.isin(CANCELLED_STATES)).alias("cancelled"),
        F.count_if(status.isNull()).alias("unfinished"),
        F.try_divide(F.count_if(status == SUCCESS), F.count(status)).alias(
            "success_rate"
        ),
        F.avg(success_seconds).alias("mean_seconds"),
        F.max(success_seconds).alias("max_seconds"),
    )


def outcome_cube(runs_with_status: DataFrame, applications: DataFrame) -> DataFrame:
    """Count runs and distinct jobs by runtime release, kind and status, with all subtotals.

    ``total_mask`` is the grouping ID, with one bit per rolled-up dimension: 4, 2 and 1 in that order. Runs
    are pre-aggregated per job, so the cube's eightfold expansion applies to jobs, not runs.
    """
    per_job = runs_with_status.groupBy(
        "application_id", "kind", "status", "job_name"
    ).agg(F.count("*").alias("runs"))
    dimensions = ["release_label", "kind", "status"]
    return (
        lookup_join(per_job, _application_lookup(applications), ["application_id"])
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_mask"),
            F.sum("runs").alias("runs"),
            F.count_distinct("job_name").alias("jobs"),
        )
        .select("total_mask", *dimensions, "runs", "jobs")
    )


def _application_lookup(applications: DataFrame) -> DataFrame:
    return applications.select(
        F.col("id").alias("application_id"), "scope", "release_label"
    )
