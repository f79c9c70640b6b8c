"""Compute job failure and recovery metrics from the output of ``outcomes.with_outcomes``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.states import FAILED, RUN_KEY
from runledger.functions.times import start_of_week, seconds_between
from runledger.operators.joins import lookup_join
from runledger.operators.outcomes import filter_succeeded_or_failed, deduplicate_runs
from runledger.operators.sequences import Sequences
from runledger.workspace import materialize

_DAYS_PER_WEEK = 7


def failure_streaks(runs_with_status: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive job failures, with the time until the job's next success."""
    runs = filter_succeeded_or_failed(runs_with_status).select(
        *RUN_KEY, "job_name", "submitted_at", "status", "finished_at"
    )
    spans = Sequences.of_jobs().spans(runs, value="status", at="finished_at")
    return spans.filter(F.col("status") == FAILED).select(
        "job_name",
        # Failed and successful spans alternate, so every second span is a failure streak.
        F.ceil(F.col("span_no") / 2).cast("int").alias("streak_no"),
        F.col("rows").alias("failures"),
        F.col("entered_at").alias("began_at"),
        F.col("left_at").alias("recovered_at"),
        seconds_between("entered_at", "left_at").alias("recovery_seconds"),
    )


def unrecovered_jobs(runs_with_status: DataFrame) -> DataFrame:
    """Return jobs with no success since their last failure, comparing each job's failure rate to the overall rate."""
    is_failed = F.col("failed")
    runs = filter_succeeded_or_failed(runs_with_status).select(
        "job_name", "submitted_at", (F.col("status") == FAILED).alias("failed")
    )
    runs = materialize(runs, "decided-runs")
    failure_rate = F.count_if(is_failed) / F.nullifzero(F.count("*"))
    job_stats = runs.groupBy("job_name").agg(
        F.max(F.when(~is_failed, F.col("submitted_at"))).alias("last_success_at"),
        failure_rate.alias("failure_rate"),
    )
    return (
        lookup_join(runs.filter(is_failed), job_stats, ["job_name"], "inner")
        .filter(
            F.col("last_success_at").isNull()
            | (F.col("submitted_at") >= F.col("last_success_at"))
        )
        .groupBy("job_name")
        .agg(
            F.count("*").alias("open_failures"),
            F.min("submitted_at").alias("failing_since"),
            F.max("last_success_at").alias("last_success_at"),
            F.max("failure_rate").alias("failure_rate"),
        )
        .withColumn(
            "above_fleet", F.col("failure_rate") > runs.agg(failure_rate).scalar()
        )
    )


def failing_jobs_by_week(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Classify failing jobs week over week as ``new``, ``still`` or ``cleared``.

    Only weeks with at least one submitted run are reported.
    """
    weekly_runs = runs.select(
        *RUN_KEY, "job_name", start_of_week("submitted_at").alias("week")
    )
    failures = deduplicate_runs(weekly_runs).join(
        outcomes.filter(F.col("status") == FAILED).select(RUN_KEY), RUN_KEY
    )
    report_week = F.explode(F.array("week", F.date_add("week", _DAYS_PER_WEEK)))
    is_same_week = F.col("week") == F.col("week_start")
    trend = (
        F.when(F.bool_and(is_same_week), "new")
        .when(F.bool_or(is_same_week), "still")
        .otherwise("cleared")
    )
    trends = (
        failures.withColumn("week_start", report_week)
        .groupBy("week_start", "job_name")
        .agg(trend.alias("trend"))
    )
    return lookup_join(
        trends,
        weekly_runs.select(F.col("week").alias("week_start")).distinct(),
        ["week_start"],
        "inner",
    )
