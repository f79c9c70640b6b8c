"""How long runs took, from submission to outcome. The input is that of ``outcomes.with_outcomes``."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from runledger.functions.states import RUN_KEY, SUCCESS
from runledger.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    seconds_between,
)
from runledger.operators.sequences import Sequences

_PERCENTILES = [50, 90, 99]


def slowest_runs(runs_with_status: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` longest finished runs of each application. Each task sends on only its own top ``n``."""
    ranking = Window.partitionBy("application_id").orderBy(
        F.desc("seconds"), "job_run_id"
    )
    return (
        runs_with_status.filter(F.col("finished_at").isNotNull())
        .withColumn("seconds", seconds_between("submitted_at", "finished_at"))
        .withColumn("place", F.row_number().over(ranking))
        .filter(F.col("place") <= n)
        .select(
            "application_id", "place", "job_run_id", "job_name", "status", "seconds"
        )
    )


def duration_percentiles(
    runs_with_status: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Median and tail durations of successful runs per application and kind.

    The figures come from mergeable sketches and are off by at most ``1 / accuracy`` in rank.
    """
    seconds = seconds_between("submitted_at", "finished_at")
    estimates = F.percentile_approx(
        seconds, [percent / 100 for percent in _PERCENTILES], accuracy
    )
    return (
        runs_with_status.filter(F.col("status") == SUCCESS)
        .groupBy("application_id", "kind")
        .agg(F.count("*").alias("runs"), estimates.alias("estimates"))
        .withColumns(
            {
                f"p{percent}_seconds": F.col("estimates")[place]
                for place, percent in enumerate(_PERCENTILES)
            }
        )
        .drop("estimates")
    )


def duration_regressions(
    runs_with_status: DataFrame, recent: int = 10, at_least: int = 5, factor: int = 2
) -> DataFrame:
    """Compare each successful run with the mean of its job's ``recent`` successful runs before it.

    Runs with fewer than ``at_least`` predecessors are left out. A run has ``regressed`` if it took more
    than ``factor`` times that mean; the comparison is made in whole microseconds.
    """

    def earlier_runs(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-recent, -1)
        return {
            "previous": F.lag("micros").over(window),
            "earlier_total": F.sum("micros").over(frame),
            "earlier_runs": F.count("*").over(frame),
        }

    successes = runs_with_status.filter(F.col("status") == SUCCESS).select(
        *RUN_KEY,
        "job_name",
        "submitted_at",
        micros_between("submitted_at", "finished_at").alias("micros"),
    )
    micros = F.col("micros")
    total = F.col("earlier_total")
    count = F.col("earlier_runs")
    return (
        Sequences.of_jobs(width=recent * MINUTE)
        .look_back(successes, recent, earlier_runs)
        .filter(count >= at_least)
        .select(
            *RUN_KEY,
            "job_name",
            (micros / MICROS_PER_SECOND).alias("seconds"),
            (F.col("previous") / MICROS_PER_SECOND).alias("previous_seconds"),
            (total / count / MICROS_PER_SECOND).alias("baseline_seconds"),
            (micros * count > total * factor).alias("regressed"),
        )
    )
