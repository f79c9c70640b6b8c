"""Run overlap and concurrency metrics, computed from the output of ``outcomes.with_outcomes``.

A finished run is active over the half-open interval ``[submitted_at, finished_at)``. Both operators
use a sweep-line algorithm over start and end events, which avoids a self-join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.states import RUN_KEY
from runledger.functions.times import (
    MICROS_PER_SECOND,
    MICROSECOND,
    MINUTE,
    calendar_date,
    floor_time,
    micros_between,
)
from runledger.operators.sequences import PRECEDING, Sequences

_TIME_BUCKET_SIZE = 10 * MINUTE


def overlapping_runs(runs_with_status: DataFrame) -> DataFrame:
    """Find runs submitted while other runs of the same job were active, with those runs' count and latest end time."""
    start = F.col("submitted_at")
    end = F.col("finished_at")
    delta = (end > start).cast("int")
    boundary_events = F.array(
        F.struct(start.alias("at"), delta.alias("change"), end.alias("ends_at")),
        F.struct(
            end.alias("at"),
            (-delta).alias("change"),
            F.lit(None).cast("timestamp_ntz").alias("ends_at"),
        ),
    )
    events = runs_with_status.filter(end.isNotNull()).select(
        *RUN_KEY, "job_name", F.inline(boundary_events)
    )

    # Runs with the same submission time are ordered longest first, so the latest end time of the
    # other runs is in either a preceding row or the next row.
    job_sequences = Sequences.over_time(["job_name"], "at", F.desc("ends_at"), *RUN_KEY)
    events = job_sequences.carry(
        events, {"active_before": (F.sum, "change"), "end_before": (F.max, "ends_at")}
    )
    active_count = F.zeroifnull("active_before") + F.sum("change").over(
        job_sequences.inside.orderBy("at")
    )
    next_tied_end = F.when(
        F.lead("at").over(job_sequences.inside) == F.col("at"),
        F.lead("ends_at").over(job_sequences.inside),
    )
    latest_other_end = F.greatest(
        "end_before",
        F.max("ends_at").over(job_sequences.inside.rowsBetween(*PRECEDING)),
        next_tied_end,
    )
    return (
        events.withColumns(
            {
                "others_active": active_count - F.col("change"),
                "clear_at": latest_other_end,
            }
        )
        .filter(F.col("ends_at").isNotNull() & (F.col("others_active") > 0))
        .select(*RUN_KEY, "job_name", "others_active", "clear_at")
    )


def peak_concurrency(runs_with_status: DataFrame) -> DataFrame:
    """Compute peak concurrency, when it was first reached, and total busy time per application and day.

    Runs are split into ten-minute buckets, so each bucket of an application is processed independently.
    """
    start = F.col("submitted_at")
    end = F.col("finished_at")
    bucket_start = F.col("slot")
    buckets = F.sequence(
        floor_time(start, _TIME_BUCKET_SIZE),
        end - F.lit(MICROSECOND),
        F.lit(_TIME_BUCKET_SIZE),
    )
    boundary_events = F.array(
        F.struct(F.greatest(start, bucket_start).alias("at"), F.lit(1).alias("change")),
        F.struct(
            F.least(end, bucket_start + F.lit(_TIME_BUCKET_SIZE)).alias("at"),
            F.lit(-1).alias("change"),
        ),
    )
    deltas = (
        runs_with_status.filter(end > start)
        .withColumn("slot", F.explode(buckets))
        .select("application_id", "slot", F.inline(boundary_events))
        .groupBy("application_id", "slot", "at")
        .agg(F.sum("change").alias("change"))
    )
    bucket_window = Window.partitionBy("application_id", "slot").orderBy("at")
    active_counts = deltas.withColumns(
        {
            "active": F.sum("change").over(bucket_window),
            "until": F.lead("at").over(bucket_window),
        }
    )
    return (
        active_counts.filter(F.col("active") > 0)
        .groupBy("application_id", calendar_date("slot").alias("day"))
        .agg(
            F.max("active").alias("peak_runs"),
            F.min_by("at", F.struct(-F.col("active"), "at")).alias("peak_at"),
            (F.sum(micros_between("at", "until")) / MICROS_PER_SECOND).alias(
                "busy_seconds"
            ),
        )
    )
