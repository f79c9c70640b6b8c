"""Approximate distinct job counts per application, using daily sketches that can be stored and merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.states import RUN_KEY
from runledger.functions.times import calendar_date

# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
_SKETCH_PRECISION = 14


def daily_job_sketches(runs: DataFrame) -> DataFrame:
    """Compute the exact number of ``runs`` and a HyperLogLog ``sketch`` of job names per application and day."""
    # Hash job names to reduce shuffle size, and because the sketch would otherwise ignore empty strings.
    hashed_runs = runs.select(
        *RUN_KEY,
        calendar_date("submitted_at").alias("run_date"),
        F.xxhash64("job_name").alias("job")
    )
    return (
        hashed_runs.distinct()
        .groupBy("application_id", "run_date")
        .agg(
            F.count("*").alias("runs"),
            F.hll_sketch_agg("job", _SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_jobs(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct jobs from sketches, for each day with runs and for the ``window_days`` days ending on it."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy("application_id", F.date_add("run_date", "age").alias("run_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("runs"))).alias("runs"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "jobs_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("jobs_week"),
        )
        .filter(F.col("runs").isNotNull())
    )
