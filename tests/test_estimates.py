"""Tests that approximate aggregations stay within their documented error bounds."""

import math

from pyspark.sql import functions as F

from runledger.operators.activity import daily_job_sketches, estimate_distinct_jobs
from runledger.plans import runs
from tests.compare import query


def test_job_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_rows = query(
        data_dir,
        """
        SELECT application_id, day,
          count(DISTINCT job_run_id) FILTER (submitted_at::DATE = day),
          count(DISTINCT job_name) FILTER (submitted_at::DATE = day),
          count(DISTINCT job_name) FILTER (submitted_at::DATE BETWEEN day - 6 AND day)
        FROM (SELECT DISTINCT application_id, submitted_at::DATE AS day FROM job_runs)
        JOIN job_runs USING (application_id)
        GROUP BY ALL
        """,
    )
    for actual, expected in zip(
        sorted(runs.active_job_estimates(spark, data_dir).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        for estimate, count in zip(actual[3:], expected[3:], strict=True):
            assert estimate >= 1 and abs(estimate - count) <= max(1, 0.03 * count)


def test_job_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    runs_df = spark.range(200_000).selectExpr(
        "'app' AS application_id",
        "string(id) AS job_run_id",
        "string(id % 150000) AS job_name",
        "timestamp_ntz'2024-01-01' + make_dt_interval(int(id / 100000)) AS submitted_at",
    )
    sketches_df = daily_job_sketches(runs_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    first_day, second_day = (
        estimate_distinct_jobs(sketches_df).orderBy("run_date").collect()
    )
    assert math.isclose(first_day.jobs_week, 100_000, rel_tol=0.03)
    assert math.isclose(second_day.jobs_day, 100_000, rel_tol=0.03)
    assert math.isclose(second_day.jobs_week, 150_000, rel_tol=0.03)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_rows = query(
        data_dir,
        "SELECT application_id, kind, list(seconds ORDER BY seconds) FROM {{shared/runs_with_status}} "
        "WHERE status = 'SUCCESS' GROUP BY ALL",
    )
    estimated_rows = sorted(runs.duration_percentiles(spark, data_dir).collect())
    for actual, (application_id, kind, durations) in zip(
        estimated_rows, sorted(exact_rows), strict=True
    ):
        count = len(durations)
        assert actual[:3] == (application_id, kind, count)
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]
