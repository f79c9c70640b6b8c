"""Predictions for new runs, from models trained on the runs before a cutoff."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runledger.models.forecasts import predict_duration, predict_failure_risk
from runledger.sources.tables import read_tables
from runledger.workspace import new_unique_path

_CUTOFF = "2024-01-22 00:00:00"


def failure_risk_model(
    spark: SparkSession, data_dir: str, cutoff: str = _CUTOFF, folder: str | None = None
) -> DataFrame:
    """Train a failure model on runs before ``cutoff``, save it, and predict the failure risk of later runs."""
    tables = read_tables(spark, data_dir, "job_runs", "run_polls", "task_runs")
    return predict_failure_risk(
        *tables,
        datetime.fromisoformat(cutoff),
        folder or new_unique_path(spark, "failure-model")
    )


def duration_model(
    spark: SparkSession, data_dir: str, cutoff: str = _CUTOFF, folder: str | None = None
) -> DataFrame:
    """Train a duration model on runs before ``cutoff``, save it, and predict the duration of later runs in seconds."""
    tables = read_tables(spark, data_dir, "job_runs", "run_polls")
    return predict_duration(
        *tables,
        datetime.fromisoformat(cutoff),
        folder or new_unique_path(spark, "duration-model")
    )
