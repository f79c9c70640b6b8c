"""Input readers shared by multiple plans."""

from pyspark.sql import DataFrame, SparkSession

from runledger.operators.outcomes import finished_runs, with_outcomes
from runledger.sources.tables import read_table, read_tables


def read_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the outcome of each finished run."""
    return finished_runs(read_table(spark, data_dir, "run_polls"))


def read_runs_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all submitted runs, deduplicated and joined to their outcomes where available."""
    return with_outcomes(*read_tables(spark, data_dir, "job_runs", "run_polls"))
