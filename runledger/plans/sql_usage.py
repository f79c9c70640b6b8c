"""Reports on submitted SQL: statements, fingerprints and lineage."""

from pyspark.sql import DataFrame, SparkSession

from runledger.functions.registry import (
    FINGERPRINT,
    STATEMENTS,
    UserFunction,
    register_functions,
)
from runledger.operators import sql_usage
from runledger.plans.inputs import read_runs_with_status
from runledger.sources.tables import read_table


def sql_fingerprints(
    spark: SparkSession, data_dir: str, fingerprint: UserFunction = FINGERPRINT
) -> DataFrame:
    """Group submitted SQL by fingerprint, using a function registered as ``sql_fingerprint``."""
    register_functions(spark, {"sql_fingerprint": fingerprint})
    return sql_usage.summarize_fingerprints(
        read_table(spark, data_dir, "job_runs"), "sql_fingerprint"
    )


def split_sql_statements(
    spark: SparkSession, data_dir: str, splitter: UserFunction = STATEMENTS
) -> DataFrame:
    """Split submitted scripts into statements, using a table function registered as ``sql_statements``."""
    register_functions(spark, {"sql_statements": splitter})
    return sql_usage.extract_statements(
        read_table(spark, data_dir, "job_runs"), "sql_statements"
    )


def sql_staging_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose SQL is broken or altered when a client embeds it in a staged script."""
    return sql_usage.staging_hazards(read_table(spark, data_dir, "job_runs"))


def table_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct table lineage edges with their run and job counts."""
    return sql_usage.table_links(read_table(spark, data_dir, "job_runs"))


def downstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all tables directly or transitively downstream of each table."""
    return sql_usage.downstream_tables(read_table(spark, data_dir, "job_runs"))


def stale_input_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs that may need a rerun because they read a table whose latest load had not succeeded."""
    return sql_usage.stale_inputs(read_runs_with_status(spark, data_dir))
