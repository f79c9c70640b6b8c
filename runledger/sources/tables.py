"""Schemas and readers for a data folder's tables, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from runledger.sources.files import total_bytes

_SESSION_ARGUMENTS = (
    "job_name string, kind string, sql_text string, filename string, job_role string, "
    "script_prefix string, logs_prefix string, temp_prefix string, spark_conf string"
)

# Schemas of the records written by submitting clients and the service. Timestamps are in UTC.
SCHEMAS = {
    "applications": (
        "id string, scope string, list_pos int, name string, type string, state string, "
        "release_label string, created_at timestamp_ntz"
    ),
    "app_requests": (
        f"request_id bigint, scope string, application_id string, {_SESSION_ARGUMENTS}, requested_at timestamp_ntz"
    ),
    "job_requests": "audit_id bigint, received_at timestamp_ntz, payload string",
    "task_runs": (
        "task_id bigint, workflow string, task_name string, step_labels array<string>, "
        "schedule_time timestamp_ntz, offset_hour int, priority int, rerun_of bigint, started_at timestamp_ntz"
    ),
    "job_runs": (
        "application_id string, job_run_id string, task_id bigint, step_no int, "
        f"{_SESSION_ARGUMENTS}, submitted_at timestamp_ntz"
    ),
    "run_polls": (
        "application_id string, job_run_id string, poll_seq bigint, polled_at timestamp_ntz, "
        "state string, received_at timestamp_ntz"
    ),
    "log_objects": "uri string, modified_at timestamp_ntz, body binary",
    "driver_logs": (
        "application_id string, job_run_id string, log_type string, content string, modified_at timestamp_ntz"
    ),
    "store_objects": "bucket_name string, object_key string, size_bytes bigint, modified_at timestamp_ntz",
    "property_files": "uri string, modified_at timestamp_ntz, content string",
}

TABLE_SUFFIX = ".parquet"

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 256 * 2**10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema, if any, to skip schema inference from the file footers."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_location(data_dir, name))


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table and repartition it if it is too small for its file splits to use all cores.

    Use only when processing a row costs far more than shuffling it.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = total_bytes(spark, table_location(data_dir, name))
    num_partitions = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < parallelism * _ROW_GROUP_BYTES
        else df
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}{TABLE_SUFFIX}"
