"""Build and parse object store URIs for scripts and logs.

Components are joined and split verbatim: no slash is added and nothing is decoded or
trimmed, to match how submitting clients build the URIs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnLike, column
from runledger.functions.times import format_compact_timestamp

# Object store naming conventions.
SCHEME = "s3://"
STAGED_SCRIPT_PREFIX = "sql_template_"
STAGED_KEY_PATTERN = rf"{STAGED_SCRIPT_PREFIX}\d{{14}}\.py\z"
LOG_TYPES = ["stderr", "stdout"]
DRIVER_LOG_PATTERN = r"/applications/([^/]+)/jobs/([^/]+)/SPARK_DRIVER/([^/]+)\.gz\z"
STDERR_PATTERN = r"(?s)\A.*/applications/(.*)/jobs/(.*)/SPARK_DRIVER/stderr\.gz\z"


def extract_bucket(uri: ColumnLike) -> Column:
    """Extract the bucket (the third slash-separated component), or return null if it is missing."""
    return F.get(F.split(uri, "/", 4), 2)


def extract_key(uri: ColumnLike) -> Column:
    """Extract the object key. Return ``''`` if nothing follows the bucket, or null if there is no bucket."""
    return F.when(
        extract_bucket(uri).isNotNull(),
        F.coalesce(F.get(F.split(uri, "/", 4), 3), F.lit("")),
    )


def object_uri(bucket: ColumnLike, key: ColumnLike) -> Column:
    """Build an object URI from a bucket and key."""
    return F.concat(F.lit(SCHEME), column(bucket), F.lit("/"), column(key))


def script_uri() -> Column:
    """Build the script URI for a run or request of kind ``file``. Return null for other kinds."""
    return F.when(F.col("kind") == "file", F.concat("script_prefix", "filename"))


def staged_key(submitted_at: ColumnLike) -> Column:
    """Build the staging object key, within the ``temp_prefix`` bucket, for SQL submitted at the given time."""
    return F.concat(
        extract_key("temp_prefix"),
        F.lit(STAGED_SCRIPT_PREFIX),
        format_compact_timestamp(submitted_at),
        F.lit(".py"),
    )


def staged_uri(submitted_at: ColumnLike) -> Column:
    """Build the full URI of the staged script, or return null if ``temp_prefix`` has no bucket."""
    return object_uri(extract_bucket("temp_prefix"), staged_key(submitted_at))


def driver_log_uri(log_type: ColumnLike) -> Column:
    """Build the URI where the service uploads a run's driver log, or return null if ``logs_prefix`` is null."""
    suffix = F.format_string(
        "applications/%s/jobs/%s/SPARK_DRIVER/%s.gz",
        "application_id",
        "job_run_id",
        log_type,
    )
    return F.concat("logs_prefix", suffix)


def parse_driver_log_uri(uri: ColumnLike) -> list[Column]:
    """Extract ``application_id``, ``job_run_id`` and ``log_type`` from a driver log URI."""
    names = ["application_id", "job_run_id", "log_type"]
    return [
        F.regexp_extract(uri, DRIVER_LOG_PATTERN, group).alias(name)
        for group, name in enumerate(names, 1)
    ]
