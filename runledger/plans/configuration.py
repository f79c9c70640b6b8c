"""Reports and jobs for run configuration: requests, applications, settings and properties files."""

from pyspark.sql import DataFrame, SparkSession

from runledger.jobs.requests import RequestTable, prepare_requests
from runledger.operators import properties, requests, settings
from runledger.plans.inputs import read_runs_with_status
from runledger.sources.tables import read_table_repartitioned, read_table, read_tables
from runledger.workspace import new_unique_path


def resolve_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the target application for each queued submit call."""
    resolved_df = requests.resolve_application(
        *read_tables(spark, data_dir, "app_requests", "applications")
    )
    return resolved_df.select("request_id", "scope", "application_id")


def default_application_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scope's default application, its state, and the requests that depend on it."""
    return requests.audit_default_applications(
        *read_tables(spark, data_dir, "applications", "app_requests")
    )


def prepare_job_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None, replace: bool = False
) -> DataFrame:
    """Write queued submit calls as complete JSON requests, quarantining those that cannot be completed."""
    queued_df, applications_df = read_tables(
        spark, data_dir, "app_requests", "applications"
    )
    prepared_df = prepare_requests(
        queued_df, applications_df, folder or new_unique_path(spark, "outbox"), replace
    )
    return prepared_df.drop("job_role", "job_name")


def ingest_job_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load raw JSON requests into a typed table, quarantining invalid records."""
    table = RequestTable(spark, folder or new_unique_path(spark, "requests"))
    table.ingest(read_table(spark, data_dir, "job_requests"))
    return table.accepted().unionByName(table.quarantined().drop("payload"))


def effective_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's settings after resolving defaults, duplicate keys and the forced override."""
    return settings.effective_settings(read_table(spark, data_dir, "job_runs"))


def run_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's jars, files and Java system properties."""
    return settings.run_dependencies(read_table(spark, data_dir, "job_runs"))


def bind_schedule_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substitute schedule placeholders in submit parameters and list any that remain unbound."""
    return settings.bind_schedule_parameters(
        *read_tables(spark, data_dir, "job_runs", "task_runs")
    )


def settings_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings that differ between consecutive runs of a job."""
    return settings.settings_drift(read_table(spark, data_dir, "job_runs"))


def failure_rate_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate of runs with and without each setting value."""
    return settings.failure_rate_by_setting(read_runs_with_status(spark, data_dir))


def driver_resource_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver core-hours and GiB-hours per role and day for chargeback."""
    return settings.driver_resource_hours(read_runs_with_status(spark, data_dir))


def parse_property_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every version of each properties file into key-value pairs."""
    return properties.parse_property_files(
        read_table_repartitioned(spark, data_dir, "property_files")
    )


def resolve_property_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve references to other keys in property values, returning null for unresolvable values."""
    return properties.resolve_property_references(
        read_table_repartitioned(spark, data_dir, "property_files")
    )


def property_version_at_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version of each properties file as of each run's submission."""
    return properties.version_at_submit(
        *read_tables(spark, data_dir, "job_runs", "property_files")
    )
