"""Jobs and reports for driver logs, from gzip ingestion to root cause analysis."""

from pyspark.sql import DataFrame, SparkSession

from runledger.jobs.log_archive import LogArchive
from runledger.models.log_clusters import cluster_failures
from runledger.models.log_templates import assign_templates, learn_templates
from runledger.operators import log_content, log_files
from runledger.plans.inputs import read_runs_with_status, read_finished_runs
from runledger.sources.files import write_and_read_back
from runledger.sources.log_tree import list_log_tree, read_log_tree
from runledger.sources.tables import read_table_repartitioned, read_table, read_tables
from runledger.workspace import new_unique_path, publish


def read_driver_logs(
    spark: SparkSession,
    data_dir: str,
    log_root: str | None = None,
    folder: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Decode and store all gzip driver logs, reading from ``log_root`` if given and ``log_objects`` otherwise."""
    log_objects = (
        read_log_tree(spark, log_root)
        if log_root
        else read_table_repartitioned(spark, data_dir, "log_objects")
    )
    decoded_logs = log_files.decode_driver_logs(log_objects).drop("modified_at")
    return publish(decoded_logs, folder or new_unique_path(spark, "log-texts"), replace)


def failure_diagnostics(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    replace: bool = False,
    source: str = "log_objects",
) -> DataFrame:
    """Write a report with the stderr and stdout of every failed run.

    Logs are read from the table named by ``source``, or directly from their paths if ``source`` is ``files``.
    """
    log_objects = None if source == "files" else read_table(spark, data_dir, source)
    report = log_files.failure_diagnostics(
        read_runs_with_status(spark, data_dir), log_objects
    )
    return publish(report, folder or new_unique_path(spark, "diagnostics"), replace)


def failure_log_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each log of a failed run is in the object store, archived, corrupt or missing."""
    log_objects, archive = read_tables(spark, data_dir, "log_objects", "driver_logs")
    return log_files.log_availability(
        read_runs_with_status(spark, data_dir), log_objects, archive
    )


def merge_log_archive(
    spark: SparkSession,
    data_dir: str,
    log_root: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Upsert uploaded gzip logs into the text archive, keeping the latest version of each log."""
    archive = LogArchive(spark, folder or new_unique_path(spark, "log-archive"))
    archive.start_from(read_table(spark, data_dir, "driver_logs"))
    archive.merge(
        list_log_tree(spark, log_root)
        if log_root
        else read_table(spark, data_dir, "log_objects")
    )
    return archive.read()


def parse_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stderr into records with timestamp, level, logger and message, including stack traces."""
    return log_content.log_records(
        read_table_repartitioned(spark, data_dir, "driver_logs")
    )


def log_search_context(
    spark: SparkSession, data_dir: str, phrase: str = "timed out"
) -> DataFrame:
    """Find log lines containing ``phrase``, with two lines of context before and after each match."""
    return log_content.search_logs(_read_driver_logs(spark, data_dir), phrase)


def failure_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the innermost exception of every failed run."""
    return log_content.root_causes(
        read_finished_runs(spark, data_dir), _read_driver_logs(spark, data_dir)
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exception signatures across all logs, with their prevalence and first and last occurrence."""
    return log_content.error_signatures(_read_driver_logs(spark, data_dir))


def frequent_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that each account for at least 0.5 percent of all log records."""
    return log_content.frequent_messages(
        read_table_repartitioned(spark, data_dir, "driver_logs")
    )


def log_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract stage, retry, task, duration and spill metrics from each run's log."""
    return log_content.stage_metrics(_read_driver_logs(spark, data_dir))


def printed_result_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the result cells that SQL tasks printed to stdout."""
    return log_content.parse_stdout_table(_read_driver_logs(spark, data_dir))


def failure_log_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group failed runs into at most 20 clusters by their stderr, and save the model."""
    folder = folder or new_unique_path(spark, "failure-clusters")
    return cluster_failures(
        read_finished_runs(spark, data_dir), _read_driver_logs(spark, data_dir), folder
    )


def log_template_mining(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Learn and save log templates, then assign each line its template and parameters."""
    logs = read_table_repartitioned(spark, data_dir, "driver_logs")
    return assign_templates(
        logs,
        write_and_read_back(
            learn_templates(logs), folder or new_unique_path(spark, "log-templates")
        ),
    )


def _read_driver_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "driver_logs")
