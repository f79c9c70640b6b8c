"""Reports on the object store: locations, missing files, leftover scripts and storage usage."""

from pyspark.sql import DataFrame, SparkSession

from runledger.operators import storage
from runledger.sources.tables import read_table, read_tables


def split_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every URI referenced in the run history into bucket and key."""
    return storage.split_uri(
        storage.known_locations(
            *read_tables(spark, data_dir, "job_runs", "log_objects")
        )
    )


def artifact_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths of each run's script and two driver logs."""
    return storage.artifact_paths(read_table(spark, data_dir, "job_runs"))


def staged_script_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SQL runs whose staged scripts overwrote each other."""
    return storage.staged_script_collisions(read_table(spark, data_dir, "job_runs"))


def leftover_staged_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged scripts that were never cleaned up and report which are safe to delete."""
    return storage.leftover_staged_scripts(
        *read_tables(spark, data_dir, "store_objects", "job_runs", "run_polls")
    )


def missing_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find run dependencies (scripts, JARs and files) that are missing or empty in the object store."""
    return storage.missing_dependencies(
        *read_tables(spark, data_dir, "job_runs", "store_objects")
    )


def storage_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the object count and total bytes under every folder of every bucket."""
    return storage.storage_by_folder(read_table(spark, data_dir, "store_objects"))
