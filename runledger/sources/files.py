"""Parquet I/O and file system helpers for any storage that Spark supports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_JOB_OUTPUT = ("part-", "_SUCCESS", "_temporary")


def write_and_read_back(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> DataFrame:
    """Write ``rows`` to ``folder`` as Parquet and read them back. See :func:`resolve_save_mode` for ``replace``."""
    mode = resolve_save_mode(rows.sparkSession, folder, replace)
    rebalance_for_write(rows, partition_by).write.parquet(
        folder, mode, list(partition_by)
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(rows.columns)
    )


def resolve_save_mode(spark: SparkSession, folder: str, replace: bool = False) -> str:
    """Return the save mode for an output folder, which must be missing or empty.

    With ``replace``, the folder may also contain a previous job's output files. Anything else raises
    ``FileExistsError``, so a mistyped path cannot overwrite unrelated data.
    """
    existing_names = list_names(spark, folder)
    if any(not (replace and name.startswith(_JOB_OUTPUT)) for name in existing_names):
        raise FileExistsError(
            f"{folder} already holds files that this job may not replace"
        )
    return "overwrite" if existing_names else "append"


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows for a partitioned write to avoid small files and split skewed partitions across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame for a table with no files yet. The optimizer prunes joins and unions with it."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS blank) LIMIT 0"
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children. Return an empty list if the folder does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small UTF-8 file, such as a marker or a report."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, such as a script or a properties file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    # PySpark has no public API for Hadoop's FileSystem, so the private access is confined to this function.
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
