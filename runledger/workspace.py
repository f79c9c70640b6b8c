"""Scratch directories on durable storage shared by all executors.

Everything is written under ``<spark.checkpoint.dir>/runledger-<application id>``. Results are read
from there lazily, so cleanup is left to the storage's lifecycle policy.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from runledger.session import scoped_settings
from runledger.sources.files import resolve_save_mode, write_and_read_back

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_workspace_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return _local_root().name


def new_unique_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the workspace root."""
    app_id = spark.sparkContext.applicationId
    return f"{get_workspace_root(spark)}/runledger-{app_id}/{label}-{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create an empty catalog database in a new directory and return its name."""
    name = f"{label}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :folder",
        args={"folder": new_unique_path(spark, label)},
    )
    return name


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating lineage and giving the planner size statistics."""
    return write_and_read_back(
        rows, new_unique_path(rows.sparkSession, label), partition_by
    )


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute aggregate ``metrics`` during the write, without an extra pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed_df, label), observation.get


def publish(rows: DataFrame, output_dir: str, replace: bool = False) -> DataFrame:
    """Write a job's result to ``output_dir`` and read it back. See :func:`resolve_save_mode` for ``replace``.

    Existing output is overwritten only after the new rows are materialized, so it survives a failed computation.
    """
    is_overwrite = (
        resolve_save_mode(rows.sparkSession, output_dir, replace) == "overwrite"
    )
    return write_and_read_back(
        materialize(rows, "replacement") if is_overwrite else rows,
        output_dir,
        replace=replace,
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve row order and accept schemas that Parquet does not support."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_workspace_root(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse inside the ``with`` block. Lost partitions are recomputed."""
    # Without this, a small table would be cached with the full number of shuffle partitions.
    with scoped_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="runledger-", ignore_cleanup_errors=True)
