"""SparkSession setup for the CLI, and context managers for temporary configuration overrides."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None, enable_hive: bool = False
) -> SparkSession:
    """Get or create a SparkSession. Master and resource settings are left to ``spark-submit``.

    With ``enable_hive``, table names resolve against the deployment's Hive-compatible metastore.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    return (builder.enableHiveSupport() if enable_hive else builder).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` inside the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    _apply_settings(spark, settings)
    try:
        yield
    finally:
        _apply_settings(spark, previous_settings)


@contextmanager
def isolated_settings(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Apply per-job ``settings`` and revert them on exit, along with any ``SET`` or ``USE`` the job ran.

    Settings that cannot be changed at runtime, such as executor size, are skipped with a warning.
    """
    before = spark.conf.getAll
    original_database = spark.catalog.currentDatabase()
    try:
        for key, value in (settings or {}).items():
            try:
                spark.conf.set(key, value)
            except AnalysisException as exc:
                _log.warning("%s stays as it is: %s", key, exc.getCondition())
        yield
    finally:
        after = spark.conf.getAll
        # A script's own session builder can set Spark core configs, which can only be reverted with this flag off.
        with scoped_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            _apply_settings(
                spark,
                {
                    key: before.get(key)
                    for key in before | after
                    if before.get(key) != after.get(key)
                },
            )
        spark.catalog.setCurrentDatabase(original_database)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
