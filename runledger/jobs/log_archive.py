"""Archive that retains driver log text after the logs expire from the object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.uris import DRIVER_LOG_PATTERN
from runledger.operators.joins import prefilter_by_keys
from runledger.operators.log_files import LOG_KEY, archive_changes, decode_driver_logs
from runledger.sources.batch_tables import KeyedTable
from runledger.sources.log_tree import fetch_bodies
from runledger.sources.tables import SCHEMAS
from runledger.workspace import materialize

_VERSION_KEY = ["uri", "modified_at"]


class LogArchive:
    """Archive with one row per run and log type, tagged with its ``action``: ``kept``, ``inserted`` or ``updated``.

    A merge only appends files for logs that changed. Nothing is modified in place, so an interrupted
    merge cannot lose an archived row.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._logs = KeyedTable(
            spark, f"{folder}/logs", f"{SCHEMAS['driver_logs']}, action string", LOG_KEY
        )
        merged_schema = "uri string, modified_at timestamp_ntz, readable boolean"
        self._merged = KeyedTable(spark, f"{folder}/merged", merged_schema, ["uri"])

    def start_from(self, logs: DataFrame) -> None:
        """Seed the archive with existing logs. Does nothing if the archive is already initialized."""
        if self._logs.last_batch() is None:
            self._logs.upsert(logs.withColumn("action", F.lit("kept")), 0)

    def merge(self, objects: DataFrame, retry_quarantined: bool = False) -> None:
        """Upsert uploaded gzip logs and quarantine the unreadable ones.

        Objects already merged with the same ``uri`` and ``modified_at`` are neither shuffled nor decompressed.
        If ``objects`` is a listing without a ``body`` column, only the new files are fetched.
        """
        processed = self._merged.read().filter(
            F.col("readable") | (not retry_quarantined)
        )
        listed = objects.filter(F.col("uri").rlike(DRIVER_LOG_PATTERN)).select(
            _VERSION_KEY
        )
        pending = materialize(
            listed.join(processed, _VERSION_KEY, "left_anti"), "new-logs"
        )
        if pending.isEmpty():
            return
        bodies = (
            prefilter_by_keys(objects, pending, _VERSION_KEY).join(
                pending, _VERSION_KEY
            )
            if "body" in objects.columns
            else fetch_bodies(pending)
        )
        decoded = materialize(decode_driver_logs(bodies), "decoded-logs")
        # Write the logs before marking their objects as merged, so a failure between the two upserts loses no data.
        self._logs.upsert(
            archive_changes(self._logs.read(), decoded), _next_batch_id(self._logs)
        )
        self._merged.upsert(decoded, _next_batch_id(self._merged))

    def read(self) -> DataFrame:
        """Read the archive as of the last completed merge."""
        return self._logs.read()

    def quarantined(self) -> DataFrame:
        """Return the ``uri`` and ``modified_at`` of driver logs that were unreadable when last merged."""
        return self._merged.read().filter(~F.col("readable")).select(_VERSION_KEY)


def _next_batch_id(table: KeyedTable) -> int:
    return (table.last_batch() or 0) + 1
