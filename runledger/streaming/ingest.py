"""Exactly-once ingestion of the live poll feed into a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.states import KNOWN_STATES, RUN_KEY
from runledger.functions.times import calendar_date, timestamp_literal
from runledger.sources import files
from runledger.sources.tables import SCHEMAS
from runledger.streaming.monitor import Monitor

_POLL_KEY = [*RUN_KEY, "poll_seq"]
_ROUTES = _STORED, _QUARANTINED = "stored", "quarantined"
_PARTITION_COLUMNS = ["route", "poll_date"]
_SCHEMA = f"{SCHEMAS['run_polls']}, route string, poll_date date"


class PollIngest(Monitor):
    """Appends polls with a known state to a table partitioned by ``poll_date`` and quarantines the rest.

    Repeats are recognised however late they come, yet the job keeps no state. A repeat has the same
    times as its original, so a batch reads only the partitions of its own dates and is joined only
    with the polls that arrived within its own span. The same check makes a repeated batch harmless.
    """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        polls = batch_df.withColumn("poll_date", calendar_date("polled_at"))
        days, min_received, max_received = polls.agg(
            F.collect_set("poll_date"), F.min("received_at"), F.max("received_at")
        ).first()
        new_polls = polls.distinct()
        partitions = [
            f"{self._root}/route={route}/poll_date={day}"
            for route in _ROUTES
            for day in days
        ]
        if existing_partitions := [
            folder for folder in partitions if files.exists(self.spark, folder)
        ]:
            in_batch_range = F.col("received_at").between(
                timestamp_literal(min_received), timestamp_literal(max_received)
            )
            new_polls = new_polls.join(
                self._scan(*existing_partitions).filter(in_batch_range),
                _POLL_KEY,
                "left_anti",
            )
        route = F.when(F.col("state").isin(KNOWN_STATES), _STORED).otherwise(
            _QUARANTINED
        )
        files.rebalance_for_write(
            new_polls.withColumn("route", route), _PARTITION_COLUMNS
        ).write.parquet(self._root, "append", _PARTITION_COLUMNS)

    def stored(self) -> DataFrame:
        """Return the valid polls."""
        return self._landed().filter(F.col("route") == _STORED).drop("route")

    def quarantined(self) -> DataFrame:
        """Return the polls with a null or unknown state, unmodified."""
        return self._landed().filter(F.col("route") == _QUARANTINED).drop("route")

    def result(self) -> DataFrame:
        """Count the ``stored`` and ``quarantined`` polls per application and day."""
        counts = [F.count_if(F.col("route") == route).alias(route) for route in _ROUTES]
        return self._landed().groupBy("application_id", "poll_date").agg(*counts)

    @property
    def _root(self) -> str:
        return f"{self.folder}/polls"

    def _landed(self) -> DataFrame:
        if not files.exists(self.spark, self._root):
            return files.empty_dataframe(self.spark, _SCHEMA)
        return self._scan(self._root)

    def _scan(self, *folders: str) -> DataFrame:
        return (
            self.spark.read.schema(_SCHEMA)
            .option("basePath", self._root)
            .parquet(*folders)
        )
