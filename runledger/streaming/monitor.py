"""Shared file source, checkpointing and micro-batch handling for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runledger.functions.states import RUN_KEY
from runledger.functions.times import calendar_date
from runledger.session import scoped_settings
from runledger.sources.tables import SCHEMAS


def read_feed(
    spark: SparkSession,
    folder: str,
    table: str = "run_polls",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(folder)


class Monitor(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one shared ``folder``.

    After a restart, Spark replays an unfinished batch with the same ID and rows. Applying a batch
    is idempotent, so no data is lost or duplicated regardless of where the job stopped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self,
        polls: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted.

        Each state partition writes files in every batch, and the partition count is fixed at the first
        start. It defaults to the session's shuffle partition count unless ``state_partitions`` is given.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with scoped_settings(self.spark, shuffle_conf):
            return (
                self.prepare(polls)
                .writeStream.outputMode("update")
                .foreachBatch(self.apply)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, polls: DataFrame, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(polls, state_partitions=state_partitions).awaitTermination()

    def prepare(self, polls: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to :meth:`apply`."""
        return polls

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""


class RunHistoryMonitor(Monitor):
    """Base class for monitors that look up the stored history of the runs in each batch.

    The state store tracks each run's poll date range, so only those date partitions of a table are read.
    """

    def prepare(self, polls: DataFrame) -> DataFrame:
        day = calendar_date("polled_at")
        date_ranges = polls.groupBy(RUN_KEY).agg(
            F.min(day).alias("first_day"), F.max(day).alias("last_day")
        )
        return polls.unionByName(date_ranges, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        date_ranges = batch_df.select("first_day", "last_day").distinct()
        days = date_ranges.select(
            F.explode(F.sequence("first_day", "last_day")).alias("day")
        ).agg(F.collect_set("day"))
        self.apply_polls(
            batch_df.filter(F.col("first_day").isNull()), set(days.first()[0]), batch_id
        )

    @abstractmethod
    def apply_polls(self, polls: DataFrame, days: set[date], batch_id: int) -> None:
        """Update the stored tables with a batch of ``polls``. ``days`` covers the full poll history of their runs."""
