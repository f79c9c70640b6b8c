"""Volume and lag metrics for the poll feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.times import seconds_between
from runledger.operators.polls import is_late
from runledger.sources.batch_tables import BatchTable
from runledger.streaming.monitor import Monitor

_SCHEMA = "application_id string, window_start timestamp_ntz, arrivals bigint, late bigint, max_lag_seconds double"


class FeedLag(Monitor):
    """Tracks row counts, including duplicates, and maximum lag per application in one-hour sliding windows.

    Windows are based on ``received_at`` and slide every 30 minutes. Each batch writes mergeable partial
    aggregates, so the job is stateless and counts a file no matter how late it arrives.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._windows = BatchTable(spark, f"{folder}/windows", _SCHEMA, _aggregate_lag)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals = batch_df.select(
            "application_id",
            F.window("received_at", "1 hour", "30 minutes")["start"].alias(
                "window_start"
            ),
            F.lit(1).alias("arrivals"),
            is_late().cast("int").alias("late"),
            seconds_between("polled_at", "received_at").alias("max_lag_seconds"),
        )
        self._windows.write(_aggregate_lag(arrivals), batch_id)

    def result(self) -> DataFrame:
        return _aggregate_lag(self._windows.read())


def _aggregate_lag(windows: DataFrame) -> DataFrame:
    return windows.groupBy("application_id", "window_start").agg(
        *[F.sum(name).alias(name) for name in ("arrivals", "late")],
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )
