"""Scheduled loads: write a run's time window to its own partition, and backfill pending runs."""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.times import DAY, calendar_date, timestamp_literal
from runledger.operators.relational import literal_select, schedule_window
from runledger.sources.catalog import ensure_table, replace_partition, write_table

PARTITION_COLUMN = "schedule_time"


@dataclass(frozen=True)
class Schedule:
    """A scheduled run whose data window starts ``offset_hour`` hours before ``schedule_time``."""

    schedule_time: datetime
    offset_hour: int

    @classmethod
    def parse(cls, params: Mapping[str, str]) -> "Schedule":
        """Parse the ``scheduleTime`` (``yyyy-MM-dd HH:mm:ss`` or ``yyyyMMddHHmmss``) and ``offsetHour`` parameters."""
        return cls(
            _parse_parameter(params, "scheduleTime", _parse_time),
            _parse_parameter(params, "offsetHour", int),
        )

    def window(
        self, df: DataFrame, time_column: str, date_column: str | None = None
    ) -> DataFrame:
        """Filter rows to this run's time window. See :func:`schedule_window` for ``date_column``."""
        return schedule_window(
            df, time_column, self.schedule_time, self.offset_hour, date_column
        )


def load_window(
    df: DataFrame,
    time_column: str,
    table: str,
    params: Mapping[str, str],
    date_column: str | None = None,
) -> DataFrame:
    """Write one run's time window to its own partition of ``table`` and return that partition.

    Parameters are validated before any write. A rerun overwrites only this partition, even if the window
    is empty. Pass the source's ``date_column`` to prune the scan to the window's dates.
    """
    schedule = Schedule.parse(params)
    partition_value = timestamp_literal(schedule.schedule_time)
    window_df = schedule.window(df, time_column, date_column)
    ensure_table(
        df.withColumn(PARTITION_COLUMN, partition_value), table, [PARTITION_COLUMN]
    )
    replace_partition(
        window_df, table, {PARTITION_COLUMN: schedule.schedule_time.isoformat(sep=" ")}
    )
    return (
        df.sparkSession.table(table)
        .filter(F.col(PARTITION_COLUMN) == partition_value)
        .select(PARTITION_COLUMN, *df.columns)
    )


def backfill(
    df: DataFrame,
    time_column: str,
    transform: Callable[[DataFrame], DataFrame],
    table: str,
    days_per_write: int = 31,
    through: date | None = None,
    date_column: str | None = None,
) -> list[date]:
    """Backfill all incomplete runs of a daily job scheduled at midnight, and return the dates processed.

    ``transform`` receives rows with ``schedule_time`` set to the first midnight after their timestamp,
    and must preserve that column. Up to ``days_per_write`` runs share one Spark job. Runs are recorded in
    ``<table>_completed`` only after their partitions are written, so an interruption causes at most
    one batch to be reprocessed.

    The latest run with data, and any run not yet due, may still receive rows. These runs are written but not
    marked complete, so the next call reprocesses them. If the source is known to be complete up to a given
    midnight, pass that date as ``through`` to process and mark complete exactly the runs up to and including it.

    If the source is partitioned by the date of ``time_column``, pass that partition column as
    ``date_column`` to prune the partitions of completed runs.
    """
    spark = df.sparkSession
    completed_table = f"{table}_completed"
    source_date = F.col(date_column) if date_column else calendar_date(time_column)
    scheduled_df = df.withColumn(
        PARTITION_COLUMN, F.date_add(source_date, 1).cast("timestamp_ntz")
    )
    ensure_table(transform(scheduled_df), table, [PARTITION_COLUMN])
    ensure_table(scheduled_df.select(PARTITION_COLUMN), completed_table)

    def belongs_to_runs(run_dates: Iterable[date]) -> Column:
        return source_date.isin([run_date - DAY for run_date in run_dates])

    is_pending = ~belongs_to_runs(
        _collect_schedule_days(spark.table(completed_table))
    ) & (source_date < (through or date.max))
    pending_dates = sorted(_collect_schedule_days(scheduled_df.filter(is_pending)))
    complete_through = through or min(
        datetime.now(UTC).date(), max(pending_dates, default=date.max) - DAY
    )
    for batch_dates in batched(pending_dates, days_per_write):
        batch_df = scheduled_df.filter(belongs_to_runs(batch_dates))
        write_table(
            transform(batch_df), table, "overwrite_partitions", [PARTITION_COLUMN]
        )
        run_dates_df = literal_select(spark, days=list(batch_dates)).select(
            F.explode("days").alias(PARTITION_COLUMN)
        )
        write_table(
            run_dates_df.filter(F.col(PARTITION_COLUMN) <= complete_through),
            completed_table,
            "append",
        )
    return pending_dates


def _collect_schedule_days(df: DataFrame) -> set[date]:
    """Collect the distinct schedule dates. The result size is bounded by the date range, regardless of row count."""
    return set(df.agg(F.collect_set(calendar_date(PARTITION_COLUMN))).first()[0])


def _parse_parameter[T](
    params: Mapping[str, str], name: str, parse: Callable[[str], T]
) -> T:
    if params.get(name) is None:
        raise ValueError(f"The parameter {name} is missing")
    try:
        return parse(params[name])
    except ValueError as error:
        raise ValueError(
            f"The parameter {name} cannot be read: {params[name]!r}"
        ) from error


def _parse_time(text: str) -> datetime:
    return datetime.strptime(
        text, "%Y%m%d%H%M%S" if re.fullmatch(r"\d{14}", text) else "%Y-%m-%d %H:%M:%S"
    )
