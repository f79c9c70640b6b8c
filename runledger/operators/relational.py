"""Common DataFrame operations: literals, projections, limits, previews and schedule windows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnLike
from runledger.functions.text import format_cell, split_words
from runledger.functions.times import HOUR, MICROSECOND, timestamp_literal


def literal_select(spark: SparkSession, **values: object) -> DataFrame:
    """Return a single row of named literals, for example as a session health check."""
    return spark.range(1, numPartitions=1).select(
        [F.lit(value).alias(name) for name, value in values.items()]
    )


def project(df: DataFrame, columns: Sequence[str] | str = "*") -> DataFrame:
    """Select all columns in schema order, or the named columns in the given order. Unknown names raise an error."""
    return df.select(columns if isinstance(columns, str) else list(columns))


def limit(df: DataFrame, n: int = 10, order_by: Sequence[ColumnLike] = ()) -> DataFrame:
    """Return up to ``n`` rows: the top rows by ``order_by`` (without a full sort), or arbitrary rows if omitted."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def preview(
    df: DataFrame, n: int = 20, truncate: int = 20, order_by: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Return the first ``n`` rows, numbered by ``row_no``, with values formatted as ``show`` would print them."""
    limited_df = limit(df, n, order_by).coalesce(1)
    row_no = (F.monotonically_increasing_id() + 1).cast("int").alias("row_no")
    cells = [
        format_cell(limited_df[i], truncate).alias(name)
        for i, name in enumerate(df.columns)
    ]
    return limited_df.select(row_no, *cells)


def word_count(df: DataFrame, column: str) -> DataFrame:
    """Return case-sensitive ``(word, n)`` counts for a text column, splitting on ASCII whitespace."""
    return (
        df.select(F.explode(split_words(column)).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def schedule_window(
    df: DataFrame,
    time_column: str,
    schedule_time: datetime,
    lookback_hours: int,
    date_column: str | None = None,
) -> DataFrame:
    """Filter to the ``lookback_hours`` hours before ``schedule_time`` (start inclusive, end exclusive).

    Spark cannot skip Parquet data using timestamps without a time zone. If the source is partitioned or sorted by
    the date of ``time_column``, pass that column as ``date_column`` to read only the dates in the window.
    """
    start = schedule_time - lookback_hours * HOUR
    if date_column:
        df = df.filter(
            F.col(date_column).between(
                start.date(), (schedule_time - MICROSECOND).date()
            )
        )
    return df.filter(
        (F.col(time_column) >= timestamp_literal(start))
        & (F.col(time_column) < timestamp_literal(schedule_time))
    )
