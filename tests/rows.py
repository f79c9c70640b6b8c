"""Helpers for building small test DataFrames for the run tables, with defaults for unspecified columns."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tests.awkward import ALL_SCHEMAS, arrow_table

BASE_TIME = datetime(2024, 1, 15, 12)

_DEFAULTS = {
    "application_id": "app",
    "job_run_id": "run",
    "job_name": "job",
    "job_role": "role",
    "kind": "sql",
    "log_type": "stderr",
    "workflow": "flow",
    "task_name": "task",
    "step_labels": [],
    **dict.fromkeys(
        [
            "submitted_at",
            "polled_at",
            "received_at",
            "modified_at",
            "started_at",
            "requested_at",
        ],
        BASE_TIME,
    ),
}


def timestamp_at(seconds: float) -> datetime:
    """Return :data:`BASE_TIME` offset by the given number of seconds."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_row(table: str, **values: object) -> tuple:
    """Build a row tuple in schema order, filling unspecified columns with their default or None."""
    column_names = [column.split()[0] for column in ALL_SCHEMAS[table].split(", ")]
    assert set(values) <= set(column_names)
    return tuple({**_DEFAULTS, **values}.get(name) for name in column_names)


def make_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Build a DataFrame from the given rows using the table's schema."""
    return spark.createDataFrame(
        arrow_table(table, [make_row(table, **values) for values in rows]),
        ALL_SCHEMAS[table],
    )


def make_poll(
    seq: int,
    state: str | None = "RUNNING",
    seconds: float | None = None,
    run: str = "run",
) -> dict:
    """Build a poll record, using a ten-second polling interval unless ``seconds`` is given."""
    polled_at = timestamp_at(10 * seq if seconds is None else seconds)
    return {
        "job_run_id": run,
        "poll_seq": seq,
        "state": state,
        "polled_at": polled_at,
        "received_at": polled_at,
    }
