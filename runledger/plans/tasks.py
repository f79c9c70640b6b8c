"""Sample tasks that run user SQL or programs from submission to final status, plus basic table operations."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import samples
from runledger.functions.states import RUN_KEY
from runledger.functions.times import calendar_date, timestamp_literal
from runledger.jobs.runner import Runner, run_task
from runledger.operators.relational import limit, preview, project
from runledger.session import scoped_settings
from runledger.sources.catalog import register_tables, table_scan, write_table
from runledger.sources.files import resolve_save_mode
from runledger.sources.formats import FORMATS, read_format, write_format
from runledger.sources.tables import read_table, table_location
from runledger.workspace import create_scratch_database, new_unique_path

_SAMPLES = resources.files(samples)


def catalog_sql_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a single-statement SQL job over catalog tables to compute revenue by nation and year."""
    register_tables(spark, data_dir, "lineitem", "orders", "customer", "nation")
    return (
        Runner(spark)
        .sql("revenue-by-nation", _read_sample("revenue_by_nation.sql"))
        .rows_or_raise()
    )


def parameterized_sql_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs per application and role using a SQL template whose table and values come from a properties file."""
    register_tables(spark, data_dir, "job_runs")
    runner = Runner(spark)
    with resources.as_file(_SAMPLES / "runs_by_role.properties") as properties_path:
        return runner.template(
            "runs-by-role",
            _read_sample("runs_by_role.sql"),
            f"file://{properties_path}",
        ).rows_or_raise()


def sql_script_task(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Build a daily submission digest using a four-statement script that persists two intermediate tables."""
    register_tables(spark, data_dir, "job_runs")
    database = database or create_scratch_database(spark, "digest")
    return (
        Runner(spark)
        .script("daily-digest", _read_sample("daily_digest.sql"), database)
        .rows_or_raise()
    )


def two_step_task(
    spark: SparkSession,
    data_dir: str,
    schedule_time: str = "2000-01-01 00:00:00",
    offset_hour: str = "8760",
) -> DataFrame:
    """Run a two-step task: a SQL preview of the orders, then a program that aggregates them per customer."""
    tables = register_tables(spark, data_dir, "orders", "customer")
    runner = Runner(spark)
    params = {"scheduleTime": schedule_time, "offsetHour": offset_hour}
    steps = {
        "SQL task": lambda: runner.sql("peek-orders", "SELECT * FROM orders LIMIT 10"),
        "Script task": lambda: runner.program(
            "orders-per-customer", samples.orders_per_customer, tables, params
        ),
    }
    return run_task(steps).rows_or_raise()


def script_file_task(
    spark: SparkSession,
    data_dir: str,
    script_prefix: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Run the standalone customer cohort retention script, using the bundled copy by default.

    The script overwrites its previous output, so a folder containing anything else is rejected.
    """
    folder = folder or new_unique_path(spark, "retention")
    resolve_save_mode(spark, folder, replace=True)
    arguments = [table_location(data_dir, "orders"), folder]
    with resources.as_file(_SAMPLES) as samples_dir:
        prefix = script_prefix or f"file://{samples_dir}/"
        Runner(spark).file(
            "cohort-retention", "cohort_retention.py", arguments, prefix
        ).rows_or_raise()
    return spark.read.parquet(folder)


def per_job_settings_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily events query in three time zones, as three jobs with their own submit parameters."""
    register_tables(spark, data_dir, "events")
    params_by_job = {
        "east": "--conf spark.executor.cores=8 --conf spark.sql.session.timeZone=+08:00",
        "west": '--conf spark.sql.session.timeZone=+01:00 --conf "spark.sql.session.timeZone=-05:00"',
        "plain": None,
    }
    with scoped_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        runs = [
            Runner(spark).sql(name, _read_sample("local_days.sql"), params)
            for name, params in params_by_job.items()
        ]
    labelled_dfs = [
        run.rows_or_raise().select(F.lit(run.job_name).alias("job_name"), "*")
        for run in runs
    ]
    return reduce(DataFrame.union, labelled_dfs)


def table_peek(
    spark: SparkSession, data_dir: str, table: str = "orders", key: str = "o_orderkey"
) -> DataFrame:
    """Return the first ten rows of a catalog table in ascending ``key`` order, with all columns."""
    register_tables(spark, data_dir, table)
    return limit(project(table_scan(spark, table)), order_by=[key])


def table_projection(
    spark: SparkSession,
    data_dir: str,
    table: str = "run_polls",
    columns: Sequence[str] = ("job_run_id", "application_id", "state", "polled_at"),
) -> DataFrame:
    """Select the given columns from a catalog table."""
    register_tables(spark, data_dir, table)
    return project(table_scan(spark, table), columns)


def result_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest submissions, with cells formatted as a SQL task would print them."""
    preview_df = preview(
        read_table(spark, data_dir, "job_runs"), order_by=["submitted_at", *RUN_KEY]
    )
    return preview_df.select(
        "row_no",
        "job_run_id",
        "task_id",
        "job_name",
        "filename",
        "sql_text",
        "spark_conf",
    )


def partitioned_table_writes(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Create a date-partitioned poll table, append late rows, and deduplicate three partitions twice.

    Returns row and distinct run counts per day and application. All other partitions keep every row.
    """
    table = table or f"{create_scratch_database(spark, 'polls')}.polls_by_day"
    partition_cols = ["poll_date"]
    polls = read_table(spark, data_dir, "run_polls").withColumn(
        "poll_date", calendar_date("polled_at")
    )
    before_cutoff = F.col("received_at") < timestamp_literal(datetime(2024, 1, 16))
    write_table(polls.filter(before_cutoff), table, "replace", partition_cols)
    write_table(polls.filter(~before_cutoff), table, "append", partition_cols)
    in_dedup_range = F.col("poll_date").between(date(2024, 1, 14), date(2024, 1, 16))
    for _ in range(2):
        write_table(
            table_scan(spark, table).filter(in_dedup_range).distinct(),
            table,
            "overwrite_partitions",
            partition_cols,
        )
    counts = [
        F.count("*").alias("stored_rows"),
        F.count_distinct("job_run_id").alias("runs"),
    ]
    return table_scan(spark, table).groupBy("poll_date", "application_id").agg(*counts)


def file_format_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the runs as Parquet, ORC, CSV and JSON, and return the rows read back from each format."""
    folder = folder or new_unique_path(spark, "export")
    runs = read_table(spark, data_dir, "job_runs").distinct()
    dfs_by_format = {}
    for file_format in FORMATS:
        # Parquet is exported first and reused for the other formats to avoid repeating the deduplication.
        write_format(
            dfs_by_format.get("parquet", runs), f"{folder}/{file_format}", file_format
        )
        dfs_by_format[file_format] = read_format(
            spark, f"{folder}/{file_format}", file_format, runs.schema
        )
    output_cols = [
        *RUN_KEY,
        "task_id",
        "job_name",
        "sql_text",
        "spark_conf",
        "submitted_at",
    ]
    labelled_dfs = [
        df.select(F.lit(name).alias("file_format"), *output_cols)
        for name, df in dfs_by_format.items()
    ]
    return reduce(DataFrame.union, labelled_dfs)


def _read_sample(name: str) -> str:
    return (_SAMPLES / name).read_text(encoding="utf-8")
