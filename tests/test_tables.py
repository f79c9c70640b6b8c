"""Tests for catalog writes, scheduled loads and incrementally updated tables."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from runledger import samples
from runledger.jobs.requests import RequestTable, prepare_requests
from runledger.jobs.run_status import RunStatusTable
from runledger.jobs.schedules import Schedule, backfill, load_window
from runledger.operators.requests import parse_payloads
from runledger.plans import all_plans, runs
from runledger.sources.batch_tables import BatchTable, KeyedTable
from runledger.sources.catalog import write_table
from runledger.sources.formats import FORMATS, read_format, write_format
from runledger.sources.tables import read_table, read_tables
from runledger.workspace import create_scratch_database, publish
from tests.compare import assert_rows, get_physical_plan, query
from tests.rows import BASE_TIME, timestamp_at, make_df, make_poll


@pytest.fixture
def table(spark):
    return f"{create_scratch_database(spark, 'test')}.target"


def test_partition_writes_match_columns_by_name_and_preserve_other_partitions(
    spark, table
):
    write_table(
        spark.createDataFrame([("a", "1"), ("b", "2")], "value string, day string"),
        table,
        "replace",
        ["day"],
    )
    reordered_df = spark.createDataFrame([("2", "c")], "day string, value string")
    write_table(reordered_df, table, "append", ["day"])
    assert_rows(spark.table(table), [("a", "1"), ("b", "2"), ("c", "2")])
    for _ in range(2):
        write_table(reordered_df, table, "overwrite_partitions", ["day"])
    assert_rows(spark.table(table), [("a", "1"), ("c", "2")])
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").upper() == "STATIC"
    )
    with pytest.raises(ValueError, match="has the columns"):
        write_table(
            reordered_df.withColumn("extra", F.lit(1)), table, "append", ["day"]
        )


def test_overwrite_partitions_rejects_unpartitioned_table(spark, table):
    df = spark.createDataFrame([("a", "1"), ("b", "2")], "value string, day string")
    write_table(df, table)
    with pytest.raises(ValueError, match="partitioned by"):
        write_table(df.limit(1), table, "overwrite_partitions", ["day"])
    assert spark.table(table).count() == 2


def test_rerun_replaces_history_table(spark, table, awkward_dir, empty_dir):
    assert runs.run_history_table(spark, awkward_dir, table).count() > 0
    assert [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ] == ["run_date"]
    assert runs.run_history_table(spark, empty_dir, table).count() == 0


@pytest.mark.parametrize("file_format", FORMATS)
def test_file_formats_round_trip_edge_case_strings(spark, tmp_path, file_format):
    tokens = [
        "",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\x00",
        "#",
        "\ufeff",
        "\\N",
        "null",
        "\U0001f69a",
    ]
    texts = [
        None,
        "x" * 100_000,
        *{a + b + c for a in tokens for b in tokens for c in tokens},
    ]
    rows = [
        (text, 2**63 - 1, datetime(2024, 3, 10, 2, 30, 0, 1), text) for text in texts
    ]
    source_df = spark.createDataFrame(
        rows, "first string, n bigint, time timestamp_ntz, last string"
    )
    write_format(source_df, str(tmp_path), file_format)
    assert_rows(read_format(spark, str(tmp_path), file_format, source_df.schema), rows)


def test_load_window_overwrites_only_target_partition(spark, table):
    timestamps = [
        timestamp_at(-3600.000001),
        timestamp_at(-3600),
        timestamp_at(-0.000001),
        timestamp_at(0),
        None,
    ]
    events_df = make_df(
        spark,
        "events",
        *[{"event_id": event_id, "ts": ts} for event_id, ts in enumerate(timestamps)],
    )
    noon_params, one_pm_params = (
        {"scheduleTime": text, "offsetHour": "1"}
        for text in ("2024-01-15 12:00:00", "20240115130000")
    )
    for params in (noon_params, one_pm_params, noon_params):
        load_window(events_df, "ts", table, params)
    assert_rows(
        spark.table(table).select("schedule_time", "event_id"),
        [(BASE_TIME, 1), (BASE_TIME, 2), (timestamp_at(3600), 3)],
    )
    assert load_window(events_df.limit(0), "ts", table, noon_params).count() == 0
    assert spark.table(table).count() == 1


@pytest.mark.parametrize(
    "params",
    [
        {"offsetHour": "6"},
        {"scheduleTime": "2024-01-15 12:00:00"},
        {"scheduleTime": "$(schedule_time)", "offsetHour": "6"},
        {"scheduleTime": "2024-02-30 00:00:00", "offsetHour": "6"},
        {"scheduleTime": "2024-01-15 12:00:00", "offsetHour": "six"},
    ],
)
def test_invalid_schedule_parameters_are_rejected_before_writing(spark, table, params):
    with pytest.raises(ValueError, match="The parameter"):
        load_window(make_df(spark, "events", {"ts": BASE_TIME}), "ts", table, params)
    assert not spark.catalog.tableExists(table)


def test_schedule_parses_string_parameters():
    assert Schedule.parse(
        {"scheduleTime": "20240115120000", "offsetHour": "-8"}
    ) == Schedule(BASE_TIME, -8)


def test_backfill_resumes_with_incomplete_days(spark, table):
    events_df = make_df(
        spark,
        "events",
        *[{"ts": datetime(2024, 1, day), "value": 1.0} for day in (1, 2, 2, 5)],
    )

    def fail_on_last_day(df):
        return samples.events_by_type(
            df.withColumn("value", 1 / (5 - F.dayofmonth("ts")))
        )

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        backfill(events_df, "ts", fail_on_last_day, table, days_per_write=2)
    assert (
        backfill(
            events_df, "ts", samples.events_by_type, table, through=date(2024, 1, 5)
        )
        == []
    )
    assert backfill(
        events_df, "ts", samples.events_by_type, table, through=date(2024, 1, 6)
    ) == [date(2024, 1, 6)]
    assert backfill(events_df, "ts", samples.events_by_type, table) == []
    expected = [
        (datetime(2024, 1, 2), 1),
        (datetime(2024, 1, 3), 2),
        (datetime(2024, 1, 6), 1),
    ]
    assert_rows(spark.table(table).select("schedule_time", "event_count"), expected)


def test_run_status_resumes_and_applies_late_poll_correction(spark, tmp_path):
    late_poll = {**make_poll(1, "FAILED"), "received_at": datetime(2024, 1, 22)}
    polls_df = make_df(
        spark, "run_polls", make_poll(2, "CANCELLED"), make_poll(3, None), late_poll
    )
    first_week = date(2024, 1, 15)
    second_week = date(2024, 1, 22)
    assert RunStatusTable(spark, str(tmp_path)).catch_up(
        polls_df, before=second_week
    ) == [first_week]
    status_table = RunStatusTable(spark, str(tmp_path))
    assert status_table.catch_up(polls_df) == [first_week, second_week]
    status_table.merge(polls_df, first_week)
    assert (status_table.catch_up(polls_df), status_table.merged_through()) == (
        [second_week],
        second_week,
    )
    assert_rows(
        status_table.read(),
        [("app", "run", "FAILED", timestamp_at(10), "CANCELLED", 3, None, second_week)],
    )


def test_run_status_picks_up_new_polls_in_already_merged_week(spark, tmp_path):
    polls = [make_poll(0), make_poll(2, "CANCELLED"), make_poll(1, "FAILED")]
    for poll_count in (1, 2, 3):
        RunStatusTable(spark, str(tmp_path)).catch_up(
            make_df(spark, "run_polls", *polls[:poll_count])
        )
    expected = [
        (
            "app",
            "run",
            "FAILED",
            timestamp_at(10),
            "FAILED",
            2,
            "CANCELLED",
            BASE_TIME.date(),
        )
    ]
    assert_rows(RunStatusTable(spark, str(tmp_path)).read(), expected)


def test_backfill_does_not_mark_latest_or_future_days_complete(spark, table):
    def run_backfill(*timestamps):
        backfill(
            make_df(spark, "events", *[{"ts": ts} for ts in timestamps]),
            "ts",
            samples.events_by_type,
            table,
        )
        return sorted(
            row.schedule_time.day for row in spark.table(f"{table}_completed").collect()
        )

    assert run_backfill(timestamp_at(-86_400), timestamp_at(0)) == [15]
    assert run_backfill(
        timestamp_at(-86_400),
        timestamp_at(0),
        timestamp_at(1),
        datetime(2999, 1, 1),
        datetime(2999, 1, 2),
    ) == [15, 16]
    assert_rows(
        spark.table(table).select(F.day("schedule_time"), "event_count"),
        [(15, 1), (16, 2), (2, 1), (3, 1)],
    )


def test_scheduled_loads_prune_source_partitions(spark, table, tmp_path):
    events_df = make_df(
        spark,
        "events",
        *[{"event_id": day, "ts": datetime(2024, 1, day, 20)} for day in range(10, 16)],
    )
    dated_df = events_df.withColumn("dt", F.col("ts").cast("date"))
    dated_df.write.partitionBy("dt").parquet(f"{tmp_path}/events")

    def read_source():
        return spark.read.schema(dated_df.schema).parquet(f"{tmp_path}/events")

    def run_backfill(end_day):
        return backfill(
            read_source(),
            "ts",
            samples.events_by_type,
            table,
            1,
            date(2024, 1, end_day),
            "dt",
        )

    run_backfill(13)
    # Corrupt the partitions that should be pruned, so any attempt to read them fails.
    for file in (tmp_path / "events").glob("dt=2024-01-1[0125]/*.parquet"):
        file.write_bytes(b"not Parquet")
    assert run_backfill(15) == [date(2024, 1, 14), date(2024, 1, 15)]
    params = {"scheduleTime": "20240115000000", "offsetHour": "48"}
    assert_rows(
        load_window(read_source(), "ts", f"{table}_window", params, "dt").select(
            "event_id"
        ),
        [(13,), (14,)],
    )


def test_failed_overwrite_preserves_existing_table_and_directory(
    spark, table, tmp_path
):
    valid_df, failing_df = (
        spark.range(3).selectExpr(f"6 div (id + {offset}) AS value", "id AS day")
        for offset in (1, 0)
    )
    writers = [
        lambda df: write_table(df, table, "replace", ["day"]),
        lambda df: publish(df, str(tmp_path), replace=True),
    ]
    for write in writers:
        write(valid_df)
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write(failing_df)
    assert_rows(spark.table(table), valid_df.collect())
    assert_rows(spark.read.parquet(str(tmp_path)), valid_df.collect())
    write_table(spark.table(table).filter("day > 0"), table, "replace", ["day"])
    assert_rows(spark.table(table), [(3, 1), (2, 2)])
    assert [
        entry.name
        for entry in spark.catalog.listTables(table.split(".")[0])
        if not entry.isTemporary
    ] == ["target"]


@pytest.mark.parametrize(
    "name",
    [
        "run_outcomes",
        "task_rollup",
        "read_driver_logs",
        "failure_diagnostics",
        "prepare_job_requests",
    ],
)
def test_plan_overwrites_output_only_when_replace_is_set(
    spark, awkward_dir, empty_dir, tmp_path, name
):
    plan = all_plans()[name]
    assert plan(spark, awkward_dir, folder=str(tmp_path)).count() > 0
    with pytest.raises(FileExistsError):
        plan(spark, empty_dir, folder=str(tmp_path))
    assert plan(spark, empty_dir, folder=str(tmp_path), replace=True).count() == 0


def test_repeated_ingestion_adds_only_new_requests(spark, awkward_dir, tmp_path):
    audits_df = read_table(spark, awkward_dir, "job_requests")
    request_table = RequestTable(spark, str(tmp_path / "requests"))
    for batch_df in (audits_df.filter("audit_id < 40"), audits_df, audits_df):
        request_table.ingest(batch_df)
    assert_rows(
        request_table.accepted(),
        query(awkward_dir, "FROM {{ingest_job_requests}} WHERE verdict = 'ok'"),
    )
    verdicts_sql = "SELECT DISTINCT audit_id, verdict, payload FROM {{ingest_job_requests}} NATURAL JOIN job_requests"
    quarantined_df = request_table.quarantined().select(
        "audit_id", "verdict", "payload"
    )
    assert_rows(
        quarantined_df, query(awkward_dir, f"{verdicts_sql} WHERE verdict <> 'ok'")
    )


def test_prepared_requests_are_valid_payloads(spark, awkward_dir, tmp_path):
    prepared_df = prepare_requests(
        *read_tables(spark, awkward_dir, "app_requests", "applications"), str(tmp_path)
    )
    payloads_df = spark.read.text(str(tmp_path / "ready")).selectExpr(
        "hash(value) AS audit_id", "value AS payload"
    )
    payload_columns = prepared_df.drop("request_id", "verdict").columns
    ready_rows = (
        prepared_df.filter("verdict = 'ready'").select(payload_columns).collect()
    )
    assert ready_rows
    assert_rows(
        parse_payloads(payloads_df).filter("verdict = 'ok'").select(payload_columns),
        ready_rows,
    )


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("runledger.sources.batch_tables.MERGE_EVERY", 2)
    keyed_table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])

    def upsert(batch_id, *rows):
        keyed_table.upsert(
            spark.createDataFrame(rows, "key string, value int"),
            batch_id,
            keep=F.col("value") > 0,
        )

    assert (keyed_table.read().count(), keyed_table.last_batch()) == (0, None)
    upsert(0, ("a", 1), ("b", 1), (None, 1))
    upsert(1, ("a", 9), ("lost", 9))
    upsert(1, ("a", 2))
    upsert(2, ("b", None), (None, 3))
    upsert(10, ("c", 4))
    assert_rows(keyed_table.read(), [("a", 2), (None, 3), ("c", 4)])
    assert_rows(keyed_table.read(before=2), [("a", 2), ("b", 1), (None, 1)])
    part_dirs = sorted(
        {file.split("/")[-2] for file in keyed_table.read().inputFiles()}
    )
    assert part_dirs[:2] == ["batch-10.1", "batch-2.1"] and [
        part_dir[:6] for part_dir in part_dirs[2:]
    ] == ["merged"]
    assert keyed_table.last_batch() == 10
    with pytest.raises(ValueError, match="already at batch 10"):
        upsert(3, ("a", 5))


def test_batch_table_compacts_in_tiers_and_deletes_only_its_own_stale_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("runledger.sources.batch_tables.MERGE_EVERY", 3)
    monkeypatch.setattr("runledger.sources.batch_tables.KEEP_BATCHES", 2)
    previous_table, current_table = (
        BatchTable(spark, str(tmp_path), "id bigint", lambda df: df) for _ in range(2)
    )
    previous_table.write(spark.range(1), 990)
    for i in range(1, 30):
        current_table.write(spark.range(i, i + 1), 990 + i)
    assert_rows(current_table.read(), [(i,) for i in range(30)])
    assert len({file.split("/")[-2] for file in current_table.read().inputFiles()}) == 4
    assert current_table.unused() == [f"{tmp_path}/0/batch-990.1"]


def test_scoped_replace_deletes_unmatched_rows_only_within_scope(spark, tmp_path):
    schema = "run string, seq int, value int"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["run", "seq"])
    keyed_table.upsert(
        spark.createDataFrame([("a", 1, 1), ("a", 2, 1), ("b", 1, 1)], schema), 0
    )
    keyed_table.replace(
        keyed_table.read().filter("run = 'a'"),
        spark.createDataFrame([("a", 2, 2), ("a", 3, 2)], schema),
        1,
    )
    assert_rows(keyed_table.read(), [("a", 2, 2), ("a", 3, 2), ("b", 1, 1)])


def test_small_upsert_does_not_shuffle_large_table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    keyed_table.upsert(
        spark.range(50_000).selectExpr("nullif(id, 0) AS key", "1 AS value"), 0
    )
    keyed_table.upsert(
        spark.sql("VALUES (NULL, 5), (1, 7), (2, 0) AS t(key, value)"),
        1,
        keep=F.col("value") > 0,
    )
    assert keyed_table.read().agg(F.count("*"), F.sum("value")).first() == (
        49_999,
        49_997 + 5 + 7,
    )
    assert (
        "LeftAnti" in get_physical_plan(keyed_table.read())
        and get_physical_plan(keyed_table.read()).count("hashpartitioning") == 1
    )
