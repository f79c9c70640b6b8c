"""Tests for the core business rules, using small inputs and hand-written expected results."""

import pytest
from pyspark.sql import functions as F

from runledger.functions.settings import (
    DEFAULT_SETTINGS,
    parse_assignments,
    get_setting,
    settings_map,
)
from runledger.operators import (
    concurrency,
    log_content,
    outcomes,
    requests,
    storage,
    tasks,
)
from tests.compare import assert_rows
from tests.rows import BASE_TIME, timestamp_at, make_df, make_poll


def test_first_terminal_poll_determines_outcome(spark):
    states_by_run = {
        "ended": ["RUNNING", "CANCELLING", "CANCELLED"],
        "open": ["PENDING", None, "success", "FAILED "],
    }
    polls = [
        make_poll(seq, state, -seq, run_id)
        for run_id, states in states_by_run.items()
        for seq, state in enumerate(states)
    ]
    expected = [
        ("app", "ended", "CANCELLING", timestamp_at(-1), False, 2),
        ("app", "open", None, None, False, 4),
    ]
    assert_rows(
        outcomes.run_outcomes(make_df(spark, "run_polls", *polls, *polls)), expected
    )


def test_task_rollup_lists_all_unsuccessful_steps(spark):
    task_rows = [
        {"task_id": task_id, "step_labels": ["SQL task", "Script task"]}
        for task_id in (1, 2)
    ]
    steps = {"failed": (1, 0), "cancelled": (2, 0), "retried": (2, 0), "second": (2, 1)}
    runs = [
        {"job_run_id": run_id, "task_id": task_id, "step_no": step_no}
        for run_id, (task_id, step_no) in steps.items()
    ]
    terminal_states = {
        "failed": "FAILED",
        "cancelled": "CANCELLED",
        "retried": "SUCCESS",
        "second": "SUCCESS",
    }
    polls_df = make_df(
        spark,
        "run_polls",
        *[make_poll(0, state, run=run_id) for run_id, state in terminal_states.items()],
    )
    rollup_df = tasks.task_rollup(
        make_df(spark, "task_runs", *task_rows),
        make_df(spark, "job_runs", *runs),
        outcomes.finished_runs(polls_df),
    )
    assert_rows(rollup_df, [(1, False, "SQL task, Script task", 1), (2, True, None, 0)])


def test_defaults_to_first_spark_application_even_if_stopped(spark):
    listing = [
        ("Hive", "STARTED"),
        ("SPARK", "STARTED"),
        ("Spark", "STOPPED"),
        ("Spark", "STARTED"),
    ]
    applications = [
        {
            "id": f"app-{position}",
            "scope": "here",
            "list_pos": position,
            "type": app_type,
            "state": state,
        }
        for position, (app_type, state) in enumerate(listing)
    ]
    request_args = [("here", ""), ("here", " "), ("elsewhere", None)]
    request_rows = [
        {"request_id": i, "scope": scope, "application_id": application_id}
        for i, (scope, application_id) in enumerate(request_args)
    ]
    resolved_df = requests.resolve_application(
        make_df(spark, "app_requests", *request_rows),
        make_df(spark, "applications", *applications),
    )
    assert_rows(
        resolved_df.select("request_id", "application_id"),
        [(0, "app-2"), (1, " "), (2, None)],
    )


@pytest.mark.parametrize(
    ("spark_conf", "expected"),
    [
        (None, DEFAULT_SETTINGS),
        ("", {}),
        ("--conf k=1 --conf k=-Dx=y --conf forced=mine", {"k": "-Dx=y"}),
        (
            '--conf "k=a b"c --jars "" --files x,y',
            {"k": "a bc", "spark.jars": "", "spark.files": "x,y"},
        ),
        ("--conf --conf k=1 --conf =2 --conf k --conf", {}),
        ('--conf k="never closed --jars x', {"k": "never closed --jars x"}),
    ],
)
def test_submit_parameters(spark, spark_conf, expected):
    assignments = parse_assignments(
        F.lit(spark_conf).cast("string"), forced={"forced": "ours"}
    )
    actual = (
        spark.range(1)
        .select(settings_map(assignments), get_setting(assignments, "k"))
        .first()
    )
    assert actual == ({**expected, "forced": "ours"}, expected.get("k"))


def test_uris_are_split_and_joined_without_normalization(spark):
    cases = [
        ("s3://b/x/y/", "b", "x/y/"),
        ("s3://b", "b", ""),
        ("s3://b/a b?c#d", "b", "a b?c#d"),
        ("b", None, None),
    ]
    assert_rows(
        storage.split_uri(
            spark.createDataFrame([row[:1] for row in cases], "uri string")
        ),
        cases,
    )
    runs_df = make_df(
        spark,
        "job_runs",
        {"kind": "file", "script_prefix": "s3://c/jobs", "filename": "a.py"},
    )
    assert_rows(
        storage.artifact_paths(runs_df), [("app", "run", "s3://c/jobsa.py", None, None)]
    )


def test_adjacent_runs_do_not_overlap(spark):
    intervals = {"first": (0, 100), "next": (100, 5000), "inside": (4000, 4010)}
    runs = [
        {"job_run_id": run_id, "submitted_at": timestamp_at(start)}
        for run_id, (start, _) in intervals.items()
    ]
    polls = [
        make_poll(0, "SUCCESS", end, run_id) for run_id, (_, end) in intervals.items()
    ]
    finished_df = outcomes.with_outcomes(
        make_df(spark, "job_runs", *runs), make_df(spark, "run_polls", *polls)
    )
    assert_rows(
        concurrency.overlapping_runs(finished_df),
        [("app", "inside", "job", 1, timestamp_at(5000))],
    )
    assert_rows(
        concurrency.peak_concurrency(finished_df),
        [("app", BASE_TIME.date(), 2, timestamp_at(4000), 5000.0)],
    )


def test_stack_trace_is_grouped_with_preceding_log_line(spark):
    content = (
        "starting\n24/01/15 12:00:00 ERROR Job: giving up\na.BadError: x\n\tat a.b\n"
    )
    records_df = log_content.log_records(
        make_df(spark, "driver_logs", {"content": content})
    )
    expected = [
        ("app", "run", 1, 1, None, None, None, "starting"),
        (
            "app",
            "run",
            2,
            3,
            BASE_TIME,
            "ERROR",
            "Job",
            "giving up\na.BadError: x\n\tat a.b",
        ),
    ]
    assert_rows(records_df, expected)
