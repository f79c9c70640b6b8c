"""Boundary tests for the complex reports, using small inputs and hand-written expected results."""

import pytest

from runledger.plans import all_plans
from tests.awkward import write_tables
from tests.compare import assert_rows
from tests.rows import BASE_TIME, timestamp_at, make_poll, make_row

HOUR = 3600
MICROSECOND = 0.000001


@pytest.fixture
def report(spark, tmp_path):
    def run_plan(name, **tables):
        rows_by_table = {
            table: [make_row(table, **values) for values in records]
            for table, records in tables.items()
        }
        return all_plans()[name](spark, write_tables(tmp_path, rows_by_table))

    return run_plan


def make_history_tables(*runs):
    """Build job_runs and run_polls records from (run ID, submit second, last state, poll second[, extra columns])."""
    return {
        "job_runs": [
            {
                "job_run_id": run_id,
                "submitted_at": timestamp_at(start),
                **dict(*extra_columns),
            }
            for run_id, start, _, _, *extra_columns in runs
        ],
        "run_polls": [
            make_poll(0, state, end, run_id) for run_id, _, state, end, *_ in runs
        ],
    }


def test_failure_streaks_ignore_cancelled_and_unfinished_runs(report):
    states = [
        "FAILED",
        "CANCELLED",
        "RUNNING",
        "FAILED",
        "SUCCESS",
        "SUCCESS",
        "FAILED",
    ]
    runs = [
        (str(i), 100 * (i // 2), state, 1000 - 10.5 * i)
        for i, state in enumerate(states)
    ]
    expected = [
        ("job", 1, 2, timestamp_at(1000), timestamp_at(958), -42.0),
        ("job", 2, 1, timestamp_at(937), None, None),
    ]
    assert_rows(report("failure_streaks", **make_history_tables(*runs)), expected)


def test_coverage_gaps_merge_adjacent_windows_and_count_only_nonempty_overlaps(report):
    windows = [
        (1, 1, "SUCCESS"),
        (2, 1, "FAILED"),
        (3, 1, "FAILED"),
        (4, 1, "SUCCESS"),
        (6, 1, "SUCCESS"),
    ]
    windows += [(9, 0, "FAILED"), (2, -1, "SUCCESS")]
    tasks = [
        {
            "task_id": task_id,
            "step_labels": ["a"],
            "schedule_time": timestamp_at(end * HOUR),
            "offset_hour": hours,
        }
        for task_id, (end, hours, _) in enumerate(windows)
    ]
    runs = [
        (str(task_id), 0, state, 0, {"task_id": task_id, "step_no": 0})
        for task_id, (*_, state) in enumerate(windows)
    ]
    expected = [
        ("flow", "task", timestamp_at(HOUR), timestamp_at(3 * HOUR), 2),
        ("flow", "task", timestamp_at(4 * HOUR), timestamp_at(5 * HOUR), 0),
    ]
    assert_rows(
        report("schedule_coverage_gaps", task_runs=tasks, **make_history_tables(*runs)),
        expected,
    )


def test_window_start_is_inclusive_and_end_is_exclusive(report):
    tasks = [
        {"task_id": task_id, "schedule_time": BASE_TIME, "offset_hour": hours}
        for task_id, hours in enumerate([1, 0, -1, None])
    ]
    event_specs = [
        (-HOUR - MICROSECOND, "error"),
        (-HOUR, "error"),
        (-HOUR, "error"),
        (-MICROSECOND, "Error"),
        (0, "error"),
    ]
    events = [
        {"ts": None},
        *(
            {"ts": timestamp_at(second), "event_type": event_type}
            for second, event_type in event_specs
        ),
    ]
    expected = [
        (0, timestamp_at(-HOUR), 3, 2, timestamp_at(-MICROSECOND)),
        (1, BASE_TIME, 0, 0, None),
        (2, timestamp_at(HOUR), 0, 0, None),
    ]
    assert_rows(
        report("schedule_window_volumes", task_runs=tasks, events=events), expected
    )


def test_state_spans_ignore_blank_and_missing_polls_and_end_at_terminal_state(report):
    states = {
        0: "PENDING",
        1: "RUNNING",
        2: None,
        3: "",
        70_000: "RUNNING",
        70_001: "FAILED",
        70_002: "FAILED",
    }
    expected = [
        ("app", "run", 1, "PENDING", 1, timestamp_at(0), timestamp_at(10), 10.0),
        (
            "app",
            "run",
            2,
            "RUNNING",
            2,
            timestamp_at(10),
            timestamp_at(700_010),
            700_000.0,
        ),
        ("app", "run", 3, "FAILED", 1, timestamp_at(700_010), None, None),
    ]
    assert_rows(
        report(
            "run_state_spans",
            run_polls=[make_poll(*poll_args) for poll_args in states.items()] * 2,
        ),
        expected,
    )


def test_feed_quality_compares_across_midnight_and_attributes_to_later_poll_date(
    report,
):
    def with_receive_delay(poll, delay_seconds):
        return {
            **poll,
            "received_at": poll["polled_at"]
            + (timestamp_at(delay_seconds) - BASE_TIME),
        }

    first_poll = with_receive_delay(make_poll(0, "", 43_199), 600)
    polls = [
        first_poll,
        first_poll,
        make_poll(4, None, 43_210),
        with_receive_delay(make_poll(5, "RUNNING", 43_200), 600 + MICROSECOND),
    ]
    expected = [
        ("app", BASE_TIME.date(), 2, 1, 1, 0, 0, 0, 0),
        ("app", timestamp_at(43_200).date(), 2, 2, 1, 1, 3, 1, 1),
    ]
    assert_rows(report("poll_feed_quality", run_polls=polls), expected)


def test_settings_drift_compares_exact_strings_with_previous_run(report):
    confs = {
        "a": "--conf m=16g --conf gone=1",
        "b": "--conf m=16g --conf m=16G --conf new=",
        "c": "--conf m=16G",
    }
    expected = [
        ("app", "b", "m", "job", "16g", "16G", "changed"),
        ("app", "b", "gone", "job", "1", None, "removed"),
        ("app", "b", "new", "job", None, "", "added"),
        ("app", "c", "new", "job", "", None, "removed"),
    ]
    runs = [
        {"job_run_id": run_id, "spark_conf": conf} for run_id, conf in confs.items()
    ]
    assert_rows(
        report(
            "settings_drift", job_runs=[*runs, {"job_run_id": "d", "job_name": "Job"}]
        ),
        expected,
    )


def test_duration_regression_requires_five_prior_runs_and_more_than_twice_their_mean(
    report,
):
    durations = [10, 10, 10, 10, 10, 20, 23.5]
    runs = [
        (str(i), HOUR * i, "SUCCESS", HOUR * i + seconds)
        for i, seconds in enumerate(durations)
    ]
    expected = [
        ("app", "5", "job", 20.0, 10.0, 10.0, False),
        ("app", "6", "job", 23.5, 20.0, 70 / 6, True),
    ]
    assert_rows(
        report(
            "duration_regressions",
            **make_history_tables(*runs, ("failed", 1, "FAILED", 999)),
        ),
        expected,
    )


def test_parses_fixed_width_cells_from_first_printed_table_only(report):
    border = "+----+---+"
    lines = [
        "hello",
        border,
        "|name|  n|",
        border,
        "| é|b|1  |",
        "too short",
        "|NULL|   |",
        border,
        "|late|  9|",
    ]
    logs = [
        {"log_type": log_type, "content": "\n".join(lines)}
        for log_type in ("stdout", "stderr")
    ]
    logs.append(
        {
            "job_run_id": "other",
            "log_type": "stdout",
            "content": "\n".join(["+-+", *lines]),
        }
    )
    cells = [
        (1, 1, "name", "é|b"),
        (1, 2, "n", "1  "),
        (2, 1, "name", None),
        (2, 2, "n", ""),
    ]
    assert_rows(
        report("printed_result_cells", driver_logs=logs),
        [("app", "run", *cell) for cell in cells],
    )


def test_property_version_modified_exactly_at_submit_time_is_effective(report):
    runs = [
        {
            "spark_conf": "--files a.properties,a.properties,new.properties,unknown.properties,b.txt"
        }
    ]
    versions = [
        {"uri": "a.properties", "modified_at": timestamp_at(second)}
        for second in (-HOUR, 0, MICROSECOND, HOUR)
    ]
    versions.append({"uri": "new.properties", "modified_at": timestamp_at(HOUR)})
    expected_versions = [
        ("a.properties", BASE_TIME, timestamp_at(MICROSECOND)),
        ("new.properties", None, timestamp_at(HOUR)),
        ("unknown.properties", None, None),
    ]
    expected = [("app", "run", *version) for version in expected_versions]
    assert_rows(
        report("property_version_at_submit", job_runs=runs, property_files=versions),
        expected,
    )


def test_downstream_tables_use_shortest_path_and_detect_cycles(report):
    edges = ["ab", "bc", "cb", "cd", "ac", "dd"]
    runs = [
        {
            "job_run_id": edge,
            "sql_text": f"INSERT INTO T.{edge[1]} SELECT * FROM t.{edge[0]}",
        }
        for edge in edges
    ]
    hops = {"ab": 1, "ac": 1, "ad": 2, "bc": 1, "bd": 2, "cb": 1, "cd": 1}
    expected = [
        (f"t.{pair[0]}", f"t.{pair[1]}", count, pair in ("bc", "cb"))
        for pair, count in hops.items()
    ]
    assert_rows(report("downstream_tables", job_runs=runs), expected)


def test_step_submitted_exactly_when_predecessor_succeeds_is_not_premature(report):
    steps = [
        (0, 0, "SUCCESS", 10),
        (1, 10, "SUCCESS", 20),
        (2, 19, "FAILED", 30),
        (3, 40, None, 40),
        (5, 50, None, 50),
    ]
    runs = [
        (str(step_no), *run_fields, {"task_id": 1, "step_no": step_no})
        for step_no, *run_fields in steps
    ]
    expected = [
        ("app", "2", 1, 2, timestamp_at(19), timestamp_at(20), "succeeded_later"),
        ("app", "3", 1, 3, timestamp_at(40), None, "never_succeeded"),
        ("app", "5", 1, 5, timestamp_at(50), None, "never_submitted"),
    ]
    assert_rows(report("premature_steps", **make_history_tables(*runs)), expected)


def test_outcome_conflicts_only_when_last_terminal_poll_differs(report):
    states_by_run = {
        "agrees": ["CANCELLING", "CANCELLED"],
        "returns": ["FAILED", "SUCCESS", "FAILED"],
        "differs": ["CANCELLING", "SUCCESS", "RUNNING"],
    }
    polls = [
        make_poll(seq, state, -seq, run_id)
        for run_id, states in states_by_run.items()
        for seq, state in enumerate(states)
    ]
    expected = [
        ("app", "differs", "CANCELLING", BASE_TIME, "SUCCESS", timestamp_at(-1))
    ]
    assert_rows(report("contradicted_outcomes", run_polls=polls), expected)


def test_staging_hazards_flag_only_line_breaks_and_backslashes_in_sql_runs(report):
    sql_texts = ["a\rb", "a\n\\b", 'SELECT "a"\t', None]
    runs = [
        {"job_run_id": str(i), "sql_text": text, "submitted_at": timestamp_at(i)}
        for i, text in enumerate(sql_texts)
    ]
    runs += [
        runs[0],
        {"job_run_id": "x", "kind": "file", "sql_text": "\\"},
        {"job_name": "safe", "sql_text": "a"},
    ]
    assert_rows(
        report("sql_staging_hazards", job_runs=runs),
        [("job", 3, 2, 1, timestamp_at(1))],
    )


def test_input_is_stale_when_latest_prior_load_has_not_succeeded_by_read_time(report):
    load_columns = {"sql_text": "INSERT INTO d.t SELECT * FROM d.t"}
    read_columns = {"sql_text": "SELECT * FROM D.t"}
    runs = [
        ("good", 0, "SUCCESS", 100, load_columns),
        ("tie 1", 200, "SUCCESS", 400, load_columns),
    ]
    runs += [
        ("tie 2", 200, "FAILED", 300, load_columns),
        ("failed reader", 350, "FAILED", 360, read_columns),
    ]
    runs += [
        (f"at {second}", second, "SUCCESS", 999, read_columns)
        for second in (0, 99, 100, 200, 299, 300, 400)
    ]
    stale_reads = [
        (99, "good", "UNFINISHED", None),
        (299, "tie 2", "UNFINISHED", timestamp_at(100)),
        (300, "tie 2", "FAILED", timestamp_at(100)),
        (400, "tie 2", "FAILED", timestamp_at(400)),
    ]
    expected = [
        ("app", f"at {second}", "d.t", "app", *load) for second, *load in stale_reads
    ]
    assert_rows(report("stale_input_runs", **make_history_tables(*runs)), expected)
