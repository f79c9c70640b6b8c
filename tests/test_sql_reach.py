"""Tests that submitted SQL supports each kind of relational operation on registered tables and matches DuckDB."""

import pytest

from runledger.jobs.sql import run_sql_query
from runledger.sources.catalog import register_tables
from tests.compare import assert_rows, query

STATEMENTS = {
    "predicates": """
        SELECT job_run_id, CASE WHEN kind IN ('sql') THEN 1 ELSE 0 END FROM job_runs
        WHERE job_name LIKE '%-s_' AND step_no BETWEEN 0 AND 1""",
    "outer, semi and anti joins": """
        SELECT t.task_id, r.job_run_id FROM task_runs t
        FULL JOIN job_runs r ON t.task_id = r.task_id
        SEMI JOIN applications a ON a.id = r.application_id
        ANTI JOIN task_runs again ON again.rerun_of = t.task_id""",
    "range join": """
        SELECT t.task_id, r.job_run_id FROM task_runs t JOIN job_runs r
        ON t.task_id = r.task_id AND r.submitted_at BETWEEN t.started_at AND t.started_at + INTERVAL 1 MINUTE""",
    "subqueries": """
        WITH failed AS (SELECT * FROM run_polls WHERE state = 'FAILED')
        SELECT job_run_id, (SELECT max(poll_seq) FROM failed) FROM job_runs r
        WHERE EXISTS (SELECT 1 FROM failed WHERE failed.job_run_id = r.job_run_id)""",
    "grouping sets and distinct counts": """
        SELECT kind, step_no, count(DISTINCT job_name) FROM job_runs GROUP BY ROLLUP (kind, step_no)""",
    "windows": """
        SELECT task_id, rank() OVER w, lag(task_id) OVER w FROM task_runs
        WINDOW w AS (PARTITION BY task_name ORDER BY task_id)""",
    "set operations": """
        (SELECT id FROM applications EXCEPT SELECT application_id FROM job_runs)
        UNION ALL (SELECT application_id FROM job_runs INTERSECT SELECT application_id FROM run_polls)""",
    "scalar and array functions": """
        SELECT substr(task_name, 2, 3), day(started_at), abs(offset_hour), array_contains(step_labels, 'SQL task')
        FROM task_runs""",
}


@pytest.mark.parametrize("kind", STATEMENTS)
def test_query_result_matches_duckdb(spark, tiny_dir, kind):
    register_tables(
        spark, tiny_dir, "applications", "job_runs", "run_polls", "task_runs"
    )
    expected = query(tiny_dir, STATEMENTS[kind])
    assert expected
    assert_rows(run_sql_query(spark, STATEMENTS[kind]), expected)
