"""Tests for running SQL, scripts and programs as jobs and tasks."""

import time
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from runledger import samples
from runledger.functions.registry import SqlFunction, register_functions
from runledger.functions.sql_text import split_statements
from runledger.jobs.runner import Runner, run_task
from runledger.jobs.sql import run_parameterized_sql, run_sql_query, run_sql_script
from runledger.operators.relational import limit, literal_select, preview, project
from runledger.plans import sql_usage, tasks
from runledger.sources.catalog import register_tables, table_scan
from runledger.workspace import create_scratch_database
from tests.compare import assert_rows, query


def test_literal_select_runs_without_table(spark, capsys):
    run = Runner(spark).sql("greeting", "SELECT 'Hello, Spark SQL!' AS greeting")
    assert (run.status, run.exit_code) == ("SUCCESS", 0)
    assert (
        run.rows.collect()
        == literal_select(spark, greeting="Hello, Spark SQL!").collect()
    )
    assert "|Hello, Spark SQL!|" in capsys.readouterr().out


def test_statement_is_passed_to_spark_unchanged(spark):
    statement = "SELECT \"a\"\n  , r'\\d' -- {braces}\n, 'x\\\\y', '${unset}', get_json_object('{\"k\": 1}', '$.k')"
    assert_rows(
        run_sql_query(spark, statement), [("a", "\\d", "x\\y", "${unset}", "1")]
    )


def test_job_prints_first_twenty_rows_in_order(spark, capsys):
    run = Runner(spark).sql("numbers", "SELECT id FROM range(1000) ORDER BY id DESC")
    printed_cells = [
        line.strip("| ")
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert printed_cells == ["id", *map(str, range(999, 979, -1))]
    assert run.rows.count() == 1000


@pytest.mark.parametrize(
    ("statement", "error"),
    [
        ("SELECT * FROM absent", "TABLE_OR_VIEW_NOT_FOUND"),
        ("SELECT 1 / (id - 99) FROM range(100)", "DIVIDE_BY_ZERO"),
    ],
)
def test_failing_statement_reports_error(spark, capsys, statement, error):
    run = Runner(spark).sql("broken", statement)
    assert (run.status, run.exit_code) == ("FAILED", 1)
    assert error in capsys.readouterr().err
    with pytest.raises(Exception, match=error):
        run.rows_or_raise()


def test_cancelled_job_has_cancelled_status_and_nonzero_exit_code(spark):
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            Runner(spark).sql,
            "endless",
            "SELECT max(hash(id)) FROM range(1000000000000)",
        )
        while not future.done():
            spark.sparkContext.cancelAllJobs()
            time.sleep(0.2)
    assert (future.result().status, future.result().exit_code) == ("CANCELLED", 1)


@pytest.mark.parametrize(
    "value", ["x' OR '1'='1", "back\\", "\\' --", "${spark.app.name}", ":other", "a\nb"]
)
def test_parameter_binding_prevents_sql_injection(spark, value):
    assert_rows(
        run_parameterized_sql(spark, "SELECT :value", {"value": value}), [(value,)]
    )


@pytest.mark.parametrize("params", [{}, {"other": "1"}])
def test_missing_parameter_raises(spark, params):
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run_parameterized_sql(spark, "SELECT :value", params)


def test_settings_are_scoped_to_script(spark):
    script = "SET my.word=hello; -- not the end;\nSELECT '${my.word};' /* nor; this */ AS `a;b`;;\n-- end"
    run = Runner(spark).script(
        "settings", script, create_scratch_database(spark, "test")
    )
    assert_rows(run.rows_or_raise(), [("hello;",)])
    assert spark.conf.get("my.word", None) is None
    assert spark.catalog.currentDatabase() == "default"


def test_script_stops_at_first_error_without_rollback(spark):
    database = create_scratch_database(spark, "test")
    script = "CREATE TABLE one USING parquet AS SELECT 1 AS a; SELECT 1 / id FROM range(2); CREATE TABLE two (a INT)"
    assert Runner(spark).script("halfway", script, database).status == "FAILED"
    assert [
        spark.catalog.tableExists(f"{database}.{name}") for name in ("one", "two")
    ] == [True, False]
    with pytest.raises(ValueError, match="no statement"):
        run_sql_script(spark, " ; -- nothing")


def test_script_runs_on_empty_database_and_is_idempotent(spark, tiny_dir, empty_dir):
    database = create_scratch_database(spark, "test")
    first_run_rows = tasks.sql_script_task(spark, tiny_dir, database).collect()
    table_dfs = [
        spark.table(f"{database}.{table.name}")
        for table in spark.catalog.listTables(database)
        if table.database
    ]
    assert len(table_dfs) == 2 and all(
        ".zstd." in file for df in table_dfs for file in df.inputFiles()
    )
    assert_rows(tasks.sql_script_task(spark, tiny_dir, database), first_run_rows)
    assert tasks.sql_script_task(spark, empty_dir, database).collect() == []


def test_remote_script_can_call_stop_without_affecting_shared_session(
    spark, tmp_path, capsys
):
    (tmp_path / "nightly_job.py").write_text(
        "from pyspark.sql import SparkSession\n"
        "spark = SparkSession.builder.appName('own').config('spark.executor.memory', '9g').getOrCreate()\n"
        "spark.conf.set('my.word', 'left behind')\n"
        "print(spark.range(3).count(), spark.conf.get('given.word'))\n"
        "spark.stop()\n"
        "spark.sparkContext.stop()\n"
    )
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.code.link./jobs", tmp_path.as_uri()
    )
    runner = Runner(spark)
    original_conf = spark.conf.getAll
    prefix = "viewfs://code/jobs/nightly_"
    steps = {
        "script": lambda: runner.file(
            "one", "job.py", script_prefix=prefix, parameters="--conf given.word=hello"
        ),
        "next": lambda: runner.sql("two", "SELECT count(*) FROM range(5)"),
    }
    assert run_task(steps).success and "3 hello" in capsys.readouterr().out
    assert runner.file("three", "absent.py", script_prefix=prefix).status == "FAILED"
    assert spark.conf.getAll == original_conf


def test_submit_parameters_are_scoped_to_job_even_on_failure(spark):
    runner = Runner(spark, show_rows=0)
    original_conf = spark.conf.getAll
    parameters = "--conf spark.executor.cores=8 --conf spark.sql.warehouse.dir=x --conf spark.sql.session.timeZone=UTC"
    assert_rows(
        runner.sql("own", "SELECT current_timezone()", parameters).rows_or_raise(),
        [("UTC",)],
    )
    assert (
        runner.script(
            "broken", "SET other=1; SELECT nothing", parameters=parameters
        ).status
        == "FAILED"
    )
    assert (
        runner.sql(
            "bad value",
            "SELECT 1",
            "--conf a=b --conf spark.sql.session.timeZone=nowhere",
        ).exit_code
        == 1
    )
    assert spark.conf.getAll == original_conf


def test_statement_splitting_is_consistent_for_execution_and_analysis(awkward_dir):
    scripts = query(
        awkward_dir,
        "SELECT any_value(sql_text), list(statement ORDER BY statement_no) FILTER (statement IS NOT NULL) "
        "FROM {{shared/runs}} LEFT JOIN {{split_sql_statements}} USING (application_id, job_run_id) "
        "WHERE sql_text IS NOT NULL GROUP BY application_id, job_run_id",
    )
    assert [split_statements(script) for script, _ in scripts] == [
        statements or [] for _, statements in scripts
    ]


def test_task_skips_remaining_steps_after_failure(spark):
    def run_two_step_task(first_sql, second_sql):
        runner = Runner(spark, show_rows=0)
        return run_task(
            {
                "SQL task": lambda: runner.sql("a", first_sql),
                "Script task": lambda: runner.sql("b", second_sql),
            }
        )

    valid_sql = "SELECT 1"
    invalid_sql = "SELECT nothing"
    assert (
        run_two_step_task(valid_sql, valid_sql).success,
        run_two_step_task(valid_sql, valid_sql).exit_code,
    ) == (True, 0)
    assert run_two_step_task(valid_sql, invalid_sql).failed_steps == ["Script task"]
    failed_task = run_two_step_task(invalid_sql, valid_sql)
    assert (failed_task.steps["Script task"], failed_task.exit_code) == (None, 1)
    assert failed_task.summary.endswith("SQL task, Script task")


def test_word_count_overwrites_previous_output(spark, tmp_path):
    input_dir = tmp_path / "texts"
    output_dir = str(tmp_path / "counts")
    input_dir.mkdir()
    for text in ("earlier words", "A a\ta,\r\n\n a\x0bno\u00a0break\x0c"):
        (input_dir / "one.txt").write_text(text, encoding="utf-8")
        assert (
            Runner(spark)
            .text_program("words", samples.count_words, str(input_dir), output_dir)
            .exit_code
            == 0
        )
    assert_rows(
        spark.read.parquet(output_dir),
        [("A", 1), ("a", 2), ("a,", 1), ("no\u00a0break", 1)],
    )
    assert (
        Runner(spark)
        .text_program(
            "words", samples.count_words, str(tmp_path / "absent"), output_dir
        )
        .exit_code
        == 1
    )


def test_output_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    run = Runner(spark).text_program(
        "words", samples.count_words, __file__, str(tmp_path)
    )
    assert isinstance(run.error, FileExistsError)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_submitted_sql_can_call_all_registered_udf_types(spark):
    @F.pandas_udf("long")
    def value_range(values: pd.Series) -> int:
        return values.max() - values.min()

    @F.udtf(returnType="copy: long")
    class DuplicateRows:
        def eval(self, value):
            yield from [(value,), (value,)]

    sql_udf = SqlFunction("x LONG", "LONG", "10 * x")
    python_udf = F.udf(lambda value: value + 1, "long")
    register_functions(
        spark,
        {
            "tenfold": sql_udf,
            "plus_one": python_udf,
            "value_range": value_range,
            "twice": DuplicateRows,
        },
    )
    statement = "SELECT value_range(n) FROM (SELECT plus_one(tenfold(copy)) AS n FROM range(3), LATERAL twice(id))"
    assert_rows(run_sql_query(spark, statement), [(20,)])


def test_sql_fingerprints_accepts_custom_function(spark, tiny_dir):
    custom_fingerprint = SqlFunction(
        "text STRING", "STRING", "IF(text IS NULL, 'none', 'some')"
    )
    fingerprints_df = sql_usage.sql_fingerprints(
        spark, tiny_dir, custom_fingerprint
    ).select("fingerprint", "runs")
    assert_rows(
        fingerprints_df,
        query(tiny_dir, "SELECT 'some', count(sql_text) FROM {{shared/runs}}"),
    )


def test_unknown_tables_and_columns_raise(spark, tiny_dir):
    assert {"region", "job_runs"} <= set(register_tables(spark, tiny_dir))
    assert limit(table_scan(spark, "region")).count() == 5
    with pytest.raises(AnalysisException):
        table_scan(spark, "absent")
    with pytest.raises(AnalysisException):
        project(table_scan(spark, "region"), ["absent"])


def test_preview_cells_match_show_output(spark, capsys):
    df = spark.createDataFrame(
        enumerate(["x" * 20, "x" * 21, None, "", "a\tb\r\n" * 3]), "n int, text string"
    )
    df.orderBy("n").show()
    printed_cells = [
        line.split("|")[2].strip() for line in capsys.readouterr().out.splitlines()[3:8]
    ]
    expected = [(n + 1, str(n), cell) for n, cell in enumerate(printed_cells)]
    assert_rows(preview(df.repartition(3), order_by=["n"]), expected)
