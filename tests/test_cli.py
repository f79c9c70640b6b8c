"""Tests for the CLI, run against the active Spark session."""

import gzip

import pytest

from runledger.cli import main
from runledger.workspace import create_scratch_database
from tests.awkward import write_rows
from tests.compare import assert_rows, query
from tests.rows import make_poll, make_row

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_available_plans(capsys):
    assert main(["list"]) == 0
    assert "run_outcomes" in capsys.readouterr().out


def test_sql_registers_tables_and_builtin_functions(tiny_dir, capsys):
    assert (
        main(
            [
                "sql",
                "peek",
                "SELECT sql_fingerprint('A = 1'), count(*) FROM region",
                "--data",
                tiny_dir,
            ]
        )
        == 0
    )
    assert "a = ?" in capsys.readouterr().out
    assert main(["sql", "peek", "SELECT * FROM absent"]) == 1


def test_sql_with_properties_and_scripts(tmp_path, capsys):
    (tmp_path / "job.properties").write_text("word=bound")
    (tmp_path / "job.sql").write_text("SET word=scripted; SELECT '${word}'")
    assert (
        main(
            [
                "sql",
                "one",
                "SELECT :word",
                "--properties",
                str(tmp_path / "job.properties"),
            ]
        )
        == 0
    )
    assert main(["script", "two", str(tmp_path / "job.sql")]) == 0
    output = capsys.readouterr().out
    assert "bound" in output and "scripted" in output


def test_error_beyond_preview_rows_fails_job(tiny_dir, tmp_path):
    statement = "SELECT 1 / (id - 99) FROM range(100)"
    (tmp_path / "job.sql").write_text(statement)
    (tmp_path / "job.py").write_text(
        f"def divide(regions):\n    return regions.sparkSession.sql({statement!r})"
    )
    assert main(["sql", "one", statement]) == 1
    assert main(["script", "two", f"{tmp_path}/job.sql"]) == 1
    assert (
        main(
            [
                "program",
                "three",
                f"{tmp_path}/job.py:divide",
                "region",
                "--data",
                tiny_dir,
            ]
        )
        == 1
    )


def test_logs_prints_report_for_single_run(tmp_path, capsys):
    log_dir = tmp_path / "applications/app/jobs/run/SPARK_DRIVER"
    log_dir.mkdir(parents=True)
    (log_dir / "stderr.gz").write_bytes(gzip.compress(b"it broke"))
    assert main(["logs", "report", f"file:{tmp_path}/", "app", "run"]) == 0
    expected = f"Fetching stderr from file:{log_dir}/stderr.gz\nit broke\nFetching stdout from file:{log_dir}/stdout.gz\n"
    assert capsys.readouterr().out == f"{expected}\n"


@pytest.mark.parametrize("code", [0, 3])
def test_script_file_determines_exit_code(tmp_path, code):
    (tmp_path / "job.py").write_text(
        "import sys\n"
        "from pyspark.sql import SparkSession\n"
        "sys.exit(SparkSession.builder.getOrCreate().range(int(sys.argv[1])).count())\n"
    )
    assert main(["file", "script", str(tmp_path / "job.py"), str(code)]) == min(code, 1)


def test_programs_load_from_files_or_modules(spark, tiny_dir, tmp_path, capsys):
    (tmp_path / "job.py").write_text(
        "def named(regions, name):\n    return regions.where(regions.r_name == name)"
    )
    program_args = ["program", "one", f"{tmp_path}/job.py:named", "region"]
    assert main([*program_args, "--data", tiny_dir, "--param", "name=ASIA"]) == 0
    assert "ASIA" in capsys.readouterr().out
    assert (
        main(
            [
                "text-program",
                "two",
                "runledger.samples:count_words",
                f"{tmp_path}/job.py",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert ("def", 1) in spark.read.parquet(f"{tmp_path}/out").collect()


def test_scheduled_loads(spark, awkward_dir):
    database = create_scratch_database(spark, "test")
    load_args = [
        "load-window",
        "load",
        "events",
        "ts",
        f"{database}.windows",
        "--data",
        awkward_dir,
    ]
    assert main(load_args) == 1
    assert (
        main(
            [
                *load_args,
                "--param",
                "scheduleTime=20240115120000",
                "--param",
                "offsetHour=6",
            ]
        )
        == 0
    )
    assert spark.table(f"{database}.windows").count() == len(
        query(awkward_dir, "FROM {{scheduled_window_load}}")
    )
    assert (
        main(
            [
                "backfill",
                "fill",
                "events",
                "ts",
                f"{database}.days",
                "runledger.samples:events_by_type",
            ]
        )
        == 0
    )
    assert spark.table(f"{database}.days").count() == len(
        query(awkward_dir, "FROM {{schedule_backfill}}")
    )


def test_plan_writes_full_result(spark, tiny_dir, tmp_path):
    assert (
        main(
            [
                "plan",
                "artifact_paths",
                "--data",
                tiny_dir,
                "--output",
                str(tmp_path),
                "--format",
                "orc",
            ]
        )
        == 0
    )
    assert_rows(
        spark.read.orc(str(tmp_path)), query(tiny_dir, "FROM {{artifact_paths}}")
    )


def test_watch_processes_poll_feed(tmp_path, capsys):
    write_rows(
        tmp_path / "feed" / "0.parquet",
        "run_polls",
        [make_row("run_polls", **make_poll(0, "CANCELLING"))],
    )
    assert (
        main(["watch", "run-outcomes", f"{tmp_path}/feed", f"{tmp_path}/monitor"]) == 0
    )
    assert "CANCELLING" in capsys.readouterr().out
    assert main(["watch", "failure-logs", f"{tmp_path}/feed", f"{tmp_path}/other"]) == 1


def test_unused_lists_only_superseded_parts(tiny_dir, tmp_path, capsys):
    def run_plan_and_list_unused():
        assert (
            main(
                [
                    "plan",
                    "incremental_run_status",
                    "--data",
                    tiny_dir,
                    "--param",
                    f"folder={tmp_path}/status",
                ]
            )
            == 0
        )
        capsys.readouterr()
        assert main(["unused", "tidy", str(tmp_path)]) == 0
        return capsys.readouterr().out.split()

    assert run_plan_and_list_unused() == []
    assert run_plan_and_list_unused() == [str(max(tmp_path.glob("status/*/batch-*.1")))]
