"""The command line. Every command exits with 0 on success and 1 on failure, for a scheduler to act on."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from runledger.functions.registry import register_functions
from runledger.jobs.programs import load_program
from runledger.jobs.runner import Runner, RunResult
from runledger.jobs.schedules import backfill, load_window
from runledger.operators.log_files import log_reports
from runledger.operators.relational import literal_select
from runledger.plans import all_plans
from runledger.session import build_session
from runledger.sources.batch_tables import find_unreferenced_segments
from runledger.sources.catalog import register_tables, table_scan
from runledger.sources.files import read_text
from runledger.sources.formats import FORMATS, write_format
from runledger.streaming.activity import ActivitySessions, StateWindows
from runledger.streaming.ingest import PollIngest
from runledger.streaming.lag import FeedLag
from runledger.streaming.monitor import read_feed
from runledger.streaming.outcomes import (
    FailureAlerts,
    FailureLogs,
    RunOutcomes,
    TaskProgress,
)
from runledger.streaming.silences import SilentRuns

_RUN_LOCATION_FIELDS = ("logs_prefix", "application_id", "job_run_id")
_MONITORS = {
    "run-outcomes": RunOutcomes,
    "task-progress": TaskProgress,
    "failure-alerts": FailureAlerts,
    "failure-logs": FailureLogs,
    "poll-ingest": PollIngest,
    "state-windows": StateWindows,
    "busy-sessions": ActivitySessions,
    "silent-runs": SilentRuns,
    "feed-lag": FeedLag,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in all_plans().items():
            print(f"{name:<30}{inspect.getdoc(plan).splitlines()[0]}")
        return 0
    logging.basicConfig()
    logging.getLogger("runledger").setLevel(logging.INFO)
    spark = build_session(args.name, dict(args.conf), args.hive)
    register_functions(spark)
    if args.data and args.command != "plan":
        register_tables(spark, args.data)
    return args.handler(Runner(spark), args).exit_code


def _run_sql(runner: Runner, args: argparse.Namespace) -> RunResult:
    if args.properties:
        return runner.template(args.name, args.statement, args.properties)
    return runner.sql(args.name, args.statement)


def _run_script(runner: Runner, args: argparse.Namespace) -> RunResult:
    return runner.script(args.name, read_text(runner.spark, args.path), args.database)


def _run_file(runner: Runner, args: argparse.Namespace) -> RunResult:
    return runner.file(args.name, args.path, args.arguments, args.prefix)


def _run_program(runner: Runner, args: argparse.Namespace) -> RunResult:
    return runner.program(
        args.name, load_program(args.program), args.tables, dict(args.param)
    )


def _run_text_program(runner: Runner, args: argparse.Namespace) -> RunResult:
    return runner.text_program(
        args.name, load_program(args.program), args.input, args.output
    )


def _run_load_window(runner: Runner, args: argparse.Namespace) -> RunResult:
    def execute() -> DataFrame:
        source = table_scan(runner.spark, args.source)
        return load_window(
            source, args.time_column, args.target, dict(args.param), args.date_column
        )

    return runner.run(args.name, execute)


def _run_backfill(runner: Runner, args: argparse.Namespace) -> RunResult:
    def execute() -> None:
        source = table_scan(runner.spark, args.source)
        task = load_program(args.program)
        days = backfill(
            source,
            args.time_column,
            task,
            args.target,
            through=args.through,
            date_column=args.date_column,
        )
        print(f"Did {len(days)} scheduled runs")

    return runner.run(args.name, execute)


def _run_plan(runner: Runner, args: argparse.Namespace) -> RunResult:
    def execute() -> None:
        params = {
            key: value == "true" if key == "replace" else value
            for key, value in args.param
        }
        result_df = all_plans()[args.name](runner.spark, args.data, **params)
        if args.output:
            write_format(result_df, args.output, args.format)
        else:
            runner.present(result_df)

    return runner.run(args.name, execute)


def _logs(runner: Runner, args: argparse.Namespace) -> RunResult:
    def execute() -> None:
        run_df = literal_select(
            runner.spark, **{name: getattr(args, name) for name in _RUN_LOCATION_FIELDS}
        )
        print(log_reports(run_df).first().report, end="")

    return runner.run(args.name, execute)


def _run_monitor(runner: Runner, args: argparse.Namespace) -> RunResult:
    def execute() -> None:
        spark = runner.spark
        monitor_cls = _MONITORS[args.name]
        extra_inputs = []
        if monitor_cls is TaskProgress:
            extra_inputs = [
                table_scan(spark, "job_runs"),
                table_scan(spark, "task_runs"),
            ]
        elif monitor_cls is FailureLogs:
            if not args.uploads:
                raise ValueError("failure-logs needs --uploads")
            extra_inputs = [read_feed(spark, args.uploads, "log_objects")]
        monitor = monitor_cls(spark, args.folder, *extra_inputs)
        monitor.start(read_feed(spark, args.feed), args.every).awaitTermination()
        monitor.result().show(runner.show_rows)

    return runner.run(args.name, execute)


def _run_unused(runner: Runner, args: argparse.Namespace) -> RunResult:
    def execute() -> None:
        for segment in find_unreferenced_segments(runner.spark, args.folder):
            print(segment)

    return runner.run(args.name, execute)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="runledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the ready-made plans")
    key_value_options = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    program_help = "package.module:function or path/to/file.py:function"
    date_help = "the date by which the source is partitioned, so that only the needed partitions are read"

    def add_command(
        name: str, handler, summary: str, choices: Sequence[str] | None = None
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(handler=handler)
        sub.add_argument(
            "name",
            choices=choices,
            metavar="NAME",
            help=", ".join(choices or ["a name for the job"]),
        )
        sub.add_argument(
            "--data", required=name == "plan", help="a folder of <table>.parquet tables"
        )
        sub.add_argument(
            "--hive",
            action="store_true",
            help="look tables up in the Hive-compatible metastore",
        )
        sub.add_argument("--conf", help="a Spark setting", **key_value_options)
        return sub

    sub = add_command("sql", _run_sql, "run one SQL statement and print its first rows")
    sub.add_argument("statement")
    sub.add_argument(
        "--properties", help="a properties file with the values of :name markers"
    )

    sub = add_command(
        "script", _run_script, "run a file of SQL statements in one session"
    )
    sub.add_argument("path")
    sub.add_argument("--database", help="the database to start in")

    sub = add_command("file", _run_file, "run a PySpark script")
    sub.add_argument("path")
    sub.add_argument("arguments", nargs="*")
    sub.add_argument(
        "--prefix",
        default="",
        help="the shared script prefix, on any storage; no slash is added",
    )

    sub = add_command(
        "program", _run_program, "apply a function of DataFrames to catalog tables"
    )
    sub.add_argument("program", help=program_help)
    sub.add_argument("tables", nargs="+")
    sub.add_argument(
        "--param", help="a keyword argument for the program", **key_value_options
    )

    sub = add_command(
        "text-program",
        _run_text_program,
        "apply a function to the lines of text files and store its result",
    )
    sub.add_argument("program", help=program_help)
    sub.add_argument("input")
    sub.add_argument("output")

    sub = add_command(
        "load-window",
        _run_load_window,
        "load one scheduled run's rows into its own partition",
    )
    for positional in ("source", "time_column", "target"):
        sub.add_argument(positional)
    sub.add_argument(
        "--param", help="scheduleTime=... and offsetHour=...", **key_value_options
    )
    sub.add_argument("--date-column", help=date_help)

    sub = add_command(
        "backfill", _run_backfill, "do all outstanding midnight runs of a daily task"
    )
    for positional in ("source", "time_column", "target"):
        sub.add_argument(positional)
    sub.add_argument("program", help=program_help)
    sub.add_argument("--date-column", help=date_help)
    sub.add_argument(
        "--through",
        type=date.fromisoformat,
        help="the midnight up to which the source is whole",
    )

    sub = add_command("logs", _logs, "print the two driver logs of one run")
    for positional in _RUN_LOCATION_FIELDS:
        sub.add_argument(positional)

    sub = add_command(
        "plan", _run_plan, "run a ready-made plan over a data folder", list(all_plans())
    )
    sub.add_argument(
        "--param",
        help="an optional argument of the plan, such as replace=true",
        **key_value_options,
    )
    sub.add_argument(
        "--output",
        help="write the whole result here instead of printing its first rows",
    )
    sub.add_argument("--format", choices=FORMATS, default="parquet")

    sub = add_command(
        "watch",
        _run_monitor,
        "keep a table current from a folder of arriving poll files",
        list(_MONITORS),
    )
    sub.add_argument("feed")
    sub.add_argument("folder", help="where the job keeps its checkpoint and tables")
    sub.add_argument(
        "--uploads", help="the folder of arriving log_objects files, for failure-logs"
    )
    sub.add_argument("--every", help="keep running, at an interval such as '1 minute'")

    sub = add_command(
        "unused",
        _run_unused,
        "list the table parts that a stopped monitor or job no longer needs",
    )
    sub.add_argument("folder")
    return parser
