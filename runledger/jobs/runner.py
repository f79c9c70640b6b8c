"""Run named jobs with status reporting, and combine them into multi-step tasks with a single exit code."""

import sys
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from runledger.functions.states import CANCELLED, FAILED, SUCCESS
from runledger.jobs.programs import Program, run_dataframe_job, run_script_file
from runledger.jobs.sql import run_parameterized_sql, run_sql_query, run_sql_script
from runledger.session import isolated_settings
from runledger.sources.parameters import parse_submit_parameters, read_parameters
from runledger.workspace import checkpoint, publish

RUN_ID_SETTING = "runledger.run"


@dataclass(frozen=True)
class RunResult:
    """Result of a job run, holding its output DataFrame or its error."""

    job_name: str
    job_run_id: str
    rows: DataFrame | None = None
    error: Exception | None = None

    @property
    def success(self) -> bool:
        return self.error is None

    @property
    def status(self) -> str:
        """The run status: ``SUCCESS``, ``CANCELLED`` if its Spark job was cancelled, or ``FAILED``."""
        if self.success:
            return SUCCESS
        return CANCELLED if "[SPARK_JOB_CANCELLED]" in str(self.error) else FAILED

    @property
    def exit_code(self) -> int:
        return 0 if self.success else 1

    def rows_or_raise(self) -> DataFrame:
        """Return the output DataFrame, or raise the job's error if it did not succeed."""
        if self.error is not None:
            raise self.error
        return self.rows


@dataclass(frozen=True)
class Runner:
    """Runs jobs on the caller's session. Failures are logged to stderr and returned rather than raised.

    Each result is fully materialized in the shared checkpoint directory, so the status covers every row
    and reading ``RunResult.rows`` does not recompute it. The first ``show_rows`` rows are printed.

    ``parameters`` are per-job submit parameters, such as ``--conf spark.sql.session.timeZone=+08:00``.
    These and any settings the job changes are scoped to that job. Settings are session-level, so
    concurrent jobs need separate sessions.
    """

    spark: SparkSession
    show_rows: int = 20

    def sql(
        self, job_name: str, statement: str, parameters: str | None = None
    ) -> RunResult:
        """Run one SQL statement."""
        return self.run(
            job_name,
            lambda: self.present(run_sql_query(self.spark, statement)),
            parameters,
        )

    def template(
        self,
        job_name: str,
        statement: str,
        properties_file: str,
        parameters: str | None = None,
    ) -> RunResult:
        """Run a parameterized SQL statement with values from a properties file."""

        def job_fn() -> DataFrame:
            return self.present(
                run_parameterized_sql(
                    self.spark, statement, read_parameters(self.spark, properties_file)
                )
            )

        return self.run(job_name, job_fn, parameters)

    def script(
        self,
        job_name: str,
        script: str,
        database: str | None = None,
        parameters: str | None = None,
    ) -> RunResult:
        """Run a SQL script, starting in ``database``. The script can reference the run ID as ``${runledger.run}``."""

        def job_fn() -> DataFrame:
            if database:
                self.spark.catalog.setCurrentDatabase(database)
            return self.present(run_sql_script(self.spark, script))

        return self.run(job_name, job_fn, parameters)

    def program(
        self,
        job_name: str,
        program: Program,
        tables: Sequence[str],
        params: Mapping[str, str],
        parameters: str | None = None,
    ) -> RunResult:
        """Apply a program to catalog tables, with ``params`` as its keyword arguments."""

        def job_fn() -> DataFrame:
            return self.present(
                run_dataframe_job(self.spark, program, tables, **params)
            )

        return self.run(job_name, job_fn, parameters)

    def text_program(
        self,
        job_name: str,
        program: Program,
        input_folder: str,
        output_folder: str,
        parameters: str | None = None,
    ) -> RunResult:
        """Apply a program to the lines of UTF-8 text files and write the result, overwriting existing output."""

        def job_fn() -> DataFrame:
            return publish(
                program(self.spark.read.text(input_folder)), output_folder, replace=True
            )

        return self.run(job_name, job_fn, parameters)

    def file(
        self,
        job_name: str,
        filename: str,
        arguments: Sequence[str] = (),
        script_prefix: str = "",
        parameters: str | None = None,
    ) -> RunResult:
        """Run the PySpark script at ``script_prefix + filename``. No path separator is inserted."""
        return self.run(
            job_name,
            lambda: run_script_file(self.spark, script_prefix + filename, arguments),
            parameters,
        )

    def run(
        self,
        job_name: str,
        job_fn: Callable[[], DataFrame | None],
        parameters: str | None = None,
    ) -> RunResult:
        """Run a callable as a named job, tagging its Spark jobs with the run ID."""
        job_run_id = f"run_{uuid.uuid4().hex[:12]}"
        self.spark.sparkContext.addJobTag(job_run_id)
        try:
            settings = parse_submit_parameters(self.spark, parameters) | {
                RUN_ID_SETTING: job_run_id
            }
            with isolated_settings(self.spark, settings):
                result = RunResult(job_name, job_run_id, rows=job_fn())
        except Exception as error:
            result = RunResult(job_name, job_run_id, error=error)
        finally:
            self.spark.sparkContext.removeJobTag(job_run_id)
        cause = (
            "" if result.success else f": {type(result.error).__name__}: {result.error}"
        )
        print(f"{job_name} ({job_run_id}) {result.status}{cause}", file=sys.stderr)
        return result

    def present(self, df: DataFrame) -> DataFrame:
        """Checkpoint the DataFrame, show the first ``show_rows`` rows and return the checkpointed result."""
        df = checkpoint(df)
        if self.show_rows and df.columns:
            df.show(self.show_rows)
        return df


@dataclass(frozen=True)
class TaskReport:
    """Results of a task's steps, keyed by label in execution order. Skipped steps map to ``None``."""

    steps: Mapping[str, RunResult | None]

    @property
    def failed_steps(self) -> list[str]:
        return [
            label
            for label, result in self.steps.items()
            if result is None or not result.success
        ]

    @property
    def success(self) -> bool:
        return not self.failed_steps

    @property
    def exit_code(self) -> int:
        return 0 if self.success else 1

    @property
    def summary(self) -> str:
        return (
            "All steps succeeded"
            if self.success
            else f"Unsuccessful steps: {', '.join(self.failed_steps)}"
        )

    def rows_or_raise(self) -> DataFrame:
        """Return the last step's output, or raise the error from the step that failed."""
        return [result for result in self.steps.values() if result][-1].rows_or_raise()


def run_task(steps: Mapping[str, Callable[[], RunResult]]) -> TaskReport:
    """Run labelled steps in order, skipping the remaining steps after the first failure."""
    results: dict[str, RunResult | None] = dict.fromkeys(steps)
    for label, step in steps.items():
        results[label] = step()
        if not results[label].success:
            break
    report = TaskReport(results)
    print(report.summary, file=sys.stderr)
    return report
