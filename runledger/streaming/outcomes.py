"""Streaming jobs that track run outcomes.

Each keeps the terminal poll with the lowest sequence number per run in Spark's state store, so an
arbitrarily late poll can correct the outcome. The state holds one small row per finished run and
never expires; use the RocksDB state store for long-running jobs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.states import (
    FAILED,
    RUN_KEY,
    SUCCESS,
    first_terminal_poll,
    is_terminal,
)
from runledger.functions.times import (
    DAY,
    HOUR,
    calendar_date,
    floor_time,
    seconds_between,
)
from runledger.functions.uris import STDERR_PATTERN
from runledger.operators.joins import lookup_join
from runledger.operators.outcomes import finished_runs
from runledger.operators.tasks import STEP_KEY
from runledger.sources import files
from runledger.sources.batch_tables import KeyedTable
from runledger.streaming.monitor import Monitor

_RUN_KEY_SCHEMA = "application_id string, job_run_id string"
_STEP_RUN_SCHEMA = (
    f"{_RUN_KEY_SCHEMA}, task_id bigint, step_no int, steps int, day date"
)


class RunOutcomes(Monitor):
    """Upserts each run when it finishes, with ``status``, ``finished_at`` and ``terminal_seq``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{_RUN_KEY_SCHEMA}, status string, finished_at timestamp_ntz, terminal_seq bigint"
        self._outcomes = KeyedTable(spark, f"{folder}/outcomes", schema, RUN_KEY)

    def prepare(self, polls: DataFrame) -> DataFrame:
        return finished_runs(polls)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._outcomes.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._outcomes.read()


class TaskProgress(Monitor):
    """Tracks step counts by status and an overall ``verdict`` for each task with at least one finished run.

    A step is succeeded if any of its runs succeeded, lost if it has runs and all finished unsuccessfully, and
    open otherwise. A task is ``failed`` if any step is lost, or else ``running`` if any step is open.

    Step runs are loaded into the state store once, as a second stream, so no batch scans the static tables. Each
    start appends any new runs from those tables. Runs are partitioned by their task's start date.
    """

    def __init__(
        self, spark: SparkSession, folder: str, runs: DataFrame, tasks: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        schema = "task_id bigint, steps_succeeded int, steps_lost int, steps_open int, verdict string"
        self._board = KeyedTable(spark, f"{folder}/board", schema, ["task_id"])
        self._runs = KeyedTable(
            spark,
            f"{folder}/runs",
            f"{_STEP_RUN_SCHEMA}, status string",
            [*RUN_KEY, "task_id", "day"],
        )
        step_counts = tasks.select(
            "task_id",
            F.size("step_labels").alias("steps"),
            calendar_date("started_at").alias("day"),
        )
        submitted_runs = lookup_join(
            runs.select(*STEP_KEY, *RUN_KEY).distinct(),
            step_counts,
            ["task_id"],
            "inner",
        )
        self._step_runs = submitted_runs.filter(
            F.col("step_no").between(0, F.col("steps") - 1)
        )

    def prepare(self, polls: DataFrame) -> DataFrame:
        feed_path = f"{self.folder}/step_runs"
        new_runs = self._step_runs
        if files.exists(self.spark, feed_path):
            new_runs = new_runs.join(
                self.spark.read.schema(_STEP_RUN_SCHEMA).parquet(feed_path),
                RUN_KEY,
                "left_anti",
            )
        new_runs.write.parquet(feed_path, mode="append")
        return (
            polls.filter(is_terminal())
            .unionByName(
                self.spark.readStream.schema(_STEP_RUN_SCHEMA).parquet(feed_path),
                allowMissingColumns=True,
            )
            .groupBy(RUN_KEY)
            .agg(
                *first_terminal_poll(),
                *[F.max(name).alias(name) for name in (*STEP_KEY, "steps", "day")],
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_tasks = (
            self._runs.upsert(batch_df.dropna(subset="task_id"), batch_id)
            .select("task_id")
            .distinct()
        )
        any_succeeded = F.bool_or(F.col("status").eqNullSafe(SUCCESS))
        verdict = (
            F.when(F.col("steps_lost") > 0, "failed")
            .when(F.col("steps_open") > 0, "running")
            .otherwise("succeeded")
        )
        progress = (
            self._runs.read_matching(
                affected_tasks, self._runs.batches.days(last_batch_only=True)
            )
            .groupBy(*STEP_KEY, "steps")
            .agg(
                any_succeeded.alias("succeeded"),
                F.count("status").alias("ended"),
                F.count("*").alias("runs"),
            )
            .groupBy("task_id", "steps")
            .agg(
                F.count_if("succeeded").alias("steps_succeeded"),
                F.count_if(
                    ~F.col("succeeded") & (F.col("ended") == F.col("runs"))
                ).alias("steps_lost"),
                F.sum("ended").alias("ended"),
            )
            .filter(F.col("ended") > 0)
            .withColumn(
                "steps_open",
                F.col("steps") - F.col("steps_succeeded") - F.col("steps_lost"),
            )
        )
        self._board.upsert(progress.withColumn("verdict", verdict), batch_id)

    def result(self) -> DataFrame:
        return self._board.read()


class FailureAlerts(Monitor):
    """Counts finished and failed runs per application in one-hour windows that slide every 15 minutes.

    Only windows with a failure are kept. ``alert`` is true when there are at least ``min_failures`` failures
    and they make up at least ``min_failure_rate`` of the finished runs.
    """

    _LENGTH = HOUR
    _SLIDE = timedelta(minutes=15)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_failures: int = 3,
        min_failure_rate: float = 0.5,
    ) -> None:
        super().__init__(spark, folder)
        self._alert = (F.col("failed") >= min_failures) & (
            F.col("failed") >= F.col("finished") * min_failure_rate
        )
        self._key = ["application_id", "window_start"]
        outcomes_schema = (
            f"{_RUN_KEY_SCHEMA}, day date, quarter timestamp_ntz, status string"
        )
        self._endings = KeyedTable(
            spark, f"{folder}/endings", outcomes_schema, [*RUN_KEY, "day", "quarter"]
        )
        windows_schema = "application_id string, window_start timestamp_ntz, finished bigint, failed bigint, alert boolean"
        self._windows = KeyedTable(
            spark, f"{folder}/windows", windows_schema, self._key
        )

    def prepare(self, polls: DataFrame) -> DataFrame:
        # Track every quarter hour with a terminal poll, so a corrected run can be retracted from its previous windows.
        quarters = F.collect_set(floor_time("polled_at", self._SLIDE)).alias("quarters")
        return (
            polls.filter(is_terminal())
            .groupBy(RUN_KEY)
            .agg(*first_terminal_poll(), quarters)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_finish_quarter = F.col("quarter") == floor_time("finished_at", self._SLIDE)
        outcomes = batch_df.withColumn("quarter", F.explode("quarters")).withColumn(
            "day", calendar_date("quarter")
        )
        changed_outcomes = self._endings.upsert(
            outcomes, batch_id, keep=is_finish_quarter
        )
        affected_quarters = changed_outcomes.select(
            "application_id", "quarter", F.lit(True).alias("touched")
        ).distinct()
        quarter = F.col("quarter")
        overlap = F.lit(self._LENGTH - self._SLIDE)
        slide = F.lit(self._SLIDE)
        nearby_quarters = F.explode(
            F.sequence(quarter - overlap, quarter + overlap, slide)
        ).alias("quarter")
        days = {
            day + offset * DAY
            for day in self._endings.batches.days(last_batch_only=True)
            for offset in (-1, 0, 1)
        }
        nearby_outcomes = self._endings.read_matching(
            affected_quarters.select("application_id", nearby_quarters).distinct(), days
        )
        window_starts = F.sequence(quarter - overlap, quarter, slide)
        windows = (
            nearby_outcomes.unionByName(affected_quarters, allowMissingColumns=True)
            .withColumn("window_start", F.explode(window_starts))
            .groupBy(self._key)
            .agg(
                F.count("status").alias("finished"),
                F.count_if(F.col("status") == FAILED).alias("failed"),
                F.bool_or("touched").alias("touched"),
            )
            .filter("touched")
        )
        self._windows.upsert(
            windows.withColumn("alert", self._alert), batch_id, keep=F.col("failed") > 0
        )

    def result(self) -> DataFrame:
        return self._windows.read()


class FailureLogs(Monitor):
    """Joins each failed run to its stderr uploads from ten minutes before to one hour after it finished.

    A failure with no matching upload gets one row with a null ``uri``. Either stream may lag the other by
    any amount, which a watermarked stream-stream join would not allow. A run's outcome and its few log
    uploads share one state store row, so a batch needs no table reads.
    """

    _EARLIEST = timedelta(minutes=-10)
    _LATEST = HOUR

    def __init__(self, spark: SparkSession, folder: str, uploads: DataFrame) -> None:
        super().__init__(spark, folder)
        self._uploads = uploads
        schema = f"{_RUN_KEY_SCHEMA}, uri string, finished_at timestamp_ntz, delay_seconds double, body_bytes bigint"
        self._pairs = KeyedTable(spark, f"{folder}/pairs", schema, [*RUN_KEY, "uri"])

    def prepare(self, polls: DataFrame) -> DataFrame:
        key_columns = [
            F.regexp_extract("uri", STDERR_PATTERN, group).alias(name)
            for group, name in enumerate(RUN_KEY, 1)
        ]
        upload = F.struct(
            "uri", "modified_at", F.length("body").alias("body_bytes")
        ).alias("upload")
        uploads = self._uploads.filter(F.col("uri").rlike(STDERR_PATTERN)).select(
            *key_columns, upload
        )
        ever_failed = F.bool_or(F.col("state") == FAILED).alias("ever_failed")
        return (
            polls.filter(is_terminal())
            .unionByName(uploads, allowMissingColumns=True)
            .groupBy(RUN_KEY)
            .agg(
                *first_terminal_poll(),
                ever_failed,
                F.collect_set("upload").alias("uploads"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert or delete each of a run's candidate rows: one per upload, plus one with a null ``uri``."""
        upload = F.col("upload")
        candidates = (
            batch_df.filter("ever_failed")
            .withColumn("unpaired", ~F.exists("uploads", self._in_time))
            .withColumn("upload", F.explode(F.concat("uploads", F.array(F.lit(None)))))
            .select(
                "*",
                "upload.*",
                seconds_between("finished_at", upload["modified_at"]).alias(
                    "delay_seconds"
                ),
            )
        )
        is_valid = F.when(upload.isNull(), F.col("unpaired")).otherwise(
            self._in_time(upload)
        )
        self._pairs.upsert(
            candidates, batch_id, keep=(F.col("status") == FAILED) & is_valid
        )

    def result(self) -> DataFrame:
        return self._pairs.read()

    def _in_time(self, upload: Column) -> Column:
        return (upload["modified_at"] - F.col("finished_at")).between(
            F.lit(self._EARLIEST), F.lit(self._LATEST)
        )
