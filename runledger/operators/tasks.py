"""Scheduled task analysis: results, reruns and data interval coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.states import RUN_KEY, SUCCESS
from runledger.functions.times import HOUR, floor_time, hours_before
from runledger.operators.graphs import find_roots
from runledger.operators.joins import broadcast_if_small, lookup_join
from runledger.operators.outcomes import deduplicate_runs
from runledger.operators.sequences import Sequences
from runledger.workspace import materialize

STEP_KEY = ["task_id", "step_no"]


def task_rollup(
    tasks_df: DataFrame, runs_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Return each task's ``success`` flag, ordered ``failed_steps`` labels and ``exit_code``.

    A planned step succeeded if any of its runs did. Steps that failed, were cancelled, are unfinished
    or were never submitted all count as failed.
    """
    succeeded_steps_df = (
        deduplicate_runs(runs_df.dropna(subset=STEP_KEY))
        .join(outcomes_df.filter(F.col("status") == SUCCESS), RUN_KEY)
        .select(*STEP_KEY, F.lit(True).alias("succeeded"))
        .distinct()
    )
    planned_steps_df = tasks_df.select(
        "task_id", F.posexplode_outer("step_labels").alias("step_no", "label")
    )
    is_failed_step = F.col("step_no").isNotNull() & F.col("succeeded").isNull()
    step = F.struct("step_no", F.coalesce("label", F.lit("")).alias("label"))
    is_success = F.size("failed") == 0
    return (
        planned_steps_df.join(succeeded_steps_df, STEP_KEY, "left")
        .groupBy("task_id")
        .agg(F.sort_array(F.collect_list(F.when(is_failed_step, step))).alias("failed"))
        .select(
            "task_id",
            is_success.alias("success"),
            F.when(~is_success, F.array_join("failed.label", ", ")).alias(
                "failed_steps"
            ),
            (~is_success).cast("int").alias("exit_code"),
        )
    )


def premature_steps(runs_with_status_df: DataFrame) -> DataFrame:
    """Find runs that were submitted before the task's previous step had succeeded.

    These runs may have read incomplete input. ``previous_step`` gives the status of that step:
    ``never_submitted``, ``never_succeeded`` or ``succeeded_later``.
    """
    steps_df = runs_with_status_df.select(
        *RUN_KEY, *STEP_KEY, "submitted_at", "status", "finished_at"
    )
    steps_df = materialize(steps_df.dropna(subset=STEP_KEY), "step-runs")
    previous_steps_df = steps_df.groupBy(
        "task_id", (F.col("step_no").cast("long") + 1).alias("place")
    ).agg(
        F.count("*").alias("tries"),
        F.min(F.when(F.col("status") == SUCCESS, F.col("finished_at"))).alias(
            "ready_at"
        ),
    )
    previous_step_status = (
        F.when(F.col("tries").isNull(), "never_submitted")
        .when(F.col("ready_at").isNull(), "never_succeeded")
        .when(F.col("ready_at") > F.col("submitted_at"), "succeeded_later")
    )
    dependent_steps_df = steps_df.filter(F.col("step_no") > 0).withColumn(
        "place", F.col("step_no").cast("long")
    )
    return (
        lookup_join(dependent_steps_df, previous_steps_df, ["task_id", "place"])
        .select(
            *RUN_KEY,
            *STEP_KEY,
            "submitted_at",
            "ready_at",
            previous_step_status.alias("previous_step")
        )
        .dropna(subset="previous_step")
    )


def rerun_chains(tasks_df: DataFrame) -> DataFrame:
    """Return each task's root task and depth, with the attempt count and latest start time of its rerun chain.

    All four columns are null for tasks whose ``rerun_of`` references lead into a cycle.
    """
    roots_df = find_roots(
        tasks_df.select("task_id", "rerun_of").toDF("node", "parent")
    ).toDF("task_id", "root_task_id", "depth")
    tasks_with_root_df = tasks_df.select("task_id", "started_at").join(
        roots_df, "task_id", "left"
    )
    chain_stats_df = tasks_with_root_df.groupBy("root_task_id").agg(
        F.count("*").alias("attempts"), F.max("started_at").alias("last_started_at")
    )
    return lookup_join(tasks_with_root_df, chain_stats_df, ["root_task_id"]).select(
        "task_id", "root_task_id", "depth", "attempts", "last_started_at"
    )


def coverage_gaps(tasks_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Find the time intervals not covered by any successful run of a recurring task.

    ``results_df`` is the output of :func:`task_rollup`. ``attempts`` counts the task's windows that
    overlap the gap.
    """
    recurring_task_key = ["workflow", "task_name"]
    window_bounds = F.array(
        F.struct(F.col("window_start").alias("at"), F.lit(True).alias("opens")),
        F.struct(F.col("schedule_time").alias("at"), F.lit(False).alias("opens")),
    )
    is_start = F.col("opens")
    is_success = F.col("success")
    boundary_counts_df = (
        _windows(tasks_df.filter(F.col("offset_hour") > 0))
        .join(results_df, "task_id")
        .select(*recurring_task_key, "success", F.inline(window_bounds))
        .groupBy(*recurring_task_key, "at")
        .agg(
            F.count_if(is_start).alias("opening"),
            F.count_if(~is_start).alias("closing"),
            F.count_if(is_success & is_start).alias("good_opening"),
            F.count_if(is_success & ~is_start).alias("good_closing"),
        )
    )
    cumulative_df = Sequences.over_time(recurring_task_key, "at").running_sums(
        boundary_counts_df,
        opened="opening",
        closed="closing",
        good_opened="good_opening",
        good_closed="good_closing",
    )
    # A timestamp that is not strictly inside any successful window is in a gap or on its boundary. The
    # running count of closed successful windows identifies the gap.
    return (
        cumulative_df.filter(
            F.col("good_opened") - F.col("good_opening") == F.col("good_closed")
        )
        .groupBy(*recurring_task_key, "good_closed")
        .agg(
            F.min("at").alias("gap_start"),
            F.max("at").alias("gap_end"),
            (F.max(F.col("opened") - F.col("opening")) - F.min("closed")).alias(
                "attempts"
            ),
        )
        .filter(F.col("gap_start") < F.col("gap_end"))
        .drop("good_closed")
    )


def window_volumes(tasks_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Count total events and error events in the lookback window of each scheduled task run.

    Windows overlap heavily, so this avoids a range join to the events. Each count is the difference
    between the running totals at the window's bounds.
    """
    windows_df = _windows(tasks_df).select("task_id", "window_start", "schedule_time")
    bounds_df = windows_df.select(
        F.explode(F.array("window_start", "schedule_time")).alias("at")
    ).distinct()
    totals_df = materialize(_count_events_before(bounds_df, events_df), "event-totals")
    start_totals_df = totals_df.select("at", "events", "errors").toDF(
        "window_start", "start_events", "start_errors"
    )
    end_totals_df = lookup_join(
        windows_df,
        totals_df.withColumnRenamed("at", "schedule_time"),
        ["schedule_time"],
    )
    event_count = F.greatest(F.col("events") - F.col("start_events"), F.lit(0))
    return lookup_join(end_totals_df, start_totals_df, ["window_start"]).select(
        "task_id",
        "window_start",
        event_count.alias("event_count"),
        F.greatest(F.col("errors") - F.col("start_errors"), F.lit(0)).alias(
            "error_count"
        ),
        F.when(event_count > 0, F.col("latest")).alias("last_event_at"),
    )


def _windows(tasks_df: DataFrame) -> DataFrame:
    scheduled_df = tasks_df.dropna(subset=["schedule_time", "offset_hour"])
    return scheduled_df.withColumn(
        "window_start", hours_before("schedule_time", "offset_hour")
    )


def _count_events_before(bounds_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Count the ``events`` and ``errors`` strictly before each bound, with the ``latest`` timestamp among them."""
    hour = floor_time("at", HOUR)
    split_hours_df = (
        bounds_df.filter(F.col("at") != hour)
        .select(hour.alias("hour"), F.lit(True).alias("cut"))
        .distinct()
    )
    # Each hour that is not split by a bound is pre-aggregated to one row before the shuffle.
    event_counts_df = (
        events_df.filter(F.col("ts").isNotNull())
        .withColumn("hour", floor_time("ts", HOUR))
        .join(broadcast_if_small(split_hours_df), "hour", "left")
        .groupBy(F.when(F.col("cut"), F.col("ts")).otherwise(F.col("hour")).alias("at"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("event_type") == "error").alias("bad"),
            F.max("ts").alias("ts"),
        )
    )
    timeline = Sequences.over_time([], "at", F.asc_nulls_first("ts"))
    offsets_df = timeline.carry(
        bounds_df.unionByName(event_counts_df, allowMissingColumns=True),
        {"events": (F.sum, "n"), "errors": (F.sum, "bad"), "latest": (F.max, "ts")},
    )
    running_aggs = {
        "events": F.zeroifnull("events")
        + F.zeroifnull(F.sum("n").over(timeline.inside)),
        "errors": F.zeroifnull("errors")
        + F.zeroifnull(F.sum("bad").over(timeline.inside)),
        "latest": F.greatest("latest", F.max("ts").over(timeline.inside)),
    }
    return (
        offsets_df.withColumns(running_aggs)
        .filter(F.col("ts").isNull())
        .select("at", *running_aggs)
    )
