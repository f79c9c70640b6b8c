"""Run configuration analysis: effective settings, configuration drift and resource usage.

Many runs share the same parameter string, and parsing it costs several times as much as shuffling it.
It is therefore parsed once per distinct string or group of runs, not once per run.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.settings import (
    DEFAULT_SETTINGS,
    FORCED_SETTINGS,
    parse_assignments,
    parse_core_count,
    differing_keys,
    parse_list_setting,
    parse_memory_gib,
    get_setting,
    settings_map,
    parse_system_properties,
)
from runledger.functions.states import FAILED, RUN_KEY
from runledger.functions.times import (
    HOUR,
    format_compact_timestamp,
    calendar_date,
    seconds_between,
)
from runledger.operators.joins import lookup_join
from runledger.operators.outcomes import filter_succeeded_or_failed
from runledger.operators.sequences import Sequences
from runledger.workspace import materialize


def with_settings(
    runs_df: DataFrame,
    columns: Mapping[str, Column],
    defaults: Mapping[str, str] = DEFAULT_SETTINGS,
    overrides: Mapping[str, str] = FORCED_SETTINGS,
) -> DataFrame:
    """Add ``columns``, which may reference only ``settings``, the parsed assignments in the run's ``spark_conf``."""
    # Wrap the join key in a struct to make the join null-safe.
    join_key = {"_parameters": F.struct("spark_conf")}
    parsed_df = (
        runs_df.select("spark_conf")
        .distinct()
        .withColumn("settings", parse_assignments("spark_conf", defaults, overrides))
    )
    parsed_df = parsed_df.withColumns({**join_key, **columns}).select(
        *join_key, *columns
    )
    return lookup_join(runs_df.withColumns(join_key), parsed_df, list(join_key)).drop(
        *join_key
    )


def effective_settings(
    runs_df: DataFrame,
    defaults: Mapping[str, str] = DEFAULT_SETTINGS,
    overrides: Mapping[str, str] = FORCED_SETTINGS,
) -> DataFrame:
    """Return one row per run and effective setting, as ``key`` and ``value``."""
    parsed_df = with_settings(
        _distinct_run_confs(runs_df),
        {"by_key": settings_map("settings")},
        defaults,
        overrides,
    )
    return parsed_df.select(*RUN_KEY, F.explode_outer("by_key")).filter(
        F.col("key").isNotNull()
    )


def run_dependencies(runs_df: DataFrame) -> DataFrame:
    """Return each run's ``jars``, ``files`` and driver Java ``system_properties`` as arrays."""
    dependency_exprs = {
        "jars": parse_list_setting(get_setting("settings", "spark.jars")),
        "files": parse_list_setting(get_setting("settings", "spark.files")),
        "system_properties": parse_system_properties(
            get_setting("settings", "spark.driver.extraJavaOptions")
        ),
    }
    return with_settings(_distinct_run_confs(runs_df), dependency_exprs).select(
        *RUN_KEY, *dependency_exprs
    )


def bind_schedule_parameters(runs_df: DataFrame, tasks_df: DataFrame) -> DataFrame:
    """Fill ``$(schedule_time)`` and ``$(offset_hour)`` from each run's task.

    Covers the runs whose parameters hold a placeholder. ``unbound`` names those still left in
    ``bound_conf``, because they are unknown or the task gives no value.
    """
    bindings = {
        "schedule_time": format_compact_timestamp("schedule_time"),
        "offset_hour": F.col("offset_hour").cast("string"),
    }
    bound_conf = F.col("spark_conf")
    for name, value in bindings.items():
        placeholder = F.lit(f"$({name})")
        bound_conf = F.replace(bound_conf, placeholder, F.coalesce(value, placeholder))
    templates_df = _distinct_run_confs(
        runs_df.filter(F.col("spark_conf").contains("$(")), "task_id"
    )
    unbound_names = F.regexp_extract_all("bound_conf", F.lit(r"\$\((\w+)\)"))
    return (
        lookup_join(templates_df, tasks_df.select("task_id", *bindings), ["task_id"])
        .select(*RUN_KEY, bound_conf.alias("bound_conf"))
        .withColumn("unbound", F.sort_array(F.array_distinct(unbound_names)))
    )


def settings_drift(runs_df: DataFrame) -> DataFrame:
    """Return the settings that were ``added``, ``removed`` or ``changed`` since the job's previous run."""
    lagged_df = Sequences.of_jobs().look_back(
        _distinct_run_confs(runs_df, "job_name", "submitted_at"),
        1,
        lambda window: {
            "previous_conf": F.lag("spark_conf").over(window),
            "follows": F.lag(F.lit(True)).over(window),
        },
    )
    changed_df = lagged_df.filter(
        F.col("follows") & ~F.col("spark_conf").eqNullSafe(F.col("previous_conf"))
    )
    old_settings = F.col("old")
    new_settings = F.col("new")

    def build_diff_entry(key: Column) -> Column:
        return F.struct(
            key.alias("key"),
            old_settings[key].alias("old_value"),
            new_settings[key].alias("new_value"),
        )

    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_type = (
        F.when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        changed_df.withColumns(
            {
                "old": settings_map(parse_assignments("previous_conf")),
                "new": settings_map(parse_assignments()),
            }
        )
        .select(
            *RUN_KEY,
            "job_name",
            F.inline(
                F.transform(
                    differing_keys(old_settings, new_settings), build_diff_entry
                )
            ),
        )
        .select(
            *RUN_KEY,
            "key",
            "job_name",
            old_value,
            new_value,
            change_type.alias("change"),
        )
    )


def failure_rate_by_setting(runs_with_status_df: DataFrame) -> DataFrame:
    """Compute the failure rate of the runs with each setting value, and of all other runs."""
    conf_counts = filter_succeeded_or_failed(runs_with_status_df).groupBy("spark_conf")
    conf_counts = conf_counts.agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
    )
    conf_counts = materialize(conf_counts, "runs-per-conf")
    agg_exprs = [F.sum("runs").alias("runs"), F.sum("failed").alias("failed")]
    run_count = F.col("runs")
    failed_count = F.col("failed")
    global_totals = F.col("fleet")
    return (
        conf_counts.select(
            "runs", "failed", F.explode(settings_map(parse_assignments()))
        )
        .groupBy("key", "value")
        .agg(*agg_exprs)
        .withColumn("fleet", conf_counts.agg(F.struct(*agg_exprs)).scalar())
        .withColumn("failure_rate", failed_count / run_count)
        .withColumn(
            "other_rate",
            F.try_divide(
                global_totals["failed"] - failed_count,
                global_totals["runs"] - run_count,
            ),
        )
        .drop("fleet")
    )


def driver_resource_hours(runs_with_status_df: DataFrame) -> DataFrame:
    """Sum the driver core-hours and GiB-hours of finished runs by role and submission date.

    Runs whose driver size is missing or unparseable are counted as ``unsized_runs`` and contribute no hours.
    """
    hours = (
        F.greatest(seconds_between("submitted_at", "finished_at"), F.lit(0.0))
        / HOUR.total_seconds()
    )
    conf_usage_df = (
        runs_with_status_df.filter(F.col("finished_at").isNotNull())
        .groupBy(
            "job_role", calendar_date("submitted_at").alias("run_date"), "spark_conf"
        )
        .agg(F.count("*").alias("runs"), F.sum(hours).alias("hours"))
        .withColumn("settings", parse_assignments())
    )
    cores = parse_core_count(get_setting("settings", "spark.driver.cores"))
    memory_gib = parse_memory_gib(get_setting("settings", "spark.driver.memory"))
    has_driver_size = F.col("cores").isNotNull() & F.col("gib").isNotNull()
    return (
        conf_usage_df.withColumns({"cores": cores, "gib": memory_gib})
        .groupBy("job_role", "run_date")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum(F.when(has_driver_size, 0).otherwise(F.col("runs"))).alias(
                "unsized_runs"
            ),
            F.sum(
                F.when(has_driver_size, F.col("cores") * F.col("hours")).otherwise(0.0)
            ).alias("core_hours"),
            F.sum(
                F.when(has_driver_size, F.col("gib") * F.col("hours")).otherwise(0.0)
            ).alias("gib_hours"),
        )
    )


def _distinct_run_confs(runs_df: DataFrame, *columns: str) -> DataFrame:
    return runs_df.select(*RUN_KEY, "spark_conf", *columns).distinct()
