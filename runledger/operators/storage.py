"""Object store analysis: run artifact locations, missing dependencies and leftover files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions import uris
from runledger.functions.settings import (
    parse_assignments,
    parse_list_setting,
    get_setting,
)
from runledger.functions.states import RUN_KEY
from runledger.operators.outcomes import finished_runs

_OBJECT_KEY = ["bucket_name", "object_key"]


def split_uri(df: DataFrame, uri_col: str = "uri") -> DataFrame:
    """Add the ``bucket`` and ``key`` of a URI; both are null if it has fewer than three segments."""
    return df.withColumns(
        {"bucket": uris.extract_bucket(uri_col), "key": uris.extract_key(uri_col)}
    )


def known_locations(runs_df: DataFrame, log_objects_df: DataFrame) -> DataFrame:
    """Return every distinct ``uri`` among the run prefixes and log files."""
    prefixes_df = runs_df.select(
        F.explode(F.array("script_prefix", "logs_prefix", "temp_prefix")).alias("uri")
    )
    return prefixes_df.unionByName(log_objects_df.select("uri")).dropna().distinct()


def artifact_paths(runs_df: DataFrame) -> DataFrame:
    """Return each run's ``script_uri``, ``stderr_uri`` and ``stdout_uri``, for joining to file listings."""
    log_uris = [
        uris.driver_log_uri(F.lit(log_type)).alias(f"{log_type}_uri")
        for log_type in uris.LOG_TYPES
    ]
    deduplicated_df = runs_df.select(
        *RUN_KEY, uris.script_uri().alias("script_uri"), "logs_prefix"
    ).distinct()
    return deduplicated_df.select(*RUN_KEY, "script_uri", *log_uris)


def staged_script_collisions(runs_df: DataFrame) -> DataFrame:
    """Find staged script URIs shared by multiple SQL runs because file names have only one-second precision.

    A collision is ``harmful`` if the statements differ: one run may have executed another's SQL. The
    statements are compared by SHA-256 digest, so their text is never shuffled.
    """
    staged_df = runs_df.filter(F.col("kind") == "sql").select(
        *RUN_KEY,
        "job_name",
        uris.staged_uri("submitted_at").alias("staged_uri"),
        F.sha2("sql_text", 256).alias("digest"),
    )
    return (
        staged_df.filter(F.col("staged_uri").isNotNull())
        .distinct()
        .groupBy("staged_uri")
        .agg(
            F.count("*").alias("runs"),
            F.count_distinct("digest").alias("statements"),
            F.sort_array(F.collect_set("job_name")).alias("job_names"),
        )
        .filter(F.col("runs") > 1)
        .withColumn("harmful", F.col("statements") > 1)
    )


def leftover_staged_scripts(
    objects_df: DataFrame, runs_df: DataFrame, polls_df: DataFrame
) -> DataFrame:
    """Return the staged scripts still in the object store, with the number of runs that own each.

    ``verdict`` is ``orphan`` if there is no owner, ``in_use`` if any owner is unfinished, and otherwise ``removable``.
    """
    staged_df = runs_df.filter(F.col("kind") == "sql").select(
        *RUN_KEY,
        uris.extract_bucket("temp_prefix").alias("bucket_name"),
        uris.staged_key("submitted_at").alias("object_key"),
    )
    owners_df = (
        staged_df.dropDuplicates(RUN_KEY)
        .join(finished_runs(polls_df), RUN_KEY, "left")
        .groupBy(_OBJECT_KEY)
        .agg(
            F.count("*").alias("owners"),
            F.bool_or(F.col("terminal_seq").isNull()).alias("in_use"),
        )
    )
    scripts_df = objects_df.filter(
        F.col("object_key").rlike(uris.STAGED_KEY_PATTERN)
    ).dropDuplicates(_OBJECT_KEY)
    cleanup_status = (
        F.when(F.col("owners").isNull(), "orphan")
        .when(F.col("in_use"), "in_use")
        .otherwise("removable")
    )
    return scripts_df.join(owners_df, _OBJECT_KEY, "left").select(
        *_OBJECT_KEY,
        "size_bytes",
        F.zeroifnull("owners").alias("owners"),
        cleanup_status.alias("verdict"),
    )


def missing_dependencies(runs_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Find required scripts, jars and files that are ``missing`` or ``empty`` in the object store."""
    run_counts_df = (
        runs_df.select(
            *RUN_KEY,
            "job_name",
            "spark_conf",
            uris.script_uri().alias("script"),
            "submitted_at",
        )
        .distinct()
        .groupBy("job_name", "spark_conf", "script")
        .agg(F.count("*").alias("runs"), F.max("submitted_at").alias("last_needed_at"))
        .withColumn("settings", parse_assignments())
    )
    jars_and_files = F.concat_ws(
        ",",
        get_setting("settings", "spark.jars"),
        get_setting("settings", "spark.files"),
    )
    dependencies_df = (
        run_counts_df.withColumn(
            "uri",
            F.explode(
                F.array_union(parse_list_setting(jars_and_files), F.array("script"))
            ),
        )
        .filter(F.col("uri").startswith(uris.SCHEME))
        .groupBy("uri")
        .agg(
            F.sum("runs").alias("runs"),
            F.count_distinct("job_name").alias("jobs"),
            F.max("last_needed_at").alias("last_needed_at"),
        )
    )
    sizes_df = objects_df.groupBy(uris.object_uri(*_OBJECT_KEY).alias("uri")).agg(
        F.min("size_bytes").alias("size")
    )
    problem = F.when(F.col("size").isNull(), "missing").when(
        F.col("size") == 0, "empty"
    )
    return (
        dependencies_df.join(sizes_df, "uri", "left")
        .select("uri", problem.alias("problem"), "runs", "jobs", "last_needed_at")
        .filter(F.col("problem").isNotNull())
    )


def storage_by_folder(objects_df: DataFrame) -> DataFrame:
    """Roll up object count, total bytes and latest modification time for every bucket and folder, at any depth.

    Objects are pre-aggregated by parent folder, so only those totals are exploded to ancestor folders.
    """
    agg_exprs = [
        F.sum("objects").alias("objects"),
        F.sum("total_bytes").alias("total_bytes"),
        F.max("newest_at").alias("newest_at"),
    ]
    folder_totals_df = (
        objects_df.dropDuplicates(_OBJECT_KEY)
        .withColumns(
            {
                "objects": F.lit(1),
                "total_bytes": F.col("size_bytes"),
                "newest_at": F.col("modified_at"),
            }
        )
        .groupBy(
            "bucket_name",
            F.regexp_extract("object_key", r"(?s)\A.*/", 0).alias("own_folder"),
        )
        .agg(*agg_exprs)
    )
    prefix = F.call_function(
        "substring_index", F.col("own_folder"), F.lit("/"), F.col("depth")
    )
    folder = F.when(F.col("depth") == 0, "").otherwise(F.concat(prefix, F.lit("/")))
    return (
        folder_totals_df.withColumn(
            "depth",
            F.explode(F.sequence(F.lit(0), F.regexp_count("own_folder", F.lit("/")))),
        )
        .groupBy("bucket_name", folder.alias("folder"), "depth")
        .agg(*agg_exprs)
    )
