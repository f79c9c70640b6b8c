"""Parse the versioned properties files submitted with jobs and match their versions to runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import optimization_barrier
from runledger.functions.properties import parse_properties, resolve_properties
from runledger.functions.settings import parse_list_setting, get_setting
from runledger.functions.states import RUN_KEY
from runledger.operators.sequences import Sequences
from runledger.operators.settings import with_settings

_VERSION_KEY = ["uri", "modified_at"]


def parse_property_files(versions: DataFrame) -> DataFrame:
    """Return one row per file version and key, with its ``value`` and ``line_no``. Requires no shuffle."""
    return versions.select(*_VERSION_KEY, F.inline(parse_properties("content")))


def resolve_property_references(versions: DataFrame) -> DataFrame:
    """Return one row per file version and key, with ``${key}`` references resolved.

    References are scoped to their own file, so each version is resolved within its row, without a shuffle.
    """
    parsed = versions.select(
        *_VERSION_KEY,
        optimization_barrier(parse_properties("content")).alias("entries"),
    )
    return parsed.select(*_VERSION_KEY, F.inline(resolve_properties(F.col("entries"))))


def version_at_submit(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """For each run and properties file, return the version as of submission and when it was replaced.

    This as-of join unions file usages and versions into one timeline to avoid pairing each run with every version.
    """
    submissions = runs.select(
        *RUN_KEY, "spark_conf", F.col("submitted_at").alias("at")
    ).distinct()
    usage_events = (
        with_settings(
            submissions,
            {"files": parse_list_setting(get_setting("settings", "spark.files"))},
        )
        .select(*RUN_KEY, "at", F.explode_outer("files").alias("uri"))
        .filter(F.col("uri").endswith(".properties"))
    )
    version_events = versions.select(*_VERSION_KEY, F.col("modified_at").alias("at"))
    file_sequences = Sequences.over_time(
        ["uri"], "at", F.asc_nulls_last("modified_at"), *RUN_KEY
    )
    timeline = file_sequences.carry(
        usage_events.unionByName(version_events, allowMissingColumns=True),
        earlier={"before": (F.max, "modified_at")},
        later={"after": (F.min, "modified_at")},
    )
    reverse_window = file_sequences.inside.orderBy(
        F.desc("at"), F.asc_nulls_first("modified_at")
    )
    versioned_events = timeline.select(
        *RUN_KEY,
        "uri",
        F.greatest("before", F.max("modified_at").over(file_sequences.inside)).alias(
            "version_at"
        ),
        F.least("after", F.min("modified_at").over(reverse_window)).alias(
            "replaced_at"
        ),
    )
    return versioned_events.filter(F.col("job_run_id").isNotNull())
