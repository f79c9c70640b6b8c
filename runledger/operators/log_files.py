"""Process compressed driver logs. Inputs use the ``log_objects`` schema, from a table or ``read_log_tree``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import uris
from runledger.functions.bulky import expand_column
from runledger.functions.compression import gunzip_text
from runledger.functions.states import FAILED, RUN_KEY
from runledger.functions.times import epoch_micros
from runledger.operators.joins import lookup_join, prefilter_by_keys
from runledger.sources.log_tree import fetch_bodies, fetch_files
from runledger.workspace import materialize

LOG_KEY = [*RUN_KEY, "log_type"]


def decode_driver_logs(objects: DataFrame) -> DataFrame:
    """Return the run key, log type and decompressed text of each driver log, skipping executor and rotated logs.

    Unreadable logs are kept, with empty ``content`` and ``readable`` set to false.
    """
    return _decompress_bodies(
        objects.filter(F.col("uri").rlike(uris.DRIVER_LOG_PATTERN))
    ).select(
        "uri",
        *uris.parse_driver_log_uri("uri"),
        F.coalesce("text", F.lit("")).alias("content"),
        F.col("text").isNotNull().alias("readable"),
        "modified_at",
    )


def failure_diagnostics(
    runs_with_status: DataFrame, objects: DataFrame | None = None
) -> DataFrame:
    """Return each failed run's stderr and stdout (``log_order`` 1 and 2), using ``''`` if missing or unreadable.

    Logs are looked up in ``objects`` if provided, and otherwise fetched directly by URI. In both cases,
    only the logs of failed runs are transferred and decompressed.
    """
    log_uris = _failed_run_log_uris(runs_with_status)
    raw_logs = (
        fetch_bodies(log_uris)
        if objects is None
        else _join_objects(log_uris, objects.select("uri", "body"))
    )
    return _decompress_bodies(raw_logs).select(
        *LOG_KEY,
        "log_order",
        F.col("uri").alias("log_uri"),
        F.coalesce("text", F.lit("")).alias("content"),
    )


def log_reports(
    runs: DataFrame, resolve_uri: Callable[[Column], Column] = lambda uri: uri
) -> DataFrame:
    """Build the ``report`` a client prints for each run: the URIs and full contents of its stderr and stdout.

    ``runs`` must contain ``logs_prefix`` and the run key. Executors open only those two files per run, with no
    directory listing. ``resolve_uri`` can map a URI to a mirror or mount. A missing or unreadable file yields
    empty text, and a run without a prefix yields a null report.
    """
    df = runs.select(*RUN_KEY, "logs_prefix")
    sections = []
    uris_by_type = {
        log_type: uris.driver_log_uri(F.lit(log_type)) for log_type in uris.LOG_TYPES
    }
    df = fetch_files(
        df, **{log_type: resolve_uri(uri) for log_type, uri in uris_by_type.items()}
    )
    for log_type, uri in uris_by_type.items():
        df = expand_column(df, log_type, gunzip_text, log_type, "string")
        sections += [
            F.lit(f"Fetching {log_type} from "),
            uri,
            F.lit("\n"),
            F.nvl(log_type, F.lit("")),
            F.lit("\n"),
        ]
    return df.select(*RUN_KEY, F.concat(*sections).alias("report"))


def log_availability(
    runs_with_status: DataFrame, objects: DataFrame, archive: DataFrame
) -> DataFrame:
    """Report the availability of each failed run's logs, to help explain empty diagnostics.

    ``availability`` is the first matching status of ``in_store``, ``archived``, ``unreadable`` (in the
    store, but corrupt), ``no_location`` (the run has no log prefix) and ``missing``.
    """
    stored = objects.select("uri", "body", F.lit(True).alias("stored"))
    archived = archive.filter(F.col("content").isNotNull()).select(
        *LOG_KEY, F.lit(True).alias("archived")
    )
    availability = (
        F.when(F.col("readable"), "in_store")
        .when(F.col("archived"), "archived")
        .when(F.col("stored"), "unreadable")
        .when(F.col("uri").isNull(), "no_location")
        .otherwise("missing")
    )
    return (
        _decompress_bodies(
            _join_objects(_failed_run_log_uris(runs_with_status), stored)
        )
        .withColumn("readable", F.col("text").isNotNull())
        .join(archived, LOG_KEY, "left")
        .select(
            *LOG_KEY, F.col("uri").alias("log_uri"), availability.alias("availability")
        )
    )


def archive_changes(archive: DataFrame, decoded_logs: DataFrame) -> DataFrame:
    """Return readable logs to upsert: not yet archived (``inserted``) or newer than the archived copy (``updated``).

    Logs are deduplicated by latest ``modified_at``, with ties broken by the lowest URI.
    Deduplication uses metadata only, so content is transferred just for the selected logs.
    """
    latest_first = F.struct(-epoch_micros("modified_at"), "uri")
    latest_uploads = (
        decoded_logs.filter("readable")
        .groupBy(LOG_KEY)
        .agg(
            F.min_by("uri", latest_first).alias("uri"),
            F.max("modified_at").alias("modified_at"),
        )
    )
    archived_at = F.col("archived_at")
    action = F.when(archived_at.isNull(), "inserted").when(
        F.col("modified_at") > archived_at, "updated"
    )
    upserts = (
        latest_uploads.join(
            archive.select(*LOG_KEY, F.col("modified_at").alias("archived_at")),
            LOG_KEY,
            "left",
        )
        .select(*LOG_KEY, "uri", "modified_at", action.alias("action"))
        .filter(F.col("action").isNotNull())
    )
    return _join_objects(upserts, decoded_logs.select("uri", "content")).select(
        *LOG_KEY, "content", "modified_at", "action"
    )


def _join_objects(log_uris: DataFrame, objects: DataFrame) -> DataFrame:
    """Join ``objects`` on ``uri``, prefiltering them to avoid shuffling unmatched objects."""
    log_uris = materialize(log_uris, "wanted-logs")
    return lookup_join(log_uris, prefilter_by_keys(objects, log_uris, ["uri"]), ["uri"])


def _decompress_bodies(df: DataFrame) -> DataFrame:
    return expand_column(df, "body", gunzip_text, "text", "string")


def _failed_run_log_uris(runs_with_status: DataFrame) -> DataFrame:
    return (
        runs_with_status.filter(F.col("status") == FAILED)
        .select(
            *RUN_KEY,
            "logs_prefix",
            F.posexplode(F.lit(uris.LOG_TYPES)).alias("place", "log_type"),
        )
        .select(
            *LOG_KEY,
            (F.col("place") + 1).alias("log_order"),
            uris.driver_log_uri("log_type").alias("uri"),
        )
    )
