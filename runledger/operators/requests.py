"""Enrich queued job submission requests and validate raw payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.settings import build_submit_parameters
from runledger.functions.uris import script_uri, staged_uri
from runledger.operators.joins import lookup_join

# Schema of a start-run request body, using the service's field names.
PAYLOAD_SCHEMA = """struct<
    applicationId: string,
    executionRoleArn: string,
    name: string,
    jobDriver: struct<
        sparkSubmit: struct<entryPoint: string, entryPointArguments: array<string>, sparkSubmitParameters: string>>,
    configurationOverrides: struct<
        monitoringConfiguration: struct<s3MonitoringConfiguration: struct<logUri: string>>>
>"""
# Argument prefix indicating that the next argument is an inline SQL script.
INLINE_SQL_ARGUMENTS = ["spark-sql", "-e"]

_SPARK_TYPE = "Spark"
_ACTIVE_STATE = "STARTED"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of payload"


def default_applications(applications: DataFrame) -> DataFrame:
    """Return each scope's first listed Spark application in any state, and its first started one."""
    spark_sort_key = F.when(F.col("type") == _SPARK_TYPE, F.struct("list_pos", "id"))
    return applications.groupBy("scope").agg(
        F.min_by("id", spark_sort_key).alias("default_id"),
        F.min_by("state", spark_sort_key).alias("default_state"),
        F.min_by("id", F.when(F.col("state") == _ACTIVE_STATE, spark_sort_key)).alias(
            "active_id"
        ),
    )


def resolve_application(requests: DataFrame, applications: DataFrame) -> DataFrame:
    """Replace a null or empty ``application_id`` with the scope's default, or null if there is no default."""
    defaults = default_applications(applications).select("scope", "default_id")
    resolved_id = F.coalesce(_null_if_empty("application_id"), "default_id")
    return (
        lookup_join(requests, defaults, ["scope"])
        .withColumn("application_id", resolved_id)
        .select(requests.columns)
    )


def audit_default_applications(
    applications: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each scope's default application and the number of requests that rely on it.

    A scope is ``at_risk`` if requests rely on a default that is missing or not started.
    """
    request_counts = requests.groupBy("scope").agg(
        F.count("*").alias("requests"),
        F.count_if(_null_if_empty("application_id").isNull()).alias("default_requests"),
    )
    return (
        default_applications(applications)
        .join(request_counts, "scope", "full")
        .fillna(0, ["requests", "default_requests"])
        .withColumn(
            "at_risk",
            (F.col("default_requests") > 0)
            & ~F.col("default_state").eqNullSafe(_ACTIVE_STATE),
        )
    )


def enrich_requests(requests: DataFrame, applications: DataFrame) -> DataFrame:
    """Enrich each queued request with its application, entry point, submit parameters and log URI.

    ``verdict`` is ``ready``, ``no_application`` or ``no_entry_point``; invalid requests never raise an error.
    """
    has_sql = (F.col("kind") == "sql") & (F.col("sql_text") != "")
    entry_point = F.when(has_sql, staged_uri("requested_at")).when(
        F.col("filename") != "", script_uri()
    )
    validation_status = (
        F.when(F.col("application_id").isNull(), "no_application")
        .when(F.col("entry_point").isNull(), "no_entry_point")
        .otherwise("ready")
    )
    return (
        resolve_application(
            requests.withColumn("entry_point", entry_point), applications
        )
        .select(
            "request_id",
            "application_id",
            "job_role",
            "job_name",
            "entry_point",
            build_submit_parameters().alias("submit_parameters"),
            F.col("logs_prefix").alias("log_uri"),
        )
        .withColumn("verdict", validation_status)
    )


def to_payload() -> Column:
    """Convert a row from :func:`enrich_requests` to a :data:`PAYLOAD_SCHEMA` struct."""
    spark_submit = F.struct("entry_point", F.lit(None), "submit_parameters")
    monitoring = F.struct(F.struct(F.struct("log_uri")))
    return F.struct(
        "application_id", "job_role", "job_name", F.struct(spark_submit), monitoring
    ).cast(PAYLOAD_SCHEMA)


def payload_fields(request: Column) -> dict[str, Column]:
    """Flatten a :data:`PAYLOAD_SCHEMA` struct into a dict keyed by this library's column names."""
    spark_submit = request["jobDriver"]["sparkSubmit"]
    monitoring = request["configurationOverrides"]["monitoringConfiguration"][
        "s3MonitoringConfiguration"
    ]
    return {
        "application_id": request["applicationId"],
        "job_role": request["executionRoleArn"],
        "job_name": request["name"],
        "entry_point": spark_submit["entryPoint"],
        "arguments": spark_submit["entryPointArguments"],
        "submit_parameters": spark_submit["sparkSubmitParameters"],
        "log_uri": monitoring["logUri"],
    }


def parse_payloads(audits: DataFrame) -> DataFrame:
    """Parse each audited start-run request into typed columns, keeping the raw ``payload``.

    ``verdict`` is ``malformed`` unless the payload is exactly one JSON object, ``incomplete`` if the
    application, role or entry point is missing, and ``ok`` otherwise.
    """
    # from_json ignores anything after the first value. Wrap the payload in an array with a
    # sentinel as the second element to detect trailing content.
    wrapped_payload = F.concat(
        F.lit("["), "payload", F.lit(f',{{"name":"{_END_SENTINEL}"}}]')
    )
    items = F.col("items")
    is_single_object = (
        F.col("payload").rlike(r"\A\s*\{")
        & (F.size(items) == 2)
        & (F.get(items, 1)["name"] == _END_SENTINEL)
    )
    request = F.col("request")
    fields = payload_fields(request)
    prefix_len = len(INLINE_SQL_ARGUMENTS)
    sql_text = F.when(
        F.slice("arguments", 1, prefix_len) == F.lit(INLINE_SQL_ARGUMENTS),
        F.get("arguments", prefix_len),
    )
    has_required_fields = (
        (F.col("application_id") != "")
        & (F.col("job_role") != "")
        & (F.col("entry_point") != "")
    )
    validation_status = (
        F.when(request.isNull(), "malformed")
        .when(has_required_fields, "ok")
        .otherwise("incomplete")
    )
    return (
        audits.select("audit_id", "payload")
        .distinct()
        .withColumn(
            "items",
            F.from_json(wrapped_payload, f"array<{PAYLOAD_SCHEMA}>", _STRICT_JSON),
        )
        .withColumn("request", F.when(is_single_object, F.get(items, 0)))
        .withColumns(fields)
        .select(
            "audit_id",
            *fields,
            sql_text.alias("sql_text"),
            validation_status.alias("verdict"),
            "payload",
        )
    )


def _null_if_empty(name: str) -> Column:
    return F.nullif(F.col(name), F.lit(""))
