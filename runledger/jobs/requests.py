"""Jobs that write pending job requests to an outbox and ingest submitted requests into a typed table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.operators.requests import (
    PAYLOAD_SCHEMA,
    enrich_requests,
    parse_payloads,
    payload_fields,
    to_payload,
)
from runledger.sources import files
from runledger.sources.formats import read_format, write_format
from runledger.workspace import materialize


def prepare_requests(
    requests: DataFrame, applications: DataFrame, folder: str, replace: bool = False
) -> DataFrame:
    """Enrich queued requests, write them out and return all rows as read back. No requests are submitted.

    Ready requests are written to ``<folder>/ready`` as JSON Lines start-run payloads, including
    their ``requestId``. The rest are written to ``<folder>/set_aside`` with their ``verdict``. If
    ``replace`` is set, existing output is overwritten.
    """
    enriched_df = materialize(
        enrich_requests(requests, applications), "completed-requests"
    )
    is_ready = F.col("verdict") == "ready"
    payloads_df = enriched_df.filter(is_ready).select(
        F.col("request_id").alias("requestId"), to_payload().alias("payload")
    )
    write_format(
        payloads_df.select("requestId", "payload.*"), f"{folder}/ready", "json", replace
    )
    rejected_df = files.write_and_read_back(
        enriched_df.filter(~is_ready), f"{folder}/set_aside", replace=replace
    )

    schema = StructType.fromDDL(PAYLOAD_SCHEMA).add("requestId", "long")
    ready_df = read_format(
        requests.sparkSession, f"{folder}/ready", "json", schema
    ).select(F.struct("*").alias("call"))
    fields = {
        "request_id": F.col("call.requestId"),
        **payload_fields(F.col("call")),
        "verdict": F.lit("ready"),
    }
    return (
        ready_df.withColumns(fields)
        .select(rejected_df.columns)
        .unionByName(rejected_df)
    )


@dataclass(frozen=True)
class RequestTable:
    """Table of audited start-run calls. Valid calls are parsed; invalid ones are quarantined with their raw payload.

    Both are stored as partitions of one directory, so each load parses a payload once and needs a single commit.
    """

    spark: SparkSession
    folder: str

    _SCHEMA = (
        "audit_id bigint, application_id string, job_role string, job_name string, entry_point string, "
        "arguments array<string>, submit_parameters string, log_uri string, sql_text string, verdict string, "
        "payload string, route string"
    )

    def ingest(self, audit_df: DataFrame) -> None:
        """Append calls whose ``audit_id`` is not yet in the table, so reruns are idempotent."""
        if files.exists(self.spark, self.folder):
            audit_df = audit_df.distinct().join(self._stored(), "audit_id", "left_anti")
        is_valid = F.col("verdict") == "ok"
        routed_df = parse_payloads(audit_df).withColumns(
            {
                "payload": F.when(~is_valid, F.col("payload")),
                "route": F.when(is_valid, "accepted").otherwise("quarantine"),
            }
        )
        routed_df.write.mode("append").partitionBy("route").parquet(self.folder)

    def accepted(self) -> DataFrame:
        """Return the calls with verdict ``ok``."""
        return (
            self._stored().filter(F.col("route") == "accepted").drop("route", "payload")
        )

    def quarantined(self) -> DataFrame:
        """Return the calls with verdict ``malformed`` or ``incomplete``."""
        return self._stored().filter(F.col("route") == "quarantine").drop("route")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(self.folder)
