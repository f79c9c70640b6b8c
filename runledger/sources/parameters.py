"""Parse a single job's properties file and submit parameters."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from runledger.functions.properties import parse_properties
from runledger.functions.settings import parse_assignments, settings_map
from runledger.sources.files import read_text


def read_parameters(spark: SparkSession, location: str) -> dict[str, str]:
    """Read the small properties file submitted with a job into a dict."""
    entries = parse_properties(F.lit(read_text(spark, location)))
    return {
        entry.key: entry.value
        for entry in spark.range(1, numPartitions=1).select(entries).first()[0]
    }


def parse_submit_parameters(
    spark: SparkSession, parameters: str | None
) -> dict[str, str]:
    """Parse settings from a string such as ``--conf key=value``, using the same rules as for recorded runs."""
    if not parameters:
        return {}
    settings = settings_map(parse_assignments(F.lit(parameters), forced={}))
    return spark.range(1, numPartitions=1).select(settings).first()[0]
