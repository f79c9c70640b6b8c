"""Run user-supplied SQL: a single statement, a script or a parameterized query."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from runledger.functions.sql_text import split_statements
from runledger.session import scoped_settings

# With substitution enabled, Spark expands ${name} even inside literals, and unknown names become empty strings.
_NO_SUBSTITUTION_CONF = {"spark.sql.variable.substitute": "false"}


def run_sql_query(spark: SparkSession, sql: str) -> DataFrame:
    """Run one statement verbatim against the catalog, with variable substitution disabled."""
    with scoped_settings(spark, _NO_SUBSTITUTION_CONF):
        return spark.sql(sql)


def run_parameterized_sql(
    spark: SparkSession, sql: str, params: Mapping[str, object]
) -> DataFrame:
    """Run a parameterized query with ``:name`` for values and ``IDENTIFIER(:name)`` for table and column names.

    Values are bound as parameters and never parsed as SQL. An unbound parameter marker raises an error.
    """
    with scoped_settings(spark, _NO_SUBSTITUTION_CONF):
        return spark.sql(sql, args=dict(params))


def run_sql_script(spark: SparkSession, script: str | Sequence[str]) -> DataFrame:
    """Run statements in order in one session and return the last result.

    ``SET`` applies to subsequent statements, which can also reference the value as ``${name}``. The first error is
    raised; later statements are skipped and earlier ones are not rolled back. A ``BEGIN ... END`` block is a single
    statement that contains semicolons, so pass it as a list element.
    """
    statements = split_statements(script) if isinstance(script, str) else list(script)
    if not statements:
        raise ValueError("The script holds no statement")
    for statement in statements[:-1]:
        # Queries are lazy, so write to the noop sink to force evaluation and surface runtime errors.
        result = spark.sql(statement)
        if not result.isLocal():
            result.write.format("noop").mode("overwrite").save()
    return spark.sql(statements[-1])
