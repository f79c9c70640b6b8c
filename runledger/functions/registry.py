"""Register user-defined functions so that submitted SQL can call them by name."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.udtf import UserDefinedTableFunction

from runledger.functions import sql_text


@dataclass(frozen=True)
class SqlFunction:
    """A scalar or table function written in SQL. Spark inlines it, so there is no call overhead."""

    parameters: str
    returns: str
    body: str


UserFunction = SqlFunction | UserDefinedTableFunction | Callable

FINGERPRINT = SqlFunction(
    "sql_text STRING", "STRING", sql_text.fingerprint_sql("sql_text")
)
STATEMENTS = SqlFunction(
    "script STRING",
    "TABLE (statement_no INT, statement STRING)",
    f"SELECT pos + 1, col FROM posexplode({sql_text.statements_sql('script')})",
)
BUILT_IN_FUNCTIONS = {"sql_fingerprint": FINGERPRINT, "sql_statements": STATEMENTS}


def register_functions(
    spark: SparkSession, functions: Mapping[str, UserFunction] = BUILT_IN_FUNCTIONS
) -> None:
    """Register SQL functions, Python and pandas UDFs, pandas aggregates or UDTFs for this session."""
    for name, function in functions.items():
        if isinstance(function, SqlFunction):
            signature = f"{name}({function.parameters}) RETURNS {function.returns}"
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {function.body}"
            )
        elif isinstance(function, UserDefinedTableFunction):
            spark.udtf.register(name, function)
        else:
            spark.udf.register(name, function)
