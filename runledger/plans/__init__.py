"""Ready-to-run reports and sample tasks over a data directory.

Each plan is a function of ``(spark, data_dir)`` that reads the tables it needs and applies the library's
operators or jobs. Plans that write output take an optional destination, which defaults to a unique
path in the shared working directory. The destination must be new or empty, unless the plan updates
an existing table there or is called with ``replace`` to overwrite its previous output.

Where a result can be expressed in SQL, ``sql/<name>.sql`` provides a DuckDB reference query. It is
written for clarity, not scale, and the tests validate the Spark implementation against it.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from runledger.plans import (
    configuration,
    forecasts,
    logs,
    runs,
    schedules,
    sql_usage,
    storage,
    tasks,
)

Plan = Callable[..., DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in (
            tasks,
            runs,
            schedules,
            configuration,
            storage,
            logs,
            sql_usage,
            forecasts,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def duckdb_sql(name: str) -> str:
    """Load a plan's DuckDB query, inlining each ``{{other}}`` reference as a subquery."""
    return expand_sql(
        (resources.files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql(text: str) -> str:
    """Expand the ``{{name}}`` placeholders in a DuckDB query into subqueries."""
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{duckdb_sql(match[1])})", text
    )
