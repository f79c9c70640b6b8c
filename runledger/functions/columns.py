"""Shared helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark inlines an expression at every reference, so inside an array lambda it would otherwise be
    recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` so that the optimizer does not inline it into downstream filters and function calls."""
    return F.explode(F.array(value))


def last_per_key(entries: Column) -> Column:
    """Deduplicate an array of structs on ``key``, keeping the last entry for each key. The result is sorted by key."""
    indexed = F.transform(
        entries,
        lambda entry, index: F.struct(
            entry["key"].alias("key"), index.alias("place"), entry.alias("entry")
        ),
    )

    def keep_last(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, index: ~entry["key"].eqNullSafe(
                F.get(ordered, index + 1)["key"]
            ),
        )

    return bind_once(F.sort_array(indexed), keep_last)["entry"]


def positions_where(items: ColumnLike, predicate: Callable[[Column], Column]) -> Column:
    """Return the 1-based positions of the array elements that satisfy ``predicate``."""
    return F.array_compact(
        F.transform(items, lambda item, index: F.when(predicate(item), index + 1))
    )


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null so that they do not propagate into sums."""
    return F.when(F.abs(value) < float("inf"), column(value))
