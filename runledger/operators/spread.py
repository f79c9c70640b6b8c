"""Exact, robust statistics for large groups of integers.

Each aggregate reduces a frequency table (the keys, ``value`` and its ``weight``) to one row per key.
Using frequencies instead of raw values keeps the computation distributed: Spark's built-in exact
``median``, like a pandas aggregate, holds a whole group in the memory of one task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.operators.joins import lookup_join
from runledger.operators.sequences import Sequences
from runledger.workspace import materialize

# Takes a frequency table and its keys; returns the keys, ``center`` and ``spread``.
DispersionMeasure = Callable[[DataFrame, Sequence[str]], DataFrame]

_VALUES_PER_CHUNK_BITS = 18


def median(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` per key, averaging the two middle values when the total weight is even."""
    sequences = Sequences(
        keys, ["value", "weight"], F.shiftright("value", _VALUES_PER_CHUNK_BITS)
    )
    offsets_df = sequences.carry(
        frequencies,
        earlier={"below": (F.sum, "weight")},
        later={"above": (F.sum, "weight")},
    )
    running_weight = F.sum("weight").over(
        sequences.inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    chunk_weight = F.sum("weight").over(sequences.whole_chunk)
    cumulative_df = offsets_df.withColumns(
        {
            "through": F.zeroifnull("below") + running_weight,
            "total": F.zeroifnull("below") + chunk_weight + F.zeroifnull("above"),
        }
    )
    is_middle_value = F.col("total").between(
        2 * (F.col("through") - F.col("weight")), 2 * F.col("through")
    )
    return (
        cumulative_df.where(is_middle_value)
        .groupBy(*keys)
        .agg(((F.min("value") + F.max("value")) / 2).alias("median"))
    )


def median_absolute_deviation(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the median and unscaled median absolute deviation per key. Implements :data:`DispersionMeasure`."""
    medians_df = materialize(
        median(frequencies, keys).withColumnRenamed("median", "center"), "medians"
    )
    # The median may fall halfway between two values, so double the deviations to keep them integers.
    doubled_deviation = F.abs(2 * F.col("value") - (2 * F.col("center")).cast("long"))
    deviations_df = lookup_join(frequencies, medians_df, keys, "inner").withColumn(
        "value", doubled_deviation
    )
    return median(deviations_df, [*keys, "center"]).select(
        *keys, "center", (F.col("median") / 2).alias("spread")
    )
