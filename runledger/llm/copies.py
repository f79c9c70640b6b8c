"""Number exact duplicate rows so that arbitrarily large groups can be distributed across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 256


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index within each group of identical rows. Nulls compare as equal.

    Duplicates are counted and then regenerated in small chunks across tasks. Unlike a row position or a
    random salt, the resulting index is deterministic under task retries.
    """
    counts = df.groupBy(df.columns).agg(F.count("*").alias("copies"))
    chunks = counts.withColumn(
        "copy",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_CHUNK))),
    )
    copy_indices = F.sequence(
        "copy", F.least(F.col("copy") + _COPIES_PER_CHUNK, "copies") - 1
    )
    return chunks.repartition(*df.columns, "copy").select(
        *df.columns, F.explode(copy_indices).alias("copy")
    )
