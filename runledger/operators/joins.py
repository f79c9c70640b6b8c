"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUTE = "_route"
_BITMAP_INDEX_BITS = 22


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per join key.

    Spark broadcasts the lookup table if its measured size allows. Otherwise adaptive query execution
    can split a hot key across tasks, but only if both sides are shuffled right before the join and no
    later step relies on that partitioning. An upstream or downstream aggregation on the same key
    silently disables this optimization. Adding a hash of the key to the join keys forces dedicated
    shuffles for the join. The key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*on)
    return (
        df.withColumn(_ROUTE, key_hash)
        .join(lookup_df.withColumn(_ROUTE, key_hash), [*on, _ROUTE], how)
        .drop(_ROUTE)
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it has at most ``max_rows`` rows. Assumes narrow, fixed-width rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most rows of a wide ``df`` with no match in ``keys_df`` at scan time. An exact join must still follow.

    Uses a single-hash Bloom filter of 2**28 bits. Only its non-zero words are broadcast, so at most about four
    million pairs of longs regardless of key count. With ten million keys, the false positive rate is about 4%.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.shiftrightunsigned(key_hash, 64 - _BITMAP_INDEX_BITS)
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return df.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (bitmask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )
