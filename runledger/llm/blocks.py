"""Count hashed keys across a corpus when there are too many to shuffle one row per key.

Documents are hash-partitioned into blocks. Each block pre-aggregates its key counts and sends them as packed
messages to buckets assigned by key. Each bucket sums the counts and responds to each block with the keys that
occur more than once. A key present in every document therefore costs one entry per block, and a unique key
needs no response. The number of blocks and buckets scales with the corpus, while their size stays bounded.

Within a bucket, a key is identified by a 32-bit hash. In the rare case of a collision the keys are counted
together, so counts may be overestimated but never underestimated, and equal keys always get the same result.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.arrays import pack_binary, run_offsets, unpack_binary
from runledger.llm.copies import number_duplicates
from runledger.llm.working_tables import materialize
from runledger.operators.joins import broadcast_if_small

_SMALLEST_BLOCK, _LARGEST_BLOCK = 2**20, 2**24
_KEYS_PER_MESSAGE = 64
_ROW_OVERHEAD_BYTES = 64
_MESSAGE_SCHEMA = "block long, bucket long, codes binary, counts binary, labels binary"
_BUCKET_SHIFT = np.uint64(32)


@dataclass(frozen=True)
class Block:
    """The documents in one block, sorted by ID and key, with their UTF-8 bytes in a single buffer."""

    number: int
    doc_ids: pa.ChunkedArray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> "Block":
        docs = docs.sort_by(
            [("doc_id", "ascending"), ("key", "ascending")], null_placement="at_start"
        )
        return cls(
            docs["block"][0].as_py(), docs["doc_id"], *unpack_binary(docs["text"])
        )


@dataclass(frozen=True)
class KeyCounts:
    """Corpus-wide counts and labels for the keys in one block."""

    answers: pa.Table
    buckets: int

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's count and, for repeated keys with labels, its minimum label."""
        responses = self.answers.sort_by("bucket")
        codes, offsets = unpack_binary(responses["codes"], np.uint32)
        repeated_keys = (
            np.repeat(
                responses["bucket"].to_numpy().astype(np.uint64) << _BUCKET_SHIFT,
                np.diff(offsets),
            )
            | codes
        )
        counts = np.ones(len(keys), np.int64)
        labels = np.zeros(len(keys), np.uint32)
        if len(repeated_keys):
            bucketed_keys = _bucket_keys(keys, self.buckets)
            indices = np.searchsorted(repeated_keys[:-1], bucketed_keys)
            is_repeated = repeated_keys[indices] == bucketed_keys
            counts[is_repeated] = unpack_binary(responses["counts"], np.uint32)[0][
                indices[is_repeated]
            ]
            if not responses["labels"].null_count:
                labels[is_repeated] = unpack_binary(responses["labels"], np.uint32)[0][
                    indices[is_repeated]
                ]
        return counts, labels


class BlockedCorpus:
    """Documents (``doc_id``, ``text``) partitioned into blocks. All steps of a query reuse one shuffle of the texts.

    A row's ``key`` is the ``xxhash64`` of its ID and text, and each block covers one key range. Rows with duplicate
    or null IDs are therefore distributed like any others, and are ordered by key regardless of the block count.
    Once exact duplicates of a row fill a block, the rest go to overflow blocks numbered after the regular ones.

    A count message holds about ``block_bytes**2 / corpus bytes`` keys, so the default block size scales from
    1 to 16 MiB with the square root of the corpus size.
    """

    def __init__(self, docs: DataFrame, block_bytes: int | None = None):
        texts_df = docs.select(
            F.col("doc_id").cast("long"),
            F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        )
        texts_df = texts_df.withColumn("key", F.xxhash64("doc_id", "text"))
        sizes_df = _sizes(texts_df, block_bytes or _SMALLEST_BLOCK)
        total_bytes, num_skewed_keys = sizes_df.agg(
            F.zeroifnull(F.sum("bytes")), F.count("key")
        ).first()
        block_bytes = block_bytes or min(
            max(math.isqrt(total_bytes * _KEYS_PER_MESSAGE), _SMALLEST_BLOCK),
            _LARGEST_BLOCK,
        )
        self.blocks = total_bytes // block_bytes + 1
        block_id = F.shiftright((F.shiftright("key", 32) + 2**31) * self.blocks, 32)
        blocked_df = texts_df.withColumn("block", block_id)
        if num_skewed_keys:
            skewed_keys_df = broadcast_if_small(sizes_df.select("key").dropna())
            salt = F.floor(F.col("copy") * _estimate_row_bytes() / block_bytes)
            overflow_block_id = self.blocks + F.pmod(
                F.xxhash64("key", salt), self.blocks
            )
            duplicates_df = number_duplicates(
                texts_df.join(skewed_keys_df, "key", "left_semi")
            )
            salted_df = duplicates_df.withColumn(
                "block", F.when(salt == 0, block_id).otherwise(overflow_block_id)
            ).drop("copy")
            blocked_df = blocked_df.join(
                skewed_keys_df, "key", "left_anti"
            ).unionByName(salted_df)
        self._rows = blocked_df.repartition("block")

    def with_rows(
        self, df: DataFrame, func: Callable[[Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the corpus with ``df`` on ``block`` and apply ``func`` to each block and its matching rows."""
        aliased_df = df.select([F.col(name).alias(name) for name in df.columns])
        cogrouped = self._rows.groupBy("block").cogroup(aliased_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda docs, block_rows: func(Block.of(docs), block_rows), schema
        )

    def with_key_counts(
        self,
        extract_keys: Callable[[Block], tuple[np.ndarray, np.ndarray | None]],
        bytes_per_key: int,
        func: Callable[[Block, KeyCounts], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count keys across the corpus, then apply ``func`` to each block and its key counts.

        ``extract_keys`` returns a block's uniformly hashed 64-bit keys, about one per ``bytes_per_key`` bytes of
        text, and optionally a 32-bit label for each.
        """
        num_buckets = self.blocks // bytes_per_key + 1

        def count_block_keys(docs: pa.Table) -> pa.Table:
            block = Block.of(docs)
            return _build_count_messages(
                block.number, num_buckets, *extract_keys(block)
            )

        messages_df = self._rows.groupBy("block").applyInArrow(
            count_block_keys, _MESSAGE_SCHEMA
        )
        responses_df = messages_df.groupBy("bucket").applyInArrow(
            _build_count_responses, _MESSAGE_SCHEMA
        )
        return self.with_rows(
            responses_df,
            lambda block, responses: func(block, KeyCounts(responses, num_buckets)),
            schema,
        )


def _estimate_row_bytes() -> Column:
    return F.length("text").cast("long") + _ROW_OVERHEAD_BYTES


def _sizes(texts_df: DataFrame, skew_threshold_bytes: int) -> DataFrame:
    """Sum ``bytes`` per ``key`` whose duplicates exceed ``skew_threshold_bytes``, grouping the rest under null."""
    key_sizes_df = texts_df.groupBy("key").agg(
        F.sum(_estimate_row_bytes()).alias("bytes"),
        F.max(_estimate_row_bytes()).alias("one"),
    )
    skewed_key = F.when(
        F.col("bytes") - F.col("one") > skew_threshold_bytes, F.col("key")
    )
    return materialize(
        key_sizes_df.groupBy(skewed_key.alias("key")).agg(
            F.sum("bytes").alias("bytes")
        ),
        "corpus-sizes",
    )


def _bucket_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the keys with their upper 32 bits replaced by their bucket ID."""
    return (
        (keys >> _BUCKET_SHIFT) * np.uint64(num_buckets)
        >> _BUCKET_SHIFT
        << _BUCKET_SHIFT
    ) | keys.astype(np.uint32)


def _build_count_messages(
    block_id: int, num_buckets: int, keys: np.ndarray, labels: np.ndarray | None
) -> pa.Table:
    bucketed_keys = _bucket_keys(keys, num_buckets)
    if labels is not None:
        labels = labels[np.argsort(bucketed_keys)]
    bucketed_keys.sort()
    key_offsets = run_offsets(bucketed_keys)
    distinct_keys = bucketed_keys[key_offsets[:-1]]
    bucket_offsets = run_offsets(distinct_keys >> _BUCKET_SHIFT)
    num_messages = len(bucket_offsets) - 1
    return pa.table(
        {
            "block": np.full(num_messages, block_id),
            "bucket": (distinct_keys[bucket_offsets[:-1]] >> _BUCKET_SHIFT).astype(
                np.int64
            ),
            "codes": pack_binary(distinct_keys.astype(np.uint32), bucket_offsets),
            "counts": pack_binary(
                _saturating_cast(np.diff(key_offsets), np.uint16), bucket_offsets
            ),
            "labels": (
                pa.nulls(num_messages, pa.binary())
                if labels is None
                else pack_binary(
                    np.minimum.reduceat(labels, key_offsets[:-1]), bucket_offsets
                )
            ),
        }
    )


def _build_count_responses(parcels: pa.Table) -> pa.Table:
    codes, offsets = unpack_binary(parcels["codes"], np.uint32)
    entries = np.sort(
        codes.astype(np.uint64) << _BUCKET_SHIFT
        | np.arange(len(codes), dtype=np.uint32)
    )
    sort_order = entries.astype(np.uint32)
    code_offsets = run_offsets(entries >> _BUCKET_SHIFT)

    def aggregate_by_code(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        aggregated = np.empty_like(values)
        aggregated[sort_order] = np.repeat(
            ufunc.reduceat(values[sort_order], code_offsets[:-1]), np.diff(code_offsets)
        )
        return aggregated

    totals = aggregate_by_code(
        np.add, unpack_binary(parcels["counts"], np.uint16)[0].astype(np.int64)
    )
    repeated_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(repeated_indices, offsets)
    labels = parcels["labels"]
    if not labels.null_count:
        labels = pack_binary(
            aggregate_by_code(np.minimum, unpack_binary(labels, np.uint32)[0])[
                repeated_indices
            ],
            offsets,
        )
    responses = {
        "block": parcels["block"],
        "bucket": parcels["bucket"],
        "codes": pack_binary(codes[repeated_indices], offsets),
        "counts": pack_binary(
            _saturating_cast(totals[repeated_indices], np.uint32), offsets
        ),
        "labels": labels,
    }
    return pa.table(responses).filter(np.diff(offsets) > 0)


def _saturating_cast(counts: np.ndarray, dtype: type) -> np.ndarray:
    return np.minimum(counts, np.iinfo(dtype).max).astype(dtype)
