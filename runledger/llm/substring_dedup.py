"""Exact substring deduplication with a sharded, difference-cover suffix array.

A *window* is a substring of ``length`` bytes within one document, and a *passage* is a run of consecutive
windows. The suffix array identifies the first occurrence of each window; all others are removed. Only
suffixes that might begin with the same window have to be sorted together, so the array is built in shards,
and text is shuffled as passages instead of suffixes:

1. Each window is assigned an *anchor*, a substring selected by content alone (mod-minimizers; Groot
   Koerkamp and Pibiri, 2024). Equal windows have equal anchors, and adjacent windows usually share one.
2. Anchors are counted across the corpus. A window whose anchor occurs once cannot be a duplicate. Every other
   window gets a shard key (the ``route`` column) that depends only on its anchor and determines its shard.
3. Each shard sorts sampled triples, recurses on their ranks, merges the remaining suffixes and compares
   adjacent prefixes. Hashes are only used for partitioning; duplicates are confirmed by comparing bytes.

The data per shard key stays small regardless of the number of duplicates. A rare anchor is keyed by one text
segment that contains it, which keeps near-duplicates in long passages. A common anchor is its own shard key,
and identical passages are deduplicated to their earliest occurrence before the array is built. Windows with
hot (``crowded``) anchors are partitioned individually to avoid skew, each at most once per batch of passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm import arrays
from runledger.llm.blocks import Block, BlockedCorpus, KeyCounts
from runledger.llm.difference_cover import equal_to_previous, build_suffix_array

_GRAM_BYTES = 7
_SLICE_WINDOWS = 2**15
_STRETCH_BYTES = 2**12
_SORT_BYTES = 2**18

_CORPUS_ORDER = [
    ("doc_id", "ascending"),
    ("block", "ascending"),
    ("start", "ascending"),
]
_PASSAGE_SCHEMA = (
    "doc_id long, block long, start long, route long, crowded boolean, passage binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def deduplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    common: int = 128,
    crowded: int = 8192,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also starts earlier in the corpus.

    Corpus order is by ``doc_id``, then by offset within the text. Matches are evaluated on the original input
    and may overlap, but never cross documents. Returns one row per input row: ``doc_id``, ``n_bytes``, the
    maximal ``removed`` byte ranges (end exclusive) and the ``kept`` bytes, which may split a character.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Null ids sort first and ties
    are broken by the ``xxhash64`` of id and text, so the second of two identical rows is an ordinary duplicate.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.

    The remaining parameters tune performance and never change the result. ``common`` and ``crowded`` are the
    occurrence counts above which an anchor is treated as common or as a hot key, respectively.
    """
    if not 16 <= length <= _SLICE_WINDOWS:
        raise ValueError(f"length must lie between 16 and {_SLICE_WINDOWS}")
    deduplicator = _WindowDeduplicator(length, common, crowded)
    corpus = BlockedCorpus(docs, block_bytes)
    n_shards = corpus.blocks
    passages_df = corpus.with_key_counts(
        deduplicator.labelled_anchors,
        length // 6,
        deduplicator.passages,
        _PASSAGE_SCHEMA,
    )
    first_occurrences_df = (
        _deduplicate_passages(passages_df)
        .mapInArrow(
            lambda batches: deduplicator.deal(batches, n_shards),
            f"shard long, passages array<struct<{_PASSAGE_SCHEMA}>>",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: deduplicator.first_occurrences(shard),
            "block long, start long, end long",
        )
    )
    candidates_df = passages_df.select(
        "block",
        "start",
        (F.col("start") + F.length("passage") - (length - 1)).alias("end"),
    )
    weighted_ranges_df = candidates_df.withColumn("repeats", F.lit(1)).unionByName(
        first_occurrences_df.withColumn("repeats", F.lit(-1))
    )
    return corpus.with_rows(weighted_ranges_df, deduplicator.cut, _RESULT_SCHEMA)


def _deduplicate_passages(passages_df: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("doc_id", "block", "start")).alias("earliest")
    dedup_keys = ["route", "crowded", "passage"]
    return (
        passages_df.groupBy(dedup_keys).agg(earliest).select("earliest.*", *dedup_keys)
    )


@dataclass(frozen=True)
class _WindowDeduplicator:
    """Executor-side deduplication steps. A window is identified by its start offset in its block's buffer."""

    length: int
    common: int
    crowded: int

    def labelled_anchors(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's anchor hashes, each labelled with a hash identifying its document segment."""
        starts, _, rows, anchors = self._anchored_runs(block)
        segment_starts = starts - (starts - block.offsets[rows]) % _STRETCH_BYTES
        return anchors, arrays.mix64(
            segment_starts.astype(np.uint64) + np.uint64(block.number << 32)
        ).astype(np.uint32)

    def passages(self, block: Block, anchor_counts: KeyCounts) -> pa.Table:
        """Return windows with repeated anchors, merging adjacent windows with the same shard key into passages."""
        starts, ends, rows, anchors = self._anchored_runs(block)
        counts, segment_ids = anchor_counts.look_up(anchors)
        shard_keys = np.where(counts > self.common, anchors, segment_ids).view(np.int64)
        starts, ends, rows, shard_keys, is_hot = (
            column[counts > 1]
            for column in (starts, ends, rows, shard_keys, counts > self.crowded)
        )
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (
            (starts[1:] != ends[:-1])
            | (shard_keys[1:] != shard_keys[:-1])
            | (is_hot[1:] != is_hot[:-1])
        )
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        sizes = ends[is_last] - starts[is_first] + (self.length - 1)
        return pa.table(
            {
                "doc_id": block.doc_ids.take(rows[is_first]),
                "block": np.full(len(sizes), block.number),
                "start": starts[is_first],
                "route": shard_keys[is_first],
                "crowded": is_hot[is_first],
                "passage": arrays.pack_binary(
                    block.data[arrays.concat_ranges(starts[is_first], sizes)],
                    arrays.lengths_to_offsets(sizes),
                ),
            }
        )

    def deal(
        self, batches: Iterator[pa.RecordBatch], n_shards: int
    ) -> Iterator[pa.RecordBatch]:
        """Hash-partition each batch of passages into one list per shard.

        Passages with hot anchors are split into distinct windows, each with its own shard key.
        """
        for batch in batches:
            for passages in chain(
                [batch.filter(pc.invert(batch["crowded"]))],
                self._distinct_windows(batch),
            ):
                shard_ids = (
                    arrays.mix64(passages["route"].to_numpy().view(np.uint64))
                    % n_shards
                ).astype(np.int64)
                order = np.argsort(shard_ids)
                offsets = arrays.run_offsets(shard_ids[order])
                passage_lists = pa.ListArray.from_arrays(
                    offsets, passages.take(order).to_struct_array()
                )
                yield pa.record_batch(
                    {"shard": shard_ids[order[offsets[:-1]]], "passages": passage_lists}
                )

    def first_occurrences(self, passage_lists: pa.Table) -> pa.Table:
        """Return the ranges of a shard's windows that are first occurrences, sorting a few shard keys at a time."""
        shard = pa.Table.from_struct_array(
            pc.list_flatten(passage_lists["passages"])
        ).sort_by("route")
        key_offsets = arrays.run_offsets(shard["route"].to_numpy())
        chunks = arrays.iter_chunk_slices(
            arrays.unpack_binary(shard["passage"])[1][key_offsets], _SORT_BYTES
        )
        return pa.concat_tables(
            self._firsts(shard[key_offsets[chunk.start] : key_offsets[chunk.stop]])
            for chunk in chunks
        )

    def cut(self, block: Block, weighted_ranges: pa.Table) -> pa.Table:
        """Remove candidate windows that are not first occurrences from a block's documents."""
        size = len(block.data)
        is_duplicate = _coverage_mask(
            size,
            *(weighted_ranges[name].to_numpy() for name in ("start", "end", "repeats")),
        )
        starts, ends = arrays.find_true_runs(is_duplicate)
        is_removed = _coverage_mask(size, starts, ends + (self.length - 1), 1)
        removed_spans, retained_bytes = [], []
        for start, end in zip(block.offsets[:-1], block.offsets[1:]):
            removed_spans.append(
                list(zip(*arrays.find_true_runs(is_removed[start:end])))
            )
            retained_bytes.append(
                block.data[start:end][~is_removed[start:end]].tobytes()
            )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.offsets),
                "removed": pa.array(
                    removed_spans,
                    pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
                ),
                "kept": pa.array(retained_bytes, pa.binary()),
            }
        )

    def _distinct_windows(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        passages = batch.filter(batch["crowded"]).sort_by(
            _CORPUS_ORDER, null_placement="at_start"
        )
        data, offsets = arrays.unpack_binary(passages["passage"])
        all_starts = np.flatnonzero(self._whole(offsets))
        words = arrays.sliding_uint64(data)
        for chunk_start in range(0, len(all_starts), _SORT_BYTES):
            starts = all_starts[chunk_start : chunk_start + _SORT_BYTES]
            windows = sliding_window_view(data, self.length)[starts].ravel()
            encoded = arrays.pack_binary(
                windows, np.arange(len(starts) + 1) * self.length
            ).dictionary_encode()
            starts = starts[np.unique(encoded.indices, return_index=True)[1]]
            rows = np.searchsorted(offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": passages["doc_id"].take(rows),
                    "block": passages["block"].take(rows),
                    "start": passages["start"].to_numpy()[rows]
                    + starts
                    - offsets[rows],
                    "route": _hash_windows(words, starts, self.length).view(np.int64),
                    "crowded": passages["crowded"].take(rows),
                    "passage": encoded.dictionary,
                }
            )

    def _firsts(self, passages: pa.Table) -> pa.Table:
        # Sort so that the order of windows in the buffer matches their order in the corpus.
        passages = passages.sort_by(_CORPUS_ORDER, null_placement="at_start")
        data, offsets = arrays.unpack_binary(passages["passage"])
        suffixes = build_suffix_array(data)
        suffixes = np.compress(self._whole(offsets)[suffixes], suffixes)
        group_starts = np.flatnonzero(~equal_to_previous(data, suffixes, self.length))
        is_first = np.zeros(len(data), bool)
        is_first[np.minimum.reduceat(suffixes, group_starts)] = True
        starts, ends = arrays.find_true_runs(is_first)
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = passages["start"].to_numpy()[rows] - offsets[rows]
        return pa.table(
            {
                "block": passages["block"].take(rows),
                "start": starts + shift,
                "end": ends + shift,
            }
        )

    def _whole(self, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the start positions whose window fits within a single text."""
        sizes = np.diff(offsets)
        window_counts = np.maximum(sizes - (self.length - 1), 0)
        return np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([window_counts, sizes - window_counts]).ravel(),
        )

    def _anchored_runs(
        self, block: Block
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end, document row and anchor hash of each run of windows that share an anchor."""
        words = arrays.sliding_uint64(block.data)
        grams_per_window = self.length - _GRAM_BYTES + 1
        n_anchor_positions = (grams_per_window + 1) // 2
        anchor_starts = np.full(len(words), -1, np.int32)
        for start in range(0, len(words) - self.length + 1, _SLICE_WINDOWS):
            minimizers = _find_minimizers(
                words[start : start + _SLICE_WINDOWS + grams_per_window - 1],
                grams_per_window,
            )
            # The anchor starts with the minimizer if it fits in the window, and otherwise ends with it.
            overflows_window = (
                minimizers - np.arange(len(minimizers), dtype=np.int32)
                >= n_anchor_positions
            )
            anchor_starts[start : start + len(minimizers)] = (
                minimizers + start - overflows_window * np.int32(n_anchor_positions)
            )
        anchor_starts[~self._whole(block.offsets)] = -1
        runs = arrays.run_offsets(anchor_starts)
        is_valid = anchor_starts[runs[:-1]] >= 0
        starts = runs[:-1][is_valid]
        ends = runs[1:][is_valid]
        anchors = _hash_windows(
            words,
            anchor_starts[starts].astype(np.int64),
            self.length - n_anchor_positions + 1,
        )
        return (
            starts,
            ends,
            np.searchsorted(block.offsets, starts, "right") - 1,
            anchors,
        )


def _hash_windows(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset."""
    hashes = np.zeros(len(starts), np.uint64)
    for shift in (*range(0, length - 8, 8), length - 8):
        hashes = arrays.mix64(hashes + words[shift:][starts])
    return hashes


def _find_minimizers(words: np.ndarray, grams_per_window: int) -> np.ndarray:
    """Return the position of the leftmost minimum-hash n-gram in each window. Supports at most 65,536 positions."""
    hashes = (
        words << np.uint64(64 - 8 * _GRAM_BYTES)
    ) * arrays.GOLDEN_RATIO_64 >> np.uint64(48)
    minima = hashes.astype(np.uint32) << np.uint32(16) | np.arange(
        len(words), dtype=np.uint32
    )
    width = 1
    while width < grams_per_window:
        step = min(width, grams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint16).astype(np.int32)


def _coverage_mask(
    size: int, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray | int
) -> np.ndarray:
    """Return a mask of the positions whose covering ranges have a positive total weight."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, weights)
    np.subtract.at(deltas, ends, weights)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
