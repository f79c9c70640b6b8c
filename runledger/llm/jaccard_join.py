"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

Similar documents are grouped, and the matrix has one row per group: the union of its members' tokens.
A query's overlap with that union is an upper bound on its overlap with any member, so a group is scanned
only for queries whose bound reaches the threshold.

The matrix is sparse and never fully multiplied. Tokens that occur in only one document are dropped, and
matching sets must share one of their rarest tokens (prefix filtering), so an inverted index on those yields
the candidate pairs. Boilerplate shared by many documents sorts last and generates no candidates.

Identical sets are deduplicated before comparison. A large cluster of near-duplicates is split into groups of
bounded size, which are first compared only with the cluster's leader group. Documents connected by that pass are
not compared again, so the cost is linear in the cluster size. Other documents are still tested against all of them.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.arrays import lengths_to_offsets
from runledger.llm.blocks import Block, BlockedCorpus, KeyCounts
from runledger.llm.components import (
    LINK_SUMMARY_SCHEMA,
    LinkCollector,
    connected_components,
    assign_components,
)
from runledger.llm.words import TokenizedTexts
from runledger.llm.working_tables import materialize
from runledger.operators.joins import broadcast_if_small, lookup_join

_BYTES_PER_WORD = 6
# Minimum token count charged per member, so the group size limit bounds members as well as tokens.
_MIN_LOAD = 512
_MIN_CORE_SIZE = 32
_TILE_COLUMNS = 2048

_SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, digest binary, family long, n_rare long, tokens array<long>"


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    group_tokens: int = 2**18,
    block_bytes: int | None = None,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents by linking those whose ``width``-word shingle sets have Jaccard similarity >= ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected
    component. See :class:`TokenizedTexts` for the definition of a shingle; shingles are compared by 64-bit hashes.

    Null and blank texts are never linked. Neither are rows with a null id, whose component is null.
    Duplicate rows link to each other, and rows that share an id form a single graph node. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.

    ``count_links`` adds ``n_links``, the exact number of other rows directly linked to each row. This compares
    all pairs within a cluster, in tiles of bounded size, so the cost is quadratic in the cluster size.

    ``group_tokens`` and ``block_bytes`` size the units of work and do not affect the result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    join = _JaccardJoin(width, percent)
    corpus = BlockedCorpus(docs, block_bytes)
    shingle_sets = materialize(
        corpus.with_key_counts(
            join.tokens, _BYTES_PER_WORD, join.describe_sets, _SHINGLE_SET_SCHEMA
        ),
        "shingle-sets",
    )
    distinct_sets = (
        shingle_sets.filter(F.col("digest").isNotNull())
        .groupBy("digest", "family", "n_shingles", "n_rare")
        .agg(
            F.min("doc_id").alias("representative"),
            F.count("*").alias("copies"),
            F.first("tokens").alias("tokens"),
        )
    )
    sets_with_counts = _with_group_counts(
        distinct_sets.withColumn("connected", F.lit(False)), group_tokens
    )
    if count_links:
        links = join.findings(sets_with_counts, _unconnected_pairs)
    else:
        leader_links = join.findings(
            sets_with_counts.filter(F.col("parts") > 1), _pairs_with_leaders
        )
        initial_components = connected_components(
            leader_links.select("representative", "peer")
        ).toDF("representative", "peer")
        regrouped_sets = _with_group_counts(
            _isolate_large_components(distinct_sets, initial_components), group_tokens
        )
        links = join.findings(regrouped_sets, _unconnected_pairs).unionByName(
            initial_components, allowMissingColumns=True
        )
    clusters = assign_components(
        shingle_sets,
        "doc_id",
        distinct_sets.select("digest", "representative", "copies"),
        links,
    )
    return clusters.select(
        "doc_id", "n_shingles", "component_id", *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`cluster_by_jaccard` cluster, with all its columns.

    All unlinked rows are kept. If several rows share the minimum id, the one whose text sorts first is kept.
    """
    clusters = cluster_by_jaccard(docs, width, percent).filter(
        (F.col("n_shingles") > 0) & F.isnotnull("doc_id")
    )
    is_canonical = F.bool_and(F.col("doc_id") == F.col("component_id"))
    canonical_counts = clusters.groupBy("doc_id").agg(
        F.when(is_canonical, F.count("*")).otherwise(0).alias("leading_rows")
    )
    duplicate_ids = materialize(
        canonical_counts.filter(F.col("leading_rows") != 1), "near-duplicates"
    )
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    passthrough_rows = rows.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    tied_rows = rows.join(
        broadcast_if_small(duplicate_ids.filter(F.col("leading_rows") > 1)),
        "doc_id",
        "left_semi",
    )
    deduplicated_rows = tied_rows.groupBy("doc_id").agg(
        F.min_by("row", "text").alias("row")
    )
    return passthrough_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def _with_group_counts(shingle_sets: DataFrame, group_tokens: int) -> DataFrame:
    """Add ``parts``, the number of groups that each set's family (min-hash bucket) must be split into."""
    load = F.sum(F.greatest("n_shingles", F.lit(_MIN_LOAD)))
    return lookup_join(
        shingle_sets,
        shingle_sets.groupBy("family").agg(F.ceil(load / group_tokens).alias("parts")),
        ["family"],
        "inner",
    )


def _isolate_large_components(
    shingle_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Move each large known component into its own family and flag it as ``connected``."""
    large_components = (
        components.groupBy("peer")
        .count()
        .filter(F.col("count") >= _MIN_CORE_SIZE)
        .select("peer")
    )
    members = lookup_join(components, large_components, ["peer"], "inner").unionByName(
        large_components.withColumn("representative", F.col("peer"))
    )
    is_connected = F.isnotnull("peer")
    family = F.when(is_connected, F.xxhash64("peer")).otherwise(F.col("family"))
    return shingle_sets.join(members, "representative", "left").withColumns(
        {"connected": is_connected, "family": family}
    )


def _token_group_matrix(shingle_sets: DataFrame) -> DataFrame:
    """Build one row per group with its members, the union of their tokens, and the union of their rarest tokens."""
    member = F.struct("representative", "copies", "n_shingles", "n_rare", "tokens")
    part = F.pmod(F.xxhash64("digest"), F.col("parts")).alias("part")
    groups = shingle_sets.groupBy("family", "connected", part).agg(
        F.collect_list(member).alias("members")
    )
    rare_tokens = F.transform(
        "members", lambda m: F.slice(m.tokens, 1, m.n_rare.cast("int"))
    )
    summary_columns = {
        "group": F.xxhash64("family", "connected", "part"),
        "union": F.array_distinct(F.flatten("members.tokens")),
        "rare": F.array_distinct(F.flatten(rare_tokens)),
        "smallest": F.array_min("members.n_shingles"),
        "largest": F.array_max("members.n_shingles"),
    }
    return materialize(groups.withColumns(summary_columns), "token-group-matrix")


def _rare_token_index(matrix: DataFrame, role: str) -> DataFrame:
    """Build an inverted index from rare ``token`` to group. Groups of a connected family share one ``side`` key."""
    side = (
        F.when(F.col("connected"), F.col("family"))
        .otherwise(F.col("group"))
        .alias(f"{role}_side")
    )
    return matrix.select(
        F.explode("rare").alias("token"),
        side,
        F.struct("group", "smallest", "largest").alias(role),
    )


def _pairs_with_leaders(matrix: DataFrame) -> DataFrame:
    """Pair each ``query`` group with every leader (the first group of a family) that shares a rare token."""
    leaders = _rare_token_index(matrix.filter(F.col("part") == 0), "target")
    return (
        _rare_token_index(matrix, "query")
        .join(leaders, "token")
        .filter(F.col("query") != F.col("target"))
    )


def _unconnected_pairs(matrix: DataFrame) -> DataFrame:
    """Pair groups on different sides that share a rare token. Sides are joined first to avoid same-side pairs."""
    targets = _rare_token_index(matrix, "target")
    return (
        lookup_join(
            _rare_token_index(matrix, "query"),
            targets.drop("target").distinct(),
            ["token"],
            "inner",
        )
        .filter(F.col("query_side") < F.col("target_side"))
        .join(targets, ["token", "target_side"])
    )


@dataclass(frozen=True)
class _JaccardJoin:
    """The join steps that depend on the shingle width and similarity threshold."""

    width: int
    percent: int

    def findings(
        self, shingle_sets: DataFrame, generate_pairs: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Find links within each unconnected group, and between each query group's candidates and its target group."""
        matrix = _token_group_matrix(shingle_sets)
        pairs = generate_pairs(matrix)

        def meets_overlap_bound(query: Column) -> Column:
            overlap = F.size(F.array_intersect("union", query.tokens)).cast("long")
            return 100 * overlap >= self.percent * F.greatest(
                query.n_shingles, "smallest"
            )

        max_overlap = F.least("query.largest", "target.largest")
        candidates = (
            pairs.filter(
                100 * max_overlap
                >= self.percent * F.greatest("query.smallest", "target.smallest")
            )
            .select(F.col("query.group").alias("query_group"), "target.group")
            .distinct()
            .join(
                matrix.select(
                    F.col("group").alias("query_group"),
                    F.col("members").alias("queries"),
                ),
                "query_group",
            )
            .join(matrix.select("group", "union", "smallest"), "group")
            .select("group", F.filter("queries", meets_overlap_bound).alias("queries"))
        )
        cross_group_tiles = lookup_join(
            candidates.filter(F.size("queries") > 0),
            matrix.select("group", "members"),
            ["group"],
            "inner",
        )
        within_group_tiles = matrix.filter(
            ~F.col("connected") & (F.size("members") > 1)
        )
        tiles = cross_group_tiles.select("members", "queries").unionByName(
            within_group_tiles.select("members"), allowMissingColumns=True
        )
        return tiles.mapInArrow(self._open_tiles, LINK_SUMMARY_SCHEMA)

    def tokens(self, block: Block) -> tuple[np.ndarray, None]:
        """Return each document's distinct shingles, so that counting them gives document frequencies."""
        return (
            np.concatenate(
                TokenizedTexts(block.data, block.offsets).shingle_sets(self.width)
            ),
            None,
        )

    def describe_sets(self, block: Block, key_counts: KeyCounts) -> pa.Table:
        """Return the size of every shingle set, plus join metadata for those with enough shared tokens to match."""
        shingle_sets = TokenizedTexts(block.data, block.offsets).shingle_sets(
            self.width
        )
        sizes = np.array([len(tokens) for tokens in shingle_sets])
        frequencies = np.split(
            key_counts.look_up(np.concatenate(shingle_sets))[0],
            lengths_to_offsets(sizes)[1:-1],
        )
        details = map(
            self._details,
            block.doc_ids.is_valid().to_pylist(),
            shingle_sets,
            frequencies,
        )
        digests, families, n_rare, tokens = zip(*details)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "family": pa.array(families, pa.int64()),
                "n_rare": pa.array(n_rare, pa.int64()),
                "tokens": pa.array(tokens, pa.list_(pa.int64())),
            }
        )

    def _open_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare each tile's queries with its members, or the members pairwise if it has no queries."""
        for batch in batches:
            if batch.num_rows:
                tiles = zip(batch["queries"], batch["members"])
                yield pa.concat_batches(
                    [
                        self._compare(queries.values, members.values)
                        for queries, members in tiles
                    ]
                )

    def _details(
        self, has_id: bool, tokens: np.ndarray, frequencies: np.ndarray
    ) -> tuple:
        """Return a set's digest, family, rare-token prefix length, and shared tokens in ascending frequency order."""
        shared_indices = np.flatnonzero(frequencies > 1)
        min_overlap = -(-self.percent * len(tokens) // 100)
        if not has_id or len(shared_indices) < max(min_overlap, 1):
            return None, None, None, None
        digest = hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()
        shared_indices = shared_indices[
            np.argsort(frequencies[shared_indices], kind="stable")
        ]
        tokens = tokens[shared_indices].view(np.int64)
        frequencies = frequencies[shared_indices]
        # Min-hash only tokens near the median frequency, to exclude both edits and boilerplate.
        median = frequencies[len(shared_indices) // 2]
        family = tokens[(2 * frequencies >= median) & (frequencies <= 2 * median)].min()
        return digest, family, len(shared_indices) - min_overlap + 1, tokens

    def _compare(
        self, queries: pa.StructArray | None, members: pa.StructArray
    ) -> pa.RecordBatch:
        shingle_sets = (
            members if queries is None else pa.concat_arrays([members, queries])
        )
        query_start = 0 if queries is None else len(members)
        sizes = shingle_sets.field("n_shingles").to_numpy()
        overlaps = _intersection_sizes(
            shingle_sets.field("tokens"), len(members), query_start
        )
        union_sizes = sizes[: len(members), None] + sizes[query_start:] - overlaps
        left, right = np.nonzero(100 * overlaps >= self.percent * union_sizes)
        right = right + query_start
        collector = LinkCollector(
            shingle_sets.field("representative").to_numpy(),
            shingle_sets.field("copies").to_numpy(),
        )
        collector.add(left[left < right], right[left < right])
        return collector.batch()


def _intersection_sizes(
    sets: pa.ListArray, left_end: int, right_start: int
) -> np.ndarray:
    """Compute intersection sizes of ``sets[:left_end]`` with ``sets[right_start:]``. Not valid for self-pairs."""
    tokens = sets.flatten().to_numpy()
    order = np.argsort(tokens)
    equals_previous = np.concatenate([[False], np.diff(tokens[order]) == 0, [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())[
        order[is_shared]
    ]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    overlaps = np.zeros((left_end, len(sets) - right_start), np.int64)
    for tile_start in range(0, columns.max(initial=-1) + 1, _TILE_COLUMNS):
        entries = slice(
            *np.searchsorted(columns, [tile_start, tile_start + _TILE_COLUMNS])
        )
        incidence = np.zeros((len(sets), _TILE_COLUMNS), np.float32)
        incidence[set_indices[entries], columns[entries] - tile_start] = 1
        overlaps += (incidence[:left_end] @ incidence[right_start:].T).astype(np.int64)
    return overlaps
