"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are deduplicated, each label's vectors are hash-partitioned into shards of bounded size, and
every shard is indexed once. Each vector then queries every shard of its label. Before a shard is searched, the
beam width is doubled until sampled recall against brute force meets the target. Every candidate pair is
verified in double precision, and the links are merged into connected components.

A label with ``n`` shards produces ``n (n + 1) / 2`` independent tasks of equal size. Work per vector therefore
grows with label size, so labels should be clusters or topics that fit in a modest number of shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.components import (
    LINK_SUMMARY_SCHEMA,
    LinkCollector,
    assign_components,
)
from runledger.llm.hnsw import Graph, paired_cosines
from runledger.llm.working_tables import materialize
from runledger.operators.joins import lookup_join

_FIRST_BEAM = 16
_QUERY_BATCH_SIZE = 512
_AUDITED_QUERIES = 256
# The search also traverses nodes up to this far below the threshold, which absorbs float32 rounding error too.
_SLACK = 0.02

_GRAPH_TYPE = "struct<ids: binary, copies: binary, vectors: binary, dtype: string, layers: array<binary>>"
_INDEX_SCHEMA = f"space long, shard long, shards long, graph {_GRAPH_TYPE}"


def cluster_by_embedding(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    shard_vectors: int = 8192,
) -> DataFrame:
    """Cluster rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id``
    (the minimum id in the connected component) and ``kept`` (whether the row has that id). There are no false
    positives, and each search direction is tuned on a sample to reach the target ``recall``.

    A row has no links if its id, label or vector is null, or its vector is empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions are not compared. A null id has a null component and is kept.
    Duplicate rows link to each other, and rows that share an id count as one node. Other columns are ignored,
    and empty input returns no rows.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    digest = F.array(*[F.xxhash64(F.lit(seed), "label", vector) for seed in range(2)])
    hashed = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, digest).alias("digest"),
        F.xxhash64("label", F.size(vector)).alias("space"),
        F.col("embedding").alias("vector"),
    )
    deduped = (
        hashed.filter(F.col("digest").isNotNull())
        .groupBy("space", "digest")
        .agg(
            F.min("vec_id").alias("representative"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
    num_partitions = int(
        embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shard_counts = deduped.groupBy("space").agg(
        F.ceil(F.count("*") / shard_vectors).alias("shards")
    )
    sharded = lookup_join(deduped, shard_counts, ["space"], "inner").withColumn(
        "shard", F.pmod(F.col("digest")[0], "shards")
    )
    index = materialize(
        sharded.repartition(num_partitions, "space", "shard")
        .groupBy("space", "shard")
        .applyInArrow(_build_shard_index, _INDEX_SCHEMA),
        "graphs",
    )
    link_summaries = _pair_shards(index, num_partitions).mapInArrow(
        _SimilaritySearch(threshold, recall).link_tiles, LINK_SUMMARY_SCHEMA
    )
    representatives = deduped.select("digest", "representative", "copies")
    clustered = assign_components(
        hashed.select("vec_id", "digest"), "vec_id", representatives, link_summaries
    )
    return clustered.select(
        "vec_id",
        "n_links",
        "component_id",
        F.equal_null("vec_id", "component_id").alias("kept"),
    )


def _pair_shards(index: DataFrame, num_partitions: int) -> DataFrame:
    """Emit each shard's ``graph`` once unpaired, and once per lower-numbered shard (``other_graph``) in its space."""
    shard = F.col("shard")
    tile_keys = ["space", "upper", "lower"]
    upper_shards = index.select(
        "space",
        shard.alias("upper"),
        F.explode(F.sequence(F.lit(0), shard)).alias("lower"),
        "graph",
    )
    upper_id = F.explode(F.sequence(shard + 1, F.col("shards") - 1))
    lower_shards = (
        index.filter(shard + 1 < F.col("shards"))
        .select("space", upper_id, shard, "graph")
        .toDF(*tile_keys, "other_graph")
    )
    return upper_shards.repartition(num_partitions, *tile_keys).join(
        lower_shards.hint("merge"), tile_keys, "left"
    )


def _build_shard_index(shard: pa.Table) -> pa.Table:
    shard = shard.take(pc.sort_indices(pc.list_element(shard["digest"], 1)))
    vectors = pc.list_flatten(shard["vector"]).to_numpy().reshape(len(shard), -1)
    graph = {
        "ids": shard["representative"].to_numpy().tobytes(),
        "copies": shard["copies"].to_numpy().tobytes(),
        "vectors": vectors.tobytes(),
        "dtype": vectors.dtype.str,
        "layers": [
            layer.tobytes() for layer in Graph.build(_l2_normalize(vectors)).layers
        ],
    }
    metadata = shard.select(["space", "shard", "shards"])[:1]
    return metadata.append_column(
        "graph", pa.Table.from_pylist([graph]).to_struct_array()
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Return float64 unit vectors, rescaling first to avoid overflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class _Shard:
    """One shard of the index, deserialized on an executor."""

    def __init__(self, serialized: dict):
        self.ids = np.frombuffer(serialized["ids"], np.int64)
        self.copies = np.frombuffer(serialized["copies"], np.int64)
        self.vectors = _l2_normalize(
            np.frombuffer(serialized["vectors"], serialized["dtype"]).reshape(
                len(self.ids), -1
            )
        )
        self.graph = Graph.restore(self.vectors, serialized["layers"])


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side similarity search over shard pairs."""

    threshold: float
    recall: float

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search each shard pair in both directions and yield link summaries. An unpaired shard queries itself."""
        for batch in batches:
            for serialized, other_serialized in zip(
                batch["graph"], batch["other_graph"]
            ):
                shard = _Shard(serialized.as_py())
                yield self._link(
                    shard,
                    (
                        _Shard(other_serialized.as_py())
                        if other_serialized.is_valid
                        else shard
                    ),
                )

    def _link(self, shard: _Shard, other: _Shard) -> pa.RecordBatch:
        matches = self._matches(shard, other)
        reverse_matches = matches if other is shard else self._matches(other, shard)
        sides = [shard] if other is shard else [shard, other]
        collector = LinkCollector(
            np.hstack([side.ids for side in sides]),
            np.hstack([side.copies for side in sides]),
        )
        for start in range(0, len(matches), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            left, right = np.divmod(
                np.flatnonzero(matches[batch] | reverse_matches[:, batch].T),
                len(other.ids),
            )
            verified = (
                paired_cosines(shard.vectors[batch], left, other.vectors, right)
                >= self.threshold
            )
            left = left + start
            right = right + (0 if other is shard else len(shard.ids))
            collector.add(
                left[verified & (left < right)], right[verified & (left < right)]
            )
        return collector.batch()

    def _matches(self, queries: _Shard, target: _Shard) -> np.ndarray:
        beam_width = self._audited_beam(queries.vectors, target)
        matches = np.empty((len(queries.ids), len(target.ids)), bool)
        for start in range(0, len(matches), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            matches[batch] = target.graph.within(
                queries.vectors[batch], self.threshold - _SLACK, beam_width
            )
        return matches

    def _audited_beam(self, queries: np.ndarray, target: _Shard) -> int:
        """Double the beam width until both micro- and macro-averaged recall meet the target, and return it.

        Most real queries have no true matches, so the sample adds synthetic probes just above the threshold.
        """
        rng = np.random.default_rng(0)
        anchors = rng.choice(target.vectors, _AUDITED_QUERIES)
        probes = _l2_normalize(
            anchors
            + 0.95
            * np.sqrt(1 - self.threshold**2)
            * _l2_normalize(rng.normal(size=anchors.shape))
        )
        sample = np.vstack([rng.choice(queries, _AUDITED_QUERIES), probes])
        ground_truth = sample @ target.vectors.T >= self.threshold
        sample = sample[ground_truth.any(axis=1)]
        ground_truth = ground_truth[ground_truth.any(axis=1)]
        link_counts = ground_truth.sum(axis=1)
        beam_width = _FIRST_BEAM
        while beam_width < len(target.ids):
            hits = (
                target.graph.within(sample, self.threshold - _SLACK, beam_width)
                & ground_truth
            ).sum(axis=1)
            if hits.sum() >= self.recall * link_counts.sum() and (
                hits / link_counts
            ).sum() >= self.recall * len(link_counts):
                break
            beam_width *= 2
        return beam_width
