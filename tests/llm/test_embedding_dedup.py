import math

import numpy as np
import pytest

from runledger.llm.embedding_dedup import cluster_by_embedding
from runledger.llm.hnsw import Graph
from tests.compare import assert_rows
from tests.llm.corpora import with_conflicting_columns
from tests.llm.graphs import reference_connected_components


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def clustered_vectors():
    """Generate random vectors, neighbors around the threshold, a dense near-duplicate cluster and exact duplicates."""
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1200, 48)))
    neighbors = base_vectors[:400] + rng.uniform(0.2, 0.5, (400, 1)) * l2_normalize(
        rng.normal(size=(400, 48))
    )
    dense_cluster = base_vectors[500] + 0.1 * l2_normalize(rng.normal(size=(300, 48)))
    return rng.permutation(
        l2_normalize(
            np.vstack([base_vectors, neighbors, dense_cluster, base_vectors[[0] * 50]])
        )
    )


@pytest.mark.parametrize("shard_vectors", [8192, 500])
def test_high_recall_and_no_false_positives_against_brute_force(spark, shard_vectors):
    vectors = clustered_vectors()
    labels = np.arange(len(vectors)) % 7 // 6
    ground_truth = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    expected_components = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(ground_truth)).tolist()
    )
    rows = list(zip(range(len(vectors)), (3 * vectors).tolist(), labels.tolist()))
    actual = np.array(
        sorted(
            cluster_by_embedding(
                make_embeddings_df(spark, rows), shard_vectors=shard_vectors
            ).collect()
        )
    )
    ids, link_counts, components, is_kept = actual.T
    assert (
        link_counts <= ground_truth.sum(axis=1)
    ).all() and link_counts.sum() >= 0.99 * ground_truth.sum()
    assert all(
        expected_components[component] == expected_components[vec_id]
        for vec_id, component in zip(ids, components)
    )
    assert (
        np.mean(
            [
                components[vec_id] == expected_components[vec_id]
                for vec_id in ids[ground_truth.any(axis=1)]
            ]
        )
        >= 0.99
    )
    assert (is_kept == (ids == components)).all()


def test_recall_increases_with_beam_width():
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(3000, 64)))
    graph = Graph.build(vectors)
    queries = l2_normalize(
        vectors[:500] + 0.3 * l2_normalize(rng.normal(size=(500, 64)))
    )
    narrow_recall, wide_recall = (
        graph.within(queries, 0.93, beam_width).diagonal().mean()
        for beam_width in (1, 64)
    )
    assert [len(layer) for layer in graph.layers] == [11, 187, 3000]
    assert narrow_recall < 0.99 <= wide_recall


def test_recall_audit_increases_insufficient_beam_width(spark, monkeypatch):
    monkeypatch.setattr("runledger.llm.embedding_dedup._FIRST_BEAM", 1)
    rng = np.random.default_rng(3)
    originals = l2_normalize(rng.normal(size=(2500, 96)))
    vectors = np.vstack(
        [originals, originals + 0.3 * l2_normalize(rng.normal(size=originals.shape))]
    )
    embeddings_df = make_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    unaudited_count, audited_count = (
        cluster_by_embedding(embeddings_df, recall=recall, shard_vectors=2500)
        .filter("n_links = 1")
        .count()
        for recall in (0, 0.99)
    )
    assert unaudited_count < 0.99 * len(vectors) <= audited_count


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e299], 1),
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
        *[(7, [0.0, 2.0], 1)] * 2,
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), 3, 4, 5, 6, None)
    ]
    expected += [(1, 1, 1, True), (2, 1, 1, False), *[(7, 1, 7, True)] * 2]
    assert_rows(cluster_by_embedding(make_embeddings_df(spark, rows)), expected)
    assert cluster_by_embedding(make_embeddings_df(spark, [])).collect() == []
