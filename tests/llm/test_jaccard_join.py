import itertools
import random
from collections import Counter

import pytest

from runledger.llm.components import connected_components
from runledger.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from runledger.llm.plans import NEAR_DUPLICATE_CLASSES_SQL, near_duplicate_documents
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, replace_random_words, prose
from tests.llm.graphs import reference_connected_components


def brute_force(rows, width=5, percent=75, count_links=False):
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    degrees = Counter(itertools.chain(*edges))
    clusters = [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]
    return [(*row, degrees[row[0]]) for row in clusters] if count_links else clusters


def near_duplicate_rows():
    base_text = prose(1, 120)
    long_text = prose(2, 30_000)
    shared_prefix = prose(3, 40)
    edit_chain = itertools.accumulate(
        range(25),
        lambda text, seed: replace_random_words(text, seed, 2),
        initial=prose(4, 100),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two three",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 0, 300),
        *edit_chain,
        *[base_text] * 20,
    ]
    texts += [replace_random_words(base_text, seed, seed % 7) for seed in range(120)]
    texts += [f"{shared_prefix} {prose(seed, seed % 14)}" for seed in range(100, 160)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(
    ("similarity", "layout"),
    [
        ({}, {}),
        ({}, {"group_tokens": 2000, "block_bytes": 9000}),
        ({"width": 2, "percent": 90}, {"group_tokens": 9000}),
        ({"count_links": True}, {}),
        ({"count_links": True}, {"group_tokens": 2000, "block_bytes": 9000}),
    ],
    ids=str,
)
def test_matches_brute_force_regardless_of_partitioning(spark, similarity, layout):
    rows = near_duplicate_rows()
    assert_rows(
        cluster_by_jaccard(documents(spark, rows), **similarity, **layout),
        brute_force(rows, **similarity),
    )


def test_handles_threshold_boundary_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A b c d e f g h"),
        (3, "a b c d e f"),
        (None, "a b c d e f"),
        (4, "x"),
        (4, "x"),
    ]
    expected = [(1, 3, 1), (2, 4, 1), (3, 2, 3), (None, 2, None), (4, 1, 4), (4, 1, 4)]
    assert_rows(cluster_by_jaccard(documents(spark, rows)), expected)


def test_duplicate_rows_are_linked_across_blocks(spark):
    text = " ".join(map(str, range(104)))
    rows = [*[(7, text)] * 300, (3, f"{text} more"), (9, "alone")]
    clusters_df = cluster_by_jaccard(
        documents(spark, rows), block_bytes=6000, count_links=True
    )
    assert_rows(
        clusters_df, [*[(7, 100, 3, 300)] * 300, (3, 101, 3, 300), (9, 1, 9, 0)]
    )


def test_tile_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    tile_counts = []
    original_map_in_arrow = dataframe_cls.mapInArrow
    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        lambda rows, *args: tile_counts.append(rows.count())
        or original_map_in_arrow(rows, *args),
    )
    rows = [
        (seed, replace_random_words(prose(1, 200), seed, 2)) for seed in range(2000)
    ]
    clusters_df = cluster_by_jaccard(documents(spark, rows), group_tokens=10 * 512)
    assert {row.component_id for row in clusters_df.collect()} == {0}
    num_groups = len(rows) // 10
    assert num_groups < sum(tile_counts) < 15 * num_groups


def test_typical_documents_match_reference_sql(spark, typical_dir):
    assert_matches_sql(
        near_duplicate_documents(spark, typical_dir),
        NEAR_DUPLICATE_CLASSES_SQL,
        typical_dir,
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = prose(1, 200)
    expected = [(1, text), (3, "x"), (4, None), (5, None), (None, text), (6, "alone")]
    docs_df = documents(
        spark,
        [
            *expected,
            (2, replace_random_words(text, 0, 1)),
            (3, "x"),
            (7, "X"),
            (7, "X"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 300), 999)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
