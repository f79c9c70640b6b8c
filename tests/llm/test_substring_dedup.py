import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from runledger.llm.difference_cover import build_suffix_array
from runledger.llm.substring_dedup import deduplicate_substrings
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    skewed_duplicate_rows,
    documents,
    replace_random_words,
    prose,
)


def corpus_order(row):
    doc_id, text = row
    seed = (
        42
        if doc_id is None
        else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    )
    row_hash = int.from_bytes(
        xxhash.xxh64_digest((text or "").encode(), seed), signed=True
    )
    return doc_id is not None, doc_id or 0, row_hash


def brute_force(rows, length=100):
    seen = set()
    for doc_id, text in sorted(rows, key=corpus_order):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        duplicate_runs = [
            list(run)
            for is_duplicate, run in itertools.groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            (run[0], run[-1] + 1) for run in duplicate_runs
        ], retained_bytes


def repetitive_rows():
    passage, base_text = prose(1, 60), prose(2, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(3, 30_000) + passage + prose(3, 200),
        "é" * 70,
        "x" + "é" * 70,
    ]
    texts += [
        f"{prose(seed, seed)} {passage} {prose(-seed - 100, 9)}"
        for seed in range(10, 40)
    ]
    texts += [replace_random_words(base_text, seed, seed % 5) for seed in range(40)]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts, -5),
        (7, base_text),
        (7, base_text),
        (None, passage),
        (None, None),
        (2**62, base_text),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=80)
    | st.lists(st.sampled_from([0, 7, 2**30]), max_size=40)
)
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"common": 3, "crowded": 12, "block_bytes": 8000},
        {"length": 17, "crowded": 5},
    ],
    ids=str,
)
def test_matches_brute_force_regardless_of_partitioning(spark, options):
    rows = repetitive_rows()
    assert_rows(
        deduplicate_substrings(documents(spark, rows), **options),
        brute_force(rows, options.get("length", 100)),
    )


@pytest.mark.parametrize("block_bytes", [None, 6000])
def test_matches_brute_force_with_null_ids_duplicate_ids_and_duplicate_rows(
    spark, block_bytes
):
    rows = skewed_duplicate_rows()
    assert_rows(
        deduplicate_substrings(documents(spark, rows), block_bytes=block_bytes),
        brute_force(rows),
    )


def test_duplicate_substring_requires_100_bytes_within_one_document(spark):
    text = prose(5, 100)
    rows = [
        (1, text[:300]),
        (2, text[300:]),
        (3, f"#{text[:99]}#"),
        (4, f"%{text[100:200]}%"),
        (5, text[240:360]),
    ]
    removed_df = deduplicate_substrings(documents(spark, rows)).select(
        "doc_id", "removed"
    )
    assert_rows(removed_df, [(1, []), (2, []), (3, []), (4, [(1, 101)]), (5, [])])


def test_typical_documents_match_brute_force_with_single_file_scan(spark, tiny_dir):
    path = f"{tiny_dir}/documents.parquet"
    result_df = deduplicate_substrings(spark.read.parquet(path))
    assert_rows(
        result_df,
        brute_force(
            [(row["doc_id"], row["text"]) for row in pq.read_table(path).to_pylist()]
        ),
    )
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
