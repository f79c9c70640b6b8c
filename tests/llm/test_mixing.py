import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from runledger.llm.mixing import (
    cyclic_weights,
    sample_hypergeometric,
    plan_mix,
    split_quotas,
)
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_conflicting_columns


def make_docs_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )


def reference_redistributed_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if budget_per_weight * weight > 2 * source_sizes[source]
            ]
        ):
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_targets_are_met_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr("runledger.llm.mixing._LANE_DOCUMENTS", 40)
    sources = ["hot"] * 8 + ["Z", "a", "a", "é", "", None, None]
    rows = [(n, prose(n, n % 60), sources[n % 15]) for n in range(900)]
    rows += [(1000 + n, text, "hot") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a b", "a"),
        (2000, None, "void"),
    ]
    docs_df = make_docs_df(spark, rows)
    doc_sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows}
    source_sizes = Counter()
    for doc_id, _, source in rows:
        source_sizes[source] += doc_sizes[doc_id]
    mixes = [
        plan_mix(df, cyclic_weights(df, (5, 2, 1)), block_words=100, shard_words=2000)
        for df in (docs_df, docs_df.repartition(5))
    ]
    report_df = mixes[0].report()
    results = report_df.collect()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(report_df)
    )
    assert {row.doc_id: row["size"] for row in results} == doc_sizes and len(
        results
    ) == len(rows)
    for source, target in reference_redistributed_targets(source_sizes).items():
        source_rows = [row for row in results if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
    assert all(row.taken in (0, row["size"], 2 * row["size"]) for row in results)
    draws = mixes[0].draws.orderBy("shard", "rank").collect()
    assert_rows(mixes[1].draws, draws)
    mixed_df = mixes[0].arrange(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    output_ids = [row.doc_id for row in mixed_df.collect()]
    first_shard_ids = [row.doc_id for row in draws if row.shard == 0]
    assert Counter(output_ids) == Counter(row.doc_id for row in draws) and str(
        first_shard_ids
    )[1:-1] in str(output_ids)


def test_handles_duplicate_rows_unweighted_sources_and_empty_input(spark):
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0), ("unused", 9.0)], "source string, weight double"
    )
    docs_df = make_docs_df(
        spark, [(1, "x y", "a"), (1, "x y", "a"), (2, "x y z", "b"), (3, "x", "c")]
    )
    mix = plan_mix(docs_df, weights_df)
    assert_rows(
        mix.report().drop("source"),
        [*[(1, 2, 4, 8.0, 4)] * 2, (2, 3, 3, 0.0, 0), (3, 1, 1, 0.0, 0)],
    )
    assert_rows(mix.arrange(docs_df).select("doc_id"), [(1,)] * 4)
    assert plan_mix(make_docs_df(spark, []), weights_df).report().collect() == []


def test_duplicate_rows_meet_target_without_shard_skew(spark):
    rows = [(1, prose(0, 10), "hot")] * 600 + [
        (n, prose(n, 10), "rest") for n in range(2, 1202)
    ]
    docs_df = make_docs_df(spark, rows)
    weights_df = spark.createDataFrame(
        [("hot", 1.0), ("rest", 2.0)], "source string, weight double"
    )
    mix = plan_mix(docs_df, weights_df, block_words=100, shard_words=1000)
    totals_df = mix.report().groupBy("source").agg(F.count("*"), F.sum("taken"))
    assert_rows(totals_df, [("hot", 600, 9000), ("rest", 1200, 18000)])
    assert max(Counter(row.shard for row in mix.draws.collect()).values()) <= 100
    assert_rows(
        mix.arrange(docs_df).groupBy("source").count(), [("hot", 900), ("rest", 1800)]
    )


def test_preserves_extra_columns_of_otherwise_identical_rows(spark):
    rows = [(None, "x y", "a", {"lang": lang}) for lang in ("de", "en", "en")]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string, `odd.name` map<string, string>"
    )
    mixed_df = plan_mix(docs_df, cyclic_weights(docs_df, [1]), budget=2.0).arrange(
        docs_df
    )
    assert Counter(row["odd.name"]["lang"] for row in mixed_df.collect()) == {
        "de": 2,
        "en": 4,
    }


def test_split_quotas_assigns_each_block_once_with_random_permutation_variance(spark):
    quotas = {1: 6000, 2: 2999, 3: 1}
    assignments = split_quotas(
        spark.createDataFrame(list(quotas.items()), "source_key long, blocks long"), 30
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (key, block) for key, count in quotas.items() for block in range(count)
    ]
    assert Counter(row.shard for row in assignments) == dict.fromkeys(range(300), 30)
    first_source_counts = np.bincount(
        [row.shard for row in assignments if row.source_key == 1]
    )
    assert first_source_counts.var() == pytest.approx(30 * (2 / 3) * (1 / 3), rel=0.25)


@pytest.mark.parametrize(
    ("population", "marked", "draws"),
    [(20, 15, 12), (5000, 900, 400), (7, 7, 3), (4, 2, 0)],
)
def test_hypergeometric_samples_match_exact_distribution(
    spark, population, marked, draws
):
    sample_col = sample_hypergeometric(
        *(F.lit(value).cast("long") for value in (population, marked, draws)),
        F.col("id"),
    )
    frequencies = (
        np.bincount(
            [row[0] for row in spark.range(8000).select(sample_col).collect()],
            minlength=draws + 1,
        )
        / 8000
    )
    combination_counts = [
        math.comb(marked, n) * math.comb(population - marked, draws - n)
        for n in range(draws + 1)
    ]
    assert (
        np.abs(
            np.cumsum(
                frequencies
                - [count / math.comb(population, draws) for count in combination_counts]
            )
        ).max()
        < 0.02
    )
