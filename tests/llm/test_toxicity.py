"""Tests for the toxicity classifier. The insults are made-up words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from runledger.llm.plans import is_held_out, toxicity_scores
from runledger.llm.sampling import sample_texts
from runledger.llm.toxicity import fit_toxicity, score_toxicity
from runledger.sources.tables import read_table
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose

LABELS = "doc_id long, toxic int"


def rude(seed, words):
    insults = ["Zorp", "grumblewick", "fiz"]
    return " ".join(
        f"{prose(seed * 100 + n, 30)} {insults[(seed + n) % 3]}!"
        for n in range(words // 30)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (rude if n % 5 == 0 else prose)(n, 60 + n)) for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
        (300, 1),
    ]
    return fit_toxicity(
        documents(spark, [*rows, (300, None), (None, "x")]),
        spark.createDataFrame(labels, LABELS),
    )


def test_holdout_auc_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    holdout_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    scores, predictions, labels = np.array(
        holdout_df.select("score", "predicted", "toxic").collect()
    ).T
    assert (scores[labels == 1, None] > scores[labels == 0]).mean() > 0.95
    assert (
        predictions[labels == 1].mean() > 0.85
        and predictions[labels == 0].mean() < 0.01
    )


def test_holdout_labels_do_not_leak_into_scores(spark, typical_dir, tmp_path):
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_table(spark, typical_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, typical_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        toxicity_scores(spark, str(tmp_path)),
        toxicity_scores(spark, typical_dir).collect(),
    )


def test_handles_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(7, 50_000)),
        *[(None, f"{prose(7, 50_000)} {rude(1, 1500)}")] * 2,
    ]
    scored_rows = (
        score_toxicity(documents(spark, rows), model)
        .select("doc_id", "score", "predicted")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id is None)
        for row in scored_rows
    )
    assert (
        scored_rows[0].score == scored_rows[1].score
        and scored_rows[-1] == scored_rows[-2]
    )


@pytest.mark.parametrize("rows", [[], [(1, "just one class")]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    model = fit_toxicity(
        documents(spark, rows), spark.createDataFrame([(1, 0)], LABELS)
    )
    assert_rows(
        score_toxicity(documents(spark, [(2, "fiz")]), model).select("predicted"),
        [(0,)],
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_sampling_respects_limits_and_returns_distinct_untruncated_texts(spark):
    texts = [prose(seed % 100, 20) for seed in range(300)]
    docs_df = documents(spark, list(enumerate([*texts, None, "", prose(0, 9000)])))
    byte_limited_sample = sample_texts(docs_df, 90, 3000)
    assert 2800 < sum(map(len, byte_limited_sample)) <= 3000 and len(
        set(byte_limited_sample) & set(texts)
    ) == len(byte_limited_sample)
    assert sample_texts(docs_df.repartition(5), 7, 3000) == byte_limited_sample[:7]
