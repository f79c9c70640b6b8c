from collections import Counter

import corpus_pipeline
from runledger.llm.pii.patterns import find_base_spans
from runledger.llm.plans import NEAR_DUPLICATE_CLASSES_SQL
from runledger.llm.working_tables import materialize
from runledger.sources.tables import read_table
from tests.compare import query
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)


def stage_results(spark, docs_df, data_dir):
    results, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        results.append(docs_df)
    return results


def test_each_stage_applies_its_transformation(spark, typical_dir, tmp_path):
    results = stage_results(
        spark, read_table(spark, typical_dir, "documents"), typical_dir
    )
    non_toxic, deduplicated, redacted, mixed, pieces = (df.collect() for df in results)

    labels = dict(query(typical_dir, "SELECT doc_id, toxic FROM labels"))
    counts_before = Counter(labels.values())
    counts_after = Counter(labels.get(row.doc_id) for row in non_toxic)
    assert (
        counts_after[1] < 0.25 * counts_before[1]
        and counts_after[0] > 0.99 * counts_before[0]
    )

    results[0].write.parquet(f"{tmp_path}/documents.parquet")
    component_ids = {row[2] for row in query(tmp_path, NEAR_DUPLICATE_CLASSES_SQL)}
    assert sorted(row.doc_id for row in deduplicated) == sorted(component_ids) and len(
        deduplicated
    ) < len(non_toxic)

    assert len(redacted) == len(deduplicated) and any(
        find_base_spans(row.text) for row in deduplicated
    )
    assert all(
        not find_base_spans(row.text) and row.n_chars == len(row.text)
        for row in redacted
    )

    input_word_count, mixed_word_count = (
        sum(len(row.text.split()) for row in rows) for rows in (redacted, mixed)
    )
    assert (
        set(mixed) <= set(redacted)
        and max(Counter(mixed).values()) == 2
        and 1.47 < mixed_word_count / input_word_count < 1.53
    )

    assert Counter(row.doc_id for row in pieces if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, tiny_dir):
    typical_df = read_table(spark, tiny_dir, "documents")
    # The email address is synthetic.
    texts = [*EDGE_CASE_TEXTS, f"{prose(1, 30_000)} jo@example.org"]
    edge_case_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(texts, 1000), (None, "no id")] * 2
    ]
    docs_df = with_conflicting_columns(
        typical_df.union(spark.createDataFrame(edge_case_rows, typical_df.schema))
    )
    _, _, redacted_df, mixed_df, pieces_df = stage_results(spark, docs_df, tiny_dir)
    retained_rows = redacted_df.filter("source IS NULL").collect()
    duplicated_ids = [None, 1000, 1001, 1002]
    assert Counter(row.doc_id for row in retained_rows) == Counter(
        [*duplicated_ids * 2, *range(1003, 1009)]
    )
    assert {row.text for row in retained_rows} == {
        *EDGE_CASE_TEXTS,
        "no id",
        f"{prose(1, 30_000)} [EMAIL]",
    }
    assert set(mixed_df.select(*CONFLICTING_COLUMNS).distinct().first()) == {
        "unrelated"
    }
    assert pieces_df.filter("start = 0").count() == mixed_df.count()


def test_invalid_utf8_does_not_fail_pipeline(spark, tiny_dir):
    # The bytes are intentionally invalid UTF-8.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(x'6F6B20FF20C3' AS STRING) AS text, 'a' AS source"
    )
    assert {
        row.doc_id for row in stage_results(spark, docs_df, tiny_dir)[-1].collect()
    } == {1}


def test_empty_input_returns_no_rows(spark, tiny_dir, tmp_path):
    for table in ("documents", "labels"):
        read_table(spark, tiny_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
