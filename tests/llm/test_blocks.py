from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from runledger.llm.blocks import BlockedCorpus
from runledger.llm.copies import number_duplicates
from tests.compare import assert_rows
from tests.llm.corpora import skewed_duplicate_rows, documents


def test_block_size_is_bounded_with_skewed_ids_and_duplicate_rows(spark):
    def measure_block(block, _):
        return pa.table({"rows": [len(block.doc_ids)], "bytes": [len(block.data)]})

    rows = skewed_duplicate_rows()
    block_bytes = 12_000
    corpus = BlockedCorpus(documents(spark, rows), block_bytes)
    empty_df = spark.range(0).select(F.col("id").alias("block"))
    blocks = corpus.with_rows(
        empty_df, measure_block, "rows long, bytes long"
    ).collect()
    assert sum(block.rows for block in blocks) == len(rows)
    assert max(block.bytes for block in blocks) < 3 * block_bytes


def test_duplicate_rows_are_numbered_from_zero(spark):
    rows = [(1, "a")] * 700 + [(None, None)] * 256 + [(1, None), (2, "a")]
    expected = [(*row, i) for row, count in Counter(rows).items() for i in range(count)]
    assert_rows(
        number_duplicates(spark.createDataFrame(rows, "doc_id long, text string")),
        expected,
    )
