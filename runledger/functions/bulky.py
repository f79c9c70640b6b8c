"""Apply a Python function whose output is much larger than its input."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BATCH_LENGTH = 32 * 2**20


def expand_column(
    df: DataFrame, input_col: str, func: Callable, output_col: str, data_type: str
) -> DataFrame:
    """Replace ``input_col`` with ``output_col``, the ``string`` or ``binary`` result of applying ``func`` to it.

    A scalar UDF must return a whole batch at once, and ten thousand fetched or decompressed logs
    may not fit in memory. This yields a batch as soon as the buffered results reach ``_BATCH_LENGTH``.
    """

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns([input_col])
            results = []
            buffered_size = 0
            for rows_processed, value in enumerate(batch[input_col].to_pylist(), 1):
                results.append(func(value))
                buffered_size += len(results[-1] or "")
                if buffered_size >= _BATCH_LENGTH or rows_processed == batch.num_rows:
                    output_batch = passthrough.slice(
                        rows_processed - len(results), len(results)
                    )
                    yield output_batch.append_column(
                        output_col, pa.array(results, data_type)
                    )
                    results, buffered_size = [], 0

    return df.mapInArrow(
        expand_batches,
        df.drop(input_col).withColumn(output_col, F.lit(None).cast(data_type)).schema,
    )
