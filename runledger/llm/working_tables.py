"""Intermediate tables between the phases of an operator."""

from pyspark.sql import DataFrame

from runledger.session import scoped_settings
from runledger.workspace import new_unique_path

# Rows can be several megabytes. Small row groups and frequent size checks keep read batches small.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 2,
    "parquet.page.size.row.check.max": 500,
}
_PHASE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python steps process a few megabytes at a time, so larger Arrow batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared working directory with shuffle file cleanup enabled, and read it back.

    This limits an operator's peak disk usage to that of its largest phase rather than the sum of all phases.
    """
    spark = df.sparkSession
    path = new_unique_path(spark, label)
    with scoped_settings(spark, _PHASE_SETTINGS):
        df.write.options(**_WRITER_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
