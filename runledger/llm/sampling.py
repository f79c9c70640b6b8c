"""Bounded samples for fitting models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_texts(docs: DataFrame, max_texts: int, max_bytes: int) -> list[str]:
    """Collect up to ``max_texts`` distinct, non-empty, untruncated texts totalling at most ``max_bytes``.

    Texts are selected and ordered by hash, so the sample does not depend on partitioning. Selection uses
    only hashes and sizes, so only the selected texts are shuffled and collected. Texts larger than an
    eighth of ``max_bytes`` are skipped.
    """
    texts_df = docs.select(
        "text", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size")
    )
    candidate_keys_df = (
        texts_df.filter(F.col("size").between(1, max_bytes // 8))
        .select("hash", "size")
        .distinct()
    )
    sampled_keys_df = (
        candidate_keys_df.orderBy("hash")
        .limit(max_texts)
        .withColumn("total", F.sum("size").over(Window.orderBy("hash")))
        .filter(F.col("total") <= max_bytes)
    )
    sample_df = (
        texts_df.join(F.broadcast(sampled_keys_df), ["hash", "size"], "left_semi")
        .select("hash", "text")
        .distinct()
    )
    return [text for _, text in sorted(sample_df.collect())]
