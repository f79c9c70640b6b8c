"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "bucket",
    "component_id",
    "copies",
    "digest",
    "epoch",
    "fingerprint",
    "group",
    "ids",
    "kept",
    "n_tokens",
    "offset",
    "position",
    "score",
    "shard",
    "size",
    "spans",
    "start",
    "target",
    "term",
    "tokens",
    "weight",
    "_route",
    "copy",
    "key",
    "row",
    "document",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  TWO\vthree",
    "ünï çödé 漢字 😀 x\x00y",
    "a" * 5000,
    "ab " * 3000,
]


def prose(seed: int, words: int) -> str:
    """Generate a text of synthetic words, some frequent and most rare."""
    rng = random.Random(seed)
    syllables = "an er in on re th ed ou st ly ti ea".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` after ``num_edits`` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(20)}"
    return " ".join(words)


def skewed_duplicate_rows() -> list[tuple]:
    """Return near-duplicates of one text: a third with a null id, a third sharing one id, a third exact duplicates."""
    text = prose(1, 60)
    return [
        (doc_id, replace_random_words(text, seed, 3))
        for doc_id in (None, 7)
        for seed in range(300)
    ] + [(7, text)] * 300


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("unrelated") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )
