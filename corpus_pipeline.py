"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its output is
materialized in the shared working directory and read back as the next stage's ``docs``. Every stage except the
last preserves all input columns, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.encoding import Encoder, tokenizer_file
from runledger.llm.jaccard_join import drop_near_duplicates
from runledger.llm.mixing import cyclic_weights, plan_mix
from runledger.llm.packing import pack_pieces
from runledger.llm.pii.redaction import fit_pii, redact
from runledger.llm.plans import SOURCE_WEIGHTS, TOKENIZER_FILE, toxicity_model
from runledger.llm.toxicity import score_toxicity
from runledger.llm.working_tables import materialize
from runledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, using a model trained on the labelled data in ``sf_dir``.

    Null and empty texts are also scored, and duplicate rows get the same score.
    """
    scored = score_toxicity(_wrap_row_with_text(docs), toxicity_model(spark, sf_dir))
    return scored.filter(F.col("predicted") == 0).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Rows with no words or no id are always kept."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and update ``n_chars`` for changed texts. No rows are dropped; null texts stay null."""
    updates = {
        "text": F.col("redacted"),
        "n_chars": F.when(F.size("spans") > 0, F.length("redacted")),
    }
    row = F.col("row")
    columns = [
        (F.coalesce(updates[name], row[name]) if name in updates else row[name])
        for name in docs.columns
    ]
    return (
        redact(_wrap_row_with_text(docs), fit_pii(docs))
        .select(columns)
        .toDF(*docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 1.5 times the input word count by source weight, in shuffled order.

    Each row appears at most twice and keeps its id. A null source is a separate source; a null text has no words.
    """
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).arrange(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows in order into 1,024-token sequences, returning one row per piece with its token ids and checksum.

    A null text produces only the separator token. Duplicate rows are packed once per occurrence.
    """
    return pack_pieces(docs, Encoder(tokenizer_file(TOKENIZER_FILE))).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_row_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so columns added by an operator cannot overwrite the originals."""
    return docs.select("text", F.struct("*").alias("row"))
