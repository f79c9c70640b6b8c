"""Plans that apply the corpus operators to the tables in a data directory. Each takes ``(spark, data_dir)``.

Plans that tokenise also accept a tokenizer directory, which defaults to ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.chat import format_conversations, text_as_parts
from runledger.llm.embedding_dedup import cluster_by_embedding
from runledger.llm.encoding import Encoder, tokenizer_file
from runledger.llm.imatch import build_lexicon, compute_fingerprints
from runledger.llm.jaccard_join import cluster_by_jaccard
from runledger.llm.mixing import cyclic_weights, plan_mix
from runledger.llm.packing import pack_pieces
from runledger.llm.pii.patterns import BASE_KINDS
from runledger.llm.pii.redaction import fit_pii, redact
from runledger.llm.substring_dedup import deduplicate_substrings
from runledger.llm.token_counts import COUNT_COLUMNS, PieceCounter, count_tokens
from runledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from runledger.sources.tables import read_table, read_tables

TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)

# All-pairs DuckDB reference query for near_duplicate_documents. Tests check the Spark output against it.
NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) b ON a.s = b.s AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n
"""


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the holdout set."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words, WordPiece tokens and unknown words per document, using a 32,000-piece vocabulary."""
    counter = PieceCounter.from_file(
        tokenizer_file(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), counter).select(
        "doc_id", *COUNT_COLUMNS
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``near_duplicate_documents`` clusters with each document's number of direct neighbours."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), count_links=True
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint, using a lexicon built from the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return compute_fingerprints(docs, build_lexicon(docs))


def formatted_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format conversations as training text with a loss mask, using ``parts`` if present and ``text`` otherwise."""
    turns = read_table(spark, data_dir, "conversations")
    encoder = Encoder(tokenizer_file(TOKENIZER_FILE, tokenizer_dir))
    return format_conversations(
        turns if "parts" in turns.columns else text_as_parts(turns), encoder
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by a cosine similarity of at least 0.93."""
    return cluster_by_embedding(read_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with per-kind counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span.base)
    return redact(docs, fit_pii(docs)).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the holdout labels."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document substring deduplication counts (100-byte minimum match) and a digest of the retained bytes."""
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word contribution to a mix 1.5 times the corpus size, capped at two epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_pieces(
        read_table(spark, data_dir, "documents"),
        Encoder(tokenizer_file(TOKENIZER_FILE, tokenizer_dir)),
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
