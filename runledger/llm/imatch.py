"""I-Match fingerprints with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004), in DataFrame operations only.

The lexicon contains terms with mid-range inverse document frequency (IDF): frequent terms are not discriminative,
and rare terms are often noise. A signature is the hash of a document's sorted, distinct lexicon terms. Changing a
single term changes the hash, so additional signatures are computed over random subsets of the lexicon; subsets that
exclude the changed term still match. Subset sizes decay geometrically to cover a range of document lengths.

A large cluster of duplicates makes all of its own terms frequent. Terms too frequent for the IDF range therefore form
a secondary lexicon, used for documents where they make up at least half of the terms. The fallback is applied per
signature, so two similar documents still share signatures when one has more primary terms than the other.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.working_tables import materialize
from runledger.operators.joins import broadcast_if_small

SHRINK_FACTOR = 0.78

_TERM_PATTERN = r"[\p{L}\p{N}]+"
_SEPARATOR = ","
_MOST_BROADCAST_TERMS = 5_000_000
# Include secondary terms in a signature when they outnumber primary terms by more than this ratio.
_SECONDARY_FALLBACK_RATIO = 4


def build_lexicon(
    docs: DataFrame, idf_range: tuple[float, float] = (0.2, 0.8)
) -> DataFrame:
    """Return the hashed terms whose normalised IDF, ``log(num_docs / doc_freq) / log(num_docs)``, is in ``idf_range``.

    Terms too common for the range are also included, flagged as ``frequent``, and form the secondary lexicon.
    Terms are lower-cased runs of letters and digits. Every row counts as a document, including duplicate and empty rows.
    """
    num_docs, (min_idf, max_idf) = docs.count(), idf_range
    doc_freqs = (
        docs.select(F.explode(_extract_terms()).alias("term"))
        .groupBy(F.xxhash64("term").alias("term"))
        .count()
    )
    lexicon = doc_freqs.filter(F.col("count") >= num_docs ** (1 - max_idf))
    return materialize(
        lexicon.select(
            "term", (F.col("count") > num_docs ** (1 - min_idf)).alias("frequent")
        ),
        "lexicon",
    )


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    subsets: int = 40,
    shrink: float = SHRINK_FACTOR,
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of comma-separated hexadecimal signatures for each ``text``.

    The first signature uses the full lexicon. It is followed by ``subsets`` signatures over independently sampled
    subsets, each ``shrink`` times the size of the previous one. If at least half of a text's terms are ``frequent``,
    they are included in every signature that has few or no primary terms. A lexicon without that column is treated as
    having no frequent terms. A signature with no terms is an empty string. A text with no usable terms gets its
    full-text hash as the first signature, so it matches only exact duplicates.

    Identical texts have identical fingerprints, and null text is treated as empty. Rows are deduplicated by keys and
    text, and null keys are treated as regular values. Texts are never truncated, other columns are ignored, and
    empty input returns no rows.

    No shuffle is needed if ``docs`` is already partitioned by its keys and the lexicon is small enough to broadcast.
    """
    if "frequent" not in lexicon.columns:
        lexicon = lexicon.withColumn("frequent", F.lit(False))
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(
        *[F.col(key).alias(alias) for key, alias in zip(keys, key_aliases)], "text"
    )
    terms = _match_lexicon_terms(texts, lexicon, key_aliases)
    mostly_frequent = 2 * F.size("secondary") >= F.col("n_terms")
    terms = terms.withColumn(
        "secondary",
        F.when(mostly_frequent, F.sort_array("secondary")).otherwise(F.array()),
    )
    base_signature = F.coalesce(
        _signature(F.col("terms"), F.col("secondary")), F.hex("whole")
    )
    subset_terms = (
        F.array(
            *[
                _filter_to_subset(column, subset_id, shrink**subset_id)
                for subset_id in range(1, subsets + 1)
            ]
        )
        for column in ("terms", "secondary")
    )
    subset_signatures = F.zip_with(
        *subset_terms,
        lambda primary, secondary: F.coalesce(
            _signature(primary, secondary), F.lit("")
        ),
    )
    return terms.select(
        *key_aliases, F.concat_ws(_SEPARATOR, base_signature, subset_signatures)
    ).toDF(*keys, "fingerprint")


def estimate_jaccard(
    left: Column | str, right: Column | str, shrink: float = SHRINK_FACTOR
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two documents' lexicon terms from their fingerprints.

    At similarity ``J``, the number of matching signatures is approximately Poisson with mean ``log(1 - J) / log(shrink)``.
    The estimator inverts this relationship without bias and is normalised so that identical fingerprints score exactly 1.
    It underestimates similarity for texts so long that even the smallest subset contains several of their terms.
    """
    base = 1 + math.log(shrink)

    def compare_signatures(left_sig: Column, right_sig: Column) -> Column:
        return F.when(F.concat(left_sig, right_sig) != "", left_sig == right_sig)

    def estimate_similarity(matches: Column) -> Column:
        return (1 - F.pow(base, F.size(F.array_remove(matches, False)))) / (
            1 - F.pow(base, F.size(matches))
        )

    match_flags = F.array_compact(
        F.zip_with(
            F.split(left, _SEPARATOR), F.split(right, _SEPARATOR), compare_signatures
        )
    )
    return F.transform(F.array(match_flags), estimate_similarity)[0]


def _extract_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)
    )


def _match_lexicon_terms(
    texts: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the text hash ``whole``, sorted primary ``terms``, ``secondary`` and ``n_terms`` per distinct key and text.

    Spark sorts all rows that it collects into arrays, and a row is many times larger than its term. To reduce that cost,
    each text's full term array is kept on its first exploded row, and only terms outside the IDF range are collected
    and then subtracted from it.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    term_hashes = F.transform(_extract_terms(), lambda term: F.xxhash64(term))
    outside_idf_range = F.col("frequent").isNull() | F.col("frequent")
    return (
        texts.select(*keys, text_hash.alias("whole"), term_hashes.alias("hashes"))
        .select("*", F.posexplode_outer("hashes").alias("place", "term"))
        .select(
            *keys,
            "whole",
            "term",
            F.when(F.col("place") == 0, F.col("hashes")).alias("hashes"),
        )
        .join(
            broadcast_if_small(
                lexicon.select("term", "frequent"), _MOST_BROADCAST_TERMS
            ),
            "term",
            "left",
        )
        .filter(outside_idf_range | F.col("hashes").isNotNull())
        .groupBy(*keys, "whole")
        .agg(
            # Unlike first(), collect_set() does not copy the array for each subsequent row in the group.
            F.flatten(F.collect_set("hashes")).alias("hashes"),
            F.collect_set(F.when(F.col("frequent").isNull(), F.col("term"))).alias(
                "unknown"
            ),
            F.collect_set(F.when(F.col("frequent"), F.col("term"))).alias("secondary"),
        )
        .select(
            *keys,
            "whole",
            F.sort_array(
                F.array_except("hashes", F.concat("unknown", "secondary"))
            ).alias("terms"),
            "secondary",
            F.size("hashes").alias("n_terms"),
        )
    )


def _signature(primary: Column, secondary: Column) -> Column:
    needs_fallback = _SECONDARY_FALLBACK_RATIO * F.size(primary) < F.size(secondary)
    return F.hex(
        F.when(needs_fallback, F.xxhash64(primary, secondary)).when(
            F.size(primary) > 0, F.xxhash64(primary)
        )
    )


def _filter_to_subset(column: str, subset_id: int, fraction: float) -> Column:
    hash_threshold = int(fraction * 2**64) - 2**63
    return F.filter(
        column, lambda term: F.xxhash64(term, F.lit(subset_id)) < hash_threshold
    )
