"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a document is
compressed with both, and is flagged as toxic if the bytes saved by the toxic dictionary exceed a calibrated
threshold. The document's most toxic 1,000-word section is then mapped to a calibrated probability, so that
abuse is not diluted by the length of the surrounding text.

Most words in a toxic document are non-toxic, which has two consequences. First, Zstandard's built-in trainer
selects frequent content and would produce two similar dictionaries, so this trainer selects discriminative
features instead. Second, each word is encoded before compression as three fixed-width, eight-byte hash codes:
two for prefixes and one for the full word. Short and long insults therefore save the same number of bytes,
unseen variants of a known insult match partially, and a substring in the middle of a harmless word never
matches. This requires words to be separated by whitespace or punctuation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm import arrays
from runledger.llm.calibration import Calibration
from runledger.llm.sampling import sample_texts
from runledger.llm.words import TokenizedTexts
from runledger.llm.working_tables import materialize

_STEM_BYTES = (5, 7)
_WINDOW_WORDS = 10
_SECTION_WINDOWS = 100
_THRESHOLDS = (2, 7, 12)
_FOLDS = 5
_CHUNK_BYTES = 2**19

# Each dictionary holds the codes that exceed the minimum lift for its class, most discriminative first.
# Toxic codes must also exceed the minimum log-likelihood ratio; the non-toxic dictionary is capped at the same size.
_MIN_LIFT = 12
_MIN_LOG_LIKELIHOOD_RATIO = 10.0
_MAX_CODES = 8192

_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the toxic and non-toxic (``ordinary``) Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(cls, toxic_texts: pa.Array, non_toxic_texts: pa.Array) -> "Dictionaries":
        """Train one dictionary on toxic texts and the other on non-toxic texts."""
        toxic_counts = _count_code_contexts(toxic_texts)
        non_toxic_counts = _count_code_contexts(non_toxic_texts)
        toxic_codes = _select_discriminative_codes(
            toxic_counts, non_toxic_counts, _MIN_LOG_LIKELIHOOD_RATIO
        )[:_MAX_CODES]
        non_toxic_codes = _select_discriminative_codes(
            non_toxic_counts, toxic_counts, 0.0
        )[: len(toxic_codes)]
        # Zstandard does not index the first and last few bytes of a dictionary.
        return cls(
            np.pad(toxic_codes, 2).tobytes(), np.pad(non_toxic_codes, 2).tobytes()
        )

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic versus non-toxic dictionary, and per-text window offsets."""
        codes, word_offsets = _encode_words(texts)
        word_counts = np.diff(word_offsets)
        offsets = arrays.lengths_to_offsets(
            np.maximum(word_counts - 1, 0) // _WINDOW_WORDS + 1
        )
        padded_codes = np.zeros(
            (offsets[-1] * _WINDOW_WORDS, codes.shape[1]), np.uint64
        )
        padded_codes[
            arrays.concat_ranges(offsets[:-1] * _WINDOW_WORDS, word_counts)
        ] = codes
        # Zstandard stores barely compressible blocks uncompressed. Trailing zeros make every window compressible.
        windows = np.pad(
            padded_codes.reshape(-1, _WINDOW_WORDS * codes.shape[1]), ((0, 0), (0, 4))
        )
        return (
            _compressed_sizes(windows, self.ordinary)
            - _compressed_sizes(windows, self.toxic),
            offsets,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with two dictionaries, a per-window threshold on bytes saved, and probability calibration."""

    dictionaries: Dictionaries
    threshold: int
    calibration: Calibration

    @classmethod
    def fit(cls, toxic_texts: list[str], non_toxic_texts: list[str]) -> "ToxicityModel":
        """Train on example texts, fitting the threshold and calibration on out-of-fold compression savings."""
        texts = pa.array(toxic_texts + non_toxic_texts, pa.string())
        labels = np.arange(len(texts)) < len(toxic_texts)
        folds = np.arange(len(texts)) % _FOLDS
        oof_savings = []
        for fold in range(_FOLDS):
            is_train = folds != fold
            dictionaries = Dictionaries.train(
                texts.filter(is_train & labels), texts.filter(is_train & ~labels)
            )
            oof_savings += map(
                dictionaries.savings,
                arrays.iter_text_chunks(texts.filter(~is_train), _CHUNK_BYTES),
            )
        oof_labels = labels[np.argsort(folds, kind="stable")]

        def evaluate_threshold(threshold: int) -> tuple[float, int, Calibration]:
            features = np.concatenate(
                [
                    np.zeros((0, 3)),
                    *(
                        _worst_section_features(*savings, threshold)
                        for savings in oof_savings
                    ),
                ]
            )
            calibration = Calibration.fit(features, oof_labels)
            return (
                np.square(calibration(features) - oof_labels).sum(),
                threshold,
                calibration,
            )

        _, threshold, calibration = min(map(evaluate_threshold, _THRESHOLDS))
        return cls(
            Dictionaries.train(texts.filter(labels), texts.filter(~labels)),
            threshold,
            calibration,
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        chunk_savings = map(
            self.dictionaries.savings, arrays.iter_text_chunks(texts, _CHUNK_BYTES)
        )
        return np.concatenate(
            [
                [],
                *(
                    self.calibration(_worst_section_features(*savings, self.threshold))
                    for savings in chunk_savings
                ),
            ]
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_bytes: int = 2**23
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` value of 1 or 0 in ``labels``.

    Samples at most ``max_rows`` labels and at most ``max_bytes`` of text per class. Null labels, ids and
    texts are ignored, and texts are deduplicated within each class. If either class has no examples, the
    model cannot discriminate and its scores only reflect the class priors.
    """
    valid_labels_df = labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1))
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        max_rows
    )
    labelled_df = materialize(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels_df), "doc_id"),
        "toxicity-examples",
    )
    toxic_texts, non_toxic_texts = (
        sample_texts(labelled_df.filter(F.col("toxic") == label), max_rows, max_bytes)
        for label in (1, 0)
    )
    return ToxicityModel.fit(toxic_texts, non_toxic_texts)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= cutoff``, otherwise 0), without a shuffle.

    The score depends only on the full, untruncated ``text``, so duplicate rows get the same score. A null text is
    scored as an empty text, which has one blank window. Existing ``score`` and ``predicted`` columns are
    overwritten; all other columns are preserved. Empty input produces empty output.
    """

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    scored_df = docs.withColumn("score", score_udf(F.make_valid_utf8("text")))
    return scored_df.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of hash codes per word, ignoring case and ASCII punctuation, and per-text word offsets."""
    data, offsets = arrays.unpack_binary(pc.utf8_lower(texts))
    words = TokenizedTexts(
        np.frombuffer(data.tobytes().translate(_NON_ALNUM_TO_SPACE), np.uint8), offsets
    )
    return (
        np.column_stack([*map(words.stem_hashes, _STEM_BYTES), words.hashes()]),
        words.offsets,
    )


def _count_code_contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted codes and their counts of distinct trigram contexts, so near-duplicates add little weight."""
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    chunks = list(arrays.iter_text_chunks(texts, _CHUNK_BYTES))

    def encode_column(index: int) -> np.ndarray:
        # Re-encode for each column so that only a third of the codes are in memory at a time.
        return np.concatenate(
            [_encode_words(chunk)[0][:, index].copy() for chunk in chunks]
        )

    def mark_distinct_contexts(word_hashes: np.ndarray) -> np.ndarray:
        context_hashes = (
            np.roll(word_hashes, 1) * arrays.GOLDEN_RATIO_64 + word_hashes
        ) * arrays.GOLDEN_RATIO_64 + np.roll(word_hashes, -1)
        order = np.argsort(context_hashes)
        is_new = np.ones(len(word_hashes), bool)
        context_hashes.sort()
        is_new[order[1:]] = context_hashes[1:] != context_hashes[:-1]
        return is_new

    distinct_mask = mark_distinct_contexts(encode_column(-1))
    column_counts = [
        np.unique(encode_column(index)[distinct_mask], return_counts=True)
        for index in range(len(_STEM_BYTES) + 1)
    ]
    codes, counts = map(np.concatenate, zip(*column_counts))
    order = np.argsort(codes)
    return codes[order], counts[order]


def _select_discriminative_codes(
    target: tuple[np.ndarray, np.ndarray],
    other: tuple[np.ndarray, np.ndarray],
    min_llr: float,
) -> np.ndarray:
    """Return the codes strongly overrepresented in the target class, by descending log-likelihood ratio (LLR)."""
    (codes, target_freq), (other_codes, other_counts) = target, other
    if not (len(codes) and len(other_codes)):
        return codes[:0]
    indices = np.searchsorted(other_codes[:-1], codes)
    other_freq = np.where(other_codes[indices] == codes, other_counts[indices], 0)
    prior = target_freq.sum() / (target_freq.sum() + other_counts.sum())
    llr = target_freq * np.log(target_freq / (target_freq + other_freq) / prior)
    llr += other_freq * np.log(
        np.maximum(other_freq, 1) / (target_freq + other_freq) / (1 - prior)
    )
    selected = np.flatnonzero(
        (llr > min_llr) & (target_freq / prior > _MIN_LIFT * other_freq / (1 - prior))
    )
    return codes[selected[np.argsort(-llr[selected], kind="stable")]]


def _compressed_sizes(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    n_windows = len(windows)
    window_bytes = windows.shape[1] * windows.itemsize
    if not n_windows:
        return np.zeros(0, np.int64)
    # The fast strategy with a target length of one tries every position and leaves literals uncompressed.
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=17,
        min_match=6,
        target_length=1,
        strategy=zstandard.STRATEGY_FAST,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    segments = np.column_stack(
        [np.arange(n_windows) * window_bytes, np.full(n_windows, window_bytes)]
    ).astype(np.uint64)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    )
    frames = compressor.multi_compress_to_buffer(
        zstandard.BufferWithSegments(windows.tobytes(), segments.tobytes())
    )
    return np.fromiter(map(len, frames), np.int64, n_windows)


def _worst_section_features(
    savings: np.ndarray, offsets: np.ndarray, threshold: int
) -> np.ndarray:
    """Return each text's log-scaled maxima over its sections: toxic windows, bytes saved in them, and total windows."""
    is_toxic = savings > threshold
    window_counts = np.diff(offsets)
    section_ends = np.minimum(
        np.arange(len(savings)) + _SECTION_WINDOWS,
        np.repeat(offsets[1:], window_counts),
    )
    prefix_sums = (
        arrays.lengths_to_offsets(values) for values in (is_toxic, savings * is_toxic)
    )
    section_maxima = [
        np.maximum.reduceat(sums[section_ends] - sums[:-1], offsets[:-1])
        for sums in prefix_sums
    ]
    return np.log1p(
        np.column_stack([*section_maxima, np.minimum(window_counts, _SECTION_WINDOWS)])
    )
