"""PII span selection and redaction."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.arrays import iter_text_chunks
from runledger.llm.calibration import Calibration
from runledger.llm.pii.boosting import BoostedTrees
from runledger.llm.pii.examples import Example, generate_synthetic_examples
from runledger.llm.pii.features import extract_features
from runledger.llm.pii.patterns import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidates,
    scan_candidates,
)
from runledger.llm.sampling import sample_texts

_CANDIDATE_BATCH_SIZE = 20_000
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
        }
    )
)
_REDACTION_SCHEMA = "spans array<struct<kind: string, start: long, end: long, base: boolean>>, redacted string"


@dataclass(frozen=True)
class PiiModel:
    """Boosted-tree classifier for candidate spans, with probability calibration and per-kind redaction thresholds."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def fit(cls, examples: Sequence[Example], precision: float = 0.95) -> "PiiModel":
        """Fit the trees on two thirds of the annotated examples and calibrate on the rest.

        Each kind gets the lowest threshold of at least 0.5 that reaches ``precision`` on the calibration set.
        """
        split = 2 * len(examples) // 3
        _, features, labels = _labelled_candidates(examples[:split])
        trees = BoostedTrees.fit(features, labels)
        kinds, features, labels = _labelled_candidates(examples[split:])
        calibration = Calibration.fit(trees.margins(features), labels)
        probabilities = calibration(trees.margins(features))

        def select_threshold(kind: str) -> float:
            accepted = (
                (cutoff, labels[(kinds == kind) & (probabilities >= cutoff)])
                for cutoff in np.arange(0.5, 1, 0.01)
            )
            return next(
                (
                    float(cutoff)
                    for cutoff, is_pii in accepted
                    if is_pii.sum() >= precision * len(is_pii)
                ),
                1.0,
            )

        return cls(trees, calibration, {kind: select_threshold(kind) for kind in KINDS})

    def spans(self, texts: Sequence[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's ``(kind, start, end, base)`` spans, sorted by position.

        Includes all base spans and the highest-probability non-overlapping candidates.
        """
        accepted = [[] for _ in texts]
        candidates = (
            (row, span)
            for row, text in enumerate(texts)
            for span in scan_candidates(text)
        )
        for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
            margins = self.trees.margins(
                np.array([extract_features(texts[row], span) for row, span in batch])
            )
            for (row, span), probability in zip(batch, self.calibration(margins)):
                if probability >= self.thresholds[span.kind]:
                    accepted[row].append((probability, span))
        return [
            _select_spans(find_base_spans(text), scored_spans, len(text))
            for text, scored_spans in zip(texts, accepted)
        ]


def fit_pii(
    docs: DataFrame, max_texts: int = 300, max_bytes: int = 2**20, examples: int = 6000
) -> PiiModel:
    """Train without annotations by inserting ``examples`` synthetic values into a bounded sample of the corpus."""
    return PiiModel.fit(
        list(
            generate_synthetic_examples(
                sample_texts(docs, max_texts, max_bytes), examples
            )
        )
    )


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add the PII ``spans`` found in ``text`` and the ``redacted`` text, without a shuffle.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``base`` flag that is set
    if it was detected by pattern alone. Spans are replaced with a tag for their kind, such as ``[EMAIL]``. Base
    spans of different kinds may overlap, in which case they share the first span's tag. Overlapping candidates
    are resolved by highest probability, with deterministic tie-breaking.

    Null and empty texts have no spans and are unchanged. Texts are never truncated, and duplicate rows get the
    same result. Existing ``spans`` and ``redacted`` columns are overwritten; all other columns are preserved.
    Empty input produces empty output.
    """

    @F.arrow_udf(_REDACTION_SCHEMA)
    def redact_udf(texts: pa.Array) -> pa.Array:
        spans, redacted = [], []
        for chunk in iter_text_chunks(texts):
            prefilter_mask = pc.match_substring_regex(
                chunk, PREFILTER_PATTERN
            ).fill_null(False)
            candidate_texts = chunk.filter(prefilter_mask).tolist()
            detections = zip(candidate_texts, model.spans(candidate_texts))
            for text, text_spans in (
                next(detections) if matched else ("", [])
                for matched in prefilter_mask.tolist()
            ):
                spans.append(text_spans)
                redacted.append(_redact_spans(text, text_spans) if text_spans else None)
        columns = {
            "spans": pa.array(spans, _SPANS_TYPE),
            "redacted": pa.array(redacted, pa.string()),
        }
        return pa.record_batch(columns).to_struct_array()

    detections_df = docs.withColumn("spans", redact_udf(F.make_valid_utf8("text")))
    return detections_df.withColumns(
        {
            "spans": F.col("spans.spans"),
            "redacted": F.coalesce("spans.redacted", "text"),
        }
    )


def _labelled_candidates(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = [
        (span.kind, extract_features(text, span), span in spans)
        for text, spans in examples
        for span in find_candidates(text)
    ]
    if not rows:
        raise ValueError("The examples hold no candidate spans to learn from")
    return tuple(map(np.array, zip(*rows)))


def _select_spans(
    base_spans: list[Span], scored_spans: list[tuple[float, Span]], text_length: int
) -> list[tuple[str, int, int, bool]]:
    selected, covered = [], bytearray(text_length)
    for index, (kind, start, end) in enumerate(
        [*base_spans, *(span for _, span in sorted(scored_spans, reverse=True))]
    ):
        if index < len(base_spans) or not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            selected.append((kind, start, end, index < len(base_spans)))
    return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0])))


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
