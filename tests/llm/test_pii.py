"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
import time
from itertools import product

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runledger.llm.pii.examples import generate_synthetic_examples
from runledger.llm.pii.patterns import (
    BASE_KINDS,
    PREFILTER_PATTERN,
    find_base_spans,
    find_candidates,
)
from runledger.llm.pii.redaction import PiiModel, fit_pii, redact
from runledger.llm.plans import personal_data
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose

FRAGMENTS = [
    *"a_@.-+ ()0é:",
    "b.c",
    "1.2",
    "255",
    "256",
    "4111111111111111",
    "4111",
    "555",
    " at ",
    " dot ",
    "pwd=",
]


def reference_base_spans(text):
    def luhn_checksum(digits):
        return (
            sum(
                digit if n % 2 == 0 else digit * 2 - 9 * (digit > 4)
                for n, digit in enumerate(digits[::-1])
            )
            % 10
        )

    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and not luhn_checksum(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, is_valid, match)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, is_valid, match in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model():
    return PiiModel.fit(list(generate_synthetic_examples([prose(1, 5000)], 6000)))


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_linear_scans_match_reference_regexes_and_prefilter_has_no_false_negatives(
    text,
):
    assert find_base_spans(text) == reference_base_spans(text)
    assert re.search(PREFILTER_PATTERN, text, re.ASCII) or not (
        find_base_spans(text) or find_candidates(text)
    )


def test_prefilter_matches_all_detected_email_variants():
    at_variants = ["@", " @ ", " at ", " AT ", "[at]", " (at) "]
    dot_variants = [
        ".",
        " dot ",
        *map("".join, product(("", " "), "[(", ("dot", "DOT"), "])", ("", " "))),
    ]
    texts = [
        f"jane{at}example{dot}{suffix}"
        for at, dot, suffix in product(
            at_variants, dot_variants, ("org", "-org", "_org")
        )
    ]
    texts_with_spans = [
        text for text in texts if find_base_spans(text) or find_candidates(text)
    ]
    assert texts_with_spans and all(
        pc.match_substring_regex(texts_with_spans, PREFILTER_PATTERN).tolist()
    )


def test_redacts_email_obfuscated_with_bracketed_dot(spark, model):
    rows = [
        (0, "email jane at example [dot] com"),
        (1, "contact jane at example(dot)org"),
    ]
    redacted_df = redact(documents(spark, rows), model).select("doc_id", "redacted")
    assert_rows(redacted_df, [(0, "email [EMAIL]"), (1, "contact [EMAIL]")])


@pytest.mark.parametrize("size", range(6, 22))
def test_candidates_span_full_number_regardless_of_digit_group_count(size):
    text = " ".join("7" * size)
    is_valid_length = {
        "phone": 7 <= size <= 15,
        "card": 13 <= size <= 19,
        "national_id": size == 9,
    }
    full_match_kinds = {
        span.kind
        for span in find_candidates(text)
        if (span.start, span.end) == (0, len(text))
    }
    assert full_match_kinds == set(filter(is_valid_length.get, is_valid_length))


def test_fully_redacts_phone_number_with_many_digit_groups(spark, model):
    cases = {
        "Call 00 33 1 23 45 67 89 today": "Call [PHONE] today",
        "Call 00 49 30 12 34 56 78 today": "Call [PHONE] today",
        "Call 4 1 5 5 5 5 0 1 3 2 today": "Call [PHONE] today",
        "Call 1 4 1 5 5 5 5 0 1 3 2 today": "Call [PHONE] today",
        "Order 4 1 5 5 5 5 0 1 3 2 shipped": None,
    }
    redacted_df = redact(documents(spark, list(enumerate(cases))), model).select(
        "text", "redacted"
    )
    assert dict(redacted_df.collect()) == {
        text: expected or text for text, expected in cases.items()
    }


def test_holdout_precision_and_recall(model):
    examples = list(generate_synthetic_examples([prose(2, 5000)], 2000, seed=9))
    true_spans = {
        (index, *span)
        for index, example in enumerate(examples)
        for span in example.spans
    }
    predictions = model.spans([example.text for example in examples])
    predicted_spans = {
        (index, *span[:3]) for index, spans in enumerate(predictions) for span in spans
    }
    assert len(true_spans & predicted_spans) >= 0.93 * max(
        len(true_spans), len(predicted_spans)
    )


def test_context_resolves_ambiguous_formats(spark, model):
    cases = {
        "Call 4155550132 today": "Call [PHONE] today",
        "Order 4155550132 shipped": None,
        "She was born 1984-03-12 there": "She was born [BIRTH_DATE] there",
        "It was released 1984-03-12 there": None,
        'Set token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" first': 'Set token = "[SECRET]" first',
        "See commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b first": None,
        "Ask jane [at] example [dot] com or é@ jo@example.org.": "Ask [EMAIL] or é@ [EMAIL].",
        "Both +1 (415) 555-0132 4539148803436467 run together": "Both [PHONE] [CARD] run together",
        "From 10.0.0.1@example.org": "From [EMAIL]",
        "In 1990-2010 some 12 345 678 people read version 2.0 of it": None,
    }
    redacted_df = redact(documents(spark, list(enumerate(cases))), model).select(
        "text", "redacted"
    )
    assert dict(redacted_df.collect()) == {
        text: expected or text for text, expected in cases.items()
    }


def test_typical_documents_match_reference_spans(spark, typical_dir):
    results = {row.doc_id: row for row in personal_data(spark, typical_dir).collect()}
    for row in pq.read_table(f"{typical_dir}/documents.parquet").to_pylist():
        base_spans, result = sorted(
            reference_base_spans(row["text"]), key=lambda span: span[1]
        ), results.pop(row["doc_id"])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert result[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        )
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(result.spans.split(","))
        assert bool(result.spans) == bool(
            base_spans or re.search("AKIA|password=|token = |555-", row["text"])
        )
    assert not results


def test_handles_edge_case_rows_and_empty_input(spark, model):
    long_text = prose(3, 100_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, f"{long_text} jo@example.org")] * 2]
    expected = [*enumerate(EDGE_CASE_TEXTS), *[(None, f"{long_text} [EMAIL]")] * 2]
    assert_rows(
        redact(documents(spark, rows), model).select("doc_id", "redacted"), expected
    )
    empty_df = documents(spark, [])
    assert redact(empty_df, fit_pii(empty_df, examples=300)).collect() == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "a.", "a@", "+1(", "1.", "a at ", "a:", "token=", "a-"]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start = time.process_time()
    find_base_spans(unit * 100_000)
    find_candidates(unit * 100_000)
    assert time.process_time() - start < 5
