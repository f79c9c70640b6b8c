"""Format and context features for classifying candidate PII spans."""

import re

from runledger.llm.pii.patterns import KINDS, Span, iban_remainder, luhn_sum

# Cue words that typically precede each kind of PII, and those that precede non-PII numbers and codes.
CUES = {
    "email": ("email", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "call",
        "tel",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social", "taxpayer", "passport"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "dob",
        "birth",
        "birthday",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "address": ("address", "lives", "resides", "deliver"),
    "secret": (
        "password",
        "passwd",
        "passwort",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
    ),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "commit",
    "checksum",
    "serial",
    "total",
    "released",
    "ticket",
)
STREET_TYPES = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Drive",
    "Boulevard",
    "Way",
)

_CONTEXT_CHARS = 30
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGIT_RUNS = re.compile("[0-9]+")
_NUMBER_BEFORE = re.compile(r"[0-9][ )]{1,2}\Z")
_NUMBER_AFTER = re.compile(r" [(+]?[0-9]")
_JOINED_BEFORE = re.compile(r"\w[./-]?\Z")
_JOINED_AFTER = re.compile(r"[./-]?\w|\)")


def extract_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span."""
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + _CONTEXT_CHARS]
    kind_one_hot = [span.kind == kind for kind in KINDS]
    return [
        *kind_one_hot,
        *_format_features(span.kind, text[span.start : span.end]),
        *_context_features(span.kind, left_context, right_context),
    ]


def _format_features(kind: str, value: str) -> list[float]:
    digit_groups = _DIGIT_RUNS.findall(value) or [""]
    digits = "".join(digit_groups)
    group_lengths = [len(group) for group in digit_groups]
    return [
        len(value),
        len(digits),
        len(digit_groups),
        group_lengths[0],
        group_lengths[len(group_lengths) // 2],
        group_lengths[-1],
        int(digits[:1] or -1),
        len(set(value)),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        len(digits) / len(value),
        *map(value.count, " .-/:_+([<{"),
        value.count("(") == value.count(")"),
        (kind == "card" and not luhn_sum(digits))
        or (kind == "iban" and iban_remainder(value) == 1),
        value.endswith(STREET_TYPES),
        value.lower().count("dot"),
    ]


def _context_features(kind: str, left_context: str, right_context: str) -> list[float]:
    words = set(_LETTERS.findall(left_context.lower()))
    return [
        not words.isdisjoint(CUES[kind]),
        not words.isdisjoint(NON_PII_CUES),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        bool(_NUMBER_BEFORE.search(left_context)),
        bool(_NUMBER_AFTER.match(right_context)),
        bool(_JOINED_BEFORE.search(left_context)),
        bool(_JOINED_AFTER.match(right_context)),
    ]
