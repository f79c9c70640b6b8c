"""Rule-based detection of well-formed PII, and candidate span generation for the classifier.

Every scan runs in time linear in the text length, regardless of content.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "address", "secret")

_SECRET_NAMES = "password|passwd|passwort|pwd|secret|token|api[_-]?key"
# Texts that do not match this pattern contain no spans. It is applied to whole batches with Arrow's regex engine.
PREFILTER_PATTERN = rf"(?i)[0-9@]|[\[(](?:at|dot)[\])]| dot | at [\w-]+\.[\w-]|[a-f]:[a-f:]|[\w+/-]{{20}}|{_SECRET_NAMES}"

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER = re.compile(r"[+(]?[0-9]+(?:(?:[ ./-]|\)[ -]?| ?\()[0-9]+)*")
_DIGIT_GROUP = re.compile(r"[+(]?([0-9]+)")
_DIGIT_COUNT_RANGES = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "national_id": range(9, 10),
}
_MAX_DIGITS = max(map(max, _DIGIT_COUNT_RANGES.values()))
_KINDS_BY_DIGITS = [
    [
        kind
        for kind, valid_counts in _DIGIT_COUNT_RANGES.items()
        if n_digits in valid_counts
    ]
    for n_digits in range(_MAX_DIGITS + 1)
]

_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in (
        (
            "email",
            rf"(?i)(?<![\w.+-])([\w.+-]++(?: ?[\[(]at[\])] ?| at | @ )[\w-]+(?:{_DOT}[\w-]+)+)",
        ),
        ("ip", r"(?i)(?<![\w:])([0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7})\b"),
        (
            "iban",
            r"\b([A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?))\b",
        ),
        ("birth_date", r"\b([0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4})\b"),
        ("address", r"\b([0-9]{1,5}(?: [A-Z][a-z]+){2})\b"),
        ("address", r"\b([0-9]{1,5}(?: [A-Z][a-z]+){3})\b"),
        (
            "secret",
            rf"""(?i)(?:{_SECRET_NAMES})["']? ?[:=] ?["']?([^\s"']{{5,}}[^\s"'.,])""",
        ),
        ("secret", r"(?<![\w+/-])(?![A-Z]?[a-z]++\b)([\w+/-]{20,})"),
    )
]


class Span(NamedTuple):
    """A labelled half-open range ``[start, end)`` of code point offsets."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Find emails, IPs, cards and phone numbers by validating the leftmost non-overlapping matches of each kind."""
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    matches = (
        (kind, match)
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return [
        *_scan_emails(text),
        *(Span(kind, *match.span()) for kind, match in matches),
    ]


def find_candidates(text: str) -> list[Span]:
    """Return all candidate PII spans, sorted. Most are false positives, and many overlap."""
    return sorted(scan_candidates(text))


def scan_candidates(text: str) -> Iterator[Span]:
    """Yield candidates lazily and unsorted, since a long run of digit groups produces too many to hold in memory."""
    yield from {
        Span(kind, *match.span(1))
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    }
    yield from _scan_numbers(text)


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of ``value``."""
    return re.sub("[^0-9]", "", value)


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _scan_emails(text: str) -> Iterator[Span]:
    # Extend each match leftwards from its @ to avoid trying every start position in a long word.
    scan_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = scan_start + len(text[scan_start : match.start()].rstrip(_LOCAL_PART))
        scan_start = match.start()
        if start < match.start():
            scan_start = match.end()
            yield Span("email", start, scan_start)


def _scan_numbers(text: str) -> Iterator[Span]:
    """Yield every run of adjacent digit groups with a valid digit count, since number boundaries are ambiguous."""
    for number in _NUMBER.finditer(text):
        groups = [
            (*group.span(), len(group[1]))
            for group in _DIGIT_GROUP.finditer(text, *number.span())
        ]
        for index, (start, _, _) in enumerate(groups):
            n_digits = 0
            for _, end, group_length in groups[index : index + _MAX_DIGITS]:
                n_digits += group_length
                if n_digits > _MAX_DIGITS:
                    break
                for kind in _KINDS_BY_DIGITS[n_digits]:
                    yield Span(kind, start, end)


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    return 14 <= len(digits := extract_digits(value)) <= 19 and not luhn_sum(digits)


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15
