"""Generate training data for an unlabelled corpus by inserting synthetic PII and hard negatives into its text.

In the templates, ``#`` is a digit, ``%`` a digit from 2 to 9, ``^`` an uppercase letter or digit, ``~`` a hexadecimal
digit, ``?`` any letter or digit, ``&`` a word and ``!`` a capitalised word.
"""

import random
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from runledger.llm.pii.features import CUES, NON_PII_CUES, STREET_TYPES
from runledger.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    luhn_sum,
)

# Formats that are identifiable as PII without context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "& [at] & [dot] com",
        "&.&(at)&(dot)org",
        "&## at & dot net",
        "& @ &.com",
        "&[at]&.de",
        "&.& at &.org",
    ),
    "ip": (
        "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~",
        "2001:db8::~~~~:~~~~",
        "fe80::~~~~:~~~~:~~~~:~~~~",
    ),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "+1 (%##) %##-####",
        "+1-%##-%##-####",
        "+%# ## #### ####",
        "0% ## ## ## ##",
        "00 %# % ## ## ## ##",
    ),
    "national_id": ("%##-##-####", "1##-##-####", "0##-##-####"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00^^^^##############",
        "ES00 #### #### #### #### ####",
    ),
    "birth_date": (),
    "address": tuple(
        f"{start} {street}"
        for start in ("%# !", "1## !", "%### ! !")
        for street in STREET_TYPES
    ),
    "secret": ("AKIA" + "^" * 16, "ghp_" + "?" * 36, "sk-" + "?" * 32),
}
# Formats that are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "email": ("& at &.com",),
    "phone": (
        "%#########",
        "%##-####",
        "0%# #######",
        "%## ### ####",
        *(" ".join("#" * size) for size in (7, 10, 13)),
    ),
    "national_id": ("%########", "%## ## ####"),
    "birth_date": ("19##-0%-1#", "1#.0%.19##", "0%/2#/19##", "200#-1#-2#"),
    "secret": ("~" * 12, "~" * 18, "~" * 32, "~" * 40, "?" * 9, "?" * 14, "!##&"),
}
_NON_PII_TEMPLATES = (
    "978-#-####-####-#",
    "978##########",
    "1# ### ### ###",
    "%## ### ###",
    "%.###.###",
    "19##-20##",
    "20##-0%-1# 1#:##:##",
    "0.############",
    "17###########",
    "%# ## ### # ## ###",
    "19## 19## 20## 20##",
    "1###############",
    "%# ! !",
    "%### ! ! !",
    "&_&_&_&_&",
    "&/&/&/&-&",
    "!!!!!",
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    "XY## #### #### ####",
    "password: <&>",
    "token = ${&_&}",
    "secret: &&",
    "token = &.&()",
)
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase + "234567",
    "~": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
}
_PREFIX_TEMPLATES = ("{} ", "{}: ", "{} is ", "{}=", '{} = "')
_CONTEXT_WORDS = 5


class Example(NamedTuple):
    """A short text labelled with all its PII spans."""

    text: str
    spans: list[Span]


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` examples, each with one or two adjacent values amid consecutive alphabetic words of ``texts``."""
    rng = random.Random(seed)
    words = [
        word for text in texts for word in text.split() if word.rstrip(".,").isalpha()
    ]
    for _ in range(count):
        insert_at = rng.randint(0, len(words))
        text = "".join(
            f"{word} "
            for word in words[
                max(insert_at - rng.randint(0, _CONTEXT_WORDS), 0) : insert_at
            ]
        )
        spans = []
        for _ in range(rng.choice((1, 1, 1, 2))):
            kind, prefix, value = (
                _generate_pii_value(rng)
                if rng.random() < 0.6
                else _generate_hard_negative(rng)
            )
            text += prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += (
                value
                + '"' * prefix.endswith('"')
                + rng.choice((" ", " ", " ", ". ", ", ", "\n"))
            )
        yield Example(
            text + " ".join(words[insert_at : insert_at + _CONTEXT_WORDS]), spans
        )


def _generate_pii_value(rng: random.Random) -> tuple[str, str, str]:
    kind = rng.choice(KINDS)
    template = rng.choice(
        _UNAMBIGUOUS_TEMPLATES[kind] + _AMBIGUOUS_TEMPLATES.get(kind, ())
    )
    value = _fill_template(template, rng)
    if kind == "card":
        value = value[:-1] + str(-luhn_sum(extract_digits(value[:-1]) + "0") % 10)
    elif kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    include_cue = template not in _UNAMBIGUOUS_TEMPLATES[kind] or rng.random() < 0.3
    return kind, _generate_cue_prefix(CUES[kind], rng) if include_cue else "", value


def _generate_hard_negative(rng: random.Random) -> tuple[None, str, str]:
    templates = (
        _NON_PII_TEMPLATES
        if rng.random() < 0.6
        else rng.choice(list(_AMBIGUOUS_TEMPLATES.values()))
    )
    return (
        None,
        _generate_cue_prefix(NON_PII_CUES, rng) if rng.random() < 0.4 else "",
        _fill_template(rng.choice(templates), rng),
    )


def _generate_cue_prefix(cues: Sequence[str], rng: random.Random) -> str:
    return rng.choice(_PREFIX_TEMPLATES).format(rng.choice(cues))


def _fill_template(template: str, rng: random.Random) -> str:
    def expand(symbol: str) -> str:
        if symbol not in "&!":
            return rng.choice(_ALPHABETS.get(symbol, symbol))
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return word.capitalize() if symbol == "!" else word

    return "".join(map(expand, template))
