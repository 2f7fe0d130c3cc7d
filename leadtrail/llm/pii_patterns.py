"""High-precision PII detection using regular expressions and validators."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span in code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


# Group 1 captures the candidate. The fallback alternative consumes a run in which no later start
# position can match either, which keeps the search linear on long runs of letters or digits.
_RECOGNISERS: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": (r"([0-9]+(?:\.[0-9]+){3})|[0-9]+", _is_ip),
    "card": (r"([0-9](?:[ -]?[0-9])+)", _is_card),
    "phone": (r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone),
}
PATTERN_KINDS = tuple(_RECOGNISERS)

_PREFILTER_PATTERN = re.compile("[0-9@]")


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's validated leftmost, non-overlapping matches, ordered by start and kind."""
    spans, line_end = [], 0
    while prefilter_match := _PREFILTER_PATTERN.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.start()) + 1 or len(text)
        for kind, (pattern, is_valid) in _RECOGNISERS.items():
            for match in re.compile(pattern).finditer(text, line_start, line_end):
                if match[1] and is_valid(match[1]):
                    spans.append(Span(kind, *match.span()))
    return sorted(spans, key=lambda span: span.start)
