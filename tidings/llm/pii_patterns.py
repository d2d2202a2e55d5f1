"""Regex-based detection of structured PII: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns also consume incomplete candidates, leaving the capture group empty. This scans each
# run of characters once instead of retrying from every position in it.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile("[0-9]")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return "".join(_DIGIT_PATTERN.findall(text))


def is_card_number(digits: str) -> bool:
    """Return whether the string has 14 to 19 digits and passes the Luhn checksum."""
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << (i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_octet(part: str) -> bool:
    significant = part.lstrip("0")
    return len(significant) <= 3 and int(significant or "0") <= 255


def find_pattern_spans(text: str) -> list[Span]:
    """Return the validated leftmost matches of each kind, sorted by start, then kind. Different kinds may overlap."""
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        ]
    if _DIGIT_PATTERN.search(text):
        ips = (match for match in _IP_PATTERN.finditer(text) if match[1])
        spans += [
            Span("ip", *match.span())
            for match in ips
            if all(map(_is_octet, match[0].split(".")))
        ]
        spans += [
            Span("card", *match.span())
            for match in _CARD_PATTERN.finditer(text)
            if is_card_number(extract_digits(match[0]))
        ]
        phones = (
            match
            for match in _PHONE_PATTERN.finditer(text)
            if 10 <= len(extract_digits(match[0])) <= 15
        )
        spans += [Span("phone", *match.span()) for match in phones]
    return sorted(spans, key=lambda span: span.start)
