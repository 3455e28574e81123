"""Detect PII with regex patterns and checksum validation."""

import re
from typing import NamedTuple

import pyarrow as pa

KINDS = ("email", "ip", "card", "phone")

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# A match counts only if its capture group matched. The email and IP patterns also consume runs that
# fail to match, because retrying at every character of a long run would take quadratic time.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+((?:\.[0-9]+){3})?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_PREFILTER_PATTERN = re.compile(r"[0-9@]")
_DIGIT = re.compile(r"[0-9]")
_OCTET = re.compile(r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")

# Loose format checks for each kind, which also accept obfuscated variants.
_PLAUSIBILITY_PATTERNS = {
    "email": re.compile(
        r"\S+ ?(@|[\[(]at[\])]) ?[\w-]+(( ?[\[(]dot[\])] ?|\.)[\w-]+)+", re.I
    ),
    "ip": re.compile(rf"{_OCTET.pattern}((\.|\[\.\]){_OCTET.pattern}){{3}}"),
    "card": re.compile(r"[0-9]([ -]?[0-9]){12,}"),
    "phone": re.compile(r"[+(]?[0-9]([ ().-]{0,2}[0-9]){8,14}"),
}


class Span(NamedTuple):
    """A PII span from code point `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, check_digits: bool = True) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that are valid, sorted by kind and start.

    IP octets must be at most 255, and phone numbers must have 9 to 15 digits. Card numbers must
    have 13 to 19 digits and, if `check_digits` is set, pass the Luhn check.
    """
    if not _PREFILTER_PATTERN.search(text):
        return []
    return [
        Span(kind, *match.span())
        for kind in KINDS
        if kind != "email" or "@" in text
        for match in _PATTERNS[kind].finditer(text)
        if match[1] and _is_valid(kind, match[0], check_digits)
    ]


def is_plausible(span: Span, text: str) -> bool:
    """Check that a span has a plain or obfuscated format of its kind and does not split a word."""
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    is_delimited = not any(char.isascii() and char.isalnum() for char in adjacent_chars)
    return is_delimited and bool(
        _PLAUSIBILITY_PATTERNS[span.kind].fullmatch(text, span.start, span.end)
    )


def _is_valid(kind: str, value: str, check_digits: bool) -> bool:
    if kind == "ip":
        return all(map(_OCTET.fullmatch, value.split(".")))
    digits = [int(digit) for digit in _DIGIT.findall(value)]
    if kind == "card":
        return 13 <= len(digits) <= 19 and (not check_digits or _passes_luhn(digits))
    return kind == "email" or 9 <= len(digits) <= 15


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
