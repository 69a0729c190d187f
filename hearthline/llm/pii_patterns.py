"""Regex-based PII detection and validation for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")
# The lookbehinds do not drop any matches. They only avoid retrying a failed match at every character of a long run.
PATTERNS = (
    regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
)
# Prefilter for each kind: its pattern cannot match unless the text contains this substring.
REQUIRED_SUBSTRINGS = ("@", ".", "", "+")
CARD_DIGITS = range(12, 20)
PHONE_DIGITS = range(9, 16)
# Lookup table for the doubling step of the Luhn checksum.
LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A half-open code point range [start, end), with ``kind`` as an index into KINDS. Sorts by start, then kind."""

    start: int
    kind: int
    end: int


def extract_digits(text: str) -> str:
    """Return the digits in an ASCII string."""
    return "".join(filter(str.isdigit, text))


def _passes_luhn(digits: str) -> bool:
    return (
        sum(map(int, digits[-1::-2]))
        + sum(LUHN_DOUBLED_DIGITS[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def _passes_check(kind: str, match: str) -> bool | None:
    """Return whether a match is valid for its kind, or None for a card-length number that fails the Luhn check."""
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in match.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    if kind == "card":
        return len(digits := extract_digits(match)) in CARD_DIGITS and (
            _passes_luhn(digits) or None
        )
    return kind == "email" or len(extract_digits(match)) in PHONE_DIGITS


def find_patterns(text: str) -> tuple[list[Span], list[Span]]:
    """Return the sorted valid spans, and the ambiguous spans that fail only the card checksum.

    Each kind uses its leftmost non-overlapping matches. Matches that fail validation are not retried.
    """
    valid_spans, ambiguous_spans = [], []
    for kind_index, (kind, pattern, required_substring) in enumerate(
        zip(KINDS, PATTERNS, REQUIRED_SUBSTRINGS)
    ):
        for match in pattern.finditer(text) if required_substring in text else ():
            is_valid = _passes_check(kind, match[0])
            if is_valid is not False:
                (valid_spans if is_valid else ambiguous_spans).append(
                    Span(match.start(), kind_index, match.end())
                )
    return sorted(valid_spans), ambiguous_spans
