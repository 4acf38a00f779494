"""Detect email addresses, IP addresses, card numbers and phone numbers in linear time."""

from __future__ import annotations

import re
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# The email domain is optional and an IP match can't start inside a number, so that a long run of
# letters or digits is scanned once instead of being rescanned from every position.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A half-open range [start, end) of code point offsets in a text."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation."""
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        ]
    if _DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_valid_ip),
            ("card", _CARD_PATTERN, _is_valid_card),
            ("phone", _PHONE_PATTERN, _is_valid_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def normalize_entity(text: str, span: Span) -> str:
    """Return a lowercase `kind:value` key for the span, keeping only the digits of cards and phones."""
    value = text[span.start : span.end].lower()
    if span.kind in ("card", "phone"):
        value = "".join(_DIGIT_PATTERN.findall(value))
    return f"{span.kind}:{value}"


def _is_valid_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_phone(value: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(value)) <= 15
