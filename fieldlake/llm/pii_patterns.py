"""Regex detection and validation of emails, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_NON_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A range of code points; the end is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return _NON_DIGIT.sub("", value)


def is_email(value: str) -> bool:
    return "@" in value


def is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15


# Each pattern runs in linear time on any input. The email pattern also consumes non-email words,
# which its validator rejects, and the IP pattern only matches from the start of a digit sequence.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        is_email,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), is_phone),
}


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches that pass validation, for each PII type."""
    for kind, (pattern, is_valid) in PATTERNS.items():
        if kind != "email" or "@" in text:
            yield from (
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            )
