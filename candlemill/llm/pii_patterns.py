"""Regex-based PII detection for e-mail addresses, IP addresses, card numbers and phone numbers."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A PII span of type ``kind``, from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in match.split(".")
    )


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


# The regex and validator for each PII type. The lookbehinds and possessive quantifiers do not change what matches;
# they stop the search from restarting inside a run where it has already failed, which would take quadratic time.
PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each PII type's leftmost, non-overlapping matches that pass validation, ordered by type and start."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PATTERNS.items()
        if ("@" in text if pii_type == "email" else has_digit)
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]
