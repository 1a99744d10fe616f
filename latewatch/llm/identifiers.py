"""Detect PII in a text: identifiers matched by fixed rules, plus unclassified candidates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# A text that does not match this pattern contains no mentions.
PREFILTER_PATTERN = r"[0-9@]|[\[({](?i:at)[\])}]| (?i:dot) "

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Lookbehinds anchor the next two patterns to the start of a character run, avoiding quadratic search time.
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SHAPE_OF_KIND = {
    "email": "mailbox",
    "ip": "address",
    "card": "number",
    "phone": "number",
}
_CANDIDATE = re.compile(
    r"""
    (?<![\w.%+-]) (?:
        (?P<mailbox>
            [\w.%+-]++ (?: @ | [ ]? [\[({]at[\])}] [ ]? ) [\w-]++ (?: (?: \. | [ ]? [\[({]dot[\])}] [ ]? ) [\w-]++ )*+
          | [\w.%+-]++ [ ]at[ ] [\w-]++ (?: [ ]dot[ ] [\w-]++ )++ )
      | (?P<address> \d{1,3} (?: (?: \. | \[\.\] ) \d{1,3} ){3} | [0-9a-f]{1,4} (?: ::? [0-9a-f]{1,4} ){2,7} )
      | (?P<number> [+(]{0,2} \d (?: [ ()./-]{0,2} \d ){6,}+ )
      | (?P<code> (?= [\w-]{6} ) (?: [^\W\d] | - )*+ \d (?: -? \w )*+ )
    ) (?!\w)
    """,
    re.VERBOSE | re.IGNORECASE,
)


class Mention(NamedTuple):
    """A span of code point offsets with an exclusive ``end``. ``kind`` is ``None`` unless a rule matched it."""

    start: int
    end: int
    shape: str
    kind: str | None


def find_mentions(text: str) -> list[Mention]:
    """Return rule matches ordered by kind and position, followed by candidates that do not overlap any of them.

    Each rule finds non-overlapping matches from left to right. A match that fails validation is discarded entirely.
    """
    matches = {
        "email": _find_emails(text) if "@" in text else (),
        "ip": (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    rule_mentions = [
        Mention(*match.span(), _SHAPE_OF_KIND[kind], kind)
        for kind in KINDS
        for match in matches[kind]
    ]
    matched_mask = bytearray(len(text))
    for start, end, *_ in rule_mentions:
        matched_mask[start:end] = b"\x01" * (end - start)
    candidates = (
        match
        for match in _CANDIDATE.finditer(text)
        if matched_mask.find(1, *match.span()) < 0
    )
    return rule_mentions + [
        Mention(*match.span(), match.lastgroup, None) for match in candidates
    ]


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position):
        yield match
        position = match.end()


def _is_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_card_number(digits: list[int]) -> bool:
    """Return whether the number has 13 to 19 digits and passes the Luhn check."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
