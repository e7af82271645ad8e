"""PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

# Every identifier contains a match of this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = (
    r"@[A-Za-z0-9-]|\+[0-9]|\.[0-9]++\.[0-9]++\.[0-9]|[0-9](?:[ -]?[0-9]){13}"
)

# The second branch of _EMAIL consumes runs that aren't addresses, and the lookbehind in _IP stops
# matches from starting mid-number. Without them, a long run would be rescanned from each character.
_EMAIL = re.compile(
    r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
)
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

KINDS = ("email", "ip", "card", "phone")


class Identifier(NamedTuple):
    """A detected identifier with its span (in code points, end exclusive) and normalized value."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Identifier]:
    """Return the valid leftmost matches of each kind, sorted by start and then by `KINDS` order.

    Matches of the same kind never overlap, and substrings of an invalid match aren't retried.
    """
    identifiers = []
    for match in _EMAIL.finditer(text) if "@" in text else ():
        if match[1]:
            identifiers.append(Identifier("email", *match.span(), match[1].lower()))
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            identifiers.append(Identifier("ip", *match.span(), ".".join(octets)))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            identifiers.append(Identifier("card", *match.span(), digits))
    for match in _PHONE.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 10 <= len(digits) <= 15:
            identifiers.append(Identifier("phone", *match.span(), f"+{digits}"))
    return sorted(identifiers, key=lambda identifier: identifier.start)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    values = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0
