"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers.

Each finder runs in linear time and yields the leftmost non-overlapping matches as (start, end) code
point offsets, end exclusive. A match that fails validation is dropped without trying a shorter one.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator

Span = tuple[int, int]
Finder = Callable[[str], Iterable[Span]]

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning back from each domain to avoid quadratic local-part matching."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield start, domain.end()


def ip_addresses(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield match.span()


def card_numbers(text: str) -> Iterator[Span]:
    for match in _CARD.finditer(text):
        digits = _extract_digits(match[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def phone_numbers(text: str) -> Iterator[Span]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 8 <= len(_extract_digits(match[0])) <= 15
    )


FINDERS: dict[str, Finder] = {
    "email": emails,
    "ip": ip_addresses,
    "card": card_numbers,
    "phone": phone_numbers,
}

# Texts that do not match this pattern can be skipped: none of the finders above would match them.
PREFILTER_PATTERN = r"@[A-Za-z0-9-]|[0-9][ ().-]*[0-9]"


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
