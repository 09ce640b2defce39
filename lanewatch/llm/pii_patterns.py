"""Detect high-confidence PII using regex patterns and checksums."""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_card(digits: list[int]) -> bool:
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning backwards from each ``@``. Trying every start would be quadratic on long words."""
    pos = 0
    for domain in _DOMAIN.finditer(text):
        start = pos + len(text[pos : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        pos = domain.start()
        if start < domain.start():
            pos = domain.end()
            yield start, pos


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for the leftmost non-overlapping matches of each kind that pass validation.

    An IP address needs four octets of at most 255, a card number 14 to 19 digits that pass the Luhn check, and a phone
    number a leading ``+`` and 10 to 15 digits. Invalid matches are discarded entirely. Spans of different kinds may
    overlap.
    """
    spans = [("email", *span) for span in _find_emails(text)] if "@" in text else []
    if any(digit in text for digit in string.digits):
        spans += [
            ("ip", *match.span())
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ]
        spans += [
            ("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ]
        spans += [
            ("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ]
    return sorted(spans, key=lambda span: span[1])
