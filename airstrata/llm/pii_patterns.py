"""Detect fixed-format PII: email addresses, IP addresses, card numbers and international phone numbers.

Matches of each kind are leftmost and non-overlapping, and matching is linear in the text length. A match that fails
validation is discarded, and its substrings are not retried.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_RE = re.compile(r"[^0-9]")


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, exclusive end) spans in code points, sorted in `PATTERN_KINDS` order and then by start."""
    spans = [("email", start, end) for start, end in _find_emails(text)]
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_RE, _is_ip),
            ("card", _CARD_RE, _is_card),
            ("phone", _PHONE_RE, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning backwards from each `@` to avoid trying every character as a start position."""
    prev_end = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            yield start, (prev_end := domain.end())


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NON_DIGIT_RE.sub("", match)
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + idx % 2), 10))
            for idx, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _is_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGIT_RE.sub("", match)) <= 15
