"""Rule-based PII detection and extraction of candidate identifiers.

All patterns run in time linear in the text length. Offsets are in code points, end-exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone")
MIN_IDENTIFIER_LENGTH = 5

# The domain is optional only so that a local part without one is consumed without rescanning.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_PREFILTER_PATTERN = re.compile(r"[0-9@_]")
# Matches digit groups, such as a local phone number, or a word with optional internal separators.
TOKEN_PATTERN = re.compile(
    r"\(?[0-9]{1,9}(?:\)?[ .-][0-9]{1,9}){1,7}(?![\w@])|@?\w+(?:[@./+-]\w+)*"
)
_SPAN_START_PATTERN = re.compile(r"(?<!\w)\S|[^\w\s]")
_INSIDE_WORD_PATTERN = re.compile(r"(?<=\w)\w")


def passes_prefilter(text: str) -> bool:
    """Return whether ``text`` contains a digit, ``@`` or ``_``; no rule can match otherwise."""
    return _PREFILTER_PATTERN.search(text) is not None


def looks_like_identifier(token: str) -> bool:
    """Return whether format alone distinguishes ``token`` from an ordinary word or small number."""
    return len(token) >= MIN_IDENTIFIER_LENGTH and passes_prefilter(token)


def rule_spans(text: str) -> list[Span]:
    """Find email addresses, IP addresses, card and phone numbers, sorted by start and then kind.

    Each kind uses its leftmost non-overlapping matches. A match that fails validation is dropped,
    and its substrings are not retried. Spans of different kinds may overlap.
    """
    rules = (
        (_EMAIL_PATTERN, _has_domain),
        (_IP_PATTERN, _is_ip),
        (_CARD_PATTERN, _is_card),
        (_PHONE_PATTERN, _is_phone),
    )
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(KINDS, rules)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def candidate_spans(text: str, excluded: list[Span]) -> Iterator[tuple[int, int]]:
    """Yield the span of every token outside ``excluded``, which must be sorted by start."""
    for gap in _gaps(text, excluded):
        yield from map(re.Match.span, TOKEN_PATTERN.finditer(text, *gap))


def word_aligned_spans(
    text: str, excluded: list[Span], lengths: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield spans of the given ``lengths`` that start outside ``excluded`` and split no words."""
    for gap in _gaps(text, excluded):
        for start in map(re.Match.start, _SPAN_START_PATTERN.finditer(text, *gap)):
            for end in (start + length for length in lengths):
                if end <= len(text) and not _INSIDE_WORD_PATTERN.match(text, end):
                    yield start, end


def _gaps(text: str, excluded: list[Span]) -> Iterator[tuple[int, int]]:
    position = 0
    for _, start, end in [*excluded, ("", len(text), len(text))]:
        yield position, max(position, start)
        position = max(position, end)


def _has_domain(address: str) -> bool:
    return "@" in address


def _is_ip(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= sum(map(str.isdigit, number)) <= 15
