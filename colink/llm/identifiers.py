"""Detect identifiers in a single text: rule-based PII matches and other candidates."""

import re
import string
from collections.abc import Iterator

from colink.llm.spans import Span, make_no_overlap_predicate

RULE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN_PATTERN = re.compile(r"@(?:[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
# Anchoring at the first digit of a number keeps the search linear without changing the matches.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")
_ANCHOR_PATTERN = re.compile(r"[0-9@]")
# Alphanumeric runs joined by single punctuation marks. Digit groups may also be joined by a space.
_CANDIDATE_PATTERN = re.compile(
    r"[+(@]?\w++(?:[@./+-]\w++|(?<=[0-9])(?:\)? \(?|\))[0-9]\w*+)*+"
)
_CONTEXT_TOKEN_PATTERN = re.compile(r"[^\W\d]+|\d+|[^\w\s]")
_CONTEXT_CHARACTERS = 48


def find_rule_spans(text: str) -> list[Span]:
    """Find email addresses, IP addresses, card numbers and phone numbers, ordered by kind and start.

    Each kind is scanned independently from left to right. A match that fails validation is dropped,
    and the scan resumes after it.
    """
    spans = [("email", start, end) for start, end in _find_emails(text)]
    for kind, pattern, is_valid in _VALIDATED_RULES:
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidate_ranges(
    text: str, known_spans: list[Span]
) -> Iterator[tuple[int, int]]:
    """Yield identifier-like ranges outside ``known_spans``: 6+ characters with an @ or 4+ digits."""
    has_no_overlap = make_no_overlap_predicate(known_spans, len(text))
    position = 0
    while anchor := _ANCHOR_PATTERN.search(text, position):
        word_start = max(position, text.rfind(" ", position, anchor.start()) + 1)
        matches = _CANDIDATE_PATTERN.finditer(text, word_start)
        match = next((match for match in matches if match.end() > anchor.start()), None)
        if match is None:
            return
        value, position = match[0], match.end()
        is_candidate = len(value) >= 6 and (
            "@" in value or len(_extract_digits(value)) >= 4
        )
        if is_candidate and has_no_overlap(*match.span()):
            yield match.span()


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical patterns around a range, such as ``reach me _`` and ``me _ today``."""
    before = _tokenize_context(text[max(0, start - _CONTEXT_CHARACTERS) : start])
    after = _tokenize_context(text[end : end + _CONTEXT_CHARACTERS])
    patterns = [[*before[-size:], "_"] for size in (1, 2, 3) if size <= len(before)]
    if before and after:
        patterns.append([before[-1], "_", after[0]])
    return [" ".join(tokens) for tokens in patterns if any(map(str.isalpha, tokens))]


def _tokenize_context(text: str) -> list[str]:
    return [
        "0" if token.isdigit() else token
        for token in _CONTEXT_TOKEN_PATTERN.findall(text.lower())
    ]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email ranges by matching the @ and extending left, to avoid rescanning long words."""
    min_start = 0
    for match in _AT_DOMAIN_PATTERN.finditer(text):
        at_index, end = match.span()
        start = min_start + len(text[min_start:at_index].rstrip(_LOCAL_PART_CHARS))
        is_address = start < at_index < end - 1
        if is_address:
            yield start, end
        min_start = end if is_address else at_index + 1


def _extract_digits(value: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", value)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


_VALIDATED_RULES = (
    ("ip", _IP_PATTERN, _is_ip),
    ("card", _CARD_PATTERN, _is_card),
    ("phone", _PHONE_PATTERN, _is_phone),
)
