"""Extract PII mentions from a single text: rule-based matches, candidate identifiers and their context patterns.

Every search runs in time linear in the text length, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone", "identifier")
EMAIL, IP, CARD, PHONE, IDENTIFIER = PII_TYPES

# Formats of the four PII types that can be recognised without context.
EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IPV4_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

CANDIDATE_PATTERN = re.compile(
    r"""(?<![\w@./+-])
        (?:(?:\+[0-9]++[ ]?)?\([0-9]++\)[ ]?)?     # dialling codes
        (?=[\w./+-]*?[0-9@])[\w@./+-]++            # a token with a digit or an at sign
        (?:(?<=[0-9])[ ][0-9][\w@./+-]*+)*+        # further groups of digits
    """,
    re.VERBOSE,
)
MIN_IDENTIFIER_CHARACTERS = 6
# Tokens that look like identifiers but are not PII.
FALSE_POSITIVE_PATTERN = re.compile(
    r"""[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}(?:[T ][0-9]{1,2})? | [0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{2,4}  # a date
      | (?:19|20)[0-9]{2}[-/ ](?:19|20)[0-9]{2}                      # a range of years
      | [+-]?[0-9]++\.[0-9]++ | v?[0-9]{1,3}(?:\.[0-9]{1,3})++       # a decimal, a version, an impossible address
      | [0-9](?:[ -]?[0-9]){13,18}                                   # as long as a card, but with a wrong checksum
    """,
    re.VERBOSE,
)

# A value assigned to one of these names is a credential and is used as a seed, like the rule-based matches.
CREDENTIAL_LABEL_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api[_-]?key)["']? ?[:=] ?["']?\Z""",
    re.IGNORECASE,
)

CONTEXT_CHARACTERS = 48
LEFT_CONTEXT_PATTERN = re.compile(r"(\w+)(\W*)")
RIGHT_CONTEXT_PATTERN = re.compile(r"(\W*)(\w+)")
CONTEXT_NORMALIZATION_TABLE = str.maketrans(string.digits, "0" * 10, "\"'` \t\r\n")
SPAN_PLACEHOLDER = "<>"


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning backwards from each ``@``; a forward search would rescan every long word."""
    min_start = 0
    for match in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(EMAIL_LOCAL_PART_CHARACTERS)
        )
        if match[1] and start < match.start():
            yield Span(EMAIL, start, match.end())
            min_start = match.end()
        else:
            min_start = match.start() + 1


def _is_ipv4_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


def find_base_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers that pass the Luhn check, and international phone numbers.

    Each type is matched left to right without overlaps. A match that fails validation is dropped and not retried.
    """
    spans = list(_find_emails(text))
    detectors = (
        (IP, IPV4_PATTERN, _is_ipv4_address),
        (CARD, DIGIT_GROUPS_PATTERN, _is_card),
        (PHONE, INTERNATIONAL_PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


def merge_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping spans, keeping the kind of the earliest one."""
    result: list[Span] = []
    for span in sorted(spans, key=lambda span: span.start):
        if result and span.start < result[-1].end:
            result[-1] = result[-1]._replace(end=max(span.end, result[-1].end))
        else:
            result.append(span)
    return result


def _find_candidates(text: str, base_spans: list[Span]) -> Iterator[Span]:
    """Yield the spans of identifier-like tokens outside ``base_spans``."""
    bounds = [
        0,
        *(
            bound
            for span in merge_spans(base_spans)
            for bound in (span.start, span.end)
        ),
        len(text),
    ]
    for gap_start, gap_end in zip(bounds[::2], bounds[1::2]):
        for match in CANDIDATE_PATTERN.finditer(text, gap_start, gap_end):
            token = match[0].rstrip("./+-")
            if sum(map(str.isalnum, token)) >= MIN_IDENTIFIER_CHARACTERS:
                yield Span(IDENTIFIER, match.start(), match.start() + len(token))


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return a span's context patterns, with punctuation: one word before, two before, one after, and one per side."""
    before = LEFT_CONTEXT_PATTERN.findall(
        text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
    )[-2:]
    after = RIGHT_CONTEXT_PATTERN.findall(
        text[span.end : span.end + CONTEXT_CHARACTERS]
    )[:1]
    left, right = (
        [
            "".join(parts).lower().translate(CONTEXT_NORMALIZATION_TABLE)
            for parts in side
        ]
        for side in (before, after)
    )
    windows = (
        [*left[-1:], SPAN_PLACEHOLDER],
        [*left, SPAN_PLACEHOLDER],
        [SPAN_PLACEHOLDER, *right],
        [*left[-1:], SPAN_PLACEHOLDER, *right],
    )
    return sorted({" ".join(window) for window in windows} - {SPAN_PLACEHOLDER})


def _is_seed(text: str, span: Span, seeds: frozenset[str]) -> bool:
    """Return whether a candidate is known PII: a configured seed, a credential or a rule-based match.

    The value is rechecked in isolation because adjacent text may have caused a valid match to be rejected.
    """
    value = text[span.start : span.end]
    credential_label = CREDENTIAL_LABEL_PATTERN.search(
        text, max(span.start - CONTEXT_CHARACTERS, 0), span.start
    )
    return bool(
        value in seeds
        or credential_label
        or find_base_spans(value)
        or find_base_spans(value.replace(" ", "\n"))
    )


def find_mentions(text: str, seeds: frozenset[str]) -> Iterator[tuple]:
    """Yield each span with its value, whether it is PII (None if unknown), and its context patterns."""
    base_spans = find_base_spans(text)
    for span in [*base_spans, *_find_candidates(text, base_spans)]:
        value = text[span.start : span.end]
        if span.kind != IDENTIFIER or _is_seed(text, span, seeds):
            is_pii = True
        else:
            is_pii = False if FALSE_POSITIVE_PATTERN.fullmatch(value) else None
        yield *span, value, is_pii, extract_context_patterns(text, span)
