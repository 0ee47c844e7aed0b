"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text and again after ``disguises`` has deobfuscated it. Second-pass
matches are mapped back, so all spans use code point offsets into the original text.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.llm.disguises import DeobfuscatedText
from pixelmill.llm.frames import text_or_empty
from pixelmill.tasks import arrow_udf

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, disguised: BOOLEAN>>"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)
_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_CONTIGUOUS_CARD = re.compile(r"[0-9](?<!\w.)[0-9]{15,18}\b")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A match at code points ``[start, end)``; ``disguised`` if found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def detect_pii(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace a ``spans`` column of PII matches, in ``PII_KINDS`` order, then by position.

    Each text is scanned independently and in full, in linear time. Null or empty texts have no
    spans. Unobfuscated spans of the same kind never overlap; all others may.
    """

    @arrow_udf(SPANS_SCHEMA)
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(text.as_py()) for text in texts], _SPANS_ARROW_TYPE)

    return docs.withColumn("spans", detect_spans(text_or_empty(text_column)))


def redact_pii(text: Column | str) -> Column:
    """Replace each PII span with a tag such as ``[EMAIL]``; null input returns null.

    Overlapping spans are merged and use the first span's tag. All other characters are preserved.
    """

    @arrow_udf("STRING")
    def mask(texts: pa.Array) -> pa.Array:
        redacted = (
            redact(value.as_py()) if value.is_valid else None for value in texts
        )
        return pa.array(redacted, pa.string(), size=len(texts))

    return mask(F.make_valid_utf8(text))


def find_spans(text: str) -> list[Span]:
    """Return the spans of both plain and obfuscated PII in a text."""
    plain_matches = set(_detect_identifiers(text))
    deobfuscated = DeobfuscatedText(text)
    matches = set(plain_matches)
    if deobfuscated.text != text:
        matches.update(
            (kind, *deobfuscated.source_span(*offsets))
            for kind, *offsets in _detect_identifiers(deobfuscated.text)
        )
    spans = (Span(*match, disguised=match not in plain_matches) for match in matches)
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def redact(text: str) -> str:
    """Redact a text repeatedly until no detectable PII remains.

    Adjacent numbers match as a single number that is too long to be valid. Card numbers without
    separators are therefore matched separately, and the text is rescanned after each pass to catch
    identifiers that were adjacent to a redacted span.
    """
    while spans := [*find_spans(text), *_find_contiguous_cards(text)]:
        parts, last_end = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= last_end:
                parts += (text[last_end : span.start], f"[{span.kind.upper()}]")
            last_end = max(last_end, span.end)
        text = "".join((*parts, text[last_end:]))
    return text


def _find_contiguous_cards(text):
    matches = _CONTIGUOUS_CARD.finditer(text)
    return (
        Span("card", *match.span(), False) for match in matches if _is_card(match[0])
    )


def _detect_identifiers(text) -> Iterator[tuple[str, int, int]]:
    """Yield leftmost non-overlapping matches of each kind, dropping any that fail validation."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in _NUMERIC_DETECTORS:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text):
    # Scan back from each "@" for the local part to avoid rescanning long words from every letter.
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _MAILBOX_CHARACTERS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield "email", start, last_end


def _is_ip(match):
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match):
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match):
    return 8 <= sum(map(str.isdigit, match)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)
