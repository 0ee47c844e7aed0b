"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelmill.llm import pii, queries
from pixelmill.llm.disguises import DeobfuscatedText
from tests.llm.corpora import (
    DOC_SCHEMA,
    collect_by_id,
    make_dataframe,
    collect_sorted_tuples,
)
from tests.support import read_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"ab_@.-+( 019é😀",
    "4111 1111",
    "255.",
    "256",
    "a@b.c",
    "1.2.3",
    "+1 555 ",
    "1111",
]
OBFUSCATIONS = [
    " at ",
    " [at] ",
    " dot ",
    "(.)",
    "one ",
    "two ",
    "plus ",
    "​",
    "＠",
    "⑩",
    "İ",
    "com",
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS + OBFUSCATIONS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_and_all_spans_are_in_bounds(text):
    spans = pii.find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert pii.find_spans(pii.redact(text)) == []
    deobfuscated = DeobfuscatedText(text)
    source_spans = [
        deobfuscated.source_span(i, i + 1) for i in range(len(deobfuscated.text))
    ]
    assert source_spans == sorted(source_spans)


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "jo.lind [at] mail [dot] example [dot] com"),
        ("email", "jo(at)example(dot)org"),
        ("email", "jo dot lind at example dot com"),
        ("email", "jo.lind at mail9.example.com"),
        ("email", "JO AT EXAMPLE DOT DE"),
        ("email", "jo @ example.com"),
        ("email", "jо＠ехаmple．com"),
        ("email", "jo​@​example.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "１９２.０.２.１７"),
        ("card", "four" + " one" * 15),
        ("card", "4111 one one one one 1111 1111"),
        ("card", "vier" + "-eins" * 15),
        ("card", "4111‑1111‑1111‑1111"),
        ("phone", "plus one five five five zero one zero four four seven seven"),
        ("phone", "+one (five five five) zero one zero-four four seven seven"),
        ("phone", "＋١ ٥٥٥ ٠١٠ ٤٤٧٧"),
    ],
)
def test_detects_obfuscated_pii_at_source_offsets(kind, written):
    prefix = "😀 ﬁrst​ [dot] İt, un: "
    text = f"{prefix}{written}, then more."
    assert pii.find_spans(text) == [
        (kind, len(prefix), len(prefix) + len(written), True)
    ]
    assert pii.redact(text) == f"{prefix}[{kind.upper()}], then more."


@pytest.mark.parametrize(
    "text",
    [
        "Find us at example.com or at the dot on the map.",
        "One, two, three: we meet at noon. It is at nine.",
        "Version 1.2.3 of 999.1.1.1 cost 4111 1111 1111 1112, un 4111 1111 1111 1110.",
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert (pii.find_spans(text), pii.redact(text)) == ([], text)


# Synthetic addresses; all but the last two use top-level domains outside the common TLD list.
@pytest.mark.parametrize(
    "written",
    [
        "jo AT example DOT xyz",
        "jo dot lind at firma dot sk",
        "jo at firma dot sk",
        "jo @ example dot photography",
        "jo_at_example_dot_xyz",
        "jo at mail.example [dot] xyz",
        "jo at a dot firma dot xyz",
        "jo at 163 dot one",
        "jo dot van dot lind+news at example dot com",
        "jo dot lind [at] example.com",
    ],
)
def test_detects_email_with_obfuscated_at_and_dot_for_any_tld(written):
    prefix = "Write to me at "
    suffix = " at noon.Thanks"
    text = f"{prefix}{written}{suffix}"
    assert pii.find_spans(text) == [
        ("email", len(prefix), len(prefix) + len(written), True)
    ]
    assert pii.redact(text) == f"{prefix}[EMAIL]{suffix}"


def test_noun_number_or_filename_after_at_is_not_treated_as_domain():
    text = "LOOK AT THIS DOT ON v1.2 at setup.py; it grew at two dot five percent. Ping it at "
    assert pii.redact(f"{text}192 dot zero dot two dot one") == f"{text}[IP]"


def test_redacts_adjacent_numbers_separately():
    text = "+1 (555) 010-4477 4111111111111111 4111111111111111, +1 555 010 4477 192.0.2.17"
    assert [span.kind for span in pii.find_spans(text)] == ["ip"]
    assert pii.redact(text) == "[PHONE] [CARD] [CARD], [PHONE] [IP]"


def test_redacting_unobfuscated_email_preserves_surrounding_words():
    assert (
        pii.redact("write.2 at jo.de@example.com at home")
        == "write.2 at [EMAIL] at home"
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "7",
        "1.",
        "@a",
        " at ",
        "one ",
        "+1 (",
        "[at]",
        "а",
        "a.b at ",
        "a dot bc at ",
    ],
)
def test_long_repetitive_input_is_fully_scanned_in_linear_time(unit):
    text = unit * 100_000 + "; jo@example.com"
    assert ("email", len(text) - 14, len(text), False) in pii.find_spans(text)


def test_pii_query_returns_unobfuscated_spans_with_digest_and_counts(spark, data_dir):
    rows = collect_by_id(queries.find_personal_data(spark, f"{data_dir}/sf0.01"))
    for doc in read_rows(f"{data_dir}/sf0.01", "documents"):
        spans, row = find_reference_spans(doc["text"]), rows.pop(doc["doc_id"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in pii.PII_KINDS
        )
    assert not rows


def test_detect_pii_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [(1, None, 0), (2, "", 0), *[(None, "x a@b.cd", 0)] * 2]
    docs = make_dataframe(spark, rows, f"{DOC_SCHEMA}, spans INT")
    actual = pii.detect_pii(docs).select("doc_id", pii.redact_pii("text"), "spans")
    email_row = (None, "x [EMAIL]", [("email", 2, 8, False)])
    assert collect_sorted_tuples(actual) == [
        (1, None, []),
        (2, "", []),
        email_row,
        email_row,
    ]
    assert pii.detect_pii(make_dataframe(spark, [])).collect() == []
