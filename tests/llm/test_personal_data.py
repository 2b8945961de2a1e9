"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldrx.llm import queries
from fieldrx.llm.personal_data import (
    anchor_automaton,
    find_spans,
    redact,
    redact_personal_data,
)
from tests.llm.corpora import make_documents_df
from tests.support import values

ANCHORS = anchor_automaton()


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_luhn_valid(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(doubled[d] if i % 2 else d for i, d in enumerate(reversed(digits))) % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: all(int(octet) <= 255 for octet in candidate.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
        and is_luhn_valid(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
    ),
}


def scanned(text):
    """Return the validated spans from a full regex scan with each pattern."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"0125@.-+ ()a_é\n",
    "255",
    "256",
    "4111 1111 1111 1111",
    "x@y.z",
    "1.2.3",
    "+1 555 0100",
]


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_anchor_expansion_matches_regex_scan(text):
    assert [
        span for span in find_spans(text, ANCHORS) if span.kind in PATTERNS
    ] == scanned(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("IBAN: GB82 WEST 1234 5698 7654 32 BIC X", "IBAN: [IBAN] BIC X"),
        ("Her SSN is 078-05-1120.", "Her SSN is [SSN]."),
        ("Account no. 12345678 closed", "Account no. [ACCOUNT] closed"),
        ("at 12 North Example Street, town", "at [ADDRESS], town"),
        ("ftp://ann:made-up@host/x", "ftp://[LOGIN]@host/x"),
        ("tel:555-0100 now", "tel:[TEL] now"),
        ('TOKEN = "0123abcd4567"!!', 'TOKEN = "[SECRET]"!!'),
        ("Bearer made.up.0123456789abcdef", "Bearer [SECRET]"),
        ("10.1.2.3 4111111111111111", "[IP] [ACCOUNT]"),
        ("+1 (555) 010-9999 4111111111111111", "[TEL] [ACCOUNT]"),
        ("10.1.2.3@example.com!", "[EMAIL]!"),
    ],
)
def test_redacts_contextual_matches_and_adjacent_numbers(text, expected):
    assert redact(text, find_spans(text, ANCHORS)) == expected
    assert not find_spans(expected, ANCHORS)


@pytest.mark.parametrize(
    "text",
    [
        "IBAN GB82 WEST 1234 5698 7654 33, card 4111 1111 1111 1112, host 1.2.3.256",
        "The secret: patience. An account of Wall Street in 1929, version 2.0.1 @ https://x.y/z",
        "@" * 200_000 + "a" * 200_000,
        "1" * 200_000 + ".2.3.4",
    ],
    ids=["invalid", "prose", "signs", "digits"],
)
def test_near_matches_produce_no_false_positives(text):
    assert not find_spans(text, ANCHORS)


def test_report_matches_regex_scan(spark, corpus_dir, rows):
    def build_expected_row(doc_id, text):
        spans = scanned(text or "")
        kind_counts = Counter(span[0] for span in spans)
        formatted_spans = ["%s:%d:%d" % span for span in spans]
        digest = sha256(",".join(formatted_spans).encode()).hexdigest()
        return doc_id, *(kind_counts[kind] for kind in PATTERNS), digest

    report = queries.personal_data(spark, corpus_dir).collect()
    assert Counter(row[:6] for row in report) == Counter(
        build_expected_row(*row) for row in rows
    )
    assert any("secret:" in row.spans for row in report)


def test_redaction_preserves_rows_schema_and_nulls(spark):
    docs = make_documents_df(
        spark, [(1, "é a@b.cc"), (1, "é a@b.cc"), (None, None), (2, "")], clashing=True
    )
    redacted = redact_personal_data(docs)
    assert redacted.dtypes == docs.dtypes
    assert values(redacted, "doc_id", "text", "n_chars", "redacted") == [
        (None, None, None, "redacted"),
        *[(1, "é [EMAIL]", 9, "redacted")] * 2,
        (2, "", None, "redacted"),
    ]
