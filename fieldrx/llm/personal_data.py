"""Detect and redact personal data (PII) by expanding anchor matches.

A single Aho-Corasick pass over a text finds every anchor: an at-sign, a URL scheme, two adjacent
digits or a keyword such as "IBAN". A parser for that anchor type then scans outwards to the match
boundaries and validates the candidate. Parsers never rescan text they have already consumed, so
runtime is linear in the text length. No shuffle is required.
"""

import re
import string
from collections.abc import Callable
from itertools import product
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.llm.batches import annotate, broadcast_and_build
from fieldrx.llm.corpus import row_struct

# Pattern kinds are detected by format alone; context kinds need a keyword or a secondary check.
PATTERN_KINDS = ("email", "ip", "card", "phone")
CONTEXT_KINDS = ("account", "iban", "ssn", "tel", "address", "login", "secret")
KINDS = PATTERN_KINDS + CONTEXT_KINDS

SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "api-key", "apikey")
KEY_PREFIXES = ("AKIA", "ghp_", "Bearer ")
STREET_TYPES = (
    "Street",
    "St.",
    "Avenue",
    "Ave.",
    "Road",
    "Rd.",
    "Boulevard",
    "Lane",
    "Drive",
)
MAX_STREET_CHARS = 80

_DIGITS = frozenset(string.digits)
_DOMAIN_LABEL_CHARS = frozenset(string.ascii_letters + string.digits + "-")
_LOCAL_PART_CHARS = _DOMAIN_LABEL_CHARS | frozenset("._%+")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")

_NUMBER_LABEL = r"(?i: ?(?:number|no\.?|#))?(?: is)?[ :#]{0,3}"
_CARD_GROUPS = re.compile(
    r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
)
_PHONE_GROUPS = re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}(?![0-9])")
_IBAN = re.compile(
    _NUMBER_LABEL + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])"
)
_HOUSE = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+(?:st|nd|rd|th))){1,4}\Z"
)


class Span(NamedTuple):
    """The kind and location of a match, as code point offsets with an exclusive ``end``."""

    kind: str
    start: int
    end: int


# A parser takes the text, the anchor's start and end, and the offset up to which it has already
# consumed the text. It returns the updated offset and the spans that passed validation.
ParseResult = tuple[int, list[Span]]
Parser = Callable[[str, int, int, int], ParseResult]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and each text's PII ``spans``, sorted by start and then ``KINDS`` order.

    Spans of different kinds may overlap. Null or PII-free text has no spans, and long text is not
    truncated. Each input row yields one output row, including duplicates and null ids, so empty
    input yields empty output. Other columns are ignored.
    """
    get_automaton = broadcast_and_build(docs.sparkSession, anchor_automaton)

    def scan_batch(texts: list[bytes]) -> list[tuple]:
        return [
            (find_spans(text.decode(errors="replace"), get_automaton()),)
            for text in texts
        ]

    return annotate(
        docs, scan_batch, "spans array<struct<kind: string, start: int, end: int>>"
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``docs`` with a tag such as ``[EMAIL]``.

    All rows and columns are preserved, and null text stays null. If ``n_chars`` is present, it is
    recomputed for the texts that changed. Other columns may have any name.
    """
    get_automaton = broadcast_and_build(docs.sparkSession, anchor_automaton)

    def redact_batch(texts: list[bytes]) -> list[tuple]:
        decoded = [text.decode(errors="replace") for text in texts]
        spans_per_text = [find_spans(text, get_automaton()) for text in decoded]
        return [
            (redact(text, spans), bool(spans))
            for text, spans in zip(decoded, spans_per_text)
        ]

    passthrough = (
        row_struct(docs).withField("text", F.col("text").isNotNull()).alias("row")
    )
    redacted = annotate(
        docs, redact_batch, "redacted string, changed boolean", [passthrough]
    )
    row = F.col("row").withField("text", F.when(F.col("row.text"), F.col("redacted")))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(F.col("changed"), length).otherwise(row["n_chars"])
        )
    return redacted.select(row.alias("row")).select("row.*")


def anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its length and parser."""
    digits = string.digits
    key_value_pattern = (
        r"""["']?\s{0,3}[:=]\s{0,3}(?:"([^\s"]{6,})"|'([^\s']{6,})'|([^\s"',;]{8,}))"""
    )
    api_key_pattern = r"(?<=AKIA)([A-Z0-9]{16})\b|(?<=ghp_)([A-Za-z0-9]{36})\b|(?<= )([\w.~+/=-]{20,})"
    parsers: list[tuple[Parser, list[str]]] = [
        (_parse_email, ["@"]),
        (_parse_ip, [f"{a}.{b}" for a, b in product(digits, digits)]),
        (
            _parse_card,
            ["".join(parts) for parts in product(digits, ("", " ", "-"), digits)],
        ),
        (_parse_phone, [f"+{digit}" for digit in digits]),
        (_parse_iban, _case_variants("iban")),
        (_parse_address, [f" {name}" for name in STREET_TYPES]),
        (
            _make_value_parser(
                "tel", r" ?(\+?[0-9(](?:[ ().-]{0,2}[0-9]){6,14})(?![0-9])"
            ),
            _case_variants("tel:"),
        ),
        (_make_value_parser("login", r"([^\s/:@]{1,256}:[^\s/@]{1,256})@"), ["://"]),
        (
            _make_value_parser(
                "ssn",
                _NUMBER_LABEL + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-[0-9]{4})\b",
            ),
            _case_variants("ssn", "social security"),
        ),
        (
            _make_value_parser(
                "account", _NUMBER_LABEL + r"([0-9](?:-?[0-9]){7,19})\b"
            ),
            _case_variants("account", "acct"),
        ),
        (
            _make_value_parser("secret", key_value_pattern, _is_credential_like),
            _case_variants(*SECRET_CUES),
        ),
        (_make_value_parser("secret", api_key_pattern), list(KEY_PREFIXES)),
    ]
    automaton = ahocorasick.Automaton()
    for parser, anchors in parsers:
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), parser))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    parser_offsets: dict[Parser, int] = {}
    spans: set[Span] = set()
    for last_index, (length, parser) in automaton.iter(text):
        start = last_index + 1 - length
        floor = parser_offsets.get(parser, 0)
        if start >= floor:
            parser_offsets[parser], new_spans = parser(
                text, start, last_index + 1, floor
            )
            spans.update(new_spans)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def redact(text: str, spans: list[Span]) -> str:
    """Replace sorted spans with tags. Overlapping spans are merged and use the first span's tag."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _parse_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _find_run_start(text, at, _LOCAL_PART_CHARS, floor)
    labels, end = _scan_dotted_parts(text, after, _DOMAIN_LABEL_CHARS)
    if start == at or len(labels) < 2:
        return floor, []
    return end, [Span("email", start, end)]


def _parse_ip(text: str, at: int, _after: int, floor: int) -> ParseResult:
    start = _find_run_start(text, at, _DIGITS, floor)
    octets, end = _scan_dotted_parts(text, start, _DIGITS, most=4)
    is_valid = len(octets) == 4 and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets
    )
    return end, [Span("ip", start, end)] if is_valid else []


def _parse_card(text: str, start: int, after: int, _floor: int) -> ParseResult:
    """Parse a digit run as a card number, falling back to card numbers embedded in the run."""
    end = _find_run_end(text, after, _DIGITS)
    while text[end : end + 1] in (" ", "-") and text[end + 1 : end + 2] in _DIGITS:
        end = _find_run_end(text, end + 1, _DIGITS)
    if _is_valid_card(text[start:end]):
        return end, [Span("card", start, end)]
    matches = _CARD_GROUPS.finditer(text, start, end)
    return end, [
        Span("account", *match.span()) for match in matches if _is_valid_card(match[0])
    ]


def _parse_phone(text: str, start: int, after: int, _floor: int) -> ParseResult:
    """Parse a phone number, falling back to a prefix match in case another number follows it."""
    end = _find_run_start(
        text, _find_run_end(text, after, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, after
    )
    if 10 <= sum(char in _DIGITS for char in text[start:end]) <= 15:
        return end, [Span("phone", start, end)]
    prefix_match = _PHONE_GROUPS.match(text, start)
    return end, [Span("tel", *prefix_match.span())] if prefix_match else []


def _parse_iban(text: str, _at: int, after: int, floor: int) -> ParseResult:
    """Parse an IBAN, dropping trailing groups (e.g. uppercase words) until the checksum passes."""
    match = _IBAN.match(text, after)
    number = match[1] if match else ""
    while len(compact := number.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            end = match.start(1) + len(number)
            return end, [Span("iban", match.start(1), end)]
        number = number.rpartition(" ")[0]
    return floor, []


def _parse_address(text: str, at: int, after: int, floor: int) -> ParseResult:
    match = _HOUSE.search(text, max(floor, at - MAX_STREET_CHARS), at)
    if not match or text[after : after + 1].isalnum():
        return floor, []
    return after, [Span("address", match.start(), after)]


def _make_value_parser(
    kind: str, pattern: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser that matches ``pattern`` right after an anchor and uses the captured group."""
    regex = re.compile(pattern)

    def parse(text: str, _at: int, after: int, floor: int) -> ParseResult:
        match = regex.match(text, after)
        if not match:
            return floor, []
        group = match.lastindex
        return match.end(), (
            [Span(kind, *match.span(group))] if is_valid(match[group]) else []
        )

    return parse


def _is_credential_like(value: str) -> bool:
    return not value.rstrip(".!?").isalpha() and value.strip("[]").lower() not in KINDS


def _is_valid_card(candidate: str) -> bool:
    digits = candidate.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _scan_dotted_parts(
    text: str, start: int, chars: frozenset, most: int = -1
) -> tuple[list[str], int]:
    """Return up to ``most`` dot-separated runs of ``chars`` and the end offset of the last one."""
    parts, end = [], start
    while (
        len(parts) != most and (part_end := _find_run_end(text, start, chars)) > start
    ):
        parts.append(text[start:part_end])
        end, start = part_end, part_end + 1
        if text[end:start] != ".":
            break
    return parts, end


def _find_run_end(text: str, at: int, chars: frozenset) -> int:
    while at < len(text) and text[at] in chars:
        at += 1
    return at


def _find_run_start(text: str, at: int, chars: frozenset, floor: int) -> int:
    while at > floor and text[at - 1] in chars:
        at -= 1
    return at


def _case_variants(*cues: str) -> list[str]:
    return [
        variant
        for cue in cues
        for variant in (cue, cue.upper(), cue.title(), cue.capitalize())
    ]
