import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldrx.llm import queries
from fieldrx.llm.licence_texts import NAMES, TEMPLATES
from fieldrx.llm.licences import MAX_TEMPLATE_BYTES, scan_licences
from fieldrx.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import make_documents_df, generate_text, write_corpus
from tests.support import collect_by_key

WORDS = st.text("abc", max_size=12)
NOTICES = {label: text for label, text in TEMPLATES if len(text) > 100}


def reference_mentions(text: str | None) -> tuple:
    lowercase_text = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    mentions = [
        (start, label)
        for phrase, label in NAMES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@given(st.lists(WORDS, max_size=5), st.text("abcd", max_size=30), st.integers(1, 4))
@settings(max_examples=400, deadline=None)
def test_suffix_automaton_matches_brute_force(templates, text, min_length):
    def find_occurrences(end: int, length: int) -> set[tuple]:
        return {
            (end, length, template_id, template_end)
            for template_id, template in enumerate(templates)
            for template_end in range(length, len(template) + 1)
            if 0 < length <= end
            and template[:template_end].endswith(text[end - length : end])
        }

    ends = range(1, len(text) + 1)
    max_lengths = {
        end: max((n for n in range(end + 1) if find_occurrences(end, n)), default=0)
        for end in ends
    }
    expected = set()
    for end, length in max_lengths.items():
        if length >= min_length and max_lengths.get(end + 1) != length + 1:
            expected |= find_occurrences(end, length)
        for template_id, size in enumerate(map(len, templates)):
            expected |= find_occurrences(end, size) & {(end, size, template_id, size)}

    automaton = SuffixAutomaton(templates)
    statistics = {end: length for end, length, _ in automaton.matching_statistics(text)}
    assert statistics == {end: length for end, length in max_lengths.items() if length}
    assert sorted(automaton.matches(text, min_length)) == sorted(expected)


def test_mentions_match_naive_search(spark, rows, tmp_path):
    texts = [
        "MIT_License, mit\nlicense; the Apache-License. General Public general public LICENSE",
        "émit license, mit licenses, mit license, MİT license",
        *(text for _, text in TEMPLATES),
    ]
    corpus = rows + list(enumerate(texts, 5_000))
    results = queries.licences(spark, write_corpus(tmp_path, corpus)).collect()
    assert [row[:6] for row in results] == [
        (i, *reference_mentions(text)) for i, text in corpus
    ]
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in results
    )
    assert all(0 <= row.score <= 1 for row in results)


def test_detects_every_template_and_ignores_plain_prose(spark):
    texts = [
        f"{generate_text(1, 30)} {text.upper()} {generate_text(2, 30)}"
        for _, text in TEMPLATES
    ]
    *template_rows, prose_row = scan_licences(
        make_documents_df(spark, [*enumerate(texts), (99, generate_text(3, 900))])
    ).collect()
    for row, (label, _) in zip(template_rows, TEMPLATES):
        assert row.spans == [(label, 30, row.n_words - 30, 0, row.n_words - 60, 1.0)]
    assert (prose_row.labels, prose_row.score) == ([], 0.0)


def test_edited_notice_yields_single_span_with_correct_version(spark):
    edits = {
        "bsd-3-clause": ("the copyright holder", "Example Widgets Ltd"),
        "bsd-2-clause": ("Redistributions", "\n * 1. Redistributions"),
        "gpl-2.0": ("This program", "Frobnicator"),
        "lgpl-3.0": ("This program", "This library"),
        "mit": ("sublicense, ", ""),
    }
    texts = [NOTICES[label].replace(*edit) for label, edit in edits.items()]
    results = scan_licences(make_documents_df(spark, list(enumerate(texts)))).collect()
    assert [[span.label for span in row.spans] for row in results] == [
        [label] for label in edits
    ]
    assert all(row.score > 0.9 for row in results)


def test_version_between_two_edits_determines_label(spark):
    labels = ["gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "agpl-3.0"]
    edit = r"either version (\S+) of", r"in release \1 from"
    texts = [re.sub(*edit, NOTICES[label]) for label in labels]
    results = scan_licences(make_documents_df(spark, list(enumerate(texts)))).collect()
    assert [[span.label for span in row.spans] for row in results] == [
        [label] for label in labels
    ]
    assert all(row.score < 1 for row in results)


def test_detects_single_version_notices(spark):
    or_later_pattern = r",\s+either version.*?later version"
    cases = [
        ("gpl-2.0", re.sub(or_later_pattern, "; version 2", NOTICES["gpl-2.0"])),
        (
            "gpl-3.0",
            re.sub(or_later_pattern, "", NOTICES["gpl-3.0"]).replace(
                " as ", " version 3 as "
            ),
        ),
        ("agpl-3.0", "Released under the GNU Affero General Public License v3.0"),
    ]
    texts = [text.replace("This program", "Frobnicator") for _, text in cases]
    results = scan_licences(make_documents_df(spark, list(enumerate(texts)))).collect()
    assert [[span.label for span in row.spans] for row in results] == [
        [label] for label, _ in cases
    ]


def test_notices_keep_label_with_five_percent_of_words_edited(spark):
    rng, labels = random.Random(5), [*NOTICES] * 50

    # Deliberately corrupt the notices with random word deletions, substitutions and insertions.
    def corrupt_word(match: re.Match) -> str:
        return (
            rng.choice(["", "zzz", f"{match[0]} zzz"])
            if rng.random() < 0.05
            else match[0]
        )

    texts = [re.sub(r"\w+", corrupt_word, NOTICES[label]) for label in labels]
    results = (
        scan_licences(make_documents_df(spark, list(enumerate(texts))))
        .select("spans.label")
        .collect()
    )
    assert sum(
        row.label == [label] for row, label in zip(results, labels)
    ) >= 0.97 * len(labels)


def test_coverage_counts_ordered_nearby_matches_once(spark):
    words = [f"w{n}" for n in range(40)]
    cases = {
        1: words[:12] + ["x"] * 12 + words[14:26],
        2: words[:12] + ["x"] * 13 + words[14:26],
        3: words[14:26] + words[:12],
        4: words[:15] + words[10:22],
        5: words[:12] + words[25:37],
        6: words[:19] + ["x"] + words[20:23],
    }
    docs = make_documents_df(
        spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in cases.items()]
    )
    results = scan_licences(docs, [("house", " ".join(words))], {})
    assert collect_by_key(results, "doc_id", "spans") == {
        **dict.fromkeys(cases, []),
        1: [("house", 0, 36, 0, 26, 24 / 40)],
        4: [("house", 0, 27, 0, 22, 22 / 40)],
    }


def test_scans_long_text_without_truncation(spark):
    text = f"{generate_text(1, 50)} {NOTICES['apache-2.0']}" * 3_000
    (row,) = scan_licences(make_documents_df(spark, [(1, text)])).collect()
    assert (
        len(row.mentions) == len(row.spans) == 3_000
        and row.spans[-1].end == row.n_words
    )


def test_rejects_templates_too_large_to_broadcast(spark):
    with pytest.raises(ValueError):
        scan_licences(
            make_documents_df(spark, []), [("huge", "word " * MAX_TEMPLATE_BYTES)]
        )
