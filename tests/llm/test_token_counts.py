import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fieldrx.llm import queries, token_counts, transducer
from fieldrx.llm.corpus import resolve_tokenizer_path
from fieldrx.llm.token_counts import count_text_tokens, count_tokens, load_piece_scores
from tests.llm.corpora import make_documents_df, edge_case_rows, generate_text
from tests.support import values

TEXT_FRAGMENTS = [
    *" \n\t\0▁aeé日🧪1.-=*",
    " " * 7,
    "the",
    "ing",
    "tion",
    "inter",
    "<s>",
    "<0x41>",
    "-----",
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    )


@pytest.fixture(scope="module")
def machine():
    return transducer.CountingTransducer(
        load_piece_scores(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=25,
    ),
    st.sampled_from([1, 2, 5, 128]),
)
def test_counts_match_sentencepiece_for_any_chunk_size(
    model, machine, texts, chunk_size
):
    assert count_text_tokens(machine, texts, chunk_size) == [
        len(model.encode(text)) for text in texts
    ]


def test_counts_match_sentencepiece_for_random_vocabulary_pieces(model, machine):
    rng = random.Random(0)
    pieces = list(machine.scores)
    texts = ["".join(rng.choices(pieces, k=8)) for _ in range(600)]
    texts += [text.replace("▁", "") for text in texts]
    assert count_text_tokens(machine, texts) == [
        len(model.encode(text)) for text in texts
    ]


def test_counts_runs_without_state_reset_across_scans_with_full_transition_table(
    model, machine, monkeypatch
):
    monkeypatch.setattr(token_counts, "SCAN_SYMBOLS", 5_000)
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 50)
    texts = [pattern * 4_001 + "x" for pattern in (" ", "a", "-", "ab", "=", "ing")] + [
        generate_text(0, 2_000)
    ]
    assert count_text_tokens(machine, texts) == [
        len(model.encode(text)) for text in texts
    ]
    assert max(map(len, machine.pending)) < 64


def test_segmented_long_text_counts_match_sentencepiece(spark, model):
    rows = [row for row in edge_case_rows() if len(row[1] or "") < 4_000] + [
        (99, " " * 500 + "x")
    ]
    counts = count_tokens(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER),
        131,
    )
    expected = [(doc_id, len(model.encode(text or ""))) for doc_id, text in rows]
    assert Counter(values(counts, "doc_id", "n_tokens")) == Counter(expected)


def test_report_matches_sentencepiece(spark, corpus_dir, rows, model):
    counts = [
        (i, len((text or "").encode()), len(model.encode(text or "")))
        for i, text in rows
    ]
    actual = values(queries.token_counts(spark, corpus_dir))
    assert Counter(actual) == Counter((*row, row[2] > 4_096) for row in counts)
