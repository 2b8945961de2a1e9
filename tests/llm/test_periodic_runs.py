from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldrx.llm.maximal_pairs import find_runs
from fieldrx.llm.periodic_runs import collapse_runs, most_repeated_run
from tests.llm.corpora import make_documents_df

REPEATING_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=3),
    lambda inner: st.lists(
        st.tuples(inner, st.integers(1, 6)), min_size=1, max_size=3
    ).map(
        lambda parts: [word for words, repeats in parts for word in words * repeats][
            :250
        ]
    ),
    max_leaves=8,
)


def reference_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Find periodic runs by brute force, keeping the smallest period for each span."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = np.array(words[period:], object) == np.array(
            words[:-period], object
        )
        boundaries = np.flatnonzero(
            np.diff(match_mask, prepend=False, append=False)
        ).tolist()
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            if end - start + period >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_collapse(words: list[bytes], runs: list[tuple]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    ).decode()


def find_word_runs(words: list, *thresholds: int) -> list[tuple]:
    return find_runs(
        np.array([words.index(word) for word in words], np.int32), *thresholds
    )


@given(REPEATING_SEQUENCES, st.integers(1, 9), st.integers(3, 5))
@settings(max_examples=400, deadline=None)
def test_runs_in_nested_repeats_match_brute_force(words, min_words, min_repeats):
    assert find_word_runs(words, min_words, min_repeats) == reference_runs(
        words, min_words, min_repeats
    )


def test_runs_in_all_short_binary_sequences_match_brute_force():
    for words in (
        list(words) for size in range(12) for words in product("ab", repeat=size)
    ):
        assert find_word_runs(words, 4, 3) == reference_runs(words, 4, 3)


def test_edge_case_rows_match_brute_force(spark, rows):
    short_rows = [row for row in rows if len(row[1] or "") < 8_000]
    expected = []
    for doc_id, text in short_rows:
        words = (text or "").encode().split()
        runs = reference_runs(words)
        expected.append((doc_id, len(words), runs, reference_collapse(words, runs)))
    assert (
        collapse_runs(make_documents_df(spark, short_rows, clashing=True)).collect()
        == expected
    )


def test_collapses_overlapping_runs_and_breaks_ties_by_earliest_start(spark):
    texts = ["x " + "a " * 6 + "b a " * 5 + "b y", "p " * 7 + "q r " * 8, "no loop"]
    results = collapse_runs(make_documents_df(spark, list(enumerate(texts))))
    assert results.select("collapsed", most_repeated_run(F.col("runs"))).collect() == [
        ("x a b y", (1, 6, 1)),
        ("p q r", (7, 16, 2)),
        ("no loop", None),
    ]


def test_long_texts_do_not_take_quadratic_time(spark):
    single_run_text = "start " + "to be or not " * 100_000 + "end"
    many_runs_text = " ".join(f"w{n} " + "a " * 400 for n in range(400))
    non_adjacent_repeats_text = " ".join(
        f"w{n} one two three four five" for n in range(40_000)
    )
    results = collapse_runs(
        make_documents_df(
            spark,
            [(0, single_run_text), (1, many_runs_text), (2, non_adjacent_repeats_text)],
        )
    ).collect()
    assert (
        results[0].runs == [(1, 400_000, 4)]
        and results[0].collapsed == "start to be or not end"
    )
    assert results[1].runs == [(401 * n + 1, 400, 1) for n in range(400)]
    assert results[2].runs == [] and results[2].collapsed == non_adjacent_repeats_text


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError):
        collapse_runs(make_documents_df(spark, []), min_repeats=2)
