import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldrx.llm import prefix_free, queries
from fieldrx.llm.prefix_free import corpus_order, parse, parse_ranks, suffix_ranks
from fieldrx.llm.repeats import remove_repeats
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import values


def reference_remove_repeats(texts, length):
    """Yield each text's removed spans and remaining bytes by brute-force window counting."""
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for text in texts:
        removed_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        yield spans, bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )


@settings(deadline=None)
@given(
    st.lists(
        st.text("\0ab", min_size=1, max_size=60).map(str.encode), min_size=1, max_size=8
    )
)
def test_dictionary_suffix_ranks_match_lexicographic_order(phrases):
    suffixes = [phrase[i:] for phrase in phrases for i in range(len(phrase))]
    ranks = {suffix: rank for rank, suffix in enumerate(sorted(set(suffixes)))}
    _, actual = np.unique(suffix_ranks(phrases), return_inverse=True)
    assert actual.tolist() == [ranks[suffix] for suffix in suffixes]


@settings(deadline=None)
@given(
    st.text("\0ab", min_size=40, max_size=300).map(str.encode),
    st.sampled_from([1, 5, 9, 33]),
)
def test_corpus_order_sorts_all_windows_and_flags_repeats(text, length):
    text, shards, window_counts = text + text[7:], {}, Counter()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_free, "BLOCK_BYTES", 100)
        for phrase in parse(text, length):
            shards.setdefault(phrase.trigger, []).append(phrase)
    for shard in shards.values():
        passages = [phrase.passage for phrase in shard]
        order = corpus_order(
            passages, np.array([phrase.cut for phrase in shard]), length
        )
        windows = [
            passages[row][i : i + length] for row, i in zip(order.passage, order.offset)
        ]
        assert windows == sorted(windows) and window_counts.keys().isdisjoint(windows)
        assert order.repeats.tolist() == [
            a == b for a, b in zip([None, *windows], windows)
        ]
        for window, row in zip(windows, order.passage):
            window_counts[window] += shard[row].copies
    assert window_counts == Counter(
        text[i : i + length] for i in range(len(text) - length + 1)
    )


def test_parse_ranks_match_lexicographic_order():
    rng = random.Random(0)
    fragments = [rng.randbytes(rng.randrange(1, 700)) for _ in range(4)]
    texts = [
        b"open" + b"".join(rng.choices(fragments, k=5))[:end]
        for end in range(0, 2_000, 5)
    ]
    ranks = {text: rank for rank, text in enumerate(sorted(set(texts)))}
    _, actual = np.unique(parse_ranks(texts, 4), return_inverse=True)
    assert actual.tolist() == [ranks[text] for text in texts]


def test_report_matches_brute_force_reference(spark, corpus_dir, rows):
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for (doc_id, _), text, (spans, deduped) in zip(
            rows, texts, reference_remove_repeats(texts, 200)
        )
    ]
    assert Counter(values(queries.repeated_passages(spark, corpus_dir))) == Counter(
        expected
    )


@pytest.mark.parametrize(("length", "shard_phrases"), [(12, 2), (200, 3), (200, 1_000)])
def test_span_boundaries_match_reference_when_skewed_triggers_are_split(
    spark, length, shard_phrases
):
    rng = random.Random(length)
    shared_text = generate_text(0, 120)
    passages = [
        bytes(rng.choices(b"abcdefgh", k=length + delta)).decode()
        for delta in (-1, 0, 1)
    ]
    texts = [
        f"{generate_text(n, n)}{shared_text[n : -n - 1]}{generate_text(-n - 99, 9)}"
        for n in range(40)
    ]
    texts += [
        f"{delimiter}{passage}{delimiter}"
        for passage in passages
        for delimiter in ("", "X")
    ]
    texts += [
        f"é{passages[1][::-1]}é",
        f"ĩ{passages[1][::-1]}è",
        passages[1] + passages[2],
        *[shared_text] * 9,
    ]
    actual = remove_repeats(
        make_documents_df(spark, list(enumerate(texts))), length, shard_phrases
    ).collect()
    assert [
        (tuple(map(tuple, row.removed)), bytes(row.kept)) for row in sorted(actual)
    ] == list(reference_remove_repeats([text.encode() for text in texts], length))
