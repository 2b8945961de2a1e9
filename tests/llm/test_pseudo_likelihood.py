import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldrx.llm import pseudo_likelihood, queries, window_network
from fieldrx.llm.corpus import read_table
from fieldrx.llm.hashing import word_count, word_tokens
from fieldrx.llm.pseudo_likelihood import score_documents, train_model
from fieldrx.llm.window_network import OFFSETS, WindowNetwork
from tests.llm.corpora import make_documents_df, edge_case_rows
from tests.support import collect_by_key, values


def test_gradient_matches_finite_differences(monkeypatch):
    monkeypatch.setattr(window_network, "CLASS_OUTPUTS", 3)
    rng, network = np.random.default_rng(0), WindowNetwork(6, 8, singles=2)
    network = WindowNetwork(6, 8, rng.normal(0, 0.5, len(network.weights)), singles=2)
    contexts = rng.integers(6, size=(9, len(OFFSETS)))
    targets = rng.integers(8, size=9)

    def loss(delta):
        perturbed = WindowNetwork(6, 8, network.weights + delta, singles=2)
        return -perturbed.log_probabilities(contexts, targets).sum()

    numeric_grad = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.gradient(contexts, targets) == pytest.approx(numeric_grad, abs=1e-4)
    probs = [
        np.exp(network.log_probabilities(contexts, np.full(9, target)))
        for target in range(8)
    ]
    assert sum(probs) == pytest.approx(np.ones(9))


@pytest.mark.parametrize("side", [0, -1])
def test_network_learns_from_left_and_right_context(side):
    rng = np.random.default_rng(0)
    network = WindowNetwork.untrained(5, np.ones(5), seed=0)
    *batches, held_out = rng.integers(5, size=(200, 64, len(OFFSETS)))
    network.fit(((contexts, contexts[:, side]) for contexts in batches), rate=0.01)
    assert np.exp(network.log_probabilities(held_out, held_out[:, side])).min() > 0.9


def test_untrained_scores_match_unigram_frequencies(spark):
    rows = edge_case_rows()
    words = [(text or "").encode().split() for _, text in rows]
    counts = Counter(word for text in words for word in text)
    docs = make_documents_df(spark, rows, clashing=True)
    scored = score_documents(docs, train_model(docs, rates=(), frequent_words=100))
    expected = [
        sum(math.log(counts[word] / counts.total()) for word in text) for text in words
    ]
    actual = values(scored, "log_likelihood", "n_tokens", "pseudo_perplexity")
    assert [row[0] for row in actual] == pytest.approx(sorted(expected), rel=2e-3)
    assert all(
        (n_tokens == 0) == (perplexity is None) for _, n_tokens, perplexity in actual
    )


def test_held_out_sentences_have_lower_perplexity_than_shuffled_words(spark):
    rng = random.Random(0)

    def generate_words():
        return [f"{prefix}{rng.randrange(6)}" for _ in range(150) for prefix in "abcde"]

    model = train_model(
        make_documents_df(spark, [(n, " ".join(generate_words())) for n in range(300)])
    )
    held_out = generate_words()
    texts = [held_out, rng.sample(held_out, len(held_out)), ["never", "seen"]]
    scored = score_documents(
        make_documents_df(spark, [(n, " ".join(t)) for n, t in enumerate(texts)]), model
    )
    perplexity = collect_by_key(scored, "doc_id", "pseudo_perplexity")
    assert perplexity[0] < 7 and perplexity[1] > 30 and math.isfinite(perplexity[2])


def test_scores_every_corpus_row(spark, corpus_dir, rows):
    actual = values(queries.pseudo_likelihood(spark, corpus_dir))
    expected = [(doc_id, len((text or "").encode().split())) for doc_id, text in rows]
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert all(
        -math.inf < score < 0 if n_tokens else score == 0
        for _, n_tokens, score, _ in actual
    )


def test_trained_scores_match_per_word_reference(spark):
    lm, rows = pseudo_likelihood, edge_case_rows()
    model = train_model(
        make_documents_df(spark, rows), rates=(0.02, 0.01), frequent_words=400
    )
    vocabulary = model.vocabulary()
    network = WindowNetwork(
        lm.INPUTS, lm.OUTPUTS, model.weights.astype(float), lm.CLASS_WORDS
    )
    counts = Counter(word for _, text in rows for word in (text or "").encode().split())
    output_ids = {
        w: int(vocabulary.outputs[vocabulary.entries(word_tokens(w))[0]])
        for w in counts
    }
    output_counts = Counter(map(output_ids.get, counts.elements()))

    def word_probability(words: list[bytes], pos: int) -> float:
        context = [
            output_ids[words[pos + n]] if 0 <= pos + n < len(words) else lm.EDGE
            for n in OFFSETS
        ]
        hidden = np.append(
            1, np.maximum(network.embeddings[context].ravel() @ network.inner, 0)[1:]
        )
        target = output_ids[words[pos]]
        class_id, member = divmod(target - lm.CLASS_WORDS, lm.CLASS_OUTPUTS)
        path = (
            {0: target}
            if class_id < 0
            else {0: lm.CLASS_WORDS + class_id, class_id + 1: member}
        )
        exp_logits = {node: np.exp(hidden @ network.softmaxes[node]) for node in path}
        path_probs = (
            exp_logits[node][index] / exp_logits[node].sum()
            for node, index in path.items()
        )
        return math.prod(path_probs) * counts[words[pos]] / output_counts[target]

    texts = {doc_id: (text or "").encode().split() for doc_id, text in rows[:13]}
    expected = {
        i: sum(math.log(word_probability(w, pos)) for pos in range(len(w)))
        for i, w in texts.items()
    }
    scored = score_documents(make_documents_df(spark, rows[:13]), model)
    assert collect_by_key(scored, "doc_id", "log_likelihood") == pytest.approx(
        expected, rel=1e-4
    )


def test_context_distinguishes_words_in_same_class(spark):
    rng = random.Random(1)

    def generate_pairs(shift: int = 0) -> str:
        return " ".join(
            f"ask{n} reply{(n + shift) % 70}" for n in rng.choices(range(70), k=400)
        )

    model = train_model(
        make_documents_df(spark, [(n, generate_pairs()) for n in range(300)])
    )
    scored = score_documents(
        make_documents_df(spark, [(0, generate_pairs()), (1, generate_pairs(shift=1))]),
        model,
    )
    perplexity = collect_by_key(scored, "doc_id", "pseudo_perplexity")
    assert perplexity[0] < 1.5 and perplexity[1] > 140


def test_scores_are_independent_of_partitioning(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    few_partitions_df, many_partitions_df = (
        score_documents(
            docs, train_model(docs.repartition(num_partitions), (0.02, 0.01), shards=3)
        )
        for num_partitions in (2, 64)
    )
    scores = collect_by_key(few_partitions_df, "doc_id", "log_likelihood")
    assert collect_by_key(
        many_partitions_df, "doc_id", "log_likelihood"
    ) == pytest.approx(scores, rel=1e-4)


@given(
    st.lists(st.text("ab.Z\0é", max_size=20), max_size=30),
    st.sampled_from([" ", "\n\t"]),
)
def test_words_map_to_tokens_one_to_one(words, separator):
    text = separator.join([*words, *reversed(words)]).encode()
    pairs = set(zip(text.split(), word_tokens(text).tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({token for _, token in pairs})
    assert word_count(text) == len(text.split())


@given(st.lists(st.lists(st.integers(0, 99), max_size=6), min_size=1, max_size=8))
def test_context_windows_do_not_cross_document_boundaries(texts):
    words = pseudo_likelihood.MaskedWords(
        [np.array(text, np.int16).tobytes() for text in texts]
    )
    batches = words.examples(np.arange(len(words.outputs)), 4)
    assert [window for contexts, _ in batches for window in contexts.tolist()] == [
        [
            text[pos + n] if 0 <= pos + n < len(text) else pseudo_likelihood.EDGE
            for n in OFFSETS
        ]
        for text in texts
        for pos in range(len(text))
    ]


def test_shard_average_is_weighted_by_word_count(spark):
    lm = pseudo_likelihood
    rng = np.random.default_rng(0)
    initial_weights = WindowNetwork.untrained(
        lm.INPUTS, np.ones(lm.OUTPUTS), 0, lm.CLASS_WORDS
    ).weights
    sizes = [300, 0, 40, 7]
    texts = [
        rng.integers(lm.OUTPUTS, size=size, dtype=np.int16).tobytes() for size in sizes
    ]
    sharded_df = spark.createDataFrame(enumerate(texts), "shard int, outputs binary")

    def train_shard(text: bytes, size: int) -> np.ndarray:
        network = WindowNetwork(lm.INPUTS, lm.OUTPUTS, initial_weights, lm.CLASS_WORDS)
        order = np.random.default_rng(0).permutation(size)
        network.fit(lm.MaskedWords([text]).examples(order, lm.MIN_BATCH_TOKENS), 0.02)
        return network.weights

    expected = np.average(list(map(train_shard, texts, sizes)), axis=0, weights=sizes)
    actual = lm._train_stage(
        sharded_df.repartitionById(5, "shard"), 5, initial_weights, rate=0.02, seed=0
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-9)


def test_training_does_not_use_rdd_api(spark, monkeypatch):
    docs = make_documents_df(spark, [(n, "one two three " * 5) for n in range(8)])
    fail_on_access = property(
        lambda _: pytest.fail("an RDD takes a Python worker of its own")
    )
    monkeypatch.setattr(type(docs), "rdd", fail_on_access)
    trained, untrained = (
        train_model(docs, rates, shards=4).weights for rates in ((0.02,), ())
    )
    assert np.isfinite(trained).all() and (trained != untrained).any()
