"""Score documents by masked pseudo-likelihood.

Each word is masked in turn and predicted from its left and right context by a hierarchical softmax.
The 6,176 most frequent words each have their own network output. Other words are predicted by form
(one of 2,048 combinations of leading shape and suffix), then by their share of that form's count.

Counting and training both cover every word in the corpus. Frequent word counts are broadcast and
the rest are joined, so no word is out of vocabulary and no frequent word becomes a hot join key.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldrx.llm.batches import (
    Batches,
    annotate,
    broadcast_and_build,
    iter_text_batches,
    with_utf8,
)
from fieldrx.llm.frequent import is_most_frequent
from fieldrx.llm.hashing import FORMS, SHAPES, SUFFIXES, word_count, word_tokens
from fieldrx.llm.window_network import CLASS_OUTPUTS, OFFSETS, WindowNetwork
from fieldrx.storage import write_with_metrics

# Top-N frequency cutoffs for a dedicated class, a dedicated output and a broadcast count.
CLASS_WORDS = 32
OUTPUT_WORDS = CLASS_WORDS + 48 * CLASS_OUTPUTS
FREQUENT_WORDS = 2**18

# Rarer words always back off to their form, so even a small corpus can model unseen words.
MIN_OUTPUT_COUNT = 3
UNUSED_OUTPUT_COUNT = 0.01

# A word's input id is the same as its output id.
OUTPUTS = EDGE = OUTPUT_WORDS + FORMS
INPUTS = EDGE + 1

LEARNING_RATES = (0.02, 0.015, 0.01, 0.007, 0.004, 0.002)
SHUFFLED_TOKENS = 2**19
MIN_BATCH_TOKENS, BATCH_TOKENS = 512, 8_192
COUNT_BUFFER_TOKENS = 4_000_000

# A corpus of n * n * SHARD_WORDS words is split into n training shards.
SHARD_WORDS = 2**18


class Vocabulary:
    """One entry per frequent word in descending count order, then one per rare-word form."""

    def __init__(
        self, tokens: np.ndarray, counts: np.ndarray, form_counts: np.ndarray
    ) -> None:
        self.frequent = pd.Index(tokens)
        suffix, shape = np.divmod(np.append(tokens % FORMS, np.arange(FORMS)), SHAPES)
        self.outputs = (OUTPUT_WORDS + shape * SUFFIXES + suffix).astype(np.int16)
        # Words with the same shape occur in similar contexts, so they share classes.
        dedicated = np.flatnonzero(counts[:OUTPUT_WORDS] >= MIN_OUTPUT_COUNT)
        self.outputs[
            np.where(dedicated < CLASS_WORDS, -1, shape[dedicated]).argsort(
                kind="stable"
            )
        ] = dedicated

        rare_counts = form_counts - np.bincount(tokens % FORMS, counts, FORMS)
        totals = np.bincount(self.outputs, np.append(counts, rare_counts), OUTPUTS)
        self.output_counts = np.maximum(totals, UNUSED_OUTPUT_COUNT)
        entry_counts = np.append(counts, np.ones(FORMS))
        self.log_shares = np.log(entry_counts / self.output_counts[self.outputs])

    def entries(self, tokens: np.ndarray) -> np.ndarray:
        ranks = self.frequent.get_indexer(tokens)
        return np.where(ranks < 0, len(self.frequent) + (tokens & FORMS - 1), ranks)


class MaskedWords:
    """Target words and context windows for a batch of texts, padded at text boundaries."""

    def __init__(self, encoded: list[bytes]) -> None:
        self.outputs = np.frombuffer(b"".join(encoded), np.int16)
        self.lengths = [len(text) // self.outputs.itemsize for text in encoded]
        self.texts = np.repeat(np.arange(len(encoded)), self.lengths)
        self._contexts = np.stack(
            [np.roll(self.outputs, -offset) for offset in OFFSETS], axis=1
        )
        ends = np.cumsum(self.lengths)[np.flatnonzero(self.lengths), None]
        for neighbours, offset in zip(self._contexts.T, OFFSETS):
            # Indices wrap around, so the end of the last text is also the start of the first.
            neighbours[
                (ends + np.arange(*sorted((0, -offset)))) % len(self.outputs)
            ] = EDGE

    def examples(
        self, order: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield mini-batches of contexts and target output ids in the given ``order``."""
        for start in range(0, len(order), size):
            indices = order[start : start + size]
            yield self._contexts.take(indices, axis=0), self.outputs.take(indices)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` stores the ``count`` per ``token`` in the encoded ``corpus``."""

    counts: DataFrame
    corpus: DataFrame
    vocabulary: Callable[[], Vocabulary]
    weights: np.ndarray


def train_model(
    docs: DataFrame,
    rates: tuple[float, ...] = LEARNING_RATES,
    frequent_words: int = FREQUENT_WORDS,
    seed: int = 0,
    shards: int | None = None,
) -> LanguageModel:
    """Train for one epoch over ``docs``, split into one stage per learning rate.

    A document's hash determines its stage, shard and sort position. In each stage, every shard
    trains a copy of the current network and the results are averaged, weighted by word count. The
    model depends on the corpus and number of ``shards``, but not on partitioning or row order.
    """
    counts, metrics = write_with_metrics(_count_words(docs), words=F.sum("count"))
    top_words = counts.where(
        is_most_frequent(counts, "token", F.lit(1), frequent_words)
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("token", "ascending")])
    counts_by_form = dict(
        counts.groupBy(F.pmod("token", F.lit(FORMS))).sum("count").collect()
    )
    form_counts = np.array([counts_by_form.get(form, 0) for form in range(FORMS)])
    vocab_args = (
        top_words["token"].to_numpy(),
        top_words["count"].to_numpy(),
        form_counts,
    )

    get_vocab = broadcast_and_build(docs.sparkSession, Vocabulary, *vocab_args)
    frequencies = Vocabulary(*vocab_args).output_counts
    weights = WindowNetwork.untrained(INPUTS, frequencies, seed, CLASS_WORDS).weights
    shards = shards or math.ceil(math.sqrt((metrics["words"] or 1) / SHARD_WORDS))
    corpus = _encode(docs, get_vocab)
    doc_hash = F.xxhash64("draw", F.lit(seed))
    for stage, rate in enumerate(rates):
        stage_docs = corpus.where(F.pmod(doc_hash, F.lit(len(rates))) == stage)
        sharded_docs = stage_docs.repartitionById(
            shards, F.pmod(F.hash(doc_hash), F.lit(shards))
        )
        weights = _train_stage(
            sharded_docs.sortWithinPartitions(doc_hash), shards, weights, rate, seed
        )
    return LanguageModel(counts, corpus, get_vocab, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, total ``log_likelihood`` and ``pseudo_perplexity``.

    Null or blank text has log-likelihood 0 and null perplexity, and long text is not truncated.
    Words unseen in training get a count of 1. Each input row yields one output row, including
    duplicates and null ids, so empty input yields empty output. Other columns are ignored.
    """
    return _score(_encode(docs, model.vocabulary), model)


def score_corpus(model: LanguageModel) -> DataFrame:
    """Score the training corpus like ``score_documents``, without re-reading its texts."""
    return _score(model.corpus, model)


def _encode(docs: DataFrame, get_vocab: Callable[[], Vocabulary]) -> DataFrame:
    """Materialize each text's ``outputs`` (one int16 per word), ``log_shares`` and rare tokens."""

    def encode_batch(texts: list[bytes]) -> Iterator[tuple]:
        tokens = word_tokens(b" ".join(texts))
        ends = np.cumsum(list(map(word_count, texts)))
        entries = get_vocab().entries(tokens)
        outputs = get_vocab().outputs.take(entries)
        log_shares = get_vocab().log_shares.take(entries)
        is_rare = entries >= len(get_vocab().frequent)
        for span in starmap(slice, pairwise([0, *ends.tolist()])):
            yield outputs[span].tobytes(), log_shares[span].sum(), tokens[span][
                is_rare[span]
            ]

    passthrough = ["doc_id", F.xxhash64("doc_id", "text").alias("draw")]
    encoded = annotate(
        docs,
        encode_batch,
        "outputs binary, log_shares double, rare array<long>",
        passthrough,
    )
    with_row_ids = encoded.withColumn("row", F.monotonically_increasing_id())
    return write_with_metrics(with_row_ids, rows=F.count("*"))[0]


def _score(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    network_args = INPUTS, OUTPUTS, model.weights, CLASS_WORDS
    get_network = broadcast_and_build(
        encoded.sparkSession, WindowNetwork, *network_args
    )

    def score_partition(batches: Batches) -> Batches:
        for (doc_ids, row_ids, log_shares), texts in iter_text_batches(batches):
            words = MaskedWords(texts)
            examples = words.examples(np.arange(len(words.outputs)), BATCH_TOKENS)
            scores = np.concatenate(
                [[], *starmap(get_network().log_probabilities, examples)]
            )
            totals = (
                np.bincount(words.texts, scores, len(texts)) + log_shares.to_numpy()
            )
            yield pa.record_batch(
                [doc_ids, row_ids, words.lengths, totals], schema.names
            )

    score_fields = StructType.fromDDL("row long, n_tokens long, score double")
    schema = StructType([encoded.schema["doc_id"], *score_fields])
    scored = encoded.select("doc_id", "row", "log_shares", "outputs").mapInArrow(
        score_partition, schema
    )
    rare_words = encoded.select("row", F.explode("rare").alias("token")).join(
        model.counts, "token"
    )
    rare_scores = rare_words.groupBy("row").agg(
        F.sum(F.log("count")).alias("rare_score")
    )
    log_likelihood = F.col("score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        F.exp(-F.try_divide(log_likelihood, F.col("n_tokens"))).alias(
            "pseudo_perplexity"
        ),
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_tokens(token_arrays: list[np.ndarray]) -> pa.RecordBatch:
        token_counts = np.unique(np.concatenate(token_arrays), return_counts=True)
        return pa.record_batch(list(token_counts), ["token", "count"])

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for _, texts in iter_text_batches(batches):
            buffer.append(word_tokens(b" ".join(texts)))
            if sum(map(len, buffer)) > COUNT_BUFFER_TOKENS:
                yield count_tokens(buffer)
                buffer = []
        if buffer:
            yield count_tokens(buffer)

    partial_counts = with_utf8(docs).mapInArrow(
        count_partition, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _train_stage(
    sharded_docs: DataFrame, shards: int, start: np.ndarray, rate: float, seed: int
) -> np.ndarray:
    def iter_shuffle_buffers(batches: Batches) -> Iterator[list[bytes]]:
        buffer, n_tokens = [], 0
        for text in (text.as_py() for batch in batches for text in batch["outputs"]):
            buffer.append(text)
            if (n_tokens := n_tokens + len(text) // 2) >= SHUFFLED_TOKENS:
                yield buffer
                buffer, n_tokens = [], 0
        yield buffer

    def iter_minibatches(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng(seed)
        batch_size = MIN_BATCH_TOKENS
        for texts in filter(None, iter_shuffle_buffers(batches)):
            words = MaskedWords(texts)
            order = rng.permutation(len(words.outputs))
            # Use smaller batches for small shards so they still get enough gradient steps.
            batch_size = max(
                batch_size,
                min(len(order) * BATCH_TOKENS // SHUFFLED_TOKENS, BATCH_TOKENS),
            )
            yield from words.examples(order, batch_size)

    def train_partition(batches: Batches) -> Batches:
        network = WindowNetwork(INPUTS, OUTPUTS, start, CLASS_WORDS)
        n_examples = network.fit(iter_minibatches(batches), rate)
        yield pa.record_batch(
            {"seen": [n_examples], "weights": [network.weights.tobytes()]}
        )

    def aggregate_weights(batches: Batches) -> Batches:
        weighted_sum = np.zeros(vector_size)
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            weighted_sum += shard["seen"] * np.append(
                np.frombuffer(shard["weights"], np.float32), 1.0
            )
        yield pa.record_batch({"sums": [weighted_sum.tobytes()]})

    # An RDD's ``treeAggregate`` would run a second Python worker in every training task.
    vector_size = len(start) + 1
    shard_weights = sharded_docs.select("outputs").mapInArrow(
        train_partition, "seen long, weights binary"
    )
    partial_sums = shard_weights.repartition(math.isqrt(shards)).mapInArrow(
        aggregate_weights, "sums binary"
    )
    sums = sum(
        (np.frombuffer(row.sums) for row in partial_sums.collect()),
        np.zeros(vector_size),
    )
    return (sums[:-1] / sums[-1]).astype(np.float32) if sums[-1] else start
