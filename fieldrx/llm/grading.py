"""Predict a document's quality grade from its text, using ordinal regression on graded ratings.

Features are hashed: lowercased words with punctuation removed, their stems, and binary structural
features, such as whether over a third of the words are capitalized.
Scoring requires no shuffle.
"""

import logging
import string

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from fieldrx.llm.batches import annotate, broadcast_and_build
from fieldrx.llm.hashing import SHAPES, iter_word_blocks, word_tokens
from fieldrx.llm.ordinal_regression import OrdinalModel, fit_ordinal
from fieldrx.storage import checkpoint_counted

logger = logging.getLogger(__name__)

TOXIC, JUNK, GOOD = 0, 1, 2

MAX_RATINGS = 10_000
MAX_FEATURES = 5_000_000
MIN_TAIL_PROBABILITY = 0.5

# Skip texts that exceed this fraction of the feature budget, as they would displace too many others.
MAX_TEXT_SHARE = 0.01

STEM_BYTES = 6
SHARE_THRESHOLDS = np.array([0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
LENGTH_THRESHOLDS = np.array([5, 10, 15, 20, 30, 50, 100])

_PUNCTUATION = string.punctuation.encode()
_NUM_FORM_FEATURES = (SHAPES + 2) * len(SHARE_THRESHOLDS) + len(LENGTH_THRESHOLDS)
_FORM_FEATURE_HASHES = np.array(
    [xxh32_intdigest(b"form %d" % i) for i in range(_NUM_FORM_FEATURES)], np.uint32
)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map 0/1 ``toxic`` and ``quality`` labels to ``doc_id`` and ``grade`` (null if unknown)."""
    non_toxic_grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, GOOD
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, non_toxic_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_grader(
    docs: DataFrame,
    ratings: DataFrame,
    max_ratings: int = MAX_RATINGS,
    max_features: int = MAX_FEATURES,
) -> OrdinalModel:
    """Fit a model on a uniform sample of the documents with an integer ``grade`` in ``ratings``.

    The sample is capped at ``max_ratings`` documents and ``max_features`` total features. Ratings
    with nulls or no matching document are ignored, and duplicate ratings use the lowest grade. If
    fewer than two distinct grades remain, there is nothing to learn and a warning is logged.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    valid_ratings = ratings.select("doc_id", "grade").dropna()
    doc_grades = valid_ratings.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).groupBy("doc_id")
    doc_grades, count = checkpoint_counted(
        doc_grades.agg(F.min("grade").alias("grade"))
    )
    downsampled = doc_grades.where(
        F.hash("doc_id") % max(count // (2 * max_ratings), 1) == 0
    )
    sample = downsampled.orderBy(*sample_order).limit(max_ratings)
    labeled_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def featurize(texts: list[bytes]) -> list[tuple]:
        return [(extract_text_features(text),) for text in texts]

    train_df = annotate(
        labeled_docs, featurize, "features array<int>", ["doc_id", "grade"]
    ).distinct()
    train_df = train_df.where(F.size("features") <= MAX_TEXT_SHARE * max_features)
    running_total = F.sum(F.size("features")).over(
        Window.orderBy(*sample_order, "features")
    )
    train_df = (
        train_df.orderBy(*sample_order, "features")
        .limit(max_ratings)
        .withColumn("so_far", running_total)
    )
    table = train_df.where(F.col("so_far") <= max_features).toArrow()
    model = fit_ordinal(list(table["features"].to_numpy()), table["grade"].to_numpy())
    log_level = logging.INFO if len(model.grades) > 1 else logging.WARNING
    logger.log(
        log_level,
        "Fitted on %d documents with %d grade(s)",
        len(table),
        len(model.grades),
    )
    return model


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = GOOD,
    min_tail_prob: float = MIN_TAIL_PROBABILITY,
) -> DataFrame:
    """Score documents, returning ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is P(grade >= ``min_grade``), and a document is kept if it is at least
    ``min_tail_prob``. Null text is treated as empty, and long texts are not truncated. A model
    trained on no ratings returns null for both estimates and keeps every document.

    Returns one row per input row, including duplicates and rows with null ids, so empty input
    gives empty output. Other columns are ignored.
    """
    get_model = broadcast_and_build(
        docs.sparkSession, OrdinalModel, *vars(model).values()
    )

    def score_texts(texts: list[bytes]) -> list[tuple]:
        return [(get_model().score(extract_text_features(text)),) for text in texts]

    grades = model.grades.tolist()
    tail_probs = [F.lit(1.0 if grades else None).cast("double")]
    tail_probs += [
        1 / (1 + F.exp(threshold - F.col("score")))
        for threshold in model.thresholds.tolist()
    ]
    grade_steps = np.diff(grades or [0], prepend=0).tolist()
    tail_prob = [*tail_probs, F.lit(0.0)][sum(grade < min_grade for grade in grades)]
    return annotate(docs, score_texts, "score double").select(
        "doc_id",
        sum(step * prob for step, prob in zip(grade_steps, tail_probs)).alias(
            "expected_grade"
        ),
        tail_prob.alias("tail_probability"),
        F.coalesce(tail_prob >= min_tail_prob, F.lit(True)).alias("kept"),
    )


def extract_text_features(text: bytes) -> np.ndarray:
    """Return the distinct 32-bit hashes of a text's words, stems and structural features."""
    tokens = word_tokens(text)
    trigrams = np.sort(tokens[:-2] + 3 * tokens[1:-1] + 7 * tokens[2:])
    repeat_counts = [
        np.count_nonzero(seq[1:] == seq[:-1]) for seq in (tokens, trigrams)
    ]
    counts = np.append(
        np.bincount(tokens & SHAPES - 1, minlength=SHAPES), repeat_counts
    )
    is_active = np.append(
        counts[:, None] > SHARE_THRESHOLDS * len(tokens),
        len(tokens) < LENGTH_THRESHOLDS,
    )
    features = _FORM_FEATURE_HASHES[is_active]
    for block in iter_word_blocks(text):
        lowercased = block.decode(errors="replace").lower().encode()
        words = set(lowercased.translate(None, _PUNCTUATION).split())
        words.update([word[:STEM_BYTES] for word in words])
        features = np.append(
            features, np.fromiter(map(xxh32_intdigest, words), np.uint32)
        )
    features = np.sort(features.view(np.int32))
    return features[np.append(True, features[1:] != features[:-1])]
