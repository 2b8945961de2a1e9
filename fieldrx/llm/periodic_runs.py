"""Find and collapse periodic runs: word sequences that repeat consecutively in a text.

These typically come from a looping generator or a broken scraper. Each text is searched in full
by the task that reads it, so there is no shuffle and memory usage scales with the longest text.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, compress, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrx.llm.batches import annotate
from fieldrx.llm.hashing import iter_word_blocks
from fieldrx.llm.maximal_pairs import Run, find_runs

MIN_WORDS = 6
MIN_REPEATS = 4

_RUNS_SCHEMA = "runs array<struct<start: long, length: long, period: long>>"


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` sorted by start and period, and ``collapsed`` text.

    A run is a maximal periodic word sequence, reported with its smallest ``period``. It spans at
    least ``min_words`` words and ``min_repeats`` periods. Runs may overlap. The collapsed text
    drops each run's words after its first period and normalizes whitespace to single spaces.

    Null or blank text has no runs and collapses to an empty string. Each input row yields one
    output row, including duplicates and null ids. Other columns are ignored. Text length is
    not limited.
    """
    if min_repeats < 3:
        raise ValueError("a run must repeat at least three times")

    def collapse_batch(texts: list[bytes]) -> Iterator[tuple]:
        for text in texts:
            word_ids = _encode_word_ids(text)
            runs = find_runs(word_ids, min_words, min_repeats)
            yield len(word_ids), runs, _remove_repeats(text, len(word_ids), runs)

    annotated = annotate(
        docs, collapse_batch, f"n_words long, {_RUNS_SCHEMA}, collapsed binary"
    )
    return annotated.withColumn("collapsed", F.col("collapsed").cast("string"))


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length / period, or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _encode_word_ids(text: bytes) -> np.ndarray:
    """Encode each word as the index of its first occurrence."""
    words = chain.from_iterable(block.split() for block in iter_word_blocks(text))
    return np.fromiter(map({}.setdefault, words, count()), np.int32)


def _remove_repeats(text: bytes, n_words: int, runs: Sequence[Run]) -> bytes:
    keep_mask = bytearray(b"\1") * n_words
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    mask_iter = iter(keep_mask)
    blocks = (
        b" ".join(compress(block.split(), mask_iter))
        for block in iter_word_blocks(text)
    )
    return b" ".join(filter(None, blocks))
