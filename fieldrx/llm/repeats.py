"""Remove duplicate substrings from a corpus using suffix arrays over a prefix-free parse.

Identical windows share a trigger, so the suffix array splits into independent shards by trigger.

1. Count triggers. If a trigger occurs only once, its windows are unique and need no sorting.
2. Shuffle the remaining phrases to their shards, and sort the windows using the suffix arrays of
   the dictionary and the parse. A window that differs from both neighbours is unique.
3. Salt skewed triggers (those with too many phrases) across several shards, then aggregate the
   counts of their distinct windows by a 128-bit digest.

Only unique windows are reported, so there is no need to track which documents contain a duplicate
passage, and each task emits it at most twice.
"""

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from fieldrx.llm.batches import (
    Batches,
    annotate,
    map_groups,
    iter_text_batches,
    with_utf8,
)
from fieldrx.llm.corpus import row_key
from fieldrx.llm.prefix_free import Occurrence, corpus_order, parse
from fieldrx.llm.text_measures import let
from fieldrx.operators.joins import skew_safe_join
from fieldrx.storage import write_with_metrics

MIN_BYTES = 200
SHARD_PHRASES = 25_000
BATCH_PHRASES = 2_000
MAX_CACHED_PASSAGES = 100_000

_OCCURRENCE_SCHEMA = "trigger long, start int, cut int, passage binary, copies int"
_OCCURRENCE_TYPES = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int32())
_WINDOWS_SCHEMA = "digest binary, copies long, start int, end int"


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, phrases_per_shard: int = SHARD_PHRASES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes for each UTF-8 text.

    A byte is removed if it is in a ``min_bytes`` substring that also occurs at another position,
    including overlapping positions in the same text. All occurrences are removed, so duplicate
    documents and rows lose all their text. Null texts and those shorter than ``min_bytes`` are
    unchanged. A span may end inside a multi-byte character. Long texts are parsed in full, other
    columns are ignored, and empty input returns an empty result.
    """
    texts = with_utf8(docs, [row_key().alias("key")])
    singletons, skewed_triggers = _count_triggers(docs, min_bytes, phrases_per_shard)
    phrases = _find_shared_phrases(texts.join(singletons, "key", "left"), min_bytes)
    phrases = skew_safe_join(phrases, skewed_triggers, ["trigger"]).fillna(
        {"shards": 1}
    )
    phrases = phrases.withColumn(
        "shard", F.pmod(F.xxhash64("key", "start"), F.col("shards"))
    )

    schema = StructType([phrases.schema["key"], *StructType.fromDDL(_WINDOWS_SCHEMA)])
    windows = map_groups(
        phrases,
        ["trigger", "shard"],
        lambda shards, _: _sort_shards(shards, min_bytes),
        schema,
        BATCH_PHRASES,
    )
    unique_ranges = (
        _sum_copies(windows, "digest").where("copies = 1").select("key", "start", "end")
    )
    singleton_ranges = singletons.select(
        "key", F.inline(F.arrays_zip("starts", "ends")).alias("start", "end")
    )
    runs = (
        unique_ranges.unionByName(singleton_ranges)
        .groupBy("key")
        .agg(*_merge_adjacent_ranges())
    )
    return _cut(texts.join(runs, "key", "left"), min_bytes)


def _count_triggers(
    docs: DataFrame, window_size: int, phrases_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Return each text's singleton-trigger window ranges, and shard counts for skewed triggers."""

    def extract_phrases(texts: list[bytes]) -> list[tuple]:
        return [
            ([_occurrence_range(occ, window_size) for occ in parse(text, window_size)],)
            for text in texts
        ]

    fields = "phrases array<struct<trigger: long, copies: int, start: int, end: int>>"
    parsed_docs = annotate(docs, extract_phrases, fields, [row_key().alias("key")])
    triggers = _sum_copies(parsed_docs.select("key", F.inline("phrases")), "trigger")
    is_singleton = F.col("copies") == 1
    n_shards = F.ceil(F.col("rows") / phrases_per_shard).alias("shards")
    grouped = triggers.where(
        is_singleton | (F.col("rows") > phrases_per_shard)
    ).groupBy(
        F.when(is_singleton, F.col("key")).alias("key"),
        F.when(~is_singleton, F.struct("trigger", n_shards)).alias("crowd"),
    )
    summary, _ = write_with_metrics(
        grouped.agg(*_merge_adjacent_ranges()), rows=F.count("*")
    )
    is_skewed = F.col("crowd").isNotNull()
    return summary.where(~is_skewed).drop("crowd"), summary.where(is_skewed).select(
        "crowd.*"
    )


def _occurrence_range(occ: Occurrence, window_size: int) -> tuple[int, int, int, int]:
    return (
        occ.trigger,
        occ.copies,
        occ.start,
        occ.start + len(occ.passage) - window_size + 1,
    )


def _sum_copies(windows: DataFrame, group_key: str) -> DataFrame:
    """Sum ``copies`` by ``group_key``. The returned location is valid only when the sum is 1."""
    location_cols = {
        "doc_id": "key.doc_id",
        "text": "key.digest",
        "start": "start",
        "end": "end",
    }
    counts = windows.groupBy(group_key).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("rows"),
        *(F.min(column).alias(name) for name, column in location_cols.items()),
    )
    return counts.withColumn("key", F.struct("doc_id", F.col("text").alias("digest")))


def _merge_adjacent_ranges() -> list[Column]:
    """Return aggregates that merge adjacent, disjoint ranges into ``starts`` and ``ends``."""
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    return [
        F.sort_array(F.array_except(starts, ends)).alias("starts"),
        F.sort_array(F.array_except(ends, starts)).alias("ends"),
    ]


def _find_shared_phrases(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the phrase occurrences outside each text's singleton-trigger ranges."""

    def process_partition(batches: Batches) -> Batches:
        emitted: dict[bytes, int] = {}
        for (keys, boundaries), text_batch in iter_text_batches(batches):
            row_indices, occurrences = [], []
            for row, (text, singleton_bounds) in enumerate(
                zip(text_batch, boundaries.to_pylist())
            ):
                if singleton_bounds == [0, len(text) - window_size + 1]:
                    continue
                for occ in parse(text, window_size):
                    if (
                        bisect_right(singleton_bounds or [], occ.start) % 2
                        or emitted.get(occ.passage, 0) > 1
                    ):
                        continue
                    emitted[occ.passage] = emitted.get(occ.passage, 0) + occ.copies
                    row_indices.append(row)
                    occurrences.append(occ)
            if occurrences:
                columns = map(pa.array, zip(*occurrences), _OCCURRENCE_TYPES)
                yield pa.record_batch(
                    [keys.take(row_indices), *columns], ["key", *Occurrence._fields]
                )
            if len(emitted) > MAX_CACHED_PASSAGES:
                emitted.clear()

    schema = StructType([texts.schema["key"], *StructType.fromDDL(_OCCURRENCE_SCHEMA)])
    boundaries = F.sort_array(F.concat("starts", "ends")).alias("edges")
    return texts.select("key", boundaries, "utf8").mapInArrow(process_partition, schema)


def _sort_shards(shards: pa.Table, window_size: int) -> pa.RecordBatch:
    """Return runs of unique windows, or all distinct windows for triggers salted across shards."""
    codes = shards["passage"].combine_chunks().dictionary_encode().indices.to_numpy()
    copies = np.bincount(codes, shards["copies"].to_numpy()).astype(np.int64)
    distinct = shards.take(np.unique(codes, return_index=True)[1])
    passages = distinct["passage"].to_pylist()
    order = corpus_order(passages, distinct["cut"].to_numpy(), window_size)

    group_starts = np.flatnonzero(~order.repeats)
    totals = np.add.reduceat(copies[order.passage], group_starts)
    positions = (
        order.passage[group_starts] * (window_size + 1) + order.offset[group_starts]
    )
    is_salted = distinct["shards"].to_numpy()[order.passage[group_starts]] > 1
    unique = np.sort(positions[(totals == 1) & ~is_salted])
    run_starts = np.flatnonzero(np.diff(unique, prepend=-2) > 1)
    sizes = np.append(
        np.diff(run_starts, append=len(unique)), np.ones(is_salted.sum(), np.int64)
    )

    rows, offsets = np.divmod(
        np.append(unique[run_starts], positions[is_salted]), window_size + 1
    )
    windows = (
        passages[row][i : i + window_size]
        for row, i in zip(rows.tolist(), offsets.tolist())
    )
    starts = distinct["start"].to_numpy()[rows] + offsets
    return pa.record_batch(
        {
            "key": distinct["key"].combine_chunks().take(rows),
            "digest": pa.array(
                map(xxh3_128_digest, windows), pa.binary(), size=len(rows)
            ),
            "copies": np.append(np.ones(len(run_starts), np.int64), totals[is_salted]),
            "start": starts.astype(np.int32),
            "end": (starts + sizes).astype(np.int32),
        }
    )


def _cut(texts: DataFrame, window_size: int) -> DataFrame:
    """Keep the bytes covered only by unique windows, i.e. the interior of each unique run."""
    size = F.octet_length("utf8")

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def trim_run(start: Column, end: Column) -> Column:
        return make_span(
            F.when(start == 0, 0).otherwise(start + window_size - 1),
            F.when(end == size - window_size + 1, size).otherwise(end),
        )

    def drop_empty(spans: Column) -> Column:
        return F.filter(spans, lambda span: span["start"] < span["end"])

    def build_result(kept: Column) -> Column:
        gap_starts = F.array_prepend(kept["end"], 0)
        gap_ends = F.array_append(kept["start"], size)
        segments = F.transform(
            kept,
            lambda span: F.substring(
                "utf8", span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return F.struct(
            drop_empty(F.zip_with(gap_starts, gap_ends, make_span)).alias("removed"),
            F.concat_ws("", segments.cast("array<string>"))
            .cast("binary")
            .alias("kept"),
        )

    default_spans = F.array(
        make_span(F.lit(0), F.when(size < window_size, size).otherwise(0))
    )
    result = let(
        drop_empty(F.coalesce(F.zip_with("starts", "ends", trim_run), default_spans)),
        build_result,
    )
    return texts.select(
        "key.doc_id", size.cast("long").alias("n_bytes"), F.inline(F.array(result))
    )
