"""Encode texts with a BPE tokenizer, reusing the encodings of chunks shared between documents.

Content-defined chunking with a rolling hash splits a passage the same way wherever it appears.
Spark counts chunks across the corpus and encodes each shared chunk once. Chunk boundaries usually
fall inside a word, so the text spanning each boundary is re-encoded, extending the span until its
token ids exactly match a chunk's cached ids. The result is identical to encoding the whole text.

A shared chunk is extracted from one of the documents that contain it. Encodings of very common
chunks are broadcast. The rest are joined to the texts that contain them, and only those texts are
shuffled.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fieldrx.llm.batches import (
    GROUP_BYTES,
    Batches,
    annotate,
    broadcast_and_build,
    set_default_batch_size,
    iter_text_batches,
    with_utf8,
)
from fieldrx.llm.corpus import text_or_empty
from fieldrx.llm.frequent import is_most_frequent
from fieldrx.llm.hashing import rolling_hashes, iter_word_blocks
from fieldrx.llm.word_ids import WordIdCache
from fieldrx.operators.joins import KeyFilter
from fieldrx.storage import write_with_metrics

MIN_COMMON_USES = 16  # Rolling hash window size, in bytes.
MEAN_CHUNK_BYTES = 512
MIN_CHUNK_BYTES = 64

# Broadcast chunks found in at least this many documents, most frequent first, up to a total size.
COMMON_USES = 16
MAX_SHARED_BYTES = 2**24

CHUNK_CACHE_BYTES = 2**23

_PROBE_TEXT = "It's  a\ttest,\n\nof 12 Wörter:\u00a0 x \u0301y. "

# A chunk's encoding: the end offsets of its first and last complete words, the token ids of the
# first word, and the token ids of the remaining complete words. None if it has no complete word.
Encoding = tuple[int, int, bytes, bytes] | None
_ENCODING_SCHEMA = "struct<check: binary, first_end: long, last_end: long, first: binary, rest: binary>"


class SharedChunks(NamedTuple):
    """Encodings of shared chunks: ``common`` to broadcast and ``others`` to join.

    ``uses`` maps each ``text_key`` to the digests of its chunks in ``others``.
    """

    common: dict[bytes, Encoding]
    others: DataFrame
    uses: DataFrame


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    decode: bool = False,
    shared_bytes: int = MAX_SHARED_BYTES,
) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    No special tokens, truncation or padding are applied. Null text produces no tokens.
    ``decode`` adds a ``decoded`` column with the ids converted back to text. Common chunks are
    broadcast, up to ``shared_bytes`` of text, and other shared chunks are joined. Either way, each
    is encoded once.

    Returns one row per input row, including duplicates and rows with null ids, so empty input
    gives empty output. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    ChunkEncoder(tokenizer_json, {}).check_word_boundaries()
    set_default_batch_size(docs.sparkSession)
    shared = encode_shared_chunks(docs, tokenizer_json, shared_bytes)
    get_encoder = broadcast_and_build(
        docs.sparkSession, ChunkEncoder, tokenizer_json, shared.common
    )

    def encode_partition(batches: Batches) -> Batches:
        for (doc_ids, joined), texts in iter_text_batches(batches):
            ids = [
                get_encoder().encode(*row)
                for row in zip(texts, map(_index_by_checksum, joined.to_pylist()))
            ]
            columns = {
                "doc_id": doc_ids,
                "n_tokens": [len(packed) // 4 for packed in ids],
                "ids": ids,
            }
            decoded = (
                {"decoded": list(map(get_encoder().decode, ids))} if decode else {}
            )
            yield pa.record_batch(columns | decoded)

    keyed_docs = with_utf8(docs, ["doc_id", _text_key()])
    usage_filter = KeyFilter(shared.uses, ["text_key"])
    matched_docs, unmatched_docs = usage_filter.split(keyed_docs)
    by_text = usage_filter.rows.join(shared.others, "digest").groupBy("text_key")
    encodings_by_text = by_text.agg(F.collect_list("encoding").alias("joined"))
    enriched_docs = matched_docs.join(encodings_by_text, "text_key", "left")
    text_df = enriched_docs.unionByName(
        unmatched_docs, allowMissingColumns=True
    ).select("doc_id", "joined", "utf8")
    token_schema = StructType.fromDDL(
        "n_tokens long, ids binary" + ", decoded string" * decode
    )
    return text_df.mapInArrow(
        encode_partition, StructType([text_df.schema["doc_id"], *token_schema])
    )


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the text ``decoded`` from packed ``ids``, including special tokens."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = broadcast_and_build(
        encoded_docs.sparkSession, ChunkEncoder, tokenizer_json, {}
    )

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return pa.array(
            (get_encoder().decode(packed.as_py() or b"") for packed in ids), pa.string()
        )

    return encoded_docs.select("doc_id", decode_udf("ids").alias("decoded"))


def encode_shared_chunks(
    docs: DataFrame, tokenizer_json: str, max_bytes: int
) -> SharedChunks:
    """Encode each chunk found in multiple documents once, selecting up to ``max_bytes`` as common.

    Each chunk is extracted from its ``owner``, the document with the lowest hash that contains it.
    """
    get_encoder = broadcast_and_build(
        docs.sparkSession, ChunkEncoder, tokenizer_json, {}
    )
    owner = F.xxhash64("doc_id", text_or_empty()).alias("owner")

    def extract_chunk_keys(texts: list[bytes]) -> list[tuple]:
        return [
            (list(set(map(_chunk_key, iter_content_defined_chunks(text)))),)
            for text in texts
        ]

    def extract_chunks(texts: list[bytes]) -> list[tuple]:
        return [
            ([(_chunk_key(c)[0], c) for c in set(iter_content_defined_chunks(text))],)
            for text in texts
        ]

    @F.udf(_ENCODING_SCHEMA, useArrow=True)
    def encode_chunk_udf(chunk: bytes) -> tuple | None:
        encoding = get_encoder().encode_chunk(bytes(chunk))
        return encoding and (xxh3_128_digest(chunk), *encoding)

    fields_ddl = "chunks array<struct<digest: long, size: long>>"
    chunk_keys = annotate(docs, extract_chunk_keys, fields_ddl, [_text_key(), owner])
    chunk_keys = chunk_keys.select("text_key", "owner", F.inline("chunks"))
    uses, _ = write_with_metrics(
        chunk_keys.where(F.col("size") >= MIN_CHUNK_BYTES), rows=F.count("*")
    )
    aggs = F.count("*").alias("count"), *(
        F.min(name).alias(name) for name in ("size", "owner")
    )
    shared_filter = KeyFilter(
        uses.groupBy("digest").agg(*aggs).where("count > 1"), ["digest", "owner"]
    )
    within_budget = is_most_frequent(
        shared_filter.rows, "digest", F.col("size"), max_bytes
    )
    hot_keys = shared_filter.rows.where(
        within_budget & (F.col("count") >= COMMON_USES)
    ).select("digest", "count")

    owner_filter = KeyFilter(shared_filter.rows.select("owner").distinct(), ["owner"])
    owner_docs = owner_filter.thinning(docs.select(owner, "text"))
    chunks = annotate(
        owner_docs,
        extract_chunks,
        "chunks array<struct<digest: long, chunk: binary>>",
        ["owner"],
    )
    # The shuffle also prevents a task from running two Python workers, each with its own tokenizer.
    shared_chunks = (
        shared_filter.thinning(chunks.select("owner", F.inline("chunks")))
        .drop("owner")
        .distinct()
    )
    encoded = shared_chunks.join(F.broadcast(hot_keys), "digest", "left").select(
        "digest",
        F.when(F.col("count").isNotNull(), F.col("chunk")).alias("common"),
        encode_chunk_udf("chunk").alias("encoding"),
    )
    encoded, _ = write_with_metrics(encoded, rows=F.count("*"))
    common_encodings = {
        bytes(row.common): tuple(row.encoding[1:]) for row in encoded.dropna().collect()
    }
    rare_encodings = encoded.where("common IS NULL AND encoding IS NOT NULL").drop(
        "common"
    )
    rare_filter = KeyFilter(rare_encodings.select("digest"), ["digest"])
    return SharedChunks(
        common_encodings,
        rare_encodings,
        rare_filter.thinning(uses).select("text_key", "digest").distinct(),
    )


def iter_content_defined_chunks(text: bytes) -> Iterator[bytes]:
    """Split ``text`` after each window of ``MIN_COMMON_USES`` bytes that hashes below a threshold.

    A candidate boundary less than ``MIN_CHUNK_BYTES`` after the previous candidate is skipped.
    """
    candidates = [np.zeros(1, np.int64)]
    for start in range(0, len(text), GROUP_BYTES):
        hashes = rolling_hashes(
            text[start : start + GROUP_BYTES + MIN_COMMON_USES - 1], MIN_COMMON_USES
        )
        candidates.append(
            np.flatnonzero(hashes < 2**32 // MEAN_CHUNK_BYTES)
            + (start + MIN_COMMON_USES)
        )
    offsets = np.concatenate(candidates).tolist()
    boundaries = (
        b for a, b in pairwise(offsets) if b - a >= MIN_CHUNK_BYTES and b < len(text)
    )
    return (text[start:end] for start, end in pairwise([0, *boundaries, len(text)]))


class ChunkEncoder:
    """Encodes texts chunk by chunk, for tokenizers whose tokens never cross a word boundary."""

    def __init__(self, tokenizer_json: str, shared: dict[bytes, Encoding]) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = WordIdCache(self.tokenizer)
        vocab_ids = range(max(self.tokenizer.get_vocab().values()) + 1)
        self.tokens = np.array(
            [self.tokenizer.id_to_token(token_id) for token_id in vocab_ids], object
        )
        self.shared = shared
        self.recent = {}
        self.recent_bytes = 0
        # If the tokenizer preserves whitespace, a word includes its leading space and must end in
        # printable ASCII, because any other byte could be part of a multi-byte Unicode space.
        self.drops_space = not self.words[b" \t\n\v\f\r"]
        self.word_end = re.compile(
            rb"(?<=\S)(?=\s)" if self.drops_space else rb"(?<=[!-~])(?=\s)"
        )
        self.last_word_end = re.compile(rb".*" + self.word_end.pattern, re.DOTALL)

    def check_word_boundaries(self) -> None:
        if self.encode_words(_PROBE_TEXT.encode()) != self.words[_PROBE_TEXT.encode()]:
            raise ValueError("this tokenizer does not encode a text word by word")

    def encode(
        self, text: bytes, joined: Mapping[bytes, Encoding] | None = None
    ) -> bytes:
        """Encode ``text``, reusing the encodings in ``joined``, keyed by 128-bit chunk digest."""
        parts, encoded_end, start = [], 0, 0
        for chunk in iter_content_defined_chunks(text):
            if encoding := (
                joined and joined.get(xxh3_128_digest(chunk))
            ) or self._known(chunk):
                first_end, last_end, first_ids, rest_ids = encoding
                boundary_ids = self.encode_words(text[encoded_end : start + first_end])
                if boundary_ids.endswith(first_ids):
                    parts += [boundary_ids, rest_ids]
                    encoded_end = start + last_end
            start += len(chunk)
        return b"".join([*parts, self.encode_words(text[encoded_end:])])

    def decode(self, ids: bytes) -> str:
        token_ids = np.frombuffer(ids, "<u4")
        if self.tokenizer.decoder is None:
            return " ".join(self.tokens.take(token_ids).tolist())
        return self.tokenizer.decode(token_ids.tolist(), skip_special_tokens=False)

    def encode_chunk(self, chunk: bytes) -> Encoding:
        start_match = self.word_end.search(chunk)
        end_match = start_match and self.word_end.search(chunk, start_match.end() + 1)
        if not end_match:
            return None
        first_end = end_match.end()
        last_end = self.last_word_end.match(chunk).end()
        first_ids = self.encode_words(chunk[start_match.end() : first_end])
        return (
            first_end,
            last_end,
            first_ids,
            self.encode_words(chunk[first_end:last_end]),
        )

    def encode_words(self, text: bytes) -> bytes:
        lookup_ids = self.words.__getitem__
        if not self.drops_space:
            return b"".join(map(lookup_ids, self.word_end.split(text)))
        return b"".join(
            [
                b"".join(map(lookup_ids, block.split()))
                for block in iter_word_blocks(text)
            ]
        )

    def _known(self, chunk: bytes) -> Encoding:
        encoding = self.shared.get(chunk) or self.recent.get(chunk)
        if not encoding:
            if self.recent_bytes > CHUNK_CACHE_BYTES:
                self.recent, self.recent_bytes = {}, 0
            encoding = self.recent[chunk] = self.encode_chunk(chunk)
            self.recent_bytes += len(chunk) + MIN_CHUNK_BYTES
        return encoding


def _text_key() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_key")


def _index_by_checksum(joined: list[dict] | None) -> dict[bytes, Encoding]:
    return {entry["check"]: tuple(entry.values())[1:] for entry in joined or ()}


def _chunk_key(chunk: bytes) -> tuple[int, int]:
    return xxh3_64_intdigest(chunk) >> 1, len(chunk)
