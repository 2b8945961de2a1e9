import struct
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldrx.llm import bpe, queries
from fieldrx.llm.bpe import (
    ChunkEncoder,
    iter_content_defined_chunks,
    decode_documents,
    encode_documents,
)
from fieldrx.llm.corpus import resolve_tokenizer_path
from fieldrx.storage import BROADCAST_THRESHOLD_KEY
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import collect_by_key, spark_conf, values

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85 ́Σéİ🧪1.'",
    "  ",
    "the",
    "ing",
    "'s",
    "ΟΣ",
    "<|endoftext|>",
    "<|",
]


def pack_token_ids(tokenizer, text):
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return ChunkEncoder(Path(resolve_tokenizer_path(request.param)).read_text(), {})


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=20, max_size=120).map("".join)
)
def test_chunked_encoding_matches_full_text_encoding(encoder, text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "MEAN_CHUNK_BYTES", 24)
        patch.setattr(bpe, "MIN_CHUNK_BYTES", 1)
        assert encoder.encode(text.encode()) == pack_token_ids(encoder.tokenizer, text)


def test_reencodes_mismatched_chunk(encoder, monkeypatch):
    text = generate_text(1, 800)
    chunk = list(iter_content_defined_chunks(text.encode()))[2]
    # Deliberately corrupt the chunk's cached encoding.
    corrupt_encoding = (*encoder.encode_chunk(chunk)[:2], b"\xff" * 4, b"")
    monkeypatch.setattr(encoder, "shared", {chunk: corrupt_encoding})
    assert encoder.encode(text.encode()) == pack_token_ids(encoder.tokenizer, text)


def test_shared_passage_is_encoded_once_regardless_of_offset(spark):
    passage = generate_text(0, 2_000)
    tokenizer_json = Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text()
    docs = make_documents_df(
        spark, [(n, f"{generate_text(n, 50 * n)} {passage}") for n in range(1, 20)]
    )
    shared_chunks = bpe.encode_shared_chunks(docs, tokenizer_json, 2**20).common
    assert all(chunk in passage.encode() for chunk in shared_chunks)
    assert sum(map(len, shared_chunks)) > 0.8 * len(passage)
    assert (
        0
        < sum(map(len, bpe.encode_shared_chunks(docs, tokenizer_json, 4_000).common))
        <= 4_000
    )

    preloaded_encoder = ChunkEncoder(tokenizer_json, shared_chunks)
    assert preloaded_encoder.encode(passage.encode()) == pack_token_ids(
        preloaded_encoder.tokenizer, passage
    )
    assert len(preloaded_encoder.recent) <= 2


@pytest.mark.parametrize(
    "limit", [10**6, 200, 0], ids=["broadcast", "Bloom filter", "shuffle"]
)
def test_chunks_over_broadcast_budget_are_joined_without_reencoding(
    spark, monkeypatch, limit
):
    passage = generate_text(0, 2_000)
    path = resolve_tokenizer_path("word_bpe_49k.json")
    rows = [(n, f"{generate_text(n, 50 * n)} {passage * (n < 5)}") for n in range(1, 9)]
    shared_chunks = list(iter_content_defined_chunks(passage.encode()))[2:]
    original_lookup = ChunkEncoder._known

    def fail_on_shared_chunk(encoder, chunk):
        if chunk in shared_chunks:
            raise AssertionError("a shared chunk was not joined")
        return original_lookup(encoder, chunk)

    monkeypatch.setattr(ChunkEncoder, "_known", fail_on_shared_chunk)
    with spark_conf(spark, {BROADCAST_THRESHOLD_KEY: str(limit)}):
        actual = collect_by_key(
            encode_documents(make_documents_df(spark, rows), path, shared_bytes=0),
            "doc_id",
            "ids",
        )
    tokenizer = Tokenizer.from_file(path)
    assert actual == {doc_id: pack_token_ids(tokenizer, text) for doc_id, text in rows}


def test_report_matches_tokenizers_library(spark, corpus_dir, rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))

    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            pack_token_ids(tokenizer, text),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads)

    actual = values(queries.bpe_round_trip(spark, corpus_dir))
    assert Counter(actual) == Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in rows
    )


def test_byte_level_tokenizer_round_trips_text(spark, rows):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    decoded = decode_documents(
        encode_documents(make_documents_df(spark, rows[:40]), path), path
    )
    assert Counter(values(decoded)) == Counter((i, text or "") for i, text in rows[:40])
