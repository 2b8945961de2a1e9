from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fieldrx.llm import queries
from fieldrx.llm.__main__ import main
from fieldrx.llm.corpus import read_table, resolve_tokenizer_path
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import values

JOBS = [*queries.JOBS, corpus_pipeline.run]


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The email address is synthetic.
    templates = {n: generate_text(n, 80) + " write to {} soon" for n in range(100, 400)}
    rows = [(n, text.format("ann@example.com")) for n, text in templates.items()]
    duplicates = [(n + 1_000, text.encode().lower().decode()) for n, text in rows[:50]]
    edge_cases = [row for row in edge_case_rows() if row[0] not in (None, 91)]
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows + duplicates + edge_cases)
    ).collect()

    ids = [row.doc_id for row in result]
    assert len(set(ids)) == len(ids) and 10 <= min(ids) and max(ids) < 1_000
    book_ids = [doc_id for doc_id in ids if doc_id % 3 == 2]
    assert set(book_ids) >= set(range(101, 400, 3))
    assert (len(ids) - len(book_ids)) / len(book_ids) == pytest.approx(2**0.5, abs=0.12)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    for row in (row for row in result if row.doc_id in templates):
        expected = tokenizer.encode(templates[row.doc_id].format("[EMAIL]")).ids
        assert np.frombuffer(
            row.ids, "<u4"
        ).tolist() == expected and row.n_tokens == len(expected)


def test_stages_handle_null_ids_duplicate_ids_and_column_name_collisions(
    spark, tmp_path
):
    data_dir = write_corpus(tmp_path, edge_case_rows())
    docs = read_table(spark, data_dir, "documents")
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, data_dir)
        assert name == "bpe_encoding" or result.dtypes == docs.dtypes
        id_counts[name] = Counter(doc_id for (doc_id,) in values(result, "doc_id"))

    # ID 90 is an exact duplicate row, and two different texts share ID 91.
    input_counts = Counter(doc_id for doc_id, _ in edge_case_rows())
    assert [id_counts["quality_rules"][doc_id] for doc_id in (0, 90, 91, None)] == [
        0,
        2,
        2,
        2,
    ]
    assert [id_counts["near_duplicates"][doc_id] for doc_id in (0, 90, 91, None)] == [
        1,
        1,
        2,
        1,
    ]
    assert id_counts["personal_data"] == id_counts["bpe_encoding"] == input_counts
    assert (
        id_counts["source_mixture"] <= input_counts
        and id_counts["source_mixture"][None] == 3
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    labels_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    extra_tables = {
        "labels": labels_schema.empty_table(),
        "embeddings": EMBEDDINGS_SCHEMA.empty_table(),
    }
    assert job(spark, write_corpus(tmp_path, [], **extra_tables)).collect() == []


def test_cli_saves_report(spark, corpus_dir, rows, tmp_path):
    main(["personal_data", "--data-dir", corpus_dir, "--save", f"{tmp_path}/report"])
    assert spark.read.parquet(f"{tmp_path}/report").count() == len(rows)


def test_long_text_is_not_truncated_and_intermediates_are_deleted(
    spark, tmp_path, monkeypatch
):
    # The email address is synthetic.
    long_text = generate_text(7, 450_000) + " write to {} soon"
    data_dir = write_corpus(
        tmp_path, [(1, long_text.format("ann@example.com")), (3, generate_text(3, 80))]
    )
    monkeypatch.setattr("fieldrx.storage.shared_folder", lambda _: str(tmp_path))
    encoded = corpus_pipeline.run(spark, data_dir).where("doc_id = 1").first()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    expected = tokenizer.encode(long_text.format("[EMAIL]")).ids
    assert np.frombuffer(encoded.ids, "<u4").tolist() == expected

    assert [path.name for path in tmp_path.glob("fieldrx/*/*")] == ["bpe_encoding"]
    scored = queries.pseudo_likelihood(spark, data_dir).where("pseudo_perplexity > 1")
    assert values(scored, "n_tokens") == [(80,), (450_004,)]
