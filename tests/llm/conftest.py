import pytest

from tests.llm.corpora import edge_case_rows, read_rows, write_corpus


@pytest.fixture(scope="session")
def rows(data_root) -> list[tuple]:
    """Return the edge-case rows and the smallest sample corpus as (doc_id, text) tuples."""
    sample = read_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    return edge_case_rows() + [(doc_id + 1_000, text) for doc_id, text in sample]


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, rows) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows)
