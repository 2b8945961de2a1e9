"""Small test corpora. All texts, including any personal data, are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

# Column names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = """row key utf8 count words spans fingerprint root component_id start end trigger score
grade features ids n_tokens chunk weight slot position selected lane draw origin redacted changed
rejected_by kept _place a.b""".split()

_SYLLABLES = "th an er on ing tion ble re st ea wh ly ou in é ñ sch ung".split()


def generate_text(seed: int, num_words: int) -> str:
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        starts_sentence = not parts or parts[-1][-2] == "."
        parts.append(
            (word.title() if starts_sentence else word)
            + rng.choice([" "] * 12 + [". ", ".\n"])
        )
    return "".join(parts).strip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, unusual characters, duplicates, shared passages and long texts."""
    passage = generate_text(1, 70)
    long_text = generate_text(2, 900)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        'token="made-up-0123"',
        "two WORDS",
        "Ünï ΟΔΟΣ İ é     \x1c \x00 ▁x 日本語のテキスト 🧪👩‍🔬 <s> <|endoftext|> it's",
        "Mail ann.lee@example.com or call +1 (555) 010-9999 é 🧪 10.0.0.255 4111 1111 1111 1111",
        "a" * 3_000,
        "spam " * 700,
        "line one\nline one\r\n \n \nline one\n# $ % <b> | *\n" * 9,
        f"{generate_text(3, 80)} {passage} {generate_text(4, 60)}",
        f"{passage}\n{generate_text(5, 90)}",
        long_text,
        long_text,
        *(
            f"{long_text} {generate_text(extra_words, extra_words)}"
            for extra_words in (1, 3, 5, 8)
        ),
        generate_text(6, 12_000),
        *(generate_text(seed, 60 + 7 * seed) for seed in range(10, 24)),
    ]
    duplicate_row = (90, generate_text(30, 120))
    null_id_rows = [(None, generate_text(31, 70)), (None, None), (None, long_text)]
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (91, generate_text(32, 80)),
        (91, generate_text(33, 80)),
        *null_id_rows,
    ]


def make_documents_table(rows: list[tuple], clashing: bool = True) -> pa.Table:
    records = [
        {
            "doc_id": i,
            "text": text,
            "source": _source(i),
            "n_chars": len(text) if text else None,
        }
        for i, text in rows
    ]
    table = pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return table


def make_documents_df(spark, rows: list[tuple], clashing: bool = False) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows, clashing)).coalesce(2)


def write_corpus(folder: Path, rows: list[tuple], **tables: pa.Table) -> str:
    for name, table in {"documents": make_documents_table(rows), **tables}.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def _source(doc_id: int | None) -> str | None:
    return None if doc_id is None else ["web", "web", "books"][doc_id % 3]
