"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Every stage processes texts without truncation, accepts extra columns of any name, and returns an
empty result for empty input. See the operators' docstrings for null, tie and duplicate handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.llm.bpe import encode_documents
from fieldrx.llm.corpus import read_table, resolve_tokenizer_path
from fieldrx.llm.mixing import mix_sources, tempered_weights
from fieldrx.llm.personal_data import redact_personal_data
from fieldrx.llm.quality_rules import filter_documents
from fieldrx.llm.queries import ENCODING_TOKENIZER
from fieldrx.llm.simhash import drop_near_duplicates
from fieldrx.storage import resolve_output_folder, remove_own_folder, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags without dropping any documents."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources weighted by the square root of their size, downsampling the largest."""
    return mix_sources(docs, tempered_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ``ids`` with SHA-256 hashes of the ids and decoded text.

    Null text produces no ids. Duplicate rows are each encoded separately.
    """
    encoded = encode_documents(
        docs, resolve_tokenizer_path(ENCODING_TOKENIZER), decode=True
    )
    digests = {f"{name}_sha256": F.sha2(name, 256) for name in ("ids", "decoded")}
    return encoded.withColumns(digests).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mixture", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the cluster's shared folder.

    A stage's temporary tables and the previous stage's output are deleted as soon as its own
    result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = resolve_output_folder(spark)
    last_output_path = None
    for name, stage in STAGES:
        with scratch_folder(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        if last_output_path:
            remove_own_folder(spark, last_output_path)
        last_output_path = f"{output_dir}/{name}"
        docs = spark.read.schema(result.schema).parquet(last_output_path)
    return docs
