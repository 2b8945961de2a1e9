"""Per-document reports that run each operator on a corpus directory with its default settings.

Large outputs such as token ids are reported as SHA-256 digests to make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.llm import grading, mixing, nearest, quality_rules
from fieldrx.llm.bpe import encode_documents
from fieldrx.llm.corpus import read_table, resolve_tokenizer_path
from fieldrx.llm.hard_negatives import mine_hard_negatives
from fieldrx.llm.licences import scan_licences
from fieldrx.llm.periodic_runs import collapse_runs, most_repeated_run
from fieldrx.llm.personal_data import PATTERN_KINDS, find_personal_data
from fieldrx.llm.pseudo_likelihood import score_corpus, train_model
from fieldrx.llm.repeats import remove_repeats
from fieldrx.llm.simhash import near_duplicate_groups
from fieldrx.llm.token_counts import count_tokens

COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4_096


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails, IP addresses, card and phone numbers, and list all PII spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the corpus."""
    return score_corpus(train_model(_read_documents(spark, data_dir)))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, every: int = 20
) -> DataFrame:
    """Run a recall-tuned neighbour search for embeddings whose id is a multiple of ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = nearest.build_index(vectors)
    queries = vectors.where(F.col("vec_id") % every == 0)
    return nearest.search(
        index, queries, relaxation=nearest.tune_relaxation(index, queries)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate text is removed per document, with a digest of the remainder."""
    n_removed = F.aggregate(
        "removed", F.lit(0), lambda n, span: n + span["end"] - span["start"]
    )
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and predict each document's expected grade (0 toxic, 1 junk, 2 good)."""
    docs = _read_documents(spark, data_dir)
    ratings = grading.ratings_from_labels(read_table(spark, data_dir, "labels"))
    return grading.grade_documents(docs, grading.train_grader(docs, ratings))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents in a mixture that weights sources by the square root of their size."""
    docs = _read_documents(spark, data_dir).select("doc_id", "source")
    return mixing.schedule_sources(docs, mixing.tempered_weights(docs))


def source_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's target and actual share of the mixture, and its excluded row count."""
    docs = _read_documents(spark, data_dir)
    return mixing.mixture_shares(docs, mixing.tempered_weights(docs))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics and whether it passes the quality rules."""
    return quality_rules.measure_documents(_read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(ENCODING_TOKENIZER)
    return encode_documents(
        _read_documents(spark, data_dir), tokenizer_path, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine training triplets for every 100th embedding, with negatives scoring near positives."""
    return triplet_report(read_table(spark, data_dir, "embeddings"))


def triplet_report(vectors: DataFrame, every: int = 100) -> DataFrame:
    return mine_hard_negatives(vectors, F.col("vec_id") % every == 0)


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a licence family, and the licences it names or quotes."""
    return scan_licences(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's most repeated word run, plus digests of runs and collapsed text."""
    return run_report(_read_documents(spark, data_dir))


def run_report(docs: DataFrame) -> DataFrame:
    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    collapsed_docs = collapse_runs(docs).withColumn(
        "best", most_repeated_run(F.col("runs"))
    )
    return collapsed_docs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


JOBS = (
    personal_data,
    pseudo_likelihood,
    nearest_neighbours,
    token_counts,
    repeated_passages,
    quality_grades,
    source_mixture,
    source_shares,
    rule_verdicts,
    near_duplicates,
    bpe_round_trip,
    hard_negatives,
    licences,
    periodic_runs,
)
