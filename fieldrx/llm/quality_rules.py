"""Filter out low-quality documents with a rule cascade built from native Spark SQL expressions.

Each rule's cost and rejection rate are estimated on a sample. The rules are then ordered by
rejection rate per unit cost in a single CASE expression, which short-circuits on the first match.
Sampling affects only the evaluation order, not which documents are kept.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrx.llm.corpus import text_or_empty
from fieldrx.llm.text_measures import (
    duplicate_count,
    let,
    repeated_word_count,
    split_words,
    symbol_count,
    word_chars,
    non_blank_lines,
)

SAMPLE_ROWS = 2_000

MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.5
MEAN_WORD_CHARS = (2.0, 15.0)
MIN_PLAIN_WORDS = 0.5


@dataclass(frozen=True)
class Rule:
    """A named quality rule. The ``rejects`` predicate takes the text (never null) and its words."""

    name: str
    rejects: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's mean runtime per document and its rejection rate, measured on a sample."""

    rule: Rule
    nanoseconds: float
    rejected: float


def is_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def is_repetitive(n_repeated: Column, n_words: Column) -> Column:
    return n_repeated > MAX_REPEATED_WORDS * n_words


def _has_many_symbols(text: Column, words: Column) -> Column:
    return symbol_count(text) > MAX_SYMBOLS_PER_WORD * F.size(words)


def _has_duplicate_lines(text: Column, _words: Column) -> Column:
    return let(
        non_blank_lines(text),
        lambda lines: duplicate_count(lines) > MAX_DUPLICATE_LINES * F.size(lines),
    )


def _has_abnormal_word_length(_text: Column, words: Column) -> Column:
    mean_length = F.try_divide(word_chars(words), F.size(words))
    return let(mean_length, lambda mean: ~mean.between(*MEAN_WORD_CHARS))


def _has_few_plain_words(_text: Column, words: Column) -> Column:
    """Flag text with few words containing a lowercase or uncased letter (numbers, markup, caps)."""
    plain_words = F.filter(words, lambda word: word.rlike(r"[\p{Ll}\p{Lo}]"))
    return F.size(plain_words) < MIN_PLAIN_WORDS * F.size(words)


CONTENT_RULES = (
    Rule("short", lambda _, words: is_short(F.size(words))),
    Rule(
        "repetitive",
        lambda _, words: is_repetitive(repeated_word_count(words), F.size(words)),
    ),
)
STYLE_RULES = (
    Rule("many_symbols", _has_many_symbols),
    Rule("duplicate_lines", _has_duplicate_lines),
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule("few_plain_words", _has_few_plain_words),
)
RULES = CONTENT_RULES + STYLE_RULES


def flag_rejected_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Add a ``rejected_by`` column to ``docs``, overwriting any existing column of that name.

    The value is null if all rules pass. If several fail, it names the first one evaluated, which
    can differ between runs. Null or empty text fails the ``short`` rule.
    """
    return docs.withColumn(
        "rejected_by", first_failed_rule(order_rules(docs, rules, sample_rows))
    )


def filter_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. Duplicates are all kept or all dropped."""
    return docs.where(first_failed_rule(order_rules(docs, rules, sample_rows)).isNull())


def measure_documents(
    docs: DataFrame, rules: Sequence[Rule] = STYLE_RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return ``doc_id``, basic metrics (all 0 for null text) and pass/fail flags for each row.

    ``base_failed`` flags short or repetitive text, and ``kept`` flags text that passes both base
    rules and ``rules``. The base rules reuse the metrics at no extra cost, so they run first.
    """
    text = text_or_empty()
    ordered_rules = order_rules(docs, rules, sample_rows)

    def build_result(words: Column, n_repeated: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars(words),
            "n_symbols": symbol_count(text),
            "n_dup_lines": let(non_blank_lines(text), duplicate_count),
            "n_repeat_words": n_repeated,
        }
        base_failed = is_short(F.size(words)) | is_repetitive(n_repeated, F.size(words))
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items()),
            base_failed.alias("base_failed"),
            first_failed_rule(
                [Rule("base", lambda *_: base_failed), *ordered_rules], words
            )
            .isNull()
            .alias("kept"),
        )

    def compute_metrics(words: Column) -> Column:
        return let(
            repeated_word_count(words),
            lambda n_repeated: build_result(words, n_repeated),
        )

    # ``inline`` blocks predicate pushdown, so downstream filters do not recompute the metrics.
    return docs.select(
        "doc_id", F.inline(F.array(let(split_words(text), compute_metrics)))
    )


def first_failed_rule(rules: Sequence[Rule], words: Column | None = None) -> Column:
    """Return the name of the first rule that rejects the text. Later rules are not evaluated.

    Pass ``words`` if the text has already been tokenized.
    """
    text = text_or_empty()

    def build_case_expr(words: Column) -> Column:
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in rules:
            case_expr = case_expr.when(rule.rejects(text, words), rule.name)
        return case_expr

    return let(split_words(text) if words is None else words, build_case_expr)


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int) -> list[Rule]:
    """Sort rules by descending rejection rate per unit cost, breaking ties by lowest cost."""
    estimates = estimate_rules(docs, rules, sample_rows)
    estimates.sort(key=lambda est: (-est.rejected / est.nanoseconds, est.nanoseconds))
    return [estimate.rule for estimate in estimates]


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> list[RuleEstimate]:
    """Profile every rule on a uniform random sample of about ``sample_rows`` documents.

    Timestamps are taken on the executor between rules, so timings exclude scheduling and I/O.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select(text_or_empty().alias("text")).sample(fraction, seed=0)
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    trace_exprs = [nano_time]
    for rule in rules:
        is_rejected = rule.rejects(F.col("text"), F.col("words"))
        trace_exprs += [F.when(is_rejected, 1).otherwise(0).cast("long"), nano_time]
    traces = sample.withColumn("words", split_words(F.col("text"))).select(
        F.array(*trace_exprs)
    )

    trace = F.col("trace")
    agg_exprs = [
        F.struct(F.avg(trace[i + 1] - trace[i - 1]), F.avg(trace[i]))
        for i in range(1, len(trace_exprs), 2)
    ]
    rule_stats = traces.toDF("trace").agg(F.count("*"), *agg_exprs).first()[1:]
    return [
        RuleEstimate(rule, max(nanoseconds or 0.0, 1.0), rejection_rate or 0.0)
        for rule, (nanoseconds, rejection_rate) in zip(rules, rule_stats)
    ]
