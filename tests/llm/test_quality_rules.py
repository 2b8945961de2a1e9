import random
import re
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from fieldrx.definitions import load_definition
from fieldrx.llm import queries, text_measures
from fieldrx.llm.corpus import read_table
from fieldrx.llm.quality_rules import (
    RULES,
    Rule,
    first_failed_rule,
    flag_rejected_documents,
    filter_documents,
    measure_documents,
    order_rules,
)
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import collect_by_key, final_plan, values


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_quality_metrics_match_python_reference(spark, corpus_dir, rows):
    report = queries.rule_verdicts(spark, corpus_dir)
    actual = report.collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        (i, *measures(t or "")) for i, t in rows
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", final_plan(report))

    docs = read_table(spark, corpus_dir, "documents")
    filtered_df = filter_documents(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(values(filtered_df, "doc_id")) == Counter(
        row[:1] for row in actual if row.kept
    )


def test_report_matches_sql_definition(spark, corpus_dir):
    with duckdb.connect() as conn:
        documents = conn.read_parquet(f"{corpus_dir}/documents.parquet")
        documents.select("doc_id, text").create_view("documents")
        expected = conn.execute(load_definition("rule_verdicts")).fetchall()
    assert Counter(values(queries.rule_verdicts(spark, corpus_dir))) == Counter(
        expected
    )


def test_rule_threshold_boundaries(spark):
    words = [f"w{n}" for n in range(100)]
    texts_by_rule = {
        None: [
            words[:50],
            words[:75] + words[:25],
            [f"{w}#" for w in words[:10]] + words[10:],
        ],
        "short": [words[:49]],
        "repetitive": [words[:74] + words[:26]],
        "many_symbols": [[f"{w}#" for w in words[:11]] + words[11:]],
        "duplicate_lines": [words + ["\nmenu\nmenu\nmenu\nmenu"]],
        "odd_word_length": [[word * 6 for word in words]],
        "few_plain_words": [[word.upper() for word in words[:51]] + words[51:]],
    }
    expected = {
        " ".join(text): name for name, texts in texts_by_rule.items() for text in texts
    }
    docs = make_documents_df(spark, list(enumerate(expected)), clashing=True)
    assert (
        collect_by_key(flag_rejected_documents(docs), "text", "rejected_by") == expected
    )


def test_rules_are_ordered_by_rejections_per_unit_cost(spark):
    def slow_predicate(text, words):
        return (F.size(words) < 200) & (F.sha2(F.repeat(text, 2_000), 512) != "")

    rules = [
        Rule("idle", lambda _, words: F.size(words) < 0),
        Rule("costly", slow_predicate),
        Rule("cheap", lambda _, words: F.size(words) < 150),
    ]
    docs = make_documents_df(
        spark, [(n, generate_text(n, 100 + 2 * n)) for n in range(60)]
    )
    assert [rule.name for rule in order_rules(docs, rules, 100)] == [
        "cheap",
        "costly",
        "idle",
    ]


def test_rule_evaluation_short_circuits(spark):
    raising_rule = Rule("failing", lambda text, _: F.raise_error(text).isNull())
    result = make_documents_df(spark, [(1, "too short"), (2, None)]).select(
        first_failed_rule([RULES[0], raising_rule])
    )
    assert values(result) == [("short",)] * 2


def test_rules_agree_with_quality_labels(spark, sample_dir):
    labelled_df = queries.rule_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rate = F.avg(F.col("kept").cast("int")).alias("kept")
    rates_by_label = dict(
        values(labelled_df.where("NOT base_failed").groupBy("quality").agg(pass_rate))
    )
    assert rates_by_label[0] < 0.05 and rates_by_label[1] > 0.99


def test_trigram_hash_collisions_do_not_affect_metrics(spark, monkeypatch):
    monkeypatch.setattr(text_measures, "_PLACE_BITS", 61)
    texts = [" ".join(random.Random(n).choices("abcdef", k=4 * n)) for n in range(60)]
    metrics_df = measure_documents(make_documents_df(spark, list(enumerate(texts))))
    assert [row[1:-1] for row in values(metrics_df)] == list(map(measures, texts))
