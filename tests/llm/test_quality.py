from collections import Counter

import numpy as np
from pyspark.sql.functions import expr

from tablegate.llm import quality, queries
from tablegate.llm.decision_list import DecisionList, Threshold, learn_decision_list
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    with_conflicting_columns,
    documents,
    random_text,
    words,
)
from tests.support import assert_same_rows, create_df, records

BASE = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_quality_metrics(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [" ".join(doc_words[n : n + 8]) for n in range(len(doc_words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(doc_words) < 20 or 100 * len(repeated_positions) > 30 * len(doc_words),
    )


def test_job_metrics_match_reference(spark, usual_dir):
    result_df = queries.document_quality(spark, usual_dir)
    expected = [
        (r["doc_id"], *reference_quality_metrics(r["text"]))
        for r in records(usual_dir, "documents")
    ]
    assert_same_rows(result_df.select("doc_id", *BASE), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_learned_rules_outperform_baseline_on_held_out_labels(spark, usual_dir):
    docs_df, labels_df = (
        queries.read_table(spark, usual_dir, name) for name in ("documents", "labels")
    )
    rules = quality.learn_quality_rules(docs_df, labels_df.filter("doc_id % 3 != 0"))
    held_out_df = quality.classify_quality(docs_df, rules).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    rules_accuracy, baseline_accuracy = held_out_df.selectExpr(
        "avg(int(kept = (quality = 1)))", "avg(int(base_failed = (quality = 0)))"
    ).first()
    assert rules_accuracy >= 0.93 and rules_accuracy > baseline_accuracy


def test_sequential_covering_recovers_conjunctions_and_prunes_noise(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6_000))))
    is_bad = (features["a"] > 0.9) | (features["b"] <= 0.3) & (features["c"] > 0.6)
    model = learn_decision_list(features, ~is_bad ^ (rng.random(6_000) < 0.03))
    assert len(model.rules) <= 4 and max(map(len, model.rules)) <= 4

    held_out_df = create_df(
        spark, rng.random((2_000, 4)), "a double, b double, c double, d double"
    )
    is_correct = model.verdict() != expr("a > 0.9 OR b <= 0.3 AND c > 0.6")
    assert held_out_df.filter(is_correct).count() >= 1_960


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        ((Threshold("a", True, 5.0),), (Threshold("a", True, 1e-05),)), False
    )
    df = create_df(spark, [(0.0,), (2.0,), (9.0,)], "a double")
    expected = [(None, False), ("a > 1e-05", True), ("a > 5.0", True)]
    assert_same_rows(df.select(rules.first_match(), rules.verdict()), expected)


def test_constant_features_or_labels_produce_no_rules():
    assert learn_decision_list({"a": np.ones(50)}, np.arange(50) < 25) == DecisionList(
        (), True
    )
    assert learn_decision_list(
        {"a": np.arange(9.0)}, np.zeros(9, bool)
    ) == DecisionList((), False)


def test_handles_edge_case_rows_and_labels(spark):
    exactly_30_percent = f"{random_text(9, 1)} {random_text(42, 2)} {random_text(9, 1)}"
    rows = [
        *EDGE_CASE_DOCS,
        (20, "a <b>\n\na <b>\n \n \na <b> \r\na <b>"),
        (21, exactly_30_percent),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    labels_df = create_df(
        spark, [(1, 0), (12, 1), (12, 1), (None, 0), (4, None), (99, 0)], LABELS_SCHEMA
    )
    result_df = quality.classify_quality(
        docs_df,
        quality.learn_quality_rules(docs_df, with_conflicting_columns(labels_df)),
    )
    assert_columns_preserved(result_df, "n_words", "rule", "kept")
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert_same_rows(
        result_df.select("doc_id", *BASE, "kept"), [(*r, not r[-1]) for r in expected]
    )


def test_handles_empty_tables(spark):
    rules = quality.learn_quality_rules(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert rules == DecisionList((), True)
    assert quality.classify_quality(documents(spark, []), rules).collect() == []
