"""Test the quality classifier on held-out rows and the rules against a pure Python reference."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from logtally.llm.boosting import fit_boosted_trees
from logtally.llm.quality_classifier import (
    MODEL_FILE,
    fit_quality_model,
    load_quality_model,
    quality_score,
    save_quality_model,
    extract_text_features,
)
from logtally.llm.quality_rules import (
    BASE,
    STANDARD,
    STRICT,
    Policy,
    ablate_rules,
    compare_policies,
    filter_by_policy,
    evaluate_rules,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_boosted_trees_learn_xor():
    features = np.random.default_rng(1).random((4000, 3))
    targets = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(float)
    probabilities = fit_boosted_trees(features[:3000], targets[:3000]).probabilities(
        features[3000:]
    )
    assert np.mean((probabilities > 0.5) == targets[3000:]) > 0.97


def test_classifier_handles_edge_case_labels_and_documents(spark):
    rows = [
        (n, generate_text(n) if n % 2 else generate_text(n).upper())
        for n in range(100, 300)
    ]
    labels = [(n, n % 2) for n in range(100, 250)] * 2 + [
        (None, 1),
        (260, None),
        (4, 1),
        (999, 0),
    ]
    corpus_df = documents(spark, rows + make_edge_case_documents())
    model = fit_quality_model(
        corpus_df, table(spark, labels, LABELS_SCHEMA), training_rows=100
    )
    scores = collect_sorted_rows(corpus_df.select("doc_id", quality_score(model)))
    assert len(scores) == corpus_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    scores_by_id = dict(scores)
    assert all((scores_by_id[n] > 0.5) == n % 2 for n in range(250, 300))
    assert scores_by_id[0] == scores_by_id[1]


def test_score_defaults_to_one_half_without_training_data(spark):
    model = fit_quality_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(
        documents(spark, [(1, "text")]).select(quality_score(model))
    ) == [(0.5,)]
    assert documents(spark, []).select(quality_score(model)).collect() == []


def test_saved_model_round_trips_and_rejects_overwrite_and_feature_mismatch(
    spark, folder
):
    texts = [generate_text(n) if n % 2 else generate_text(n).upper() for n in range(40)]
    features = np.array([extract_text_features(text.encode()) for text in texts])
    model = fit_boosted_trees(features, np.arange(40.0) % 2)
    save_quality_model(model, folder)
    corpus_df = documents(spark, [*enumerate(texts, 100), *make_edge_case_documents()])
    reloaded_scores_df = corpus_df.select(
        "doc_id", quality_score(load_quality_model(folder))
    )
    assert_same_rows(
        reloaded_scores_df, corpus_df.select("doc_id", quality_score(model))
    )
    with pytest.raises(FileExistsError):
        save_quality_model(model, folder)
    mismatched_folder = folder / "other"
    mismatched_folder.write_text(
        MODEL_FILE, folder.read_text(MODEL_FILE).replace("digits", "vowels")
    )
    with pytest.raises(ValueError, match="other statistics"):
        load_quality_model(mismatched_folder)


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_without_shuffle_or_python_udfs(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "ab ", "A", "\n", "\r\n", "\x0b", "#", "é "]
    random_rows = [
        (n, "".join(rng.choices(fragments, k=n % 60))) for n in range(100, 400)
    ]
    rows = make_edge_case_documents() + random_rows + [(50, "a a a"), (51, "a a a a")]
    rule_results_df = evaluate_rules(documents(spark, rows))
    metrics_df = rule_results_df.select(*rule_results_df.columns[:6])
    assert_same_rows(
        metrics_df,
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )
    assert not any(
        operator in get_executed_plan(rule_results_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_policies_and_ablations_match_hand_computed_results(spark):
    texts = [
        generate_text(1, 50),
        generate_text(2, 49),
        generate_text(3, 60) * 2,
        generate_text(4, 100).upper(),
        generate_text(5, 10).upper(),
        generate_text(6, 80) + "#" * 20,
        None,
    ]
    corpus_df = documents(spark, enumerate(texts))
    rule_results_df = evaluate_rules(corpus_df)
    expected = [("base-1", 3, 231), ("standard-1", 2, 131), ("strict-1", 1, 50)]
    assert_same_rows(
        compare_policies(rule_results_df, [BASE, STANDARD, STRICT]), expected
    )
    assert [
        row for row in collect_sorted_rows(ablate_rules(rule_results_df)) if row[1]
    ] == [
        ("mostly_capitals", 2, 1, 100),
        ("repeated_phrases", 1, 1, 120),
        ("too_few_words", 3, 2, 49),
    ]
    assert_same_rows(filter_by_policy(corpus_df), corpus_df.filter("doc_id IN (0, 5)"))


def test_handles_empty_table_and_rejects_unknown_rules(spark):
    assert filter_by_policy(documents(spark, [])).isEmpty()
    assert ablate_rules(evaluate_rules(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="unknown rules"):
        Policy("draft", ("no_such_rule",))
