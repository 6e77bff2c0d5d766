"""Test quality rules against brute-force counts, and classifier accuracy on held-out rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshet.llm import jobs
from freshet.llm.boosting import BoostingConfig, fit_boosted_trees
from freshet.llm.quality_classifier import STATISTICS, compute_document_statistics
from freshet.llm.quality_rules import (
    RULES,
    Policy,
    apply_policy,
    build_rule_mask,
    compute_rule_ablations,
    evaluate_rules,
)
from freshet.llm.tables import read_table
from freshet.runtime.session import create_small_df
from tests.building import collect_sorted
from tests.comparing import get_executed_plan
from tests.llm import brute_force
from tests.llm.corpus import documents, random_text, make_dirty_documents

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n \n",
    "a",
    "a a a",
    "a a a a",
    "x\r\nx\nx\n\n\n",
    "😀 <b>\u00a0é\x1f|",
]


def test_metrics_handle_edge_case_texts_and_dirty_rows(spark):
    rng = random.Random(1)
    fuzz_texts = (
        "".join(rng.choices("ab#  \n\x0c", k=rng.randrange(90))) for _ in range(300)
    )
    docs = make_dirty_documents(
        spark,
        dict(enumerate([*EDGE_CASE_TEXTS, *fuzz_texts, random_text(rng, 10**5, "ab")])),
    )
    expected = [
        (row.doc_id, *brute_force.base_measurements(row.text).values())
        for row in docs.collect()
    ]
    rule_results = apply_policy(evaluate_rules(docs))
    actual = collect_sorted(rule_results, "doc_id", *brute_force.base_measurements(""))
    assert sorted(actual, key=str) == sorted(expected, key=str)
    plan = get_executed_plan(rule_results.where("kept"))
    assert "Python" not in plan and "Exchange" not in plan


def test_each_rule_sets_its_own_bit(spark):
    rng = random.Random(2)
    clean_text = random_text(rng, 80, "abcdefgh")
    words = clean_text.split()
    failing = {
        "too_few_words": " ".join(words[:49]),
        "repeated_phrases": " ".join(words + words[:27]),
        "words_too_short": " ".join(chr(0x4E00 + n) for n in range(80)),
        "words_too_long": " ".join(word * 8 for word in words),
        "many_symbols": clean_text + "#" * 21,
        "repeated_lines": f"\n{'x' * 14}\n".join(words),
        "shouting": clean_text.upper(),
        "mostly_digits": " ".join(map(str, range(1000, 1080))),
        "broken_encoding": clean_text + "\ufffd" * 9,
    }
    borderline = [
        " ".join(words[:50]),
        " ".join(words[:60] + words[:20]),
        clean_text + "#" * 20,
    ]
    rule_results = evaluate_rules(
        documents(spark, dict(enumerate([*failing.values(), *borderline])))
    )
    assert list(failing) == list(RULES)
    masks = [
        failures for _, failures in collect_sorted(rule_results, "doc_id", "failures")
    ]
    assert masks == [*(build_rule_mask([rule]) for rule in failing), 0, 0, 0]


def test_policies_and_ablations_require_only_rule_results(spark):
    few_words = "too_few_words"
    uppercase = "shouting"
    digits = "mostly_digits"
    failed_rules = [
        [],
        [few_words],
        [few_words],
        [uppercase],
        [uppercase, digits],
        [few_words, uppercase, digits],
    ]
    rows = [(i, 10 * i, build_rule_mask(rules)) for i, rules in enumerate(failed_rules)]
    rule_results = create_small_df(
        spark, rows, "doc_id long, n_words long, failures long"
    )
    policy = Policy(7, strict=(few_words,), lenient=(uppercase, digits), tolerated=1)
    decisions = apply_policy(apply_policy(rule_results), policy)
    assert collect_sorted(decisions.where("kept"), "doc_id", "policy_version") == [
        (0, 7),
        (3, 7),
    ]
    assert collect_sorted(
        compute_rule_ablations(rule_results, [policy]).where("n_failing > 0")
    ) == [
        (7, digits, 2, 2, 1, 40),
        (7, uppercase, 3, 2, 1, 40),
        (7, few_words, 3, 2, 2, 30),
    ]


def test_handles_empty_input(spark):
    docs = documents(spark, {})
    labels = create_small_df(spark, [(1, 1)], "doc_id long, quality int")
    assert (
        evaluate_rules(docs).collect()
        == compute_rule_ablations(evaluate_rules(docs)).collect()
        == []
    )
    assert jobs.train_and_score_quality(docs, labels).collect() == []


def test_statistics_match_hand_computed_values(spark):
    (_, null_text_values), (_, values) = collect_sorted(
        compute_document_statistics(documents(spark, {0: None, 1: "A 1!\nA 1!\né"}))
    )
    assert set(null_text_values) == {0}
    actual = {
        name: value for name, value in zip(STATISTICS, values, strict=True) if value
    }
    char_ratio_names = (
        "upper_case",
        "digits",
        "spaces",
        "exclamations",
        "beyond_ascii",
    )
    assert actual == pytest.approx(
        {
            **dict.fromkeys(char_ratio_names, 1 / 6),
            **dict.fromkeys(("distinct_lines", "commonest_line"), 2 / 3),
            "log_bytes": np.log(13),
            "log_words": np.log(6),
            "word_length": 1.4,
            "short_words": 1,
            "plain_words": 0.6,
            "distinct_words": 0.6,
            "commonest_word": 0.4,
            "distinct_word_pairs": 0.75,
            "commonest_word_pair": 0.5,
            "words_per_line": 5 / 3,
        }
    )


def test_boosted_trees_learn_interaction_and_match_reference_traversal(spark):
    x = np.random.default_rng(3).normal(size=(3000, 4))
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] > -0.5)).astype(int)
    rows = zip(range(2500), x.tolist(), y.tolist())
    train_df = create_small_df(
        spark, rows, "key long, features array<double>, label int"
    )
    model = fit_boosted_trees(train_df, BoostingConfig(max_rows=2000))
    assert ((model.predict(x[2500:]) > 0.5) == y[2500:]).mean() > 0.97

    def traverse(tree, row):
        node, n_internal = 0, model.feature.shape[1]
        while node < n_internal:
            node = 2 * node + (
                1
                if row[model.feature[tree, node]] <= model.threshold[tree, node]
                else 2
            )
        return model.leaf_value[tree, node - n_internal]

    margins = np.array(
        [model.base + sum(traverse(tree, row) for tree in range(60)) for row in x[:50]]
    )
    np.testing.assert_allclose(model.predict(x[:50]), 1 / (1 + np.exp(-margins)))
    retrained_model = fit_boosted_trees(
        train_df.repartition(5), BoostingConfig(max_rows=2000)
    )
    np.testing.assert_array_equal(retrained_model.leaf_value, model.leaf_value)


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 1), (2, None), (None, 0), (3, 7), (99, 0)]]
)
def test_scores_edge_case_texts_with_empty_or_dirty_labels(spark, labels):
    docs = make_dirty_documents(
        spark, dict(enumerate([*EDGE_CASE_TEXTS, "long " * 500_000]))
    )
    labels = create_small_df(spark, labels, "doc_id long, quality int")
    scores = jobs.train_and_score_quality(docs, labels)
    assert collect_sorted(scores, "doc_id") == collect_sorted(docs, "doc_id")
    assert all(0.5 <= row.score < 1 and row.predicted == 1 for row in scores.collect())


def test_predicts_held_out_labels_without_leakage(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scores = jobs.quality_scores(spark, medium_dir)
    holdout = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (holdout["predicted"] == holdout["quality"]).groupby(
        holdout["quality"]
    ).mean().min() > 0.9

    flipped = F.when(F.col("held_out"), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    corrupted_labels = labels.join(scores, "doc_id").select(
        "doc_id", flipped.alias("quality")
    )
    new_scores = jobs.train_and_score_quality(docs, corrupted_labels)
    assert collect_sorted(new_scores, "doc_id", "score") == collect_sorted(
        scores, "doc_id", "score"
    )
