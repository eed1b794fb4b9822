import re
from collections import Counter

import numpy as np
import pytest

from claimsift.llm.additive_model import AdditiveModel
from claimsift.llm.decision_list import learn_rules
from claimsift.llm.frames import sample_labelled_documents
from claimsift.llm.quality_classifier import QualityClassifier
from claimsift.llm.quality_rules import (
    REPORTED_COUNTS,
    drop_rejected,
    learn_quality_rules,
    with_quality_result,
)
from claimsift.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_documents_df,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import collect_by_id, get_physical_plan


def generate_noisy_text(doc_id):
    """Generate text with deliberate noise: uppercase for IDs ending in 0, inserted symbols for IDs ending in 1."""
    text = generate_text(doc_id, 60 + doc_id % 37)
    return {0: text.upper(), 1: text.replace(" ", " ## ")}.get(doc_id % 10, text)


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(
        spark,
        [(doc_id, generate_noisy_text(doc_id)) for doc_id in range(400)]
        + EDGE_CASE_DOCS,
    )


@pytest.fixture(scope="module")
def labels(spark):
    invalid_labels = [(None, 1), (300, None), (301, 7), (302, 0), (302, 1), (5000, 0)]
    valid_labels = [(doc_id, int(doc_id % 10 > 1)) for doc_id in range(300)]
    return create_small_dataframe(
        spark, valid_labels * 2 + invalid_labels, "doc_id long, quality int"
    )


def brute_force_quality_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_quality_statistics_match_brute_force(spark):
    half_repeated_text = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        "a a a a",
        "a b c\na b c\r\n \n \na b c\n<#>",
        generate_text(3, 49),
        generate_text(3, 50),
    ]
    texts += [
        half_repeated_text,
        half_repeated_text.replace(generate_text(2, 1), "", 1),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCS]
    result_df = with_quality_result(create_documents_df(spark, rows), [])
    actual = result_df.select("doc_id", *REPORTED_COUNTS, "base_failed").collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_quality_counts(*row) for row in rows
    )
    assert result_df.filter(
        "kept = base_failed"
    ).isEmpty() and "Exchange" not in get_physical_plan(result_df)


def test_learned_rules_reject_unseen_low_quality_documents_with_reason(docs, labels):
    rules = learn_quality_rules(docs, labels)
    held_out_df = docs.filter("doc_id BETWEEN 303 AND 399")
    reasons = collect_by_id(
        with_quality_result(held_out_df, rules), "rejected_by", "doc_id"
    )
    assert {doc_id % 10 for doc_id in reasons if reasons[doc_id]} == {0, 1} and len(
        rules
    ) == 2
    assert reasons[310] == "capital_share > 0.5" and reasons[311] in map(str, rules)
    accepted_df = drop_rejected(held_out_df, rules)
    assert sorted(collect_by_id(accepted_df, "text", "doc_id")) == [
        doc_id for doc_id in range(303, 400) if doc_id % 10 > 1
    ]
    assert_extra_columns_preserved(accepted_df)
    assert_no_python_udfs(accepted_df)


def test_learns_conjunctions_from_noisy_labels_and_no_rules_from_pure_noise():
    rng = np.random.default_rng(1)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.05))
    assert (
        np.any([rule.fires(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99
    assert sum(len(rule.conditions) for rule in rules) <= 6
    assert learn_rules(features, rng.random(6000) < 0.1) == []


def test_training_sample_is_bounded_and_skips_invalid_labels(docs, labels):
    assert sample_labelled_documents(docs, labels, "quality", 40).count() == 40
    assert sorted(
        collect_by_id(
            sample_labelled_documents(docs, labels, "quality", 1000), "label", "doc_id"
        )
    ) == list(range(300))


def test_pairwise_terms_capture_interactions_missed_by_main_effects():
    features = np.random.default_rng(2).normal(size=(6000, 5))
    targets = features[:, 1] * features[:, 3] > 0
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:4000], targets[:4000], n_pairs)
        for n_pairs in (0, 1)
    )
    accuracies = [
        ((model.log_odds(features[4000:]) > 0) == targets[4000:]).mean()
        for model in (main_effects_model, pairwise_model)
    ]
    assert (
        accuracies[0] < 0.6
        and accuracies[1] > 0.95
        and pairwise_model.terms[-1].features == (1, 3)
    )


def test_classifier_scores_every_row_identically_after_save_and_load(
    spark, docs, labels, tmp_path
):
    classifier = QualityClassifier.fit(docs, labels)
    classifier.save(spark, f"{tmp_path}/model.json")
    scored_df = QualityClassifier.load(spark, f"{tmp_path}/model.json").score(docs)
    scores = scored_df.select("doc_id", "score").collect()
    assert scores == classifier.score(docs).select("doc_id", "score").collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score >= 0.5) == (doc_id % 10 > 1)
        for doc_id, score in scores
        if doc_id in range(303, 400)
    )
    assert classifier.lookup_tables(spark).count() == sum(
        term.table.size for term in classifier.model.terms
    )
    assert_extra_columns_preserved(scored_df)


def test_rejects_nothing_with_empty_or_single_class_labels(docs, labels):
    no_label_classifier = QualityClassifier.fit(docs, labels.limit(0))
    assert set(
        collect_by_id(no_label_classifier.score(docs), "score", "doc_id").values()
    ) == {0.5}
    assert no_label_classifier.score(docs.limit(0)).collect() == []
    assert (
        QualityClassifier.fit(docs, labels.filter("quality = 1"))
        .score(docs)
        .filter("score < 0.5")
        .isEmpty()
    )
    assert (
        learn_quality_rules(docs.limit(0), labels)
        == learn_quality_rules(docs, labels.filter("quality = 1"))
        == []
    )
