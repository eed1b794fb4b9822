import csv

import pytest
from pyspark.sql import functions as F

from claimsift.evaluation import predictions, ranking
from claimsift.evaluation.estimates import estimate_auc
from claimsift.queries.tables import table
from claimsift.session import create_small_dataframe
from tests.support import collect_by_id, configured

SCORES = {
    "mixed": [
        (0.9, 1),
        (0.8, 0),
        (0.8, 1),
        (0.5, 1),
        (0.5, 0),
        (0.2, 0),
        (0.15, 1),
        (0.0, 0),
    ],
    "no fraud": [(0.1, 0), (0.3, 0)],
    "only fraud": [(1.0, 1)],
}


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (name, f"c{index}", *entry)
        for name, entries in SCORES.items()
        for index, entry in enumerate(entries)
    ]
    return create_small_dataframe(
        spark, rows, "model_name string, claim_id string, score double, is_fraud int"
    )


@pytest.fixture(scope="module")
def points(scored):
    return ranking.compute_operating_points(scored)


def test_metrics_with_ties_and_missing_classes(points):
    metrics_col = F.array("accuracy", "precision", "recall", "auc_roc", "auc_pr")
    actual = collect_by_id(ranking.compute_metrics(points), metrics_col, "model_name")
    assert actual["mixed"] == pytest.approx(
        [0.625, 0.6, 0.75, 0.6875, 0.709524], abs=1e-6
    )
    assert actual["no fraud"] == [1, 0, 0, None, None]
    assert actual["only fraud"] == [1, 1, 1, None, 1]


def test_roc_curve_rate_is_null_for_missing_class(points):
    roc_df = (
        ranking.compute_roc_curve(points)
        .filter("model_name = 'no fraud'")
        .drop("model_name")
    )
    assert sorted(roc_df.collect()) == [
        (0, None, 0, None),
        (1, 0.3, 0.5, None),
        (2, 0.1, 1, None),
    ]


def test_best_precision_threshold_requires_positive_labels(points):
    best = sorted(ranking.find_best_precision_threshold(points).collect())
    assert best == [("mixed", 0.15, 7, 4 / 7, 1), ("only fraud", 1, 1, 1, 1)]


def test_predictions_and_risk_bands_use_unrounded_score(spark):
    expected = {
        0.0: (0.0, 0, "low"),
        0.2: (0.2, 0, "low"),
        0.2000001: (0.2, 0, "medium"),
        0.4999999: (0.5, 0, "medium"),
        0.5: (0.5, 1, "medium"),
        0.8: (0.8, 1, "high"),
        1.0: (1.0, 1, "critical"),
    }
    score_log = [
        ("m", str(score), score)
        for score in [*expected, 0.5, None, float("nan"), -1.0, 99.0]
    ]
    valid_df = predictions.get_valid_scores(
        create_small_dataframe(
            spark, score_log, "model_name string, claim_id string, score double"
        )
    )
    actual = predictions.with_predictions(valid_df).collect()
    assert sorted((float(row.claim_id), row[2:]) for row in actual) == list(
        expected.items()
    )


@pytest.mark.parametrize("longest_short_list", ["1000", "0"])
def test_top_risk_predictions_keep_rank_when_claim_details_are_missing(
    spark, scored, few_claims, longest_short_list
):
    predictions_df = predictions.with_predictions(scored.filter("model_name = 'mixed'"))
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": longest_short_list}
    ):
        top_df = predictions.get_top_risk_predictions(
            predictions_df, few_claims.select("claim_id", "claim_amount"), count=2
        )
    assert sorted(top_df.select("risk_rank", "claim_id", "claim_amount").collect()) == [
        (1, "c0", None),
        (2, "c1", 100),
    ]


def test_auc_estimates_are_within_tolerance_even_when_scores_share_one_bin(spark):
    df = spark.range(30_000).selectExpr(
        "int(id % 10 = 0) AS is_fraud", "pmod(xxhash64(id), 1000000) / 1e6 AS noise"
    )
    signal = "(0.7 * noise + 0.3 * is_fraud)"
    stack_expr = f"stack(2, 'spread', {signal}, 'crowded', 0.6 + {signal} / 1e9) AS (model_name, score)"
    scored = df.selectExpr("is_fraud", stack_expr)
    exact_metrics = sorted(
        ranking.compute_metrics(ranking.compute_operating_points(scored)).collect()
    )
    for estimate, expected in zip(
        sorted(estimate_auc(scored).collect()), exact_metrics, strict=True
    ):
        assert (estimate.total_samples, estimate.total_fraud) == (30_000, 3_000)
        assert estimate.auc_roc == pytest.approx(expected.auc_roc, abs=0.002)
        assert estimate.auc_pr == pytest.approx(expected.auc_pr, abs=0.01)
