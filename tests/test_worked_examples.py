"""Test features and metrics on small datasets against values calculated by hand from their definitions."""

from math import log, sqrt
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from claimsift.evaluation.ranking import compute_metrics_by_fold
from claimsift.features.matrix import build_feature_matrix
from claimsift.features.network import geographic_features
from claimsift.features.provider import peer_volume
from claimsift.preparation.imputation import Fills
from claimsift.queries import evaluation, profiling, timelines
from claimsift.queries.tables import history
from claimsift.schema import CLAIMS_SCHEMA
from claimsift.session import create_small_dataframe
from tests.support import collect_by_id

# Synthetic claims. Provider A bills 100, 200 and 600 across two patients; B bills 50 twice for one patient.
EXAMPLE_CLAIMS_SQL = """
    SELECT * FROM VALUES
        ('c1', 'A', 'u', '2024-03-02', 100, 10,   'D1', 'P1', 'X', 'CA', 1,  2, NULL, 0),
        ('c2', 'A', 'u', '2024-03-04', 200, 0,    'D1', 'P1', 'X', 'CA', 1,  1, 'B',  1),
        ('c3', 'A', 'v', '2024-03-29', 600, NULL, 'D2', 'P1', 'Y', 'TX', 0,  3, 'C',  1),
        ('c4', 'B', 'v', '2024-07-14', 50,  25,   'D1', 'P2', 'X', 'TX', 2,  1, 'A',  0),
        ('c5', 'B', 'v', '2024-07-14', 50,  5,    'D1', 'P3', 'X', 'TX', 1,  1, 'A',  0),
        ('c6', 'C', 'w', '2024-12-16', 0,   20,   'D3', 'P3', 'Y', 'TX', 19, 9, NULL, NULL)
    AS claims (claim_id, provider_id, patient_id, claim_date, claim_amount, deductible, diagnosis_code, procedure_code,
               specialty, state, service_days, num_procedures, referring_provider, is_fraud)
"""
# At a threshold of 0.5, c2 is a true positive, c3 is a false negative and c1 is a false positive.
EXAMPLE_SCORES = {"c1": 0.6, "c2": 0.9, "c3": 0.3, "c4": 0.1, "c5": 0.2, "c6": 0.5}

AMOUNTS = [100, 200, 600, 50, 50, 0]
DAYS = [1, 1, 0, 2, 1, 19]
PAIRS = [2, 2, 1, 2, 2, 1]
PROVIDER_A_STDDEV = sqrt(70_000)


def expand_provider_values(a, b, c):
    return [a, a, a, b, b, c]


def z_scores(values):
    return [(value - mean(values)) / stdev(values) for value in values]


def assert_rows(df, *expected):
    """Assert that the rows of ``df``, sorted by all columns, approximately equal ``expected``."""
    assert [tuple(row) for row in df.sort(df.columns).collect()] == [
        pytest.approx(row) for row in expected
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    raw_df = spark.sql(EXAMPLE_CLAIMS_SQL)
    typed_cols = (
        F.expr(field.name if field.name in raw_df.columns else "NULL").cast(
            field.dataType
        )
        for field in CLAIMS_SCHEMA
    )
    raw_df.select(*typed_cols).toDF(*CLAIMS_SCHEMA.names).write.parquet(
        f"{path}/claims.parquet"
    )
    scores_df = create_small_dataframe(
        spark, EXAMPLE_SCORES.items(), "claim_id string, score double"
    )
    score_log_df = scores_df.selectExpr(
        "*", "'m' AS model_name", "TIMESTAMP_NTZ '2025-01-01' AS scored_at"
    )
    score_log_df.write.parquet(f"{path}/model_scores.parquet")
    return str(path)


@pytest.fixture(scope="module")
def matrix(spark, folder):
    return (
        build_feature_matrix(history(spark, folder)).toPandas().sort_values("claim_id")
    )


@pytest.mark.parametrize(
    "feature, expected",
    {
        "prov_unique_patients": expand_provider_values(2, 1, 1),
        "prov_avg_claims_per_patient": expand_provider_values(1.5, 2, 1),
        "prov_max_claims_per_patient": expand_provider_values(2, 2, 1),
        "prov_std_claims_per_patient": expand_provider_values(sqrt(0.5), 0, 0),
        "prov_diagnosis_diversity": expand_provider_values(2, 1, 1),
        "prov_procedure_diversity": expand_provider_values(1, 2, 1),
        "specialty_mean_amount": [100, 100, 300, 100, 100, 300],
        "prov_specialty_deviation": [0, 1, 1, -0.5, -0.5, -1],
        "prov_amount_range": expand_provider_values(500, 0, 0),
        "prov_cv_amount": expand_provider_values(PROVIDER_A_STDDEV / 300, 0, 0),
        "prov_amount_vs_global": expand_provider_values(0.8, -0.7, -1),
        "claim_amount_zscore": z_scores(AMOUNTS),
        "claim_amount_log": [log(101), log(201), log(601), log(51), log(51), 0],
        "claim_is_high_value": [0, 0, 1, 0, 0, 0],
        "claim_deductible_ratio": [0.1, 0, 0, 0.5, 0.1, 20],
        "diag_proc_frequency": [2, 2, 1, 1, 1, 1],
        "diag_proc_rarity": [2 / 3, 2 / 3, 5 / 6, 5 / 6, 5 / 6, 5 / 6],
        "diagnosis_frequency": [4, 4, 1, 4, 4, 1],
        "procedure_frequency": [3, 3, 3, 1, 2, 2],
        "diag_proc_mismatch_score": [2 / 3 / log(5) / log(4)] * 2
        + [
            5 / 6 / log(2) / log(4),
            5 / 6 / log(5) / log(2),
            5 / 6 / log(5) / log(3),
            5 / 6 / log(2) / log(3),
        ],
        "service_duration_zscore": z_scores(DAYS),
        "service_duration_anomaly": [0, 0, 0, 0, 0, 1],
        "procedures_per_day": [2, 1, 3, 0.5, 1, 9 / 19],
        "high_procedure_count": [0, 0, 0, 0, 0, 1],
        "day_of_week": [5, 0, 4, 6, 6, 0],
        "is_weekend": [1, 0, 0, 1, 1, 0],
        "month": [3, 3, 3, 7, 7, 12],
        "quarter": [1, 1, 1, 3, 3, 4],
        "day_of_month": [2, 4, 29, 14, 14, 16],
        "is_month_start": [1, 0, 0, 0, 0, 0],
        "is_month_end": [0, 0, 1, 0, 0, 0],
        "net_pair_frequency": PAIRS,
        "net_pair_zscore": [(visits - 1.5) * sqrt(3) for visits in PAIRS],
        "net_referral_chain_depth": expand_provider_values(2, 1, 0),
        "has_referral": [0, 1, 1, 1, 1, 0],
        "net_state_provider_density": [1, 1, 3, 3, 3, 3],
        "net_provider_state_count": expand_provider_values(2, 1, 1),
        "net_multi_state_flag": expand_provider_values(1, 0, 0),
        "ix_prov_mean_amount_x_prov_claim_count": expand_provider_values(900, 100, 0),
        "ix_prov_mean_amount_div_prov_claim_count": expand_provider_values(100, 25, 0),
        "ix_claim_amount_zscore_x_net_pair_frequency": [
            z * n for z, n in zip(z_scores(AMOUNTS), PAIRS)
        ],
        "claim_amount_sq": [10_000, 40_000, 360_000, 2500, 2500, 0],
        "claim_amount_sqrt": [amount**0.5 for amount in AMOUNTS],
        "claim_amount_cubert": [amount ** (1 / 3) for amount in AMOUNTS],
        "ix_claims_per_patient": expand_provider_values(1.5, 2, 1),
        "ix_amount_skewness_proxy": expand_provider_values(
            100 / PROVIDER_A_STDDEV, 0, 0
        ),
    }.items(),
)
def test_features(matrix, feature, expected):
    assert list(matrix[feature]) == pytest.approx(expected)


def test_mean_and_constant_imputation(spark, folder):
    claims_df = history(spark, folder)
    imputed_row = (
        Fills.fit(claims_df, "mean", "missing")
        .apply(claims_df)
        .where("claim_id = 'c3'")
        .first()
    )
    assert (imputed_row.deductible, imputed_row.claim_type, imputed_row.copay) == (
        12,
        "MISSING",
        None,
    )


def test_peer_volume_geographic_and_point_in_time_features(spark, folder):
    claims_df = history(spark, folder)
    schema = "provider_id string, specialty string, patient_id string"
    visits_df = create_small_dataframe(
        spark, ["AXu", "AXv", "AXw", "BXu", "CXu", "CXu"], schema
    )
    assert collect_by_id(peer_volume(visits_df), "relative_volume", "provider_id") == {
        "A": 3,
        "B": 0.5,
        "C": 0.5,
    }
    expected_scores = {"c1": 1 / 6, "c2": 1 / 6, "c3": 1 / 3, "c4": 0, "c5": 0, "c6": 0}
    assert collect_by_id(
        geographic_features(claims_df).apply(claims_df), "geographic_outlier_score"
    ) == pytest.approx(expected_scores)
    as_of_df = timelines.provider_features_as_of(spark, folder).where(
        "prior_claim_count > 0"
    )
    assert_rows(as_of_df, ("c2", 1, 100, 100, 1, 0), ("c3", 2, 150, 200, 1, 0))


def test_weekly_claim_counts_and_acceleration(spark, folder):
    weekly_df = timelines.provider_claim_frequency(spark, folder).where(
        "grain = 'week'"
    )
    assert_rows(
        weekly_df.selectExpr(
            "provider_id", "string(period_start)", "claim_count", "acceleration"
        ),
        ("A", "2024-02-26", 1, 1),
        ("A", "2024-03-04", 1, 0),
        ("A", "2024-03-25", 1, 1),
        ("B", "2024-07-08", 2, 2),
        ("C", "2024-12-16", 1, 1),
    )


def test_class_balance_and_missing_value_reports(spark, folder):
    legitimate = (0, 3, 0.6, 200 / 3, 50, sqrt(2500 / 3), 50, 100)
    fraud = (1, 2, 0.4, 400, 400, sqrt(80_000), 200, 600)
    assert_rows(profiling.class_balance_amounts(spark, folder), legitimate, fraud)
    missing_df = profiling.missing_report(spark, folder).where("missing_count < 6")
    assert_rows(
        missing_df,
        ("deductible", 1, 16.67, 10),
        ("is_fraud", 1, 16.67, 11),
        ("referring_provider", 2, 33.33, 9),
    )


def test_fraud_rates(spark, folder):
    specialties = ("specialty", "X", 4, 0.25, 2), ("specialty", "Y", 1, 1, 1)
    states = ("state", "CA", 2, 0.5, 1), ("state", "TX", 3, 1 / 3, 2)
    assert_rows(profiling.fraud_rate_by_category(spark, folder), *specialties, *states)
    days = [
        ("day_of_week", *stats)
        for stats in [(0, 1, 1), (4, 1, 1), (5, 1, 0), (6, 2, 0)]
    ]
    assert_rows(
        profiling.fraud_rate_by_calendar(spark, folder),
        *days,
        ("month", 3, 3, 2 / 3),
        ("month", 7, 2, 0),
    )


def test_provider_risk(spark, folder):
    unflagged_providers = ("B", 2, 50, 0, 1, False), ("C", 1, 0, None, 1, False)
    assert_rows(
        profiling.provider_risk_profile(spark, folder),
        ("A", 3, 300, 2 / 3, 2, True),
        *unflagged_providers,
    )
    assert_rows(
        profiling.high_risk_providers(spark, folder).select("provider_id"), ("A",)
    )


def test_score_summary_and_classification_metrics(spark, folder):
    summary = (
        "m",
        6,
        3,
        0.5,
        2.6 / 6,
        0.4,
        0.9,
        2,
        2,
        1,
        1,
        1 / 3,
        1 / 3,
        1 / 6,
        1 / 6,
    )
    assert_rows(evaluation.score_summary(spark, folder), summary)
    cells = (
        ("m", 0, 0, 2, 2 / 3),
        ("m", 0, 1, 1, 1 / 3),
        ("m", 1, 0, 1, 0.5),
        ("m", 1, 1, 1, 0.5),
    )
    assert_rows(evaluation.confusion_matrix(spark, folder), *cells)
    assert_rows(
        evaluation.class_report(spark, folder),
        ("m", "Fraud", 0.5, 0.5, 0.5, 2),
        ("m", "Legitimate", 2 / 3, 2 / 3, 2 / 3, 3),
        ("m", "accuracy", None, None, 0.6, 5),
        ("m", "macro avg", 7 / 12, 7 / 12, 7 / 12, 5),
        ("m", "weighted avg", 0.6, 0.6, 0.6, 5),
    )


def test_precision_recall_curve_and_monthly_metrics(spark, folder):
    points = [(0, None, 1, 0), (1, 0.9, 1, 0.5), (2, 0.6, 0.5, 0.5)]
    points += [(3, 0.3, 2 / 3, 1), (4, 0.2, 0.5, 1), (5, 0.1, 0.4, 1)]
    assert_rows(
        evaluation.precision_recall_curve(spark, folder),
        *(("m", *point, 0.4) for point in points),
    )
    monthly_df = evaluation.monthly_model_metrics(spark, folder).withColumn(
        "claim_month", F.month("claim_month")
    )
    assert_rows(
        monthly_df,
        ("m", 3, 3, 2, 2, 0.5, 0.5, 0.5, 5 / 6),
        ("m", 7, 2, 0, 0, 0, 0, None, None),
    )


def test_metrics_for_two_folds(spark):
    scored_rows = [
        ("m", "a", 1, 0.9),
        ("m", "b", 1, 0.3),
        ("m", "c", 0, 0.4),
        ("m", "d", 0, 0.4),
    ]
    schema = "model_name string, claim_id string, is_fraud int, score double"
    fold_metrics_df = compute_metrics_by_fold(
        create_small_dataframe(spark, scored_rows, schema), folds=2
    )
    result_df = fold_metrics_df.select(
        "auc_roc", "auc_pr", "f1", "mean_auc_pr", "std_auc_roc"
    )
    assert_rows(result_df, (0, 0.5, 0, 0.75, sqrt(0.5)), (1, 1, 1, 0.75, sqrt(0.5)))
