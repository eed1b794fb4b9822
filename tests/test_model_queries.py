"""The ready-made model queries: their defaults, and their results with a few small trees."""

import inspect
import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from claimsift.queries import models, streams
from tests.support import roc_auc

QUERIES = [
    models.retrain_and_promote,
    models.tune_and_train_stack,
    streams.stream_score_claims,
    models.model_save_reload,
    models.compare_rebalancing,
    models.score_new_claims,
    models.score_explanations,
    models.temporal_backtest,
    models.train_and_evaluate,
    models.tune_hyperparameters,
    models.compare_models,
    models.train_boosted_sampled,
    models.train_boosted_deep,
    models.train_boosted_balanced,
    models.out_of_fold_scores,
    models.feature_importance,
    models.validation_curve,
]
DEFAULT_OPTIONS = {
    "settings": None,
    "folds": 5,
    "max_trials": 100,
    "max_seconds": 3600,
    "tree_range": (100, 1000),
    "output": None,
}
FAST_OPTIONS = {
    "settings": {"trees": 8, "max_depth": 3, "learning_rate": 0.3},
    "folds": 2,
    "max_trials": 2,
    "tree_range": (6, 9),
}


def get_query_options(query):
    return dict(list(inspect.signature(query).parameters.items())[2:])


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("queries")


@pytest.fixture(scope="module")
def run(spark, data_dir, output):
    def small(query):
        given = FAST_OPTIONS | {"output": f"{output}/{query.__name__}"}
        return query(
            spark,
            data_dir,
            **{name: given[name] for name in get_query_options(query) if name in given},
        ).toPandas()

    return small


@pytest.fixture(scope="module")
def result(run):
    """They run side by side, as each needs few cores."""
    with ThreadPoolExecutor(4) as pool:
        outcomes = {query.__name__: pool.submit(run, query) for query in QUERIES}
    return lambda name: outcomes[name].result()


@pytest.fixture(scope="module")
def labelled(data_dir):
    return pd.read_parquet(f"{data_dir}/claims.parquet").dropna(subset="is_fraud")


def test_the_backtest_scores_the_latest_fifth(result, labelled):
    rows = result("temporal_backtest")
    latest = labelled.sort_values(["claim_date", "claim_id"]).claim_id[
        len(labelled) * 4 // 5 :
    ]
    assert (
        sorted(rows.claim_id) == sorted(latest)
        and roc_auc(rows.is_fraud, rows.fraud_probability) > 0.7
    )


def test_every_labelled_claim_gets_three_out_of_fold_scores(result, labelled):
    rows = result("out_of_fold_scores")
    areas = {
        roc_auc(rows.is_fraud, rows[column])
        for column in ("p_sampled", "p_deep", "p_balanced")
    }
    assert (
        sorted(rows.claim_id) == sorted(labelled.claim_id)
        and len(areas) == 3
        and min(areas) > 0.7
    )


@pytest.mark.parametrize("name", ["compare_models", "compare_rebalancing"])
def test_comparisons_have_four_informative_rows(result, name):
    assert len(result(name)) == 4 and result(name).auc_roc.min() > 0.65


def test_each_model_lists_twenty_features(result):
    rows = result("feature_importance")
    assert len(rows) == 60 and "provider_id_target_enc" in set(rows.feature)


@pytest.mark.parametrize(
    "name, column, size",
    [
        ("validation_curve", "validation_auc_pr", (8, 4)),
        ("tune_hyperparameters", "mean_score", (2, 9)),
    ],
)
def test_the_best_row_is_marked(result, name, column, size):
    rows = result(name)
    assert rows.shape == size and list(rows[rows.is_best][column]) == [
        rows[column].max()
    ]


def test_reloaded_models_agree_and_the_stack_is_linear_in_log_odds(result):
    rows = result("model_save_reload")
    np.testing.assert_allclose(
        rows.probability_before, rows.probability_after, rtol=0, atol=1e-9
    )
    wide = rows.pivot(
        index="claim_id", columns="model_name", values="probability_after"
    )
    stack = wide.pop("stack")
    _, (residual,), *_ = np.linalg.lstsq(
        wide.assign(constant=1), np.log(stack / (1 - stack))
    )
    assert residual < 1e-12


@pytest.mark.parametrize(
    "name, source",
    [("score_new_claims", "new_claims"), ("stream_score_claims", "claim_feed")],
)
def test_risky_providers_score_higher(result, data_dir, labelled, name, source):
    claims = pd.read_parquet(f"{data_dir}/{source}.parquet").drop_duplicates()
    rows = result(name).merge(claims)
    assert (
        sorted(rows.claim_id) == sorted(set(claims.claim_id))
        and rows.fraud_probability.between(0, 1).all()
    )
    risky = rows.provider_id.map(labelled.groupby("provider_id").is_fraud.mean()) > 0.1
    assert rows.fraud_probability[risky].mean() > rows.fraud_probability[~risky].mean()


def test_explanations_add_up(result, data_dir):
    per_claim = result("score_explanations").groupby("claim_id")
    log_odds = per_claim.contribution.sum() + per_claim.base_log_odds.first()
    np.testing.assert_allclose(
        1 / (1 + np.exp(-log_odds)), per_claim.fraud_probability.first()
    )
    assert (
        len(log_odds)
        == pd.read_parquet(f"{data_dir}/new_claims.parquet").claim_id.nunique()
    )
