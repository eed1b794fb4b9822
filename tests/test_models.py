import json
import math
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from claimsift.models.stacking import MetaLearner
from claimsift.queries.models import fit_meta_learner
from claimsift.queries.tables import read_labelled_scores
from claimsift.sources.sinks import write_table

SMALL_MODEL_SETTINGS = {"trees": 3, "max_depth": 3}


def collect_vectors(df):
    return np.stack(df.toPandas().vector)


def test_meta_learner_converges_to_l2_regularised_optimum(spark, data_dir):
    coefficients = dict(fit_meta_learner(spark, data_dir).collect())
    score_log = read_labelled_scores(spark, data_dir).toPandas()
    scores = score_log.pivot(
        index=["claim_id", "is_fraud"], columns="model_name", values="score"
    ).dropna()
    inputs = np.column_stack([np.ones(len(scores)), scores])
    labels = scores.reset_index().is_fraud.to_numpy()
    penalty = np.diag([0.0, 1, 1, 1])
    optimum = np.zeros(4)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-inputs @ optimum))
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + penalty
        optimum -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - labels) + penalty @ optimum
        )
    assert [coefficients[term] for term in ["(intercept)", *scores]] == pytest.approx(
        optimum, abs=1e-6
    )
    assert (
        MetaLearner.fit_logged(
            read_labelled_scores(spark, data_dir).where("is_fraud = 0")
        )
        is None
    )
