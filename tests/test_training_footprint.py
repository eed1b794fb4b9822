"""Test scratch directory usage and cleanup during training."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from claimsift.features.temporal import PATIENT_MEASURES
from claimsift.models.stacking import MetaLearner
from claimsift.queries.models import train_and_save_stack
from claimsift.sources.scratch import scratch_scope
from tests.support import list_scratch_tables


def test_meta_learner_cleans_up_training_scores(spark, few_claims):
    with scratch_scope(spark):
        assert (
            MetaLearner.fit(
                few_claims, {"amount": F.col("claim_amount") / 1000}
            ).weights["amount"]
            > 0
        )
        assert list_scratch_tables(spark) == []


def test_stack_training_leaves_only_models_in_scratch(spark, few_claims, tmp_path):
    few_claims.write.parquet(f"{tmp_path}/claims.parquet")
    with scratch_scope(spark):
        train_and_save_stack(spark, str(tmp_path), {"trees": 1}, 2, None)
        assert list_scratch_tables(spark) == ["models"]
