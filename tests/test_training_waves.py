"""Test that shuffling a large training set in batches produces the same rows as a single shuffle."""

from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.features.temporal import iter_timeline_batches, with_timelines
from claimsift.operators.lookup import Lookup, attach
from claimsift.operators.sizes import is_narrow_plan
from claimsift.operators.slices import Census
from claimsift.operators.waves import Wave
from claimsift.queries.tables import history
from claimsift.sources.scratch import materialize
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, configured

TWO_WAVES = [Wave(0, 2), Wave(1, 2)]


def build_lookups(df):
    return [
        Lookup(
            keys,
            df.groupBy(*keys)
            .count()
            .withColumnRenamed("count", f"by_{'_'.join(keys)}"),
        ).stored()
        for keys in (
            ["state"],
            ["patient_id"],
            ["provider_id"],
            ["provider_id", "patient_id"],
        )
        if set(keys) <= set(df.columns)
    ]


def test_is_narrow_plan_requires_deterministic_shuffle_free_plan(claims):
    assert is_narrow_plan(
        claims.filter("claim_amount > 1").withColumn("twice", 2 * F.col("claim_amount"))
    )
    assert not is_narrow_plan(claims.withColumn("draw", F.rand()))
    assert not is_narrow_plan(claims.distinct())


def test_batching_splits_skewed_provider_and_preserves_features(spark, lopsided_dir):
    claims_df = history(spark, lopsided_dir)
    lookups = build_lookups(claims_df)
    expected = (
        attach(with_timelines(claims_df, [7]), *lookups)
        .filter("is_fraud = 0")
        .toArrow()
    )
    with configured(spark, LARGE_DATA_SETTINGS):
        batches = iter_timeline_batches(
            claims_df,
            [7],
            Census.of(claims_df).stored(),
            lookups,
            "is_fraud = 0",
            TWO_WAVES,
        )
        batches = list(map(materialize, batches))
    assert all(batch_df.filter("provider_id = 'LAB'").count() for batch_df in batches)
    assert_same_rows(reduce(DataFrame.union, batches), expected)


@pytest.mark.parametrize(
    "absent", [[], ["claim_date"], ["patient_id"], ["provider_id"]]
)
def test_batching_handles_duplicate_ids_and_missing_columns(few_claims, absent):
    claims_df = few_claims.replace(
        {"c3": "c1", "c5": None, "c6": None}, subset="claim_id"
    ).drop(*absent)
    lookups = build_lookups(claims_df)
    batches = iter_timeline_batches(
        claims_df, [7], Census.of(claims_df), lookups, "true", TWO_WAVES
    )
    assert_same_rows(
        reduce(DataFrame.union, batches),
        attach(with_timelines(claims_df, [7]), *lookups),
    )
