"""Tests for the shuffle and disk cost of features when no per-key table can be broadcast."""

import re

import pytest

from claimsift.features.matrix import build_feature_matrix
from claimsift.operators.look_back import TrailingWindowSpec, with_trailing_measures
from claimsift.operators.lookup import Lookup, attach
from claimsift.operators.sizes import TASK_ROWS_SETTING
from claimsift.queries.tables import history
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    configured,
    get_physical_plan,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TRAILING_FEATURES = TrailingWindowSpec(
    "provider_id", gap="gap", counts={"week": 7}, means={"few": 3}
)


def test_large_provider_and_patient_lookups_do_not_reshuffle_claims(spark, claims):
    claims = claims.select(
        "claim_id", "provider_id", "patient_id", "claim_date", "claim_amount"
    )
    with configured(spark, NO_BROADCAST_SETTINGS):
        plan = get_physical_plan(build_feature_matrix(claims))
    shuffle_keys = [
        re.findall(r"(\w+)#", line) for line in plan.splitlines() if "Exchange" in line
    ]
    # Expect one shuffle per timeline, plus one for the provider table.
    assert sorted(shuffle_keys) == [["_key_0"], ["patient_id"], ["provider_id"]]


@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookups_in_sliced_timeline_match_plain_joins(spark, lopsided_dir, nulls_match):
    claims_df = history(spark, lopsided_dir).select(
        "claim_id", "provider_id", "patient_id", "claim_date", "claim_amount"
    )
    lookups = [
        Lookup(
            join_keys,
            claims_df.groupBy(*join_keys)
            .count()
            .withColumnRenamed("count", f"by_{join_keys[-1]}"),
            nulls_match,
        )
        for join_keys in (["provider_id"], ["provider_id", "patient_id"])
    ]
    expected = attach(
        with_trailing_measures(claims_df, TRAILING_FEATURES), *lookups
    ).toArrow()
    with configured(spark, LARGE_DATA_SETTINGS):
        actual_df = with_trailing_measures(
            claims_df, TRAILING_FEATURES, lookups=lookups
        )
        assert (
            "Exchange"
            not in get_physical_plan(actual_df)
            .partition("REPARTITION_BY")[0]
            .rpartition("\n")[0]
        )
        assert_same_rows(actual_df, expected)


def test_timeline_partitions_scale_with_row_count(spark, claims):
    with configured(spark, {TASK_ROWS_SETTING: str(claims.count() // 20)}):
        assert (
            with_trailing_measures(claims, TRAILING_FEATURES).rdd.getNumPartitions()
            >= 20
        )
