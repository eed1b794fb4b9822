"""Test which columns the timeline features shuffle, and that shuffle optimisations preserve results."""

import pytest

from claimsift.features.temporal import with_timelines
from claimsift.operators.lookup import Lookup, attach
from claimsift.queries.tables import history
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    configured,
    get_shuffle_columns,
)


def build_lookups(df):
    return [
        Lookup(
            keys, df.groupBy(*keys).count().withColumnRenamed("count", f"by_{keys[0]}")
        ).stored()
        for keys in (["state"], ["patient_id"], ["provider_id", "patient_id"])
    ]


def test_full_claim_rows_are_shuffled_once(spark, few_claims):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = get_shuffle_columns(
            with_timelines(few_claims, lookups=build_lookups(few_claims))
        )
    assert sum("approved_amount" in columns for columns in shuffles) == 1


def test_filtered_claim_features_match_full_history_features(spark, lopsided_dir):
    claims_df = history(spark, lopsided_dir)
    lookups = build_lookups(claims_df)
    expected = (
        attach(with_timelines(claims_df, [7]), *lookups)
        .filter("is_fraud = 0")
        .toArrow()
    )
    with configured(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(
            with_timelines(
                claims_df, [7], lookups=lookups, wanted="is_fraud = 0", staged=True
            ),
            expected,
        )


@pytest.mark.parametrize("shared_id", ["c1", None])
def test_duplicate_claim_ids_preserve_per_row_features(few_claims, shared_id):
    claims_df = few_claims.replace(
        {"c1": shared_id, "c3": shared_id}, subset="claim_id"
    )
    lookups = build_lookups(claims_df)
    assert_same_rows(
        with_timelines(claims_df, lookups=lookups),
        attach(with_timelines(claims_df), *lookups),
    )
