import random
from itertools import combinations

import pytest

from claimsift.features import activity, provider, rings, temporal
from claimsift.features.matrix import build_feature_matrix
from claimsift.operators.sizes import TASK_ROWS_SETTING
from claimsift.operators.slices import LARGE_GROUP_SETTING
from claimsift.queries import providers
from claimsift.queries.tables import history
from claimsift.session import create_small_dataframe
from tests.support import (
    assert_same_rows,
    collect_by_id,
    configured,
    get_physical_plan,
    find_connected_components,
)


@pytest.fixture(scope="module")
def matrix(few_claims):
    return (
        build_feature_matrix(few_claims).toPandas().set_index("claim_id").sort_index()
    )


@pytest.mark.parametrize(
    "feature, expected",
    {
        "prov_claim_count": [4, 4, 4, 4, 2, 2, 1, 0],
        "prov_median_amount": [250, 250, 250, 250, 9.995, 9.995, 50, 0],
        "prov_std_amount": [408.24829] * 4 + [14.135065] * 2 + [0, 0],
        "prov_approval_rate": [0.5] * 6 + [1, 0],
        "claim_amount_cents": [0, 0, 0, 0, 0, 98, 0, 0],
        "claim_is_round_number": [1, 1, 1, 1, 1, 0, 0, 0],
        "claim_denied": [0, 1, 0, 0, 1, 0, 0, 0],
        "claim_partial_denial": [0, 0, 1, 0, 0, 1, 0, 0],
        "is_near_holiday": [1, 1, 0, 0, 1, 0, 0, 1],
        "prov_claims_7d": [1, 2, 3, 2, 1, 1, 0, 0],
        "prov_amount_7d": [100, 150, 200, 400, 0, 9.995, 50, 0],
        "prov_days_since_last_claim": [0, 0, 6, 1, 0, 178, 0, 0],
        "prov_claim_velocity": [
            1 / 999,
            1 / 999,
            1 / 6,
            1,
            1 / 999,
            1 / 178,
            1 / 999,
            1 / 999,
        ],
        "net_patient_provider_count": [3, 3, 2, 1, 3, 2, 3, 1],
        "net_shared_patient_total": [3, 3, 3, 3, 3, 3, 2, 0],
        "ix_ratio_claim_amount_approved_amount": [1, 200, 2, 0, 0, 1.999, 1, 1],
    }.items(),
)
def test_feature_values_for_edge_case_claims(matrix, feature, expected):
    assert list(matrix[feature]) == pytest.approx(expected)


@pytest.mark.parametrize(
    "absent, kept, skipped",
    [
        (
            ["provider_id"],
            "patient_claims_7d",
            ["prov_claim_count", "specialty_mean_amount", "net_pair_frequency"],
        ),
        (
            ["patient_id", "approved_amount"],
            "prov_claims_7d",
            ["prov_unique_patients", "prov_approval_rate"],
        ),
        (
            ["claim_date", "state", "specialty"],
            "net_pair_zscore",
            ["month", "prov_amount_7d", "net_multi_state_flag"],
        ),
    ],
)
def test_skips_features_with_missing_input_columns(few_claims, absent, kept, skipped):
    features_df = build_feature_matrix(few_claims.drop(*absent))
    assert kept in features_df.columns and not set(skipped) & set(features_df.columns)
    assert len(features_df.collect()) == 8


def test_feature_matrix_requires_claim_amount(few_claims):
    with pytest.raises(ValueError, match="claim_amount"):
        build_feature_matrix(few_claims.drop("claim_amount"))


def test_timelines_support_alternate_date_column_and_custom_windows(few_claims):
    timelines_df = temporal.with_timelines(
        few_claims.withColumnRenamed("claim_date", "service_date"), windows=[2, 400]
    )
    assert collect_by_id(timelines_df, "prov_velocity_ratio")["c4"] == 2 / 4


def test_specialty_deviation_prunes_unused_columns(spark, data_dir):
    plan = get_physical_plan(providers.specialty_deviation(spark, data_dir))
    assert "provider_id" not in plan and "IsNotNull(specialty)" in plan


def test_constant_provider_amount_has_zero_stddev_across_partitions(spark):
    claims_df = spark.range(0, 4900, 1, 5).selectExpr(
        "id % 20 AS provider_id", "provider_id * 1.01D AS claim_amount"
    )
    for row in provider.billing_profile(claims_df).collect():
        assert (row.prov_std_amount, row.prov_mean_amount) == (
            0,
            row.prov_median_amount,
        )


def test_out_of_network_shares_handle_overlapping_open_ended_and_reversed_periods(
    spark, few_claims
):
    periods_df = spark.sql(
        """SELECT provider_id, date(first) AS start_date, date(last) AS end_date FROM VALUES
           ('A', NULL, '2023-01-01'), ('A', '2023-01-01', '2023-01-01'), ('A', '2023-01-09', '2023-01-06'),
           ('A', '2023-01-08', NULL), ('unknown', NULL, NULL) AS periods (provider_id, first, last)"""
    )
    assert sorted(provider.out_of_network_shares(few_claims, periods_df).collect()) == [
        ("A", 4, 1, 0.25),
        ("B", 2, 2, 1),
    ]


def test_approximate_provider_profile_is_within_tolerance(spark, lopsided_dir):
    claims_by_provider = history(spark, lopsided_dir).toPandas().groupby("provider_id")
    estimates = providers.provider_profile_approx(spark, lopsided_dir).collect()
    assert len(estimates) == len(claims_by_provider)
    for row in estimates:
        group = claims_by_provider.get_group(row.provider_id)
        assert row.prov_claim_count == group.claim_amount.count()
        assert row.prov_unique_patients == pytest.approx(
            group.patient_id.nunique(), rel=0.03
        )
        assert row.prov_diagnosis_diversity == pytest.approx(
            group.diagnosis_code.nunique(), rel=0.03
        )
        tail_counts = (group.claim_amount < row.prov_median_amount).sum(), (
            group.claim_amount > row.prov_median_amount
        ).sum()
        assert max(tail_counts) <= 0.51 * row.prov_claim_count + 1


@pytest.mark.parametrize("busy", [1, 6])
def test_high_degree_patient_handling_preserves_components_without_false_links(
    spark, busy
):
    rng = random.Random(5)

    def sample_patients(region):
        num_visits = rng.choice([2, 3, 6, 24])
        return {
            "everywhere",
            *(f"{region}u{int(rng.triangular(0, 24, 0))}" for _ in range(num_visits)),
        }

    patients_by_provider = {
        f"p{index:03d}": sample_patients(index % 7) for index in range(140)
    }
    for name, patients in list(patients_by_provider.items()):
        patients_by_provider[f"q{name}"] = patients | {
            f"{name}x{index}" for index in range(rng.randint(0, 12))
        }
    visits = [
        (name, patient)
        for name in patients_by_provider
        for patient in patients_by_provider[name]
    ] * 2 + [(None, "u1"), ("p001", None)]
    claims_df = create_small_dataframe(
        spark, visits, "provider_id string, patient_id string"
    )
    links = rings.find_provider_links(claims_df, busy=busy).collect()
    expected = {
        frozenset([provider_a, provider_b])
        for (provider_a, patients_a), (provider_b, patients_b) in combinations(
            patients_by_provider.items(), 2
        )
        if len(patients_a & patients_b)
        >= max(3, len(patients_a) / 4, len(patients_b) / 4)
    }
    assert set(map(frozenset, links)) <= expected and find_connected_components(
        links
    ) == find_connected_components(expected)
    assert len(set(find_connected_components(expected).values())) > 10


def test_providers_sharing_placeholder_patients_are_grouped_without_link_explosion(
    spark,
):
    id_exprs = "string(id DIV 3) AS provider_id", "string(id % 3) AS patient_id"
    claims_df = spark.range(9000).selectExpr(*id_exprs, "0 AS is_fraud")
    assert rings.find_provider_links(claims_df).count() < 6000
    assert rings.find_provider_groups(claims_df).groupBy(
        "group_id", "group_size"
    ).count().collect() == [("0", 3000, 3000)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_feature_matrix_scan_count_is_bounded(spark, claims, broadcast_limit):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            LARGE_GROUP_SETTING: "1000",
        },
    ):
        build_feature_matrix(claims.mapInArrow(count_rows, claims.schema)).write.format(
            "noop"
        ).mode("overwrite").save()
    assert rows_read.value <= 9 * claims.count()


def test_period_counts_partitions_scale_with_row_count(spark, claims):
    expected = activity.period_counts(claims).toArrow()
    with configured(spark, {TASK_ROWS_SETTING: str(claims.count() // 20)}):
        counts_df = activity.period_counts(claims)
        assert counts_df.rdd.getNumPartitions() >= 20
        assert_same_rows(counts_df, expected)
