from fractions import Fraction

import numpy as np
import pytest

from claimsift.preparation import rebalancing
from claimsift.preparation.rebalancing import (
    class_weight,
    oversample,
    oversample_claims,
)
from claimsift.queries import sampling
from claimsift.schema import NUMERIC_INPUTS, labelled
from claimsift.session import create_small_dataframe
from tests.support import assert_same_rows, collect_by_id

COLUMNS = list(NUMERIC_INPUTS)


@pytest.fixture(scope="module")
def known(claims):
    pdf = labelled(claims).toPandas().set_index("claim_id").sort_index()
    return pdf[COLUMNS].fillna(pdf[COLUMNS].median()).assign(is_fraud=pdf.is_fraud)


def distances_from(claim_id, candidates, labelled_pdf):
    return np.sqrt(
        (
            (candidates.drop(claim_id)[COLUMNS] - labelled_pdf.loc[claim_id, COLUMNS])
            ** 2
        ).sum(axis=1)
    )


def validate_synthetic_rows(oversampled_df, labelled_pdf):
    """Validate the oversampled output and return its synthetic rows.

    The added ``excess`` column is the distance from the source claim to its chosen neighbour,
    divided by the distance to its exact fifth-nearest fraud neighbour.
    """
    pdf = oversampled_df.toPandas()
    original = pdf[pdf.sample_no == 0].set_index("claim_id").sort_index()
    synthetic = pdf[pdf.sample_no > 0]
    np.testing.assert_allclose(original[labelled_pdf.columns], labelled_pdf)
    assert original.neighbor_id.isna().all() and original.step.isna().all()

    fraud_pdf = labelled_pdf[labelled_pdf.is_fraud == 1]
    start, end = (
        fraud_pdf.loc[synthetic[id_col], COLUMNS].to_numpy()
        for id_col in ("claim_id", "neighbor_id")
    )
    np.testing.assert_allclose(
        synthetic[COLUMNS], start + synthetic[["step"]].to_numpy() * (end - start)
    )
    assert (synthetic.is_fraud == 1).all() and synthetic.step.between(
        0, 1, inclusive="left"
    ).all()
    assert synthetic.step.mean() == pytest.approx(0.5, abs=0.06)
    for _, sample_numbers in synthetic.groupby("claim_id").sample_no:
        assert sorted(sample_numbers) == list(range(1, len(sample_numbers) + 1))

    distances = {
        claim_id: distances_from(claim_id, fraud_pdf, labelled_pdf)
        for claim_id in fraud_pdf.index
    }
    pairs = zip(synthetic.claim_id, synthetic.neighbor_id)
    return synthetic.assign(
        excess=[
            distances[src][dst] / distances[src].nsmallest(5).max()
            for src, dst in pairs
        ]
    )


def expected_synthetic_count(labelled_pdf):
    return 3 * (labelled_pdf.is_fraud == 0).sum() // 10 - labelled_pdf.is_fraud.sum()


def test_smote_reaches_target_count_using_exact_neighbours(spark, data_dir, known):
    synthetic = validate_synthetic_rows(
        sampling.smote_oversample(spark, data_dir), known
    )
    assert len(synthetic) == expected_synthetic_count(known)
    assert synthetic.excess.max() <= 1
    assert synthetic.claim_id.nunique() > 0.9 * known.is_fraud.sum()


def test_approximate_smote_neighbours_are_within_distance_tolerance(
    spark, data_dir, known
):
    synthetic = validate_synthetic_rows(
        sampling.smote_oversample_approx(spark, data_dir), known
    )
    assert len(synthetic) == expected_synthetic_count(known)
    assert synthetic.excess.max() <= 2 and (synthetic.excess <= 1).mean() >= 0.8


def test_adasyn_oversamples_in_proportion_to_legitimate_neighbours(
    spark, data_dir, known
):
    synthetic = validate_synthetic_rows(
        sampling.adasyn_oversample(spark, data_dir), known
    )
    majority_counts = {
        claim_id: int(
            (
                known.is_fraud[
                    distances_from(claim_id, known, known).nsmallest(5).index
                ]
                == 0
            ).sum()
        )
        for claim_id in known.index[known.is_fraud == 1]
    }
    scale = Fraction(
        int(expected_synthetic_count(known)), sum(majority_counts.values())
    )
    assert dict(synthetic.claim_id.value_counts()) == {
        claim_id: round(n * scale) for claim_id, n in majority_counts.items() if n
    }
    assert synthetic.excess.max() <= 1


def test_oversampling_is_independent_of_partitioning_and_block_size(
    claims, monkeypatch
):
    expected = oversample_claims(claims).toArrow()
    monkeypatch.setattr(rebalancing, "SAMPLES_PER_BLOCK", 2)
    assert_same_rows(oversample_claims(claims.repartition(5)), expected)


@pytest.mark.parametrize(
    "method, legitimate, fraud, complaint",
    [
        ("smote", 100, 5, "more than 5 fraud"),
        ("smote", 20, 6, "nothing to add"),
        ("adasyn", 100, 6, "legitimate neighbour"),
        ("copy", 100, 6, "oversampling method"),
    ],
)
def test_oversample_rejects_invalid_inputs(spark, method, legitimate, fraud, complaint):
    labels = [0] * legitimate + [1] * fraud
    rows = [
        (f"c{index}", label, [index + 1000.0 * label])
        for index, label in enumerate(labels)
    ]
    with pytest.raises(ValueError, match=complaint):
        oversample(
            create_small_dataframe(
                spark, rows, "claim_id string, is_fraud int, vector array<double>"
            ),
            method,
        )


@pytest.mark.parametrize(
    "sizes, weighting, expected",
    [
        ((7, 2), "positive", (1, 3)),
        ((2, 7), "positive", (1, 1)),
        ((2, 7), "balanced", (3.5, 1)),
        ((7, 2), 10, (1, 10)),
    ],
)
def test_class_weights(few_claims, sizes, weighting, expected):
    assert collect_by_id(
        few_claims, class_weight(dict(enumerate(sizes)), weighting), "is_fraud"
    ) == dict(enumerate(expected))
