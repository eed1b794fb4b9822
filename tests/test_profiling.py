import numpy as np
import pytest

from claimsift.plans.explore import PROFILE_TABLES, explore
from claimsift.profiling import correlations, distributions
from claimsift.session import create_small_dataframe
from claimsift.sources.sinks import write_table
from tests.support import collect_by_id


def amounts(spark, legitimate_amounts, fraud_amounts):
    values = (
        [(0, value) for value in legitimate_amounts]
        + [(1, value) for value in fraud_amounts]
        + [(None, 1e9)]
    )
    rows = [(f"c{index}", *entry) for index, entry in enumerate(values)]
    return create_small_dataframe(
        spark, rows, "claim_id string, is_fraud int, claim_amount double"
    )


def test_histograms_match_numpy_for_bin_edges_and_constant_values(spark):
    edge_values = [step / 10 for step in range(51)]
    constant_values = [7.0, 7.0]
    histograms_df = (
        distributions.amount_histograms(amounts(spark, edge_values, constant_values))
        .where("measure = 'amount'")
        .toPandas()
    )
    for label, values in enumerate([edge_values, constant_values]):
        bins_df = histograms_df[histograms_df.is_fraud == label].sort_values("bin_no")
        density, edges = np.histogram(values, bins=50, density=True)
        np.testing.assert_allclose(bins_df.density, density)
        np.testing.assert_allclose(bins_df.upper_edge, edges[1:])


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    (box,) = distributions.boxes(
        amounts(spark, [1.0, 1.0, 1.0, 100.0], [None])
    ).collect()
    assert box == (0, "claim_amount", 1, 1, 25.75, 1, 25.75, 0, 1)


def test_correlation_is_null_for_constant_and_all_null_columns(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "int(id > 700) AS is_fraud",
        "-id AS falling",
        "0.1D AS constant",
        "double(NULL) AS blank",
    )
    ranked = sorted(
        correlations.strongest_correlations(df).collect(),
        key=lambda row: row.feature_rank,
    )
    assert ranked == [
        ("falling", pytest.approx(-0.79, abs=0.01), 1),
        ("blank", None, 2),
        ("constant", None, 3),
    ]
    diagonal_df = correlations.pairwise_correlations(df).where("column_a = column_b")
    assert collect_by_id(diagonal_df, "correlation", "column_a") == {
        "is_fraud": 1,
        "falling": 1,
        "constant": None,
        "blank": None,
    }


def test_explore_writes_all_profile_tables_for_empty_input(spark, claims, tmp_path):
    write_table(claims.limit(0), f"{tmp_path}/claims.parquet")
    summary_df = explore(spark, f"{tmp_path}/claims.parquet", f"{tmp_path}/profile")
    assert summary_df.collect() == [(0, 22, 0, 0, None, 0, 0, 0, None, None)]
    assert {path.stem for path in (tmp_path / "profile").iterdir()} == set(
        PROFILE_TABLES
    )
