import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.operators import neighbours
from claimsift.operators.cells import search
from claimsift.operators.neighbours import nearest_neighbours
from claimsift.operators.sizes import WAVE_BYTES_SETTING
from claimsift.session import create_small_dataframe
from claimsift.sources.scratch import scratch_scope
from tests.support import collect_by_id, configured, list_scratch_tables


def squared_distances(queries, points):
    return sum(
        (queries[:, None, axis] - points[None, :, axis]) ** 2
        for axis in range(points.shape[1])
    )


def create_vectors_df(spark, vectors):
    rows = [(f"p{index:04d}", list(vector)) for index, vector in enumerate(vectors)]
    return create_small_dataframe(spark, rows, "claim_id string, vector array<double>")


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.integers(0, 2**32), st.integers(1, 6), st.integers(2, 40), st.integers(6, 900)
)
def test_search_matches_brute_force_on_grids_with_ties(
    seed, dimensions, grid_size, num_points
):
    rng = np.random.default_rng(seed)
    points, queries = (
        rng.integers(0, grid_size, (count, dimensions)) / 10
        for count in (num_points, 60)
    )
    _, indices = search(queries, points, 6, np.full(60, np.inf), slack=1.0)
    assert (
        indices == np.argsort(squared_distances(queries, points), kind="stable")[:, :6]
    ).all()


@pytest.mark.parametrize("sample_values", [1, 1_000_000])
def test_neighbours_are_exact_across_cells_with_duplicates_ties_and_outlier(
    spark, as_if_huge, monkeypatch, sample_values
):
    monkeypatch.setattr(neighbours, "MAX_SAMPLE_VALUES", sample_values)
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [rng.integers(0, 9, (400, 3)), np.full((200, 3), 4), [[1e6, 0, -1e6]]]
    ).astype(float)
    rng.shuffle(vectors)
    points_df = create_vectors_df(spark, vectors)
    actual = collect_by_id(
        nearest_neighbours(points_df, points_df, 5, cell_size=16), "neighbours.claim_id"
    )
    distances = squared_distances(vectors, vectors)
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances, kind="stable")[:, :5]
    assert actual == {
        f"p{index:04d}": [f"p{neighbour:04d}" for neighbour in row]
        for index, row in enumerate(nearest)
    }


def test_cell_size_is_bounded_with_minimal_sample(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_SAMPLE_VALUES", 1)
    vectors = np.random.default_rng(5).normal(size=(3000, 4))
    cells, assigned_df = neighbours.assign_cells(
        create_vectors_df(spark, vectors), copies=1, cell_size=40
    )
    cell_ids = assigned_df.toPandas().sort_values("claim_id")["_cell"]
    assert (
        cell_ids.value_counts().max() <= 120
        and (cell_ids == cells.locate(vectors)).all()
    )


def test_slack_bounds_neighbour_distance_ratio(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 8))
    points_df = create_vectors_df(spark, vectors)
    actual = collect_by_id(
        nearest_neighbours(points_df, points_df, 5, slack=2.0, cell_size=100),
        "neighbours.claim_id",
    )
    distances = np.sqrt(squared_distances(vectors, vectors))
    kth_distances = np.sort(distances)[:, 5]
    distance_ratios = np.array(
        [
            distances[int(query_id[1:]), int(neighbour_id[1:])]
            / kth_distances[int(query_id[1:])]
            for query_id in actual
            for neighbour_id in actual[query_id]
        ]
    )
    assert len(distance_ratios) == 5 * len(vectors)
    assert distance_ratios.max() <= 2
    assert (distance_ratios <= 1).mean() == pytest.approx(1, abs=0.15)


def test_batched_search_is_exact_and_cleans_up_intermediate_tables(spark):
    vectors = np.random.default_rng(7).normal(size=(300, 3))
    points_df = create_vectors_df(spark, vectors)
    batch_settings = {
        WAVE_BYTES_SETTING: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scratch_scope(spark), configured(spark, batch_settings):
        actual = collect_by_id(
            nearest_neighbours(
                points_df, points_df, 3, cell_size=32, fields=["claim_id"]
            ),
            "neighbours",
        )
        assert list_scratch_tables(spark) == ["neighbours"]
    nearest = np.argsort(squared_distances(vectors, vectors))[:, 1:4]
    assert actual == {
        f"p{index:04d}": [(f"p{neighbour:04d}",) for neighbour in row]
        for index, row in enumerate(nearest)
    }
