"""A k-nearest-neighbour join that uses spatial partitioning to compare only nearby claims.

The vector space is partitioned into cells of roughly equal row count, fitted on a bounded sample. Oversized
cells are subdivided, one task per cell. Each query first searches its home cell, which gives an upper bound
on the neighbour distance. It then searches only the other cells that intersect that radius, and the results
are merged. Query vectors are deduplicated, and candidates with identical vectors are capped at the number
that could be selected. For a large table, cells are searched in sequential batches (waves), and each wave's
shuffle files are released before the next starts.
"""

import itertools
import sys
from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import quoted
from claimsift.functions.randomness import uniform
from claimsift.operators.cells import NO_POINT, Cells, search
from claimsift.operators.lookup import Lookup, attach
from claimsift.operators.screening import split_by_bitmap
from claimsift.operators.sizes import fits_broadcast, wave_count
from claimsift.operators.slices import SLICE, Salts
from claimsift.schema import ID
from claimsift.session import shuffle_partitions
from claimsift.sources.scratch import materialize_and_release, materialize

CELLS_PER_SHUFFLE_PARTITION = 8
MIN_CELL_SIZE = 500
MAX_CELL_SIZE = 100_000
SAMPLES_PER_CELL = 16
MAX_SAMPLE_VALUES = 2_000_000
# Cells fitted on a sample vary in size. Any cell above this multiple of the target size is subdivided.
CELL_SIZE_TOLERANCE = 3

# Pickle this module by value so that executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_neighbours(
    queries_df: DataFrame,
    points_df: DataFrame,
    count: int,
    slack: float = 1.0,
    cell_size: int | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``neighbours`` column with each query's ``count`` nearest other points, as structs sorted by distance.

    Both inputs need a unique id and a ``vector`` of doubles. Distance is Euclidean, with ties broken by the
    smaller id. A ``slack`` of 1 gives exact results. A larger value searches fewer cells, and every neighbour
    is then within ``slack`` times the distance of the true ``count``-th nearest. Each struct holds all columns
    of ``points_df``, or only ``fields`` if given, which must include the id.
    """
    # A query may match itself, so fetch one extra neighbour and drop the self-match at the end.
    wanted, fields = count + 1, list(fields or points_df.columns)

    def run_search() -> DataFrame:
        cells, assigned_df = assign_cells(
            _limit_duplicate_vectors(points_df, wanted), wanted, cell_size
        )
        return _find_neighbours(
            queries_df.select("vector").distinct(),
            assigned_df,
            cells,
            wanted,
            slack,
            fields,
        )

    neighbours_df = materialize_and_release(
        points_df.sparkSession, run_search, "neighbours"
    )
    without_self = F.expr(
        f"slice(filter(neighbours, other -> other.{ID} != {ID}), 1, {count})"
    )
    return attach(queries_df, Lookup(["vector"], neighbours_df)).withColumn(
        "neighbours", without_self
    )


def _limit_duplicate_vectors(points_df: DataFrame, wanted: int) -> DataFrame:
    """Keep the first ``wanted`` points per vector, by id. For a large table, shuffle only rows with a frequent hash."""

    def limit_per_vector(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("vector").orderBy(ID))
        return materialize(
            df.withColumn("_copy", row_number)
            .where(f"_copy <= {wanted}")
            .drop("_copy"),
            "points",
        )

    if fits_broadcast(points_df):
        return limit_per_vector(points_df)
    hashed_df = points_df.withColumn("_hash", F.xxhash64("vector"))
    frequent_hashes_df = materialize(
        hashed_df.groupBy("_hash").count().where(f"count > {wanted}"), "copies"
    )
    if frequent_hashes_df.isEmpty():
        return points_df
    candidates_df, unmatched_df = split_by_bitmap(
        hashed_df, frequent_hashes_df, F.col("_hash")
    )
    return unmatched_df.unionByName(limit_per_vector(candidates_df)).drop("_hash")


def _find_neighbours(
    queries_df: DataFrame,
    points_df: DataFrame,
    cells: Cells,
    wanted: int,
    slack: float,
    fields: list[str],
) -> DataFrame:
    """Return the ``neighbours`` of each distinct ``vector`` in ``queries_df``."""
    id_type = points_df.schema[ID].dataType.simpleString()
    point_type = points_df.select(*map(quoted, fields)).schema.simpleString()
    result_schema = f"vector array<double>, found array<struct<distance: double, {ID}: {id_type}, point: {point_type}>>"
    spark = points_df.sparkSession
    num_waves = wave_count(points_df)
    assigned_df = queries_df.withColumn("_cell", _home_cell(cells))
    home_queries_df = (
        assigned_df
        if num_waves == 1
        else materialize_and_release(spark, lambda: assigned_df, "sites")
    )

    def run_in_waves(search_fn: Callable[[Column], DataFrame]) -> DataFrame:
        wave_filters = (
            F.pmod(F.xxhash64("_cell"), F.lit(num_waves)) == wave
            for wave in range(num_waves)
        )
        return reduce(
            DataFrame.union,
            [
                materialize_and_release(
                    spark, partial(search_fn, in_wave), "neighbours"
                )
                for in_wave in wave_filters
            ],
        )

    def search_home_cells(in_wave: Column) -> DataFrame:
        return _cogroup(
            home_queries_df.where(in_wave), points_df.where(in_wave), "_cell"
        ).applyInArrow(
            lambda cell_queries, cell_points: _search_home_cell(
                cell_queries, cell_points, cells, wanted, slack, fields
            ),
            f"{result_schema}, radius double, visits array<long>",
        )

    home_results_df = (
        run_in_waves(search_home_cells)
        if num_waves > 1
        else materialize(search_home_cells(F.lit(True)), "neighbours")
    )

    # Points are balanced across cells, but the queries probing them can be heavily skewed, so salt the cell key.
    probes_df = home_results_df.selectExpr(
        "vector", "radius", "explode(visits) AS _cell"
    )
    salts = Salts.find(probes_df, ["_cell"], spread_by="vector")

    def search_candidate_cells(in_wave: Column) -> DataFrame:
        cogrouped = _cogroup(
            salts.assign(probes_df.where(in_wave)),
            salts.repeat(points_df.where(in_wave)),
            "_cell",
            SLICE,
        )
        return cogrouped.applyInArrow(
            lambda cell_queries, cell_points: _search_candidate_cell(
                cell_queries, cell_points, wanted, slack, fields
            ),
            result_schema,
        ).where("size(found) > 0")

    return (
        home_results_df.select("vector", "found")
        .union(
            run_in_waves(search_candidate_cells)
            if num_waves > 1
            else search_candidate_cells(F.lit(True))
        )
        .groupBy("vector")
        .agg(
            F.expr(
                f"slice(sort_array(flatten(collect_list(found))), 1, {wanted}).point AS neighbours"
            )
        )
    )


def _cogroup(
    queries_df: DataFrame, points_df: DataFrame, *keys: str
) -> PandasCogroupedOps:
    """Cogroup with a fixed partition count, as AQE underestimates the search's cost per byte and must not coalesce."""
    left, right = (
        df.repartition(shuffle_partitions(df), *keys).groupBy(*keys)
        for df in (queries_df, points_df)
    )
    return left.cogroup(right)


def assign_cells(
    points_df: DataFrame, copies: int, cell_size: int | None = None
) -> tuple[Cells, DataFrame]:
    """Return size-bounded cells and the points with their ``_cell``. No vector may occur more than ``copies`` times."""
    num_points, dimensions = points_df.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    balanced_size = num_points // (
        CELLS_PER_SHUFFLE_PARTITION * shuffle_partitions(points_df)
    )
    cell_size = cell_size or min(MAX_CELL_SIZE, max(MIN_CELL_SIZE, balanced_size))
    split_threshold = CELL_SIZE_TOLERANCE * max(cell_size, copies, SAMPLES_PER_CELL)
    sample_fraction = min(1.0, SAMPLES_PER_CELL / cell_size)
    max_sample_rows = max(MAX_SAMPLE_VALUES // (dimensions or 1), 2 * SAMPLES_PER_CELL)
    sample = (
        points_df.select("vector")
        .sample(min(sample_fraction, max_sample_rows / max(num_points, 1)), seed=0)
        .toArrow()
    )
    cells = Cells.fit(_to_matrix(sample["vector"]), SAMPLES_PER_CELL)
    for attempt in itertools.count():
        assigned_df = materialize_and_release(
            points_df.sparkSession,
            partial(points_df.withColumn, "_cell", _home_cell(cells)),
            "points",
        )
        oversized_df = (
            assigned_df.groupBy("_cell").count().where(f"count > {split_threshold}")
        )
        if oversized_df.isEmpty():
            return cells, assigned_df
        is_sampled = uniform(attempt, "cells", ID) < F.least(
            F.lit(sample_fraction), max_sample_rows / F.col("count")
        )
        subtrees_df = (
            attach(assigned_df, Lookup(["_cell"], oversized_df), how="inner")
            .where(is_sampled)
            .groupBy("_cell")
            .applyInArrow(
                _split_cell,
                "cell long, axis array<long>, threshold array<double>, child array<long>",
            )
        )
        cells = cells.subdivided(
            {cell: Cells(*map(np.array, tree)) for cell, *tree in subtrees_df.collect()}
        )


def _split_cell(sample: pa.Table) -> pa.Table:
    subtree = Cells.fit(_to_matrix(sample["vector"]), SAMPLES_PER_CELL)
    return pa.table(
        {
            "cell": sample["_cell"][:1],
            **{name: [field] for name, field in subtree._asdict().items()},
        }
    )


def _home_cell(cells: Cells) -> Column:
    return F.arrow_udf(
        lambda vectors: pa.array(cells.locate(_to_matrix(vectors))), "long"
    )("vector")


def _search_home_cell(
    queries: pa.Table,
    points: pa.Table,
    cells: Cells,
    wanted: int,
    slack: float,
    fields: list[str],
) -> pa.Table:
    """Search the queries' home cell and list the other cells that could contain a closer point."""
    vectors = _to_matrix(queries["vector"])
    neighbours, radius = _search_cell(
        vectors, points, wanted, np.full(len(queries), np.inf), slack, fields
    )
    home_cells = cells.locate(vectors)
    candidate_cells = [[] for _ in range(len(queries))]
    for cell, query_indices in cells.near(vectors, radius / slack**2):
        for query_index in query_indices[home_cells[query_indices] != cell]:
            candidate_cells[query_index].append(cell)
    return pa.table(
        {
            "vector": queries["vector"],
            "found": neighbours,
            "radius": radius,
            "visits": pa.array(candidate_cells, pa.list_(pa.int64())),
        }
    )


def _search_candidate_cell(
    queries: pa.Table, points: pa.Table, wanted: int, slack: float, fields: list[str]
) -> pa.Table:
    vectors = _to_matrix(queries["vector"])
    radius = queries["radius"].to_numpy()
    neighbours, _ = _search_cell(
        vectors, points.drop_columns(SLICE), wanted, radius, slack, fields
    )
    return pa.table({"vector": queries["vector"], "found": neighbours})


def _search_cell(
    vectors: np.ndarray,
    points: pa.Table,
    wanted: int,
    distance_bound: np.ndarray,
    slack: float,
    fields: list[str],
) -> tuple[pa.Array, np.ndarray]:
    """Return each vector's nearest points in one cell, and the squared distance bound for further candidates."""
    points = points.drop_columns("_cell").sort_by(ID)
    distances, indices = search(
        vectors, _to_matrix(points["vector"]), wanted, distance_bound, slack
    )
    is_match = indices != NO_POINT
    matched_points = points.select(fields).take(indices[is_match])
    columns = [column.combine_chunks() for column in matched_points.columns]
    neighbours = pa.StructArray.from_arrays(
        [
            distances[is_match],
            matched_points[ID].combine_chunks(),
            pa.StructArray.from_arrays(columns, matched_points.column_names),
        ],
        ["distance", ID, "point"],
    )
    offsets = np.concatenate([[0], is_match.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, neighbours), distances[:, -1]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0))
