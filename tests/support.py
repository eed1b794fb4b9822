"""Shared test helpers."""

import io
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimsift.operators.slices import LARGE_GROUP_SETTING
from claimsift.sources.scratch import scratch_path

TABLES = (
    "claims",
    "new_claims",
    "claim_feed",
    "claim_csv_lines",
    "model_scores",
    "network_periods",
)

# Force the large-data code paths on small tables: disable automatic broadcast joins and split every large group.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    LARGE_GROUP_SETTING: "2",
}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                # Use a table rather than a view: Parquet statistics ignore NaN, so filter pushdown would give wrong results.
                connection.sql(
                    f"CREATE TABLE {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match in any order, with 1e-9 absolute and relative tolerance for doubles."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    double_columns = [
        name for name, dtype in _get_column_types(actual).items() if dtype == "double"
    ]
    sort_columns = [
        name for name in actual.column_names if name not in double_columns
    ] + double_columns
    actual, expected = _sort_table(actual, sort_columns), _sort_table(
        expected, sort_columns
    )
    for name in sort_columns:
        if name in double_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], name


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_shuffle_columns(df: DataFrame) -> list[list[str]]:
    """Return the input columns of each shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return [
        re.findall(r"(\w+)#", line)
        for line in re.findall(r"\) Exchange\s+Input (.*)", output.getvalue())
    ]


def list_scratch_tables(spark: SparkSession) -> list[str]:
    """Return the names of the tables in the current scratch scope."""
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
    return sorted(path.name.partition("-")[2] for path in scratch_dir.iterdir())


def collect_by_id(df: DataFrame, column: str, key: str = "claim_id") -> dict:
    return dict(df.select(key, column).collect())


def find_connected_components(edges: Iterable[Iterable]) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labels) - n_positives)
    )


def average_precision(labels: pd.Series, scores: pd.Series) -> float:
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            f"list<{field.type.value_type}>"
            if pa.types.is_list(field.type)
            else str(field.type)
        )
        for field in table.schema
    }


def _sort_table(table: pa.Table, sort_columns: list[str]) -> pa.Table:
    return table.sort_by(
        [
            (name, "ascending")
            for name in sort_columns
            if not pa.types.is_list(table[name].type)
        ]
    )
