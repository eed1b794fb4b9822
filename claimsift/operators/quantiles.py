"""Exact quantiles that, unlike ``percentile``, avoid collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import number
from claimsift.operators.lookup import Lookup, attach
from claimsift.operators.reshape import column_name_at, stack_columns, with_null_row
from claimsift.operators.running import rows_at_ranks
from claimsift.operators.slices import Slices
from claimsift.session import shuffle_partitions
from claimsift.sources.scratch import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# A (value, count) row is much smaller than a claim row, so more of them fit in one task.
_VALUE_COUNTS_PER_CLAIM = 8


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_expr: str, levels: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with non-null values, with a column for each named quantile level.

    Quantile ``p`` of ``n`` sorted values is interpolated linearly at position ``p * (n - 1)``.
    ``df`` is scanned once, to compute value counts.
    """
    return _interpolate(_value_counts(df, keys, value_expr), keys, levels)


def column_quantiles(
    df: DataFrame, columns: Sequence[str], level: float
) -> dict[str, float | None]:
    """Return each column's exact quantile at ``level``, or ``None`` if it has no non-null values."""
    if not columns:
        return {}
    stacked_df = stack_columns(df, columns, "DOUBLE")
    quantile_by_index = dict(
        exact_quantiles(
            stacked_df, ["column_no"], "value", {"quantile": level}
        ).collect()
    )
    return {name: quantile_by_index.get(index) for index, name in enumerate(columns)}


def column_statistics(
    df: DataFrame, columns: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return one row per column with its count, mean, sample stddev, min, max and exact quantiles, in one scan."""
    counts_df = _value_counts(
        stack_columns(with_null_row(df, columns), columns, "DOUBLE"),
        ["column_no"],
        "value",
    )
    summary_df = counts_df.groupBy("column_no").agg(
        F.expr("sum(IF(_value IS NULL, 0, count)) AS value_count"),
        F.expr(
            "try_divide(sum(_value * count), sum(IF(_value IS NULL, 0, count))) AS mean"
        ),
        F.min("_value").alias("min_value"),
        F.max("_value").alias("max_value"),
    )
    sum_of_squares = "sum(IF(min_value = max_value, 0, count * pow(_value - mean, 2)))"
    moments_df = (
        attach(counts_df, Lookup(["column_no"], summary_df), spread_by="_value")
        .groupBy(*summary_df.columns)
        .agg(F.expr(f"sqrt(try_divide({sum_of_squares}, value_count - 1)) AS std"))
    )
    quantiles_df = _interpolate(counts_df, ["column_no"], levels)
    return moments_df.join(quantiles_df, "column_no", "left").select(
        column_name_at(columns).alias("column_name"),
        "value_count",
        "mean",
        "std",
        "min_value",
        *levels,
        "max_value",
    )


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per column and percentile, computed in one pass with a rank error of ``1 / accuracy``.

    A single task merges all partial sketches, so the input is coalesced to make their number scale with the cluster, not the data.
    """
    levels = [percentile / 100 for percentile in percentiles]
    sketches = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.percentile_approx(F.col(name).cast("double"), levels, accuracy).alias(
                "estimates"
            ),
        )
        for name in columns
    )
    return (
        df.coalesce(shuffle_partitions(df))
        .agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("position", "percentile")
        )
        .selectExpr(
            "column_name",
            "percentile",
            "value_count",
            "estimates[position] AS estimate",
        )
    )


def _value_counts(df: DataFrame, keys: Sequence[str], value_expr: str) -> DataFrame:
    return materialize(
        df.groupBy(*keys, F.expr(f"double({value_expr}) AS _value")).count(),
        "value_counts",
    )


def _interpolate(
    counts_df: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    ranks, quantiles = [], []
    for name, level in levels.items():
        position = f"{number(level)} * (group_size - 1)"
        ranks += [f"floor({position})", f"ceil({position})"]
        lower = f"max(IF(first_rank <= floor({position}), _value, NULL))"
        upper = f"max(IF(first_rank <= ceil({position}), _value, NULL))"
        fraction = f"max({position} - floor({position}))"
        quantiles.append(
            F.expr(f"{lower} + ({upper} - {lower}) * {fraction}").alias(name)
        )
    counts_df = counts_df.filter("_value IS NOT NULL")
    slices = Slices.find(
        counts_df, keys, ["_value"], rows_per_claim=_VALUE_COUNTS_PER_CLAIM
    )
    return (
        rows_at_ranks(counts_df, slices, ranks, weight="count")
        .groupBy(*keys)
        .agg(*quantiles)
    )
