"""Running totals, row numbers and rank selection over groups of any size.

Each slice of a group is a separate window partition. Offsets from preceding slices come from a table of
per-slice totals, which covers only the groups that were split. That table has at most two rows per
boundary, or about ``2 * MAX_SLICES`` rows in total, and is broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.operators.slices import SLICE, Slices

Measures = Mapping[str, Column | str]


def with_running_aggregates(
    df: DataFrame,
    slices: Slices,
    *,
    sums: Measures | None = None,
    maxima: Measures | None = None,
    totals: Measures | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` that include the current row, and per-group ``totals``.

    Nulls are ignored, and an empty sum is 0. If any group was split, ``df`` is evaluated twice.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    sliced_df = slices.assign(df)
    running_window = slices.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slices.window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_aggs_df = sliced_df.withColumns(
        {
            name: _or_zero(F.sum(value).over(running_window))
            for name, value in sums.items()
        }
        | {name: F.max(value).over(running_window) for name, value in maxima.items()}
        | {
            name: _or_zero(F.sum(value).over(full_window))
            for name, value in totals.items()
        }
    )
    if not slices.any_cut:
        return partial_aggs_df.drop(SLICE)

    with_offsets_df = _with_slice_offsets(
        partial_aggs_df, slices, _carry(sliced_df, slices, sums, maxima, totals)
    )
    return with_offsets_df.withColumns(
        {name: F.expr(f"{name} + coalesce(_carry.{name}, 0)") for name in sums}
        | {name: F.expr(f"greatest({name}, _carry.{name})") for name in maxima}
        | {name: F.expr(f"coalesce(_carry.{name}, {name})") for name in totals}
    ).drop(SLICE, "_carry")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``df`` is evaluated several times, so it should be cheap to compute."""
    return with_running_aggregates(
        df, Slices.find(df, keys, order), sums={output_col: F.lit(1)}
    )


def rows_at_ranks(
    df: DataFrame, slices: Slices, ranks: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return the rows at the given 0-based ranks within each group, without a full sort.

    ``ranks`` are SQL expressions over the keys and ``group_size``. Each row spans ``weight`` ranks,
    starting at its ``first_rank``. Slices that contain none of the ranks are counted but not shuffled.
    """

    def contains_any_rank(start: str, length: str) -> str:
        return " OR ".join(
            f"({rank}) - ({start}) BETWEEN 0 AND {length} - 1" for rank in ranks
        )

    sliced_df = slices.assign(df).withColumn("_weight", F.expr(weight))
    running_window = slices.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slices.window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_rank = F.sum("_weight").over(running_window) - F.col("_weight")
    group_size = F.sum("_weight").over(full_window)
    if slices.any_cut:
        offsets_df = _carry(
            sliced_df,
            slices,
            {"before": "_weight"},
            {},
            {"total": "_weight"},
            own={"size": "_weight"},
        )
        sliced_df = (
            _with_slice_offsets(sliced_df, slices, offsets_df)
            .withColumn("group_size", F.col("_carry.total"))
            .filter(
                f"_carry IS NULL OR {contains_any_rank('coalesce(_carry.before, 0)', '_carry.size')}"
            )
        )
        first_rank += _or_zero(F.col("_carry.before"))
        group_size = F.coalesce("group_size", group_size)
    ranked_df = sliced_df.withColumns(
        {"first_rank": first_rank, "group_size": group_size}
    )
    return ranked_df.filter(contains_any_rank("first_rank", "_weight")).drop(
        SLICE, "_weight", "_carry"
    )


def _carry(
    sliced_df: DataFrame,
    slices: Slices,
    sums: Measures,
    maxima: Measures,
    totals: Measures,
    own: Measures | None = None,
) -> DataFrame:
    """For each slice of a split group, compute sums and maxima of preceding slices, group totals and its ``own`` sums."""
    own = own or {}
    slice_aggs_df = (
        sliced_df.filter(slices.is_cut())
        .groupBy(*slices.keys, SLICE)
        .agg(
            *(
                F.sum(value).alias(name)
                for name, value in {**sums, **totals, **own}.items()
            ),
            *(F.max(value).alias(name) for name, value in maxima.items()),
        )
    )
    # Without keys, these few rows form one partition. A constant key avoids Spark's unpartitioned window warning.
    group_window = Window.partitionBy(*(slices.keys or [F.col(SLICE) >= 0])).orderBy(
        SLICE
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(F.max(name).over(preceding_window).alias(name) for name in maxima),
        *(F.sum(name).over(full_window).alias(name) for name in totals),
        *own,
    )
    return slice_aggs_df.select(_slice_id(slices), offsets.alias("_carry"))


def _with_slice_offsets(
    sliced_df: DataFrame, slices: Slices, offsets_df: DataFrame
) -> DataFrame:
    return (
        sliced_df.select("*", _slice_id(slices))
        .join(F.broadcast(offsets_df), "_slice_id", "left")
        .drop("_slice_id")
    )


def _slice_id(slices: Slices) -> Column:
    """Build a null-safe join key. Null is a valid group key, and null struct fields compare equal in a join."""
    return F.struct(*slices.keys, SLICE).alias("_slice_id")


def _or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
