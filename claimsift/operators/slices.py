"""Skew handling that range-partitions oversized groups into task-sized slices.

Spark sends all rows of a window partition or join key to one task, and one laboratory can bill a
third of all claims. :class:`Slices` detects skewed groups from a bounded sample and assigns each row
a slice number, so that work can be partitioned by ``(key, slice)``. Other groups have a single slice.

The sample only determines the slice boundaries. Operators built on slices give the same result for any
boundaries, and a row's slice is a pure function of the row, so task retries are deterministic.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import quoted
from claimsift.session import shuffle_partitions
from claimsift.sources.scratch import materialize

SLICE = "_slice"

LARGE_GROUP_SETTING = "spark.claimsift.largeGroupRows"
DEFAULT_LARGE_GROUP_ROWS = 30_000
# Slices are hash-partitioned, so the load is balanced only if each partition receives many slices.
SLICES_PER_SHUFFLE_PARTITION = 16
# Together these cap the sample at about a million rows, regardless of table size.
MAX_SLICES = 25_000
SAMPLES_PER_SLICE = 40


@dataclass(frozen=True)
class Slices:
    """Range boundaries on ``order`` (ascending, nulls first) within the skewed groups of ``keys``."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    cuts: Sequence[dict] = ()
    cut_type: str = ""

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        rows_per_claim: int = 1,
    ) -> "Slices":
        """Split skewed groups into slices, each a fraction of the average shuffle partition size.

        ``order`` columns must be numeric or string. Tied rows share a slice, so ``order`` should end with an id
        unless it is already unique. Without keys, the whole table is treated as one skewed group.
        ``rows_per_claim`` is the number of rows equivalent in size to one claim, and scales the skew threshold.
        """
        return Census(df, df.count(), rows_per_claim).slices(keys, order)

    @property
    def any_cut(self) -> bool:
        return bool(self.cuts)

    def is_cut(self) -> Column:
        """Return a predicate for rows whose group was split."""
        if not self.any_cut:
            return F.lit(False)
        group_hashes = sorted({f"{boundary['group']}L" for boundary in self.cuts})
        return F.expr(f"{_group_hash(self.keys)} IN ({', '.join(group_hashes)})")

    def assign(
        self,
        df: DataFrame,
        output_col: str = SLICE,
        order: Sequence[Column | str] | None = None,
    ) -> DataFrame:
        """Add each row's slice number or, if ``order`` is given, the slice of its group that contains those values.

        Slice numbers increase with the sort order but need not start at 0. Each is the count of boundaries at or
        before the row, found by a binary search with one projection per step to stay within Spark's codegen.
        """
        df = df.withColumn(output_col, F.lit(0))
        if not self.any_cut:
            return df
        df = df.withColumn(
            "_place",
            F.when(self.is_cut(), F.struct(*_place(self.keys, order or self.order))),
        )
        for power in reversed(range(len(self.cuts).bit_length())):
            # Take the midpoint of each remaining search range, encoded as JSON to form a single literal.
            midpoints_json = json.dumps(self.cuts[2**power - 1 :: 2 ** (power + 1)])
            midpoint = F.get(
                F.from_json(F.lit(midpoints_json), f"array<{self.cut_type}>"),
                output_col,
            )
            df = df.withColumn(
                output_col,
                2 * F.col(output_col)
                + F.when(midpoint <= F.col("_place"), 1).otherwise(0),
            )
        # The explode blocks predicate pushdown. Otherwise a filter on the slice would inline all steps into each other.
        return df.drop("_place").withColumn(output_col, F.explode(F.array(output_col)))

    def repeat(self, per_group_df: DataFrame) -> DataFrame:
        """Replicate each row once per slice of its group."""
        group_hashes = F.from_json(
            F.lit(json.dumps([boundary["group"] for boundary in self.cuts])),
            "array<bigint>",
        )
        group_hash = F.expr(_group_hash(self.keys))
        first = F.array_position(group_hashes, group_hash) - 1
        last = (
            len(self.cuts) + 1 - F.array_position(F.reverse(group_hashes), group_hash)
        )
        slice_numbers = F.when(self.is_cut(), F.sequence(first, last)).otherwise(
            F.lit([0])
        )
        return per_group_df.withColumn(
            SLICE, F.explode(slice_numbers.cast("array<int>"))
        )

    def window(self) -> WindowSpec:
        """Return an ordered window partitioned by group and slice, for use after :meth:`assign`."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)


@dataclass(frozen=True)
class Salts:
    """Hash-based salting for skewed joins: one side gets a salt per row, and the other is replicated per salt."""

    slices: Slices

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], spread_by: str) -> "Salts":
        """Compute salts for skewed keys. ``spread_by`` must be a column with high cardinality within a key."""
        return Census.of(df).salts(keys, spread_by)

    @property
    def needed(self) -> bool:
        return self.slices.any_cut

    def assign(self, df: DataFrame) -> DataFrame:
        return self.slices.assign(df)

    def repeat(self, other_df: DataFrame) -> DataFrame:
        df = self.slices.assign(other_df, "_first", order=[F.lit(-(2**63))])
        df = self.slices.assign(df, "_last", order=[F.lit(2**63 - 1)])
        return df.withColumn(SLICE, F.explode(F.sequence("_first", "_last"))).drop(
            "_first", "_last"
        )


@dataclass(frozen=True)
class Census:
    """A DataFrame with its row count and an optional materialized sample, used to compute slices for any keys."""

    rows: DataFrame
    total: int
    rows_per_claim: int = 1
    sample: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, row_count: int | None = None) -> "Census":
        return cls(df, df.count() if row_count is None else row_count)

    def stored(self) -> "Census":
        """Materialize the sample so that it can be reused for other keys without rescanning the table."""
        if self.sample is not None or self.total <= self._large:
            return self
        _, fraction = self._sampling(self._large)
        return replace(
            self, sample=materialize(self.rows.sample(fraction, seed=0), "sample")
        )

    def slices(self, keys: Sequence[str], order: Sequence[Column | str]) -> Slices:
        skew_threshold = self._large if keys else min(self._large, self.total // 2)
        if self.total <= skew_threshold:
            return Slices(keys, order)
        stride, fraction = self._sampling(skew_threshold)
        if keys and self.sample is not None:
            sample_df = self.sample.select(*_place(keys, order))
        else:
            sample_df = self.rows.select(*_place(keys, order)).sample(fraction, seed=0)
        boundaries = _choose_boundaries(
            sample_df.toArrow(), stride, smallest_group=skew_threshold * fraction
        )
        return Slices(keys, order, boundaries, sample_df.schema.simpleString())

    def salts(self, keys: Sequence[str], spread_by: str) -> Salts:
        return Salts(self.slices(keys, [F.xxhash64(spread_by)]))

    @property
    def _large(self) -> int:
        setting = self.rows.sparkSession.conf.get(
            LARGE_GROUP_SETTING, str(DEFAULT_LARGE_GROUP_ROWS)
        )
        return self.rows_per_claim * int(setting)

    def _sampling(self, skew_threshold: int) -> tuple[int, float]:
        """Return the number of sampled rows per slice and the sampling fraction."""
        target_slices = min(
            MAX_SLICES, SLICES_PER_SHUFFLE_PARTITION * shuffle_partitions(self.rows)
        )
        rows_per_slice = max(math.ceil(self.total / target_slices), skew_threshold // 4)
        stride = min(rows_per_slice, SAMPLES_PER_SLICE)
        return stride, stride / rows_per_slice


def _group_hash(keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes the group keys. Colliding groups share boundaries, which is harmless."""
    return f"xxhash64({', '.join(map(quoted, keys)) or 0})"


def _place(keys: Sequence[str], order: Sequence[Column | str]) -> list[Column]:
    """Return a row's global sort key: its group hash followed by its ``order`` values."""
    order_cols = (
        F.col(column) if isinstance(column, str) else column for column in order
    )
    return [
        F.expr(_group_hash(keys)).alias("group"),
        *(column.alias(f"order_{index}") for index, column in enumerate(order_cols)),
    ]


def _choose_boundaries(
    sample: pa.Table, stride: int, smallest_group: float
) -> list[dict]:
    """Return every ``stride``-th row, in sort order, of each group with at least ``smallest_group`` sampled rows."""
    sorted_sample = sample.sort_by(
        [(name, "ascending") for name in sample.column_names], null_placement="at_start"
    )
    group_hashes = sorted_sample["group"].to_numpy()
    start = np.searchsorted(group_hashes, group_hashes, "left")
    end = np.searchsorted(group_hashes, group_hashes, "right")
    row_number = np.arange(len(group_hashes)) - start + 1
    return sorted_sample.filter(
        (row_number % stride == 0) & (end - start >= smallest_group)
    ).to_pylist()
