"""Categorical encoding: smoothed target encoding, frequency encoding and one-hot encoding.

Target and frequency encodings are joined as lookup tables, because they can have one row per patient.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsift.features.feature_set import FeatureSet
from claimsift.functions.arithmetic import number, quoted
from claimsift.operators.lookup import Lookup
from claimsift.operators.reshape import stack_columns
from claimsift.schema import (
    CODE_COLUMNS,
    ID,
    LABEL,
    ENTITY_COLUMNS,
    existing_columns,
    text_features,
)
from claimsift.session import run_concurrently
from claimsift.sources import files
from claimsift.sources.sinks import write_table

SMOOTHING = 10.0
MAX_INDICATOR_LEVELS = 20


def target_column(source: str) -> str:
    return f"{source}_target_enc"


def frequency_column(source: str) -> str:
    return f"{source}_freq_enc"


def smoothed_rate(
    frauds: str, claims: str, prior: str, smoothing: float = SMOOTHING
) -> Column:
    """Return the fraud rate shrunk towards ``prior``, using ``smoothing`` as the pseudo-count."""
    return F.expr(
        f"try_divide(({frauds}) + {number(smoothing)} * {prior}, ({claims}) + {number(smoothing)})"
    )


class Indicator(NamedTuple):
    """A one-hot column for the value at ``position`` in a source column's sorted levels."""

    source: str
    position: int
    value: str

    @property
    def feature(self) -> str:
        """The feature's display name."""
        return f"{self.source}_{self.value}"

    @property
    def column(self) -> str:
        """The stored column name. Spark is case-insensitive, so the position prevents name collisions."""
        slug = re.sub("[^a-z0-9]+", "_", self.value.lower())
        return f"{self.source}_{self.position}_{slug}".rstrip("_")


@dataclass(frozen=True)
class Encodings:
    """The encoding method and fitted state for each categorical column."""

    by_target: list[str]
    by_frequency: list[str]
    levels: dict[str, list[str]]
    overall_rate: float | None
    tables: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        claims: DataFrame,
        by_target: Sequence[str] = ENTITY_COLUMNS,
        by_frequency: Sequence[str] = CODE_COLUMNS,
        max_levels: int = MAX_INDICATOR_LEVELS,
        smoothing: float = SMOOTHING,
    ) -> "Encodings":
        """Fit the requested encodings, skipping absent columns. Without a label, ``by_target`` is left unencoded.

        Other string columns are one-hot encoded up to ``max_levels`` distinct values, and frequency encoded above that.
        """
        other_columns = [
            name
            for name in text_features(claims)
            if name not in (*by_target, *by_frequency)
        ]
        by_target = (
            existing_columns(claims, by_target) if LABEL in claims.columns else []
        )
        candidates = existing_columns(claims, by_frequency) + other_columns
        non_null_counts = [F.count(quoted(name)) for name in candidates]
        summary = claims.agg(
            F.avg(LABEL) if by_target else F.lit(None), *non_null_counts
        )
        (overall_rate, *totals), levels = run_concurrently(
            claims.sparkSession,
            [
                summary.first,
                partial(_low_cardinality_levels, claims, other_columns, max_levels),
            ],
        )

        def aggregate_by_value(name: str, aggregate: Column) -> DataFrame:
            return (
                claims.filter(f"{quoted(name)} IS NOT NULL")
                .groupBy(quoted(name))
                .agg(aggregate)
            )

        rate = smoothed_rate(
            f"count_if({LABEL} = 1)", f"count({LABEL})", number(overall_rate), smoothing
        )
        rates = {
            name: aggregate_by_value(name, rate.alias(target_column(name)))
            for name in by_target
        }
        frequencies = {
            name: aggregate_by_value(
                name,
                F.expr(f"try_divide(count(*), {total})").alias(frequency_column(name)),
            )
            for name, total in zip(candidates, totals)
            if name not in levels
        }
        return cls(
            list(rates), list(frequencies), levels, overall_rate, rates | frequencies
        )

    @property
    def sources(self) -> list[str]:
        return [*self.by_target, *self.by_frequency, *self.levels]

    @property
    def indicators(self) -> list[Indicator]:
        """One indicator per level except the first, the reference level that is encoded as all zeros."""
        return [
            Indicator(source, position, value)
            for source, values in self.levels.items()
            for position, value in enumerate(values[1:], start=1)
        ]

    @property
    def features(self) -> FeatureSet:
        """The encoded columns. Null and unseen values default to the overall rate if target encoded, otherwise 0."""
        defaults = {target_column(name): self.overall_rate for name in self.by_target}
        defaults |= {frequency_column(name): 0.0 for name in self.by_frequency}
        exprs = {
            name: F.expr(f"coalesce({quoted(name)}, {number(value)})")
            for name, value in defaults.items()
        }
        for indicator in self.indicators:
            exprs[indicator.column] = F.equal_null(
                quoted(indicator.source), F.lit(indicator.value)
            ).cast("int")
        return FeatureSet(
            [
                Lookup([name], self.tables[name])
                for name in self.by_target + self.by_frequency
            ],
            exprs,
        )

    def apply(self, claims: DataFrame) -> DataFrame:
        """Replace the source columns with their encoded :attr:`features`."""
        return self.features.apply(claims).drop(*self.sources)

    def indicator_list(self, source: str) -> Column:
        """Return a source's indicator columns in encoded claims as an array, or null if it is not one-hot encoded."""
        columns = [
            quoted(indicator.column)
            for indicator in self.indicators
            if indicator.source == source
        ]
        return (F.array(*columns) if source in self.levels else F.lit(None)).cast(
            "array<int>"
        )

    def long_form(self, encoded: DataFrame) -> DataFrame:
        """Unpivot encoded claims to ``(claim_id, source_column, feature, value)``, omitting zero indicators."""

        def build_entry(source: str, feature: Column, value: Column) -> Column:
            return F.struct(
                F.lit(source).alias("source_column"),
                feature.alias("feature"),
                value.alias("value"),
            )

        encoded_columns = {name: target_column(name) for name in self.by_target}
        encoded_columns |= {name: frequency_column(name) for name in self.by_frequency}
        entries = [
            build_entry(source, F.lit(name), F.col(quoted(name)))
            for source, name in encoded_columns.items()
        ]
        for source in self.levels:
            names = F.lit(
                [
                    indicator.feature
                    for indicator in self.indicators
                    if indicator.source == source
                ]
            )
            active_index = (
                F.array_position(self.indicator_list(source), 1).cast("int") - 1
            )
            entries.append(
                build_entry(
                    source, F.get(names.cast("array<string>"), active_index), F.lit(1.0)
                )
            )
        return encoded.select(ID, F.inline(F.array(*entries))).filter(
            "feature IS NOT NULL"
        )

    def save(self, spark: SparkSession, directory: str) -> "Encodings":
        """Write the lookup tables and metadata to ``directory`` and return encodings backed by the saved tables."""
        write_tasks = [
            partial(write_table, table, _table_path(directory, name))
            for name, table in self.tables.items()
        ]
        saved_tables = dict(zip(self.tables, run_concurrently(spark, write_tasks)))
        metadata = {
            name: value for name, value in vars(self).items() if name != "tables"
        }
        files.write_json(spark, f"{directory}/encodings.json", metadata)
        return replace(self, tables=saved_tables)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Encodings":
        metadata = files.read_json(spark, f"{directory}/encodings.json")
        names = metadata["by_target"] + metadata["by_frequency"]
        tables = run_concurrently(
            spark,
            [
                partial(spark.read.parquet, _table_path(directory, name))
                for name in names
            ],
        )
        return cls(**metadata, tables=dict(zip(names, tables)))


def _low_cardinality_levels(
    claims: DataFrame, columns: list[str], limit: int
) -> dict[str, list[str]]:
    """Return the sorted levels of each column with at most ``limit`` distinct values.

    Up to ``limit + 1`` values are collected per column to detect those that exceed the limit.
    """
    if not columns:
        return {}
    values = (
        stack_columns(claims, columns, "STRING").filter("value IS NOT NULL").distinct()
    )
    position = F.row_number().over(Window.partitionBy("column_no").orderBy("value"))
    level_rows = sorted(
        values.withColumn("position", position)
        .filter(f"position <= {limit + 1}")
        .collect()
    )
    levels = {
        name: [row.value for row in level_rows if row.column_no == index]
        for index, name in enumerate(columns)
    }
    return {name: values for name, values in levels.items() if len(values) <= limit}


def _table_path(directory: str, name: str) -> str:
    """Return a column's lookup table path. The name is URL-encoded because it comes from the input data."""
    return f"{directory}/encodings/by_{quote(name, safe='')}.parquet"
