"""Shared abstraction for features that compare a claim with a reference dataset."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from claimsift.operators.lookup import Lookup, attach
from claimsift.session import run_concurrently
from claimsift.sources.scratch import materialize_at


@dataclass(frozen=True)
class FeatureSet:
    """Lookup tables to join to claims, and column expressions to evaluate on the result.

    Later expressions may reference earlier ones. A feature set is fitted on one claims DataFrame and can
    be applied to that DataFrame or any other.
    """

    lookups: Sequence[Lookup] = ()
    formulas: Mapping[str, Column] = field(default_factory=dict)

    def __add__(self, other: "FeatureSet") -> "FeatureSet":
        """Merge two feature sets so that claims are joined only once per join key.

        Lookups with the same join key are left-joined, so this set's table must cover every required key value.
        """
        merged: dict[tuple[str, ...], Lookup] = {}
        for lookup in (*self.lookups, *other.lookups):
            join_keys = tuple(lookup.keys)
            if join_keys in merged:
                lookup = lookup._replace(
                    table=merged[join_keys].table.join(
                        lookup.table, list(join_keys), "left"
                    )
                )
            merged[join_keys] = lookup
        return FeatureSet(list(merged.values()), {**self.formulas, **other.formulas})

    def apply(self, claims: DataFrame) -> DataFrame:
        return attach(claims, *self.lookups).withColumns(dict(self.formulas))

    def stored(self, spark: SparkSession) -> "FeatureSet":
        """Return a copy with materialized lookup tables, for reuse across batches."""
        return FeatureSet(
            run_concurrently(spark, [lookup.stored for lookup in self.lookups]),
            self.formulas,
        )

    def stored_at(self, spark: SparkSession, path: str) -> "FeatureSet":
        """Like :meth:`stored`, but write all lookups under one scratch path so upstream tables can be freed."""

        def materialize_lookup(index: int, lookup: Lookup) -> Lookup:
            return lookup._replace(
                table=materialize_at(lookup.table, f"{path}/{index}")
            )

        write_tasks = [
            partial(materialize_lookup, *indexed_lookup)
            for indexed_lookup in enumerate(self.lookups)
        ]
        return FeatureSet(run_concurrently(spark, write_tasks), self.formulas)
