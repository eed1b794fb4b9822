"""Counts by provider, code, state and specialty, computed in one scan and shared across feature families."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.schema import CODE_COLUMNS, has_columns
from claimsift.sources.scratch import materialize

_PROVIDER_ATTRIBUTE_GROUPINGS = [
    ("provider_id", name) for name in (*CODE_COLUMNS, "referring_provider", "state")
]


class Tallies(NamedTuple):
    """Claims aggregated by grouping sets: ``count`` is the claim count and ``claim_amount`` the specialty mean.

    Columns outside a row's grouping set are null. Each code, referrer and state therefore appears once
    per provider in :attr:`rows`, so plain counts over it equal distinct counts over the claims.
    """

    rows: DataFrame
    keys: list[str]

    @classmethod
    def of(cls, claims: DataFrame) -> "Tallies":
        provider_groupings = [
            keys for keys in _PROVIDER_ATTRIBUTE_GROUPINGS if has_columns(claims, *keys)
        ] or [("provider_id",)]
        groupings = [
            keys
            for keys in (*provider_groupings, CODE_COLUMNS, ("specialty",))
            if has_columns(claims, *keys)
        ]
        keys = list(dict.fromkeys(name for grouping in groupings for name in grouping))
        if not keys:
            return cls(claims.select("claim_amount"), keys)

        def build_stack_row(grouping: Sequence[str]) -> str:
            # Amount sums compress poorly, so leave them null in the larger, non-specialty grouping sets.
            amount_sql = (
                "claim_amount"
                if "specialty" in grouping
                else "IF(false, claim_amount, NULL)"
            )
            key_values = (name if name in grouping else "NULL" for name in keys)
            return ", ".join(
                [str(_grouping_bitmask(keys, grouping)), *key_values, amount_sql]
            )

        rows_sql = ", ".join(map(build_stack_row, groupings))
        keys_sql = ", ".join(keys)
        aggregated = (
            claims.selectExpr(
                f"stack({len(groupings)}, {rows_sql}) AS (_grouping, {keys_sql}, claim_amount)"
            )
            .groupBy("_grouping", *keys)
            .agg(
                F.count("*").alias("count"), F.avg("claim_amount").alias("claim_amount")
            )
        )
        return cls(materialize(aggregated, "tallies"), keys)

    def total(self) -> int:
        """Return the total claim count. Any grouping set can supply it, as each covers all claims."""
        if not self.keys:
            return self.rows.count()
        _, total = self.rows.groupBy("_grouping").sum("count").first() or (None, 0)
        return total

    def by(self, *keys: str) -> DataFrame:
        """Return the rows of one grouping set, or only the ``claim_amount`` column if a key column is missing."""
        if not set(keys) <= set(self.keys):
            return self.rows.select("claim_amount")
        return self.rows.filter(
            f"_grouping = {_grouping_bitmask(self.keys, keys)}"
        ).select(*keys, "count", "claim_amount")


def _grouping_bitmask(keys: Sequence[str], grouping: Sequence[str]) -> int:
    return sum(1 << bit for bit, name in enumerate(keys) if name in grouping)
