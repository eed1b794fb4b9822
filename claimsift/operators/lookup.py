"""Lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence
from functools import partial
from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import quoted
from claimsift.operators.sizes import fits_broadcast, is_plain_scan
from claimsift.operators.slices import SLICE, Salts, Census
from claimsift.schema import ID
from claimsift.session import run_concurrently
from claimsift.sources.scratch import materialize


class Lookup(NamedTuple):
    """A lookup table that is unique on ``keys``. The join is null-safe only if ``nulls_match`` is set."""

    keys: Sequence[str]
    table: DataFrame
    nulls_match: bool = False

    @property
    def columns(self) -> list[str]:
        """The non-key columns that the lookup adds."""
        return [name for name in self.table.columns if name not in self.keys]

    def stored(self) -> "Lookup":
        """Return the lookup with its table materialized, so its size is known and it is cheap to reuse."""
        return (
            self
            if is_plain_scan(self.table)
            else self._replace(table=materialize(self.table, "lookup"))
        )


def attach(
    rows: DataFrame,
    *lookups: Lookup,
    spread_by: str = ID,
    how: str = "left",
    census: Census | None = None,
) -> DataFrame:
    """Join each lookup to ``rows`` on its keys.

    A lookup is broadcast only if Spark's size estimate, or failing that its materialized size, fits the
    session's broadcast threshold. If ``rows`` is small, a large lookup is first filtered to the matching keys.
    Lookups that are still too large use a shuffle join, with hot keys salted by the ``spread_by``
    column and their lookup rows replicated once per salt. Hot keys are detected from one sample shared
    by all lookups; pass a ``census`` of the source table to skip that sampling.
    """
    sized = run_concurrently(
        rows.sparkSession,
        [partial(_with_reliable_size, lookup, rows) for lookup in lookups],
    )
    can_broadcast = [fits_broadcast(lookup.table) for lookup in sized]
    shuffle_lookups = [lookup for lookup, fits in zip(sized, can_broadcast) if not fits]
    if shuffle_lookups and census is None:
        keys = dict.fromkeys(
            [spread_by, *(key for lookup in shuffle_lookups for key in lookup.keys)]
        )
        census = Census.of(rows.select(*map(quoted, keys)))
        census = census.stored() if len(shuffle_lookups) > 1 else census
    # Run the shuffle joins first, while the rows are still narrow.
    for lookup in shuffle_lookups:
        rows = _salted_join(rows, lookup, census.salts(lookup.keys, spread_by), how)
    for lookup in compress(sized, can_broadcast):
        rows = join_lookup(rows, lookup._replace(table=F.broadcast(lookup.table)), how)
    return rows


def attach_by_shuffle(
    rows: DataFrame, lookup: Lookup, spread_by: str = ID, how: str = "left"
) -> DataFrame:
    """Join like :func:`attach` but never broadcast, for frequently repeated joins where broadcasts would accumulate."""
    salts = Salts.find(rows, lookup.keys, spread_by)
    return _salted_join(
        rows, lookup._replace(table=lookup.table.hint("merge")), salts, how
    )


def _with_reliable_size(lookup: Lookup, rows: DataFrame) -> Lookup:
    """Materialize the lookup to get a reliable size estimate, unless it is already small enough to broadcast."""
    if fits_broadcast(lookup.table):
        return lookup
    return (
        _prefilter_lookup(lookup, rows) if fits_broadcast(rows) else lookup
    ).stored()


def _prefilter_lookup(lookup: Lookup, small_df: DataFrame) -> Lookup:
    key_filter = lookup._replace(
        table=F.broadcast(small_df.select(*map(quoted, lookup.keys)).distinct())
    )
    return lookup._replace(table=join_lookup(lookup.table, key_filter, "left_semi"))


def _salted_join(rows: DataFrame, lookup: Lookup, salts: Salts, how: str) -> DataFrame:
    if not salts.needed:
        return join_lookup(rows, lookup, how)
    salted = lookup._replace(
        keys=[*lookup.keys, SLICE], table=salts.repeat(lookup.table)
    )
    return join_lookup(salts.assign(rows), salted, how).drop(SLICE)


def join_lookup(rows: DataFrame, lookup: Lookup, how: str) -> DataFrame:
    """Join the lookup, preserving column order. Joining by column name would move the keys to the front."""
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(lookup.keys)}
    equality_op = "<=>" if lookup.nulls_match else "="
    join_condition = F.expr(
        " AND ".join(
            f"{quoted(key)} {equality_op} {alias}" for key, alias in key_aliases.items()
        )
    )
    return rows.join(
        lookup.table.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())
