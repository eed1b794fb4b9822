"""Compute trailing counts, trailing means and time gaps over each entity's claims in one shuffle.

The timeline of a hot entity is split into slices. To make each slice self-contained, it receives
two kinds of narrow helper rows from the preceding slices:

* *tail* rows: the few claims just before the slice, needed for the gap and the row-based means;
* *expiry* rows: how many earlier claims are still inside a time window at the start of the slice,
  and when they expire.

Lookup tables keyed by the entity are co-partitioned with the slices, so joining them does not reshuffle claims.
Slices are independent, so they can also be shuffled in separate batches (waves).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import quoted
from claimsift.functions.dates import (
    MICROS_PER_DAY,
    NULL_DATE_SORT_KEY,
    timestamp_sort_key,
)
from claimsift.functions.randomness import DEFAULT_SEED, random_index
from claimsift.operators.lookup import Lookup, join_lookup
from claimsift.operators.sizes import repartition_by_row_count
from claimsift.operators.slices import SLICE, Slices, Census
from claimsift.operators.waves import SINGLE_WAVE, Wave
from claimsift.schema import ID
from claimsift.sources.scratch import materialize_and_release

_CLAIM, _TAIL, _EXPIRY, _ENTRY = range(4)


@dataclass(frozen=True)
class TrailingWindowSpec:
    """The trailing measures to compute per ``entity``, and their output column names.

    ``gap`` names the column for days since the previous claim, 0 if there is none. ``counts`` maps column
    names to a window in days, counting claims up to the current one that are less than that many days
    older. ``means`` maps column names to the number of most recent claim amounts to average.
    """

    entity: str
    gap: str
    counts: Mapping[str, int] = field(default_factory=dict)
    means: Mapping[str, int] = field(default_factory=dict)

    @property
    def spans(self) -> dict[str, int]:
        """The length of each count's window in microseconds."""
        return {name: days * MICROS_PER_DAY for name, days in self.counts.items()}

    @property
    def columns(self) -> list[str]:
        return [self.gap, *self.counts, *self.means]


def with_trailing_measures(
    claims: DataFrame,
    spec: TrailingWindowSpec,
    date_col: str = "claim_date",
    census: Census | None = None,
    lookups: Sequence[Lookup] = (),
    extras: DataFrame | None = None,
) -> DataFrame:
    """Add trailing measures over each entity's claims up to the current one, ordered by ``date_col`` and then id.

    Claims with a null date sort last and get null counts. Claims with a null entity get null counts and means.
    Slice boundaries and helper rows come from ``census``, which may cover the same claims with fewer columns.
    Columns from ``lookups``, whose join keys must include the entity, are added in the same shuffle.
    So are columns from ``extras``, which must contain each claim's id, entity and date, with unique ids.
    """
    return Timelines.cut(census or Census.of(claims), spec, date_col, lookups).measure(
        claims, extras
    )


@dataclass(frozen=True)
class Timelines:
    """The slices used by :func:`with_trailing_measures` and their ``helpers``: tail, expiry and lookup rows."""

    trailing: TrailingWindowSpec
    date: str
    total: int
    slices: Slices
    lookups: Sequence[Lookup]
    helpers: Sequence[DataFrame]

    @classmethod
    def cut(
        cls,
        census: Census,
        spec: TrailingWindowSpec,
        date_col: str,
        lookups: Sequence[Lookup] = (),
    ) -> "Timelines":
        entity = spec.entity
        spans = list(spec.spans.values())
        slices = _slice_timelines(census, entity, date_col, spans)
        hot_key_rows = slices.assign(
            census.rows.filter(slices.is_cut()).withColumn(
                "_time", timestamp_sort_key(date_col)
            )
        )
        helpers = []
        if slices.any_cut:
            helpers.append(_overlap_rows(hot_key_rows, spec))
            if spans:
                helpers.append(
                    _window_expirations(
                        hot_key_rows, entity, slices, sorted(set(spans))
                    )
                )
        helpers += [
            _lookup_rows(lookup, name, slices, hot_key_rows)
            for name, lookup in _lookups_to_union(lookups).items()
        ]
        return cls(spec, date_col, census.total, slices, lookups, helpers)

    def stored(self) -> "Timelines":
        """Materialize the helper rows of the sliced entities for reuse across waves."""
        if not self.slices.any_cut:
            return self
        return replace(self, helpers=list(map(_materialize_helper_rows, self.helpers)))

    def within(self, wave: Wave, claims: DataFrame) -> DataFrame:
        """Filter to the claims that :meth:`measure` returns for the wave."""
        return (
            claims
            if wave == SINGLE_WAVE
            else self._placed(claims, wave).drop("_time", SLICE)
        )

    def measure(
        self,
        claims: DataFrame,
        extras: DataFrame | None = None,
        wave: Wave = SINGLE_WAVE,
    ) -> DataFrame:
        """Compute :func:`with_trailing_measures` for the claims whose slices belong to the wave."""
        slices, entity = self.slices, self.trailing.entity
        in_wave = wave.holds(entity, SLICE)
        union_lookups = _lookups_to_union(self.lookups)
        df = self._placed(claims, wave).withColumns(
            {
                "_role": F.lit(_CLAIM),
                "_span": F.expr("bigint(NULL)"),
                "_weight": F.expr("1L"),
            }
        )
        for helpers in self.helpers:
            df = df.unionByName(helpers.filter(in_wave), allowMissingColumns=True)
        if extras is not None:
            union_lookups["_extras"] = Lookup([entity, ID], extras.drop(self.date))
            entries = _pack_lookup_rows(
                self._placed(extras, wave), union_lookups["_extras"], "_extras"
            )
            df = df.unionByName(entries, allowMissingColumns=True)
        # If no entity is split, the slice is a constant, which Spark drops from join keys but not from partitioning.
        partition_cols = [entity, SLICE] if slices.any_cut else [entity]
        df = _propagate_lookup_values(
            repartition_by_row_count(df, self.total // wave.count, *partition_cols),
            union_lookups,
        )
        df = _with_window_metrics(df, self.trailing, slices)
        for lookup in filter(_is_per_entity, self.lookups):
            table = (
                slices.repeat(lookup.table)
                if slices.any_cut
                else slices.assign(lookup.table)
            )
            table = table.filter(in_wave).select(
                *map(quoted, partition_cols + lookup.columns)
            )
            df = join_lookup(df, Lookup(partition_cols, table), "left")
        return df.drop(SLICE, "_time", "_role", "_span", "_weight")

    def _placed(self, df: DataFrame, wave: Wave) -> DataFrame:
        """Return the wave's rows with time and slice columns. Unsplit entities in other waves are dropped at the scan."""
        entity = self.trailing.entity
        candidates = df.filter(wave.holds(entity, F.lit(0)) | self.slices.is_cut())
        return self.slices.assign(
            candidates.withColumn("_time", timestamp_sort_key(self.date))
        ).filter(wave.holds(entity, SLICE))


def _with_window_metrics(
    df: DataFrame, spec: TrailingWindowSpec, slices: Slices
) -> DataFrame:
    """Compute the trailing measures within each slice, then drop the tail and expiry rows."""
    entity, spans = spec.entity, spec.spans
    # A trailing count is the claim's row number minus the number of expired claims.
    # An expanding frame costs one update per row, whereas a sliding frame would recount the whole window.
    time_window = Window.partitionBy(entity, SLICE).orderBy("_time")
    expired_counts = {
        name: F.expr(f"sum(IF(_role = {_CLAIM} OR _span = {span}, _weight, 0))").over(
            time_window.rangeBetween(Window.unboundedPreceding, -span)
        )
        for name, span in spans.items()
    }
    df = df.withColumns(expired_counts).filter(f"_role != {_EXPIRY}")

    slice_window = slices.window()
    has_entity = F.col(entity).isNotNull()
    has_entity_and_date = has_entity & (F.col("_time") < NULL_DATE_SORT_KEY)
    row_number = F.expr(f"count_if(_role = {_CLAIM})").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    elapsed = F.when(
        has_entity_and_date, F.col("_time") - F.lag("_time").over(slice_window)
    )
    measures = {spec.gap: F.coalesce(elapsed / MICROS_PER_DAY, F.lit(0.0))}
    for name in spans:
        measures[name] = F.when(
            has_entity_and_date, row_number - F.expr(f"coalesce({name}, 0)")
        )
    for name, size in spec.means.items():
        measures[name] = F.when(
            has_entity,
            F.avg("claim_amount").over(slice_window.rowsBetween(1 - size, 0)),
        )
    return df.withColumns(measures).filter(f"_role = {_CLAIM}")


def _materialize_helper_rows(helpers: DataFrame) -> DataFrame:
    return materialize_and_release(helpers.sparkSession, lambda: helpers, "helpers")


def _lookups_to_union(lookups: Sequence[Lookup]) -> dict[str, Lookup]:
    """Return the lookups to union with the claims, because a composite-key or null-safe join would shuffle again."""
    return {
        f"_entry_{index}": lookup
        for index, lookup in enumerate(lookups)
        if not _is_per_entity(lookup)
    }


def _is_per_entity(lookup: Lookup) -> bool:
    return len(lookup.keys) == 1 and not lookup.nulls_match


def _lookup_rows(
    lookup: Lookup, struct_col: str, slices: Slices, hot_key_rows: DataFrame
) -> DataFrame:
    """Return lookup rows with values packed in a struct. For hot entities, replicate only to slices with matching keys."""
    keys = list(map(quoted, lookup.keys))
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    table = lookup.table if lookup.nulls_match else lookup.table.filter(keys_not_null)
    entries = table.filter(~slices.is_cut()).withColumn(SLICE, F.lit(0))
    if slices.any_cut:
        slice_keys = hot_key_rows.select(*keys, SLICE).distinct()
        entries = entries.unionByName(
            join_lookup(
                slice_keys,
                lookup._replace(table=table.filter(slices.is_cut())),
                "inner",
            )
        )
    return _pack_lookup_rows(entries, lookup, struct_col)


def _pack_lookup_rows(
    sliced_df: DataFrame, lookup: Lookup, struct_col: str
) -> DataFrame:
    values = F.struct(*map(quoted, lookup.columns))
    return sliced_df.select(
        *map(quoted, lookup.keys),
        SLICE,
        values.alias(struct_col),
        F.lit(_ENTRY).alias("_role"),
    )


def _propagate_lookup_values(df: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Copy lookup values to the rows with the same keys and slice, then drop the lookup rows."""
    for name, lookup in lookups.items():
        key_window = Window.partitionBy(*map(quoted, lookup.keys), SLICE)
        df = df.withColumn(name, F.first(name, ignorenulls=True).over(key_window))
        df = df.select("*", f"{name}.*").drop(name)
    return df.filter(f"_role != {_ENTRY}")


def _slice_timelines(
    census: Census, entity: str, date_col: str, spans: Sequence[int]
) -> Slices:
    """Balance slices over both claim and expiry times, since a burst of claims also expires in a burst."""
    offsets = F.expr(f"array({', '.join(f'{span}L' for span in [0, *spans])})")
    event_time = (
        timestamp_sort_key(date_col)
        + offsets[random_index(1 + len(spans), DEFAULT_SEED, "event", ID).cast("int")]
    )
    return replace(census.slices([entity], [event_time, ID]), order=["_time", ID])


def _overlap_rows(df: DataFrame, spec: TrailingWindowSpec) -> DataFrame:
    """Replicate the last claims of each slice to the later slices whose window frames include them."""
    entity = spec.entity
    value_cols = ["claim_amount"] if spec.means else []
    overlap_size = max([1, *(size - 1 for size in spec.means.values())])
    latest_first = Window.partitionBy(entity, SLICE).orderBy(
        F.desc("_time"), F.desc(ID)
    )
    ranked = df.select(
        entity,
        SLICE,
        "_time",
        ID,
        *value_cols,
        F.row_number().over(latest_first).alias("_from_end"),
    )
    lookahead_window = (
        Window.partitionBy(entity).orderBy("_time", ID).rowsBetween(0, overlap_size)
    )
    return (
        ranked.filter(f"_from_end <= {overlap_size}")
        .withColumn("_furthest", F.max(SLICE).over(lookahead_window))
        .filter(f"_furthest > {SLICE}")
        .selectExpr(
            entity,
            f"explode(sequence({SLICE} + 1, _furthest)) AS {SLICE}",
            "_time",
            ID,
            *value_cols,
            f"{_TAIL} AS _role",
        )
    )


def _window_expirations(
    df: DataFrame, entity: str, slices: Slices, spans: Sequence[int]
) -> DataFrame:
    """Return the weights to subtract from a slice's local row numbers once ``_time`` is ``_span`` in the past.

    Claims that expire in a later slice are counted per timestamp and assigned to that slice.
    Claims still inside the window at the start of a slice become a negative weight dated in the far past.
    """
    null_id = F.lit(None).cast(df.schema[ID].dataType)
    time_counts = (
        df.groupBy(entity, SLICE, "_time")
        .agg(F.count("*").alias("_weight"))
        .withColumn("_span", F.explode(F.lit(list(spans))))
    )
    time_counts = slices.assign(
        time_counts, "_expires_in", order=[F.expr("_time + _span"), null_id]
    )
    expirations = time_counts.filter(f"_expires_in > {SLICE}").selectExpr(
        entity, f"_expires_in AS {SLICE}", "_span", "_time", "_weight"
    )
    prior_slices = (
        Window.partitionBy(entity, "_span")
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        time_counts.selectExpr(
            entity,
            "_span",
            f"stack(2, {SLICE}, -_weight, _expires_in, _weight) AS ({SLICE}, _net)",
        )
        .groupBy(entity, SLICE, "_span")
        .agg(F.sum("_net").alias("_net"))
        .select(
            entity,
            SLICE,
            "_span",
            F.lit(-NULL_DATE_SORT_KEY).alias("_time"),
            F.sum("_net").over(prior_slices).alias("_weight"),
        )
    )
    return expirations.unionByName(carryover).withColumn("_role", F.lit(_EXPIRY))
