"""Assemble the full feature matrix: 103 columns when every optional input column is present."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimsift.features import interactions
from claimsift.features.claim import (
    Norms,
    amount_features,
    code_features,
    service_features,
)
from claimsift.features.feature_set import FeatureSet
from claimsift.features.network import network_features, visit_graph
from claimsift.features.provider import provider_features, specialty_features
from claimsift.features.tallies import Tallies
from claimsift.features.temporal import (
    PROVIDER_WINDOWS,
    calendar_features,
    iter_timeline_batches,
    with_timelines,
)
from claimsift.functions.arithmetic import quoted
from claimsift.operators.lookup import Lookup, attach
from claimsift.operators.sizes import fits_broadcast
from claimsift.operators.slices import Census
from claimsift.operators.waves import plan_waves
from claimsift.schema import (
    CODE_COLUMNS,
    ID,
    ENTITY_COLUMNS,
    has_columns,
    numeric_features,
    require_columns,
)
from claimsift.session import run_concurrently
from claimsift.sources.scratch import release_shuffles


def build_feature_matrix(
    claims: DataFrame, windows: Sequence[int] = PROVIDER_WINDOWS
) -> DataFrame:
    """Return one row per claim with every feature whose input columns exist. No feature uses the label.

    Features are computed relative to ``claims``. Lookup tables are aggregated from the narrow input, and
    joins on provider or patient reuse the two shuffles already required for the timeline features.
    """
    require_columns(claims, ID, "claim_amount")
    counts = Tallies.of(claims)
    context, census = run_concurrently(
        claims.sparkSession,
        [
            lambda: context_features(claims, counts),
            lambda: Census.of(claims, counts.total()).stored(),
        ],
    )
    enriched_df = with_lookups_and_timelines(claims, context.lookups, windows, census)
    return finalise_feature_matrix(enriched_df, FeatureSet(formulas=context.formulas))


def with_lookups_and_timelines(
    claims: DataFrame,
    lookups: Sequence[Lookup],
    windows: Sequence[int],
    census: Census,
    row_filter: str = "true",
) -> DataFrame:
    """Add all columns that depend on other claims. The remaining features are row-level expressions.

    ``row_filter`` is passed through to :func:`~claimsift.features.temporal.with_timelines`.
    """
    small, large = _split_lookups_by_size(claims.sparkSession, lookups)
    return _with_small_lookups(
        with_timelines(claims, windows, census, large, row_filter), small, large
    )


def iter_lookup_and_timeline_batches(
    claims: DataFrame,
    lookups: Sequence[Lookup],
    windows: Sequence[int],
    census: Census,
    row_filter: str = "true",
) -> Iterator[DataFrame]:
    """Return :func:`with_lookups_and_timelines` output in batches. Write them sequentially to limit disk usage."""
    small, large = _split_lookups_by_size(claims.sparkSession, lookups)
    batches = iter_timeline_batches(
        claims,
        windows,
        census,
        large,
        row_filter,
        plan_waves(claims.sparkSession, census.total),
    )
    return (_with_small_lookups(batch, small, large) for batch in batches)


def _split_lookups_by_size(
    spark: SparkSession, lookups: Sequence[Lookup]
) -> tuple[list[Lookup], list[Lookup]]:
    """Split lookups into those small enough to broadcast and larger ones, which are materialized."""

    def materialize_if_large(lookup: Lookup) -> Lookup:
        return lookup if fits_broadcast(lookup.table) else lookup.stored()

    small, large = [], []
    for lookup in run_concurrently(
        spark, [partial(materialize_if_large, lookup) for lookup in lookups]
    ):
        (small if fits_broadcast(lookup.table) else large).append(lookup)
    if large:
        release_shuffles(spark)
    return small, large


def _with_small_lookups(
    timeline_df: DataFrame, small: Sequence[Lookup], large: Sequence[Lookup]
) -> DataFrame:
    joined_cols = [name for lookup in large for name in lookup.columns]
    return attach(
        timeline_df.select(
            *map(quoted, timeline_df.drop(*joined_cols).columns + joined_cols)
        ),
        *small
    )


def context_features(
    claims: DataFrame, precomputed_counts: Tallies | None = None
) -> FeatureSet:
    """Fit the provider, network, claim and calendar features on ``claims`` using six column-pruned scans."""
    has_entity_cols = has_columns(claims, *ENTITY_COLUMNS)
    norms, counts, graph = run_concurrently(
        claims.sparkSession,
        [
            lambda: Norms.of(claims),
            lambda: precomputed_counts or Tallies.of(claims),
            lambda: visit_graph(claims) if has_entity_cols else None,
        ],
    )
    feature_builders = []
    if has_columns(claims, "provider_id"):
        feature_builders.append(
            lambda: provider_features(claims, norms, graph, counts.rows)
        )
        feature_builders.append(lambda: specialty_features(counts.by("specialty")))
    if has_entity_cols:
        feature_builders.append(lambda: network_features(graph, counts.rows))
    feature_builders.append(
        lambda: amount_features(claims, norms) + code_features(counts.by(*CODE_COLUMNS))
    )
    feature_builders.append(
        lambda: service_features(claims, norms) + calendar_features(claims)
    )
    return sum(run_concurrently(claims.sparkSession, feature_builders), FeatureSet())


def finalise_feature_matrix(timeline_df: DataFrame, context: FeatureSet) -> DataFrame:
    """Add context and interaction features to claims with timelines, then fill null numeric features with 0.

    All joins run before the column expressions, which triple the row width.
    """
    df = context.apply(timeline_df)
    df = df.withColumns(
        interactions.provider_interaction_exprs(df.columns)
        | interactions.amount_interaction_exprs(df.columns)
    )
    return df.fillna(0, [quoted(name) for name in numeric_features(df)])
