"""Network features from the relationships between providers, patients, referrers and states."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.features.feature_set import FeatureSet
from claimsift.functions.arithmetic import flag, zscore
from claimsift.operators.lookup import Lookup, attach
from claimsift.schema import ENTITY_COLUMNS, has_columns
from claimsift.sources.scratch import materialize


def visit_counts(claims: DataFrame) -> DataFrame:
    """Count claims per provider-patient pair. Pairs with a null key are kept with a null frequency."""
    frequency = "IF(provider_id IS NULL OR patient_id IS NULL, NULL, count(*)) AS net_pair_frequency"
    return claims.groupBy(*ENTITY_COLUMNS).agg(F.expr(frequency))


def visit_graph(claims: DataFrame) -> DataFrame:
    """Join each patient's provider count to :func:`visit_counts` and materialize the result."""
    visits = materialize(visit_counts(claims), "visits")
    degrees = visits.groupBy("patient_id").agg(
        F.count("provider_id").alias("net_patient_provider_count")
    )
    return materialize(
        attach(visits, Lookup(["patient_id"], degrees), spread_by="provider_id"),
        "visits",
    )


def network_features(graph: DataFrame, provider_attributes: DataFrame) -> FeatureSet:
    """Build all network features from :func:`visit_graph` and each provider's deduplicated referrers and states."""
    shared_patient_features = FeatureSet(
        [Lookup(["provider_id"], shared_patient_sums(graph))]
    )
    return (
        pair_features(graph)
        + shared_patient_features
        + referral_and_state_features(provider_attributes, F.count)
    )


def pair_features(graph: DataFrame) -> FeatureSet:
    """Build provider-patient features: claim frequency, its z-score and the patient's provider count."""
    mean, stddev = graph.agg(
        F.avg("net_pair_frequency"), F.stddev_samp("net_pair_frequency")
    ).first()
    return FeatureSet(
        [Lookup(ENTITY_COLUMNS, graph, nulls_match=True)],
        {"net_pair_zscore": F.expr(zscore("net_pair_frequency", mean, stddev))},
    )


def shared_patient_sums(graph: DataFrame) -> DataFrame:
    """Sum each provider's shared patient counts over all other providers.

    Each patient contributes the number of other providers they visit, which avoids a self-join.
    """
    total = (
        "coalesce(sum(net_patient_provider_count - 1), 0) AS net_shared_patient_total"
    )
    return (
        graph.filter("provider_id IS NOT NULL")
        .groupBy("provider_id")
        .agg(F.expr(total))
    )


def referral_and_state_features(
    claims: DataFrame, count_fn: Callable[[str], Column] = F.count_distinct
) -> FeatureSet:
    """Build the referral flag, referrer and state features per provider, and provider counts per state.

    If referrers and states are already unique per provider, pass ``F.count`` as ``count_fn`` to avoid shuffling them.
    """
    provider_aggs, lookups, formulas = [], [], {}
    if has_columns(claims, "referring_provider"):
        # Count direct referrers only. ``rings.find_referral_chains`` traverses the full chains.
        provider_aggs.append(
            count_fn("referring_provider").alias("net_referral_chain_depth")
        )
        formulas["has_referral"] = flag("referring_provider IS NOT NULL")
    if has_columns(claims, "state"):
        density = count_fn("provider_id").alias("net_state_provider_density")
        lookups.append(Lookup(["state"], claims.groupBy("state").agg(density)))
        provider_aggs.append(count_fn("state").alias("net_provider_state_count"))
        formulas["net_multi_state_flag"] = flag("net_provider_state_count > 1")
    if provider_aggs:
        lookups.append(
            Lookup(["provider_id"], claims.groupBy("provider_id").agg(*provider_aggs))
        )
    return FeatureSet(lookups, formulas)


def geographic_features(claims: DataFrame) -> FeatureSet:
    """Score how unusual a claim's state is for its provider and its patient.

    Each ``_state_share`` is the fraction of the entity's claims in this state, ignoring null states. The
    score is one minus the mean of the non-null shares: 0 if both entities appear only in this state, close
    to 1 if both almost always appear elsewhere, and null if the state or both entities are null.
    """

    def build_state_share_lookup(entity: str, output_col: str) -> Lookup:
        state_counts = (
            claims.filter(f"{entity} IS NOT NULL AND state IS NOT NULL")
            .groupBy(entity, "state")
            .count()
        )
        state_counts = materialize(state_counts, "states")
        totals = Lookup(
            [entity], state_counts.groupBy(entity).agg(F.sum("count").alias("total"))
        )
        shares = attach(state_counts, totals, spread_by="state").selectExpr(
            entity, "state", f"count / total AS {output_col}"
        )
        return Lookup([entity, "state"], shares)

    mean_share = "coalesce((provider_state_share + patient_state_share) / 2, provider_state_share, patient_state_share)"
    return FeatureSet(
        [
            build_state_share_lookup("provider_id", "provider_state_share"),
            build_state_share_lookup("patient_id", "patient_state_share"),
        ],
        {"geographic_outlier_score": F.expr(f"1 - {mean_share}")},
    )
