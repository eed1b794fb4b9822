"""Detect groups of providers connected by shared patients or referrals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import to_exact_fraction
from claimsift.operators.co_occurrence import TILE_SIZE, count_co_occurrences
from claimsift.operators.graph import connected_components, find_nearest_origins
from claimsift.operators.lookup import Lookup, attach
from claimsift.operators.running import with_row_number
from claimsift.schema import LABEL, ENTITY_COLUMNS
from claimsift.sources.scratch import materialize

MIN_SHARED_PATIENTS = 3
MIN_SHARED_FRACTION = 0.25

# Patients with more providers than this are excluded from pair generation where that does not affect the result.
HIGH_DEGREE_PATIENT_THRESHOLD = 32


def shared_patients(claims: DataFrame) -> DataFrame:
    """Return all provider pairs with a patient in common, with their shared and individual patient counts.

    The output is quadratic in a patient's provider count, so use this on extracts rather than full histories.
    To detect rings, use :func:`find_provider_groups`; for totals, use ``network.shared_patient_sums``.
    """
    pairs = count_co_occurrences(
        _with_member_struct(_get_provider_patient_pairs(claims), "patients"),
        "patient_id",
        "member",
        "providers",
    )
    return pairs.selectExpr(
        "member_a.provider_id AS provider_a",
        "member_b.provider_id AS provider_b",
        "shared AS shared_patients",
        "member_a.patients AS patients_a",
        "member_b.patients AS patients_b",
    )


def find_provider_links(
    claims: DataFrame,
    min_shared: int = MIN_SHARED_PATIENTS,
    min_fraction: float = MIN_SHARED_FRACTION,
    busy: int = HIGH_DEGREE_PATIENT_THRESHOLD,
) -> DataFrame:
    """Return ``(one, other)`` edges between providers with overlapping patients.

    Linked providers share at least ``min_shared`` patients and ``min_fraction`` of each one's patients.
    Not every qualifying edge is returned, but the connected components are preserved.

    Low-degree patients generate all pairs of their providers. Patients with more than ``busy`` providers,
    such as placeholder IDs, could generate millions, so providers that qualify through the same
    high-degree patients are linked to one representative instead. The rest is an exact set-similarity
    join with prefix filtering: a provider that requires ``t`` shared patients defers its ``t - 1``
    highest-degree ones, so two linked providers both retain their lowest-degree shared patient. Deferred
    patients are checked afterwards, and only for candidate pairs that could still reach the threshold.
    """
    fraction = to_exact_fraction(min_fraction)
    min_overlap = f"greatest({min_shared}, (patients * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator})"
    visits = (
        _get_provider_patient_pairs(claims)
        .filter(f"patients >= {min_shared} AND providers > 1")
        .withColumn("needed", F.expr(min_overlap))
    )
    by_degree_desc = [F.expr("-providers"), "patient_id"]
    ranked_visits = with_row_number(
        visits.filter(f"providers > {busy}"), ["provider_id"], by_degree_desc, "place"
    )
    ranked_visits = materialize(ranked_visits, "busy_visits")
    representatives = _find_representatives(ranked_visits)
    pairing_visits = _select_visits_for_pairing(ranked_visits, representatives)
    deferred_visits = materialize(
        ranked_visits.select(*ENTITY_COLUMNS).join(
            pairing_visits, list(ENTITY_COLUMNS), "left_anti"
        ),
        "aside",
    )
    candidate_visits = attach(
        visits.filter(f"providers <= {busy}").unionByName(pairing_visits),
        Lookup(
            ["provider_id"],
            deferred_visits.groupBy("provider_id").agg(F.count("*").alias("aside")),
        ),
        spread_by="patient_id",
    ).fillna({"aside": 0})
    candidates = materialize(
        count_co_occurrences(
            _with_member_struct(candidate_visits, "patients", "needed", "aside"),
            "patient_id",
            "member",
            "providers",
        )
        .filter(
            "member_a.patients >= member_b.needed AND member_b.patients >= member_a.needed"
        )
        .withColumn(
            "lacking", F.expr("greatest(member_a.needed, member_b.needed) - shared")
        )
        .filter("lacking <= member_a.aside + member_b.aside")
        .selectExpr(
            "member_a.provider_id AS one",
            "member_b.provider_id AS other",
            "lacking",
            "member_a",
            "member_b",
        ),
        "candidates",
    )
    representative_edges = representatives.selectExpr(
        "provider_id AS one", "explode(array(twin, leader)) AS other"
    ).filter("one != other")
    return (
        candidates.filter("lacking <= 0")
        .select("one", "other")
        .union(_verify_candidates(candidates, deferred_visits, visits))
        .union(representative_edges)
    )


def _find_representatives(ranked_visits: DataFrame) -> DataFrame:
    """Return ``(provider_id, twin, leader)`` for providers that can be linked through high-degree patients alone.

    ``twin`` has the same high-degree patients and an equal or lower overlap threshold, so it has every
    link that the provider has through those patients. ``leader`` has the same threshold (``needed``) and
    the same top ``needed`` patients by degree.
    """

    def hash_patient_set(condition: str) -> Column:
        return F.struct(
            *(
                F.expr(f"bit_xor(IF({condition}, xxhash64({seed}, patient_id), 0))")
                for seed in (1, 2)
            )
        )

    profiles = ranked_visits.groupBy("provider_id", "needed").agg(
        F.count("*").alias("busy"),
        hash_patient_set("true").alias("whole"),
        hash_patient_set("place <= needed").alias("core"),
    )
    profiles = materialize(profiles.filter("busy >= needed"), "busy_profiles")
    full_set_lookup = Lookup(
        ["whole"],
        profiles.groupBy("whole").agg(
            F.expr("min((needed, provider_id)).provider_id AS twin")
        ),
    )
    core_set_lookup = Lookup(
        ["core"], profiles.groupBy("core").agg(F.min("provider_id").alias("leader"))
    )
    representatives = attach(
        profiles, full_set_lookup, core_set_lookup, spread_by="provider_id"
    )
    return materialize(
        representatives.select("provider_id", "twin", "leader"), "representatives"
    )


def _select_visits_for_pairing(
    ranked_visits: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Prefix-filter the visits of ``twin`` representatives, keeping patients that span multiple ``leader`` groups."""
    representative_lookup = Lookup(
        ["provider_id"], representatives.filter("provider_id = twin").drop("twin")
    )
    prefix_visits = ranked_visits.filter("place >= needed").drop("place", "providers")
    representative_visits = attach(
        prefix_visits, representative_lookup, spread_by="patient_id", how="inner"
    )
    patient_stats = representative_visits.groupBy("patient_id").agg(
        F.count("*").alias("providers"), F.expr("min(leader) < max(leader) AS mixed")
    )
    cross_group_patients = Lookup(
        ["patient_id"], patient_stats.filter("mixed").drop("mixed")
    )
    return materialize(
        attach(
            representative_visits.drop("leader"),
            cross_group_patients,
            spread_by="provider_id",
            how="inner",
        ),
        "pairing",
    )


def _verify_candidates(
    candidates: DataFrame, deferred_visits: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return the candidate pairs that share at least ``lacking`` deferred patients.

    A provider can have many candidates and many deferred patients, so the join is salted by patient block.
    """
    num_blocks_sql = f"int(ceil(member.aside / {TILE_SIZE}))"
    salted_candidates = (
        candidates.filter("lacking > 0")
        .selectExpr(
            "one",
            "other",
            "lacking",
            "stack(2, member_a, other, member_b, one) AS (member, partner)",
        )
        .filter("member.aside > 0")
        .selectExpr(
            "*",
            "member.provider_id",
            f"explode(sequence(0, {num_blocks_sql} - 1)) AS block",
        )
    )
    block_counts = Lookup(
        ["provider_id"],
        salted_candidates.selectExpr(
            "provider_id", f"{num_blocks_sql} AS blocks"
        ).distinct(),
    )
    salted_visits = attach(
        deferred_visits, block_counts, spread_by="patient_id", how="inner"
    ).selectExpr(*ENTITY_COLUMNS, "int(pmod(xxhash64(patient_id), blocks)) AS block")
    join_keys = ["provider_id", "block"]
    patients_by_block = Lookup(
        join_keys,
        salted_visits.groupBy(join_keys).agg(F.collect_list("patient_id").alias("ids")),
    )
    return (
        attach(
            salted_candidates.drop("member"),
            patients_by_block,
            spread_by="partner",
            how="inner",
        )
        .selectExpr("one", "other", "lacking", "partner", "explode(ids) AS patient_id")
        .join(
            visits.selectExpr("provider_id AS partner", "patient_id"),
            ["partner", "patient_id"],
            "left_semi",
        )
        .groupBy("one", "other", "lacking")
        .agg(F.count_distinct("patient_id").alias("found"))
        .filter("found >= lacking")
        .select("one", "other")
    )


def find_provider_groups(claims: DataFrame, **link_options) -> DataFrame:
    """Return each provider's connected component in :func:`find_provider_links`, with its size and fraud rate."""
    components = connected_components(find_provider_links(claims, **link_options)).toDF(
        "provider_id", "group_id"
    )
    members = materialize(
        claims.filter("provider_id IS NOT NULL")
        .groupBy("provider_id")
        .agg(F.sum(LABEL).alias("frauds"), F.count(LABEL).alias("labelled"))
        .join(components, "provider_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "provider_id")),
        "members",
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.expr("try_divide(sum(frauds), sum(labelled)) AS group_fraud_rate"),
    )
    return attach(
        members.select("provider_id", "group_id"),
        Lookup(["group_id"], group_stats),
        spread_by="provider_id",
    )


def find_referral_chains(claims: DataFrame) -> DataFrame:
    """Return each provider's referrer count and distance from the nearest provider with no incoming referrals.

    Depth and origin are null for providers that are reachable only from referral cycles with no origin.
    """
    edges = claims.selectExpr(
        "referring_provider AS source", "provider_id AS target"
    ).distinct()
    edges = materialize(edges, "referrals")
    providers = materialize(
        edges.selectExpr(
            "stack(2, source, false, target, source != target) AS (provider_id, referred)"
        )
        .filter("provider_id IS NOT NULL")
        .groupBy("provider_id")
        .agg(F.count_if("referred").alias("referrer_count")),
        "providers",
    )
    origins = providers.filter("referrer_count = 0").selectExpr("provider_id AS node")
    nearest_origins = find_nearest_origins(edges.filter("source != target"), origins)
    return providers.join(
        nearest_origins.toDF("provider_id", "chain_depth", "origin_id").hint("merge"),
        "provider_id",
        "left",
    )


def _get_provider_patient_pairs(claims: DataFrame) -> DataFrame:
    """Return distinct provider-patient pairs with counts of ``patients`` per provider and ``providers`` per patient."""
    pairs = materialize(claims.select(*ENTITY_COLUMNS).dropna().distinct(), "visits")
    patient_counts = Lookup(
        ["provider_id"],
        pairs.groupBy("provider_id").agg(F.count("*").alias("patients")),
    )
    provider_counts = Lookup(
        ["patient_id"], pairs.groupBy("patient_id").agg(F.count("*").alias("providers"))
    )
    with_patient_counts = attach(pairs, patient_counts, spread_by="patient_id")
    return materialize(
        attach(with_patient_counts, provider_counts, spread_by="provider_id"), "visits"
    )


def _with_member_struct(visits: DataFrame, *attribute_cols: str) -> DataFrame:
    """Pack the provider ID and attributes into a struct to avoid a join after pair generation."""
    return visits.select(
        "patient_id",
        "providers",
        F.struct("provider_id", *attribute_cols).alias("member"),
    )
