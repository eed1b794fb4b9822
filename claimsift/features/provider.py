"""Provider billing features: amounts, patients, codes, peer comparisons and network status.

All aggregates use map-side partial aggregation, so even a very large provider yields one row per task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.features.claim import Norms
from claimsift.features.feature_set import FeatureSet
from claimsift.features.network import visit_counts
from claimsift.functions.aggregates import sample_stddev, mean
from claimsift.functions.arithmetic import flag, number, safe_divide
from claimsift.operators.lookup import Lookup, attach
from claimsift.operators.quantiles import exact_quantiles
from claimsift.schema import has_columns
from claimsift.session import run_concurrently

CODE_DIVERSITY = {
    "diagnosis_code": "prov_diagnosis_diversity",
    "procedure_code": "prov_procedure_diversity",
}

# About 0.8% standard error for distinct counts, and 0.1% rank error for medians.
HLL_PRECISION_BITS = 14
MEDIAN_ACCURACY = 1_000


def provider_features(
    claims: DataFrame,
    norms: Norms,
    visits: DataFrame | None = None,
    provider_attributes: DataFrame | None = None,
) -> FeatureSet:
    """Build provider profile features. Codes in ``provider_attributes``, if given, must be unique per provider.

    Unlike ``activity.with_prior_profile``, this covers all input claims, including those after the current one.
    """
    patient_stats = (
        patient_mix(claims, visits)
        if provider_attributes is None
        else patient_mix(provider_attributes, visits, F.count)
    )
    profile = billing_profile(claims, norms).join(patient_stats, "provider_id")
    return FeatureSet([Lookup(["provider_id"], profile)])


def billing_profile(claims: DataFrame, norms: Norms | None = None) -> DataFrame:
    """Compute each provider's amount statistics, relative deviation from the global mean and approval rate."""
    provider_claims = _drop_null_providers(claims)
    (global_mean, _), medians = run_concurrently(
        claims.sparkSession,
        [
            lambda: (norms or Norms.of(claims, ["claim_amount"], limited=[])).moments[
                "claim_amount"
            ],
            lambda: exact_quantiles(
                provider_claims,
                ["provider_id"],
                "claim_amount",
                {"prov_median_amount": 0.5},
            ),
        ],
    )
    approval_aggs = {}
    if "approved_amount" in claims.columns:
        approval_aggs["prov_approval_rate"] = F.avg(flag("approved_amount > 0"))
    amount_stats = provider_claims.groupBy("provider_id").agg(
        F.count("claim_amount").alias("prov_claim_count"),
        mean("claim_amount").alias("prov_mean_amount"),
        sample_stddev("claim_amount").alias("prov_std_amount"),
        F.max("claim_amount").alias("prov_max_amount"),
        F.min("claim_amount").alias("prov_min_amount"),
        F.expr("coalesce(sum(claim_amount), 0) AS prov_sum_amount"),
        *(aggregate.alias(name) for name, aggregate in approval_aggs.items()),
    )
    global_mean_sql = number(global_mean)
    return amount_stats.join(medians, "provider_id", "left").select(
        "provider_id",
        "prov_claim_count",
        *(
            f"prov_{statistic}_amount"
            for statistic in ("mean", "std", "median", "max", "min", "sum")
        ),
        F.expr("prov_max_amount - prov_min_amount AS prov_amount_range"),
        safe_divide("prov_std_amount", "prov_mean_amount").alias("prov_cv_amount"),
        F.expr(
            f"(prov_mean_amount - {global_mean_sql}) / greatest({global_mean_sql}, 1) AS prov_amount_vs_global"
        ),
        *approval_aggs,
    )


def patient_mix(
    claims: DataFrame,
    visits: DataFrame | None = None,
    count_fn: Callable[[str], Column] = F.count_distinct,
) -> DataFrame:
    """Compute each provider's distinct patients, claims per patient and distinct codes, skipping missing columns.

    If codes are already unique per provider, pass ``F.count`` as ``count_fn`` to avoid shuffling them.
    """
    provider_claims = _drop_null_providers(claims)
    code_aggs = [
        count_fn(code_col).alias(name)
        for code_col, name in CODE_DIVERSITY.items()
        if code_col in claims.columns
    ]
    diversity = (
        provider_claims.groupBy("provider_id").agg(*code_aggs)
        if code_aggs
        else provider_claims.select("provider_id").distinct()
    )
    if visits is None and "patient_id" not in claims.columns:
        return diversity
    patient_stats = (
        _drop_null_providers(visit_counts(claims) if visits is None else visits)
        .groupBy("provider_id")
        .agg(
            F.count("net_pair_frequency").alias("prov_unique_patients"),
            F.avg("net_pair_frequency").alias("prov_avg_claims_per_patient"),
            F.max("net_pair_frequency").alias("prov_max_claims_per_patient"),
            F.stddev_samp("net_pair_frequency").alias("prov_std_claims_per_patient"),
        )
    )
    return patient_stats.join(diversity, "provider_id")


def provider_statistics(claims: DataFrame) -> DataFrame:
    """Aggregate volume, amounts and patients per provider. Without ``patient_id``, each claim counts as a patient."""
    patient_count = (
        F.count_distinct("patient_id")
        if "patient_id" in claims.columns
        else F.count("claim_amount")
    )
    return (
        _drop_null_providers(claims)
        .groupBy("provider_id")
        .agg(
            F.count("claim_amount").alias("total_claims"),
            mean("claim_amount").alias("mean_amount"),
            sample_stddev("claim_amount").alias("std_amount"),
            F.max("claim_amount").alias("max_amount"),
            patient_count.alias("unique_patients"),
        )
    )


def approximate_profile(claims: DataFrame) -> DataFrame:
    """Estimate distinct counts and the median per provider with fixed-size sketches, in one pass and one shuffle."""
    distinct_counts = (
        F.hll_sketch_estimate(
            F.hll_sketch_agg(_hash_for_sketch(source_col), HLL_PRECISION_BITS)
        ).alias(name)
        for source_col, name in {
            "patient_id": "prov_unique_patients",
            **CODE_DIVERSITY,
        }.items()
    )
    return (
        _drop_null_providers(claims)
        .groupBy("provider_id")
        .agg(
            F.count("claim_amount").alias("prov_claim_count"),
            *distinct_counts,
            F.percentile_approx("claim_amount", 0.5, MEDIAN_ACCURACY).alias(
                "prov_median_amount"
            ),
        )
    )


def specialty_features(claims: DataFrame) -> FeatureSet:
    """Build features for the mean amount per specialty and each claim's relative deviation from it."""
    if not has_columns(claims, "specialty"):
        return FeatureSet()
    means = claims.groupBy("specialty").agg(
        F.avg("claim_amount").alias("specialty_mean_amount")
    )
    relative_deviation = safe_divide(
        "claim_amount - specialty_mean_amount", "specialty_mean_amount"
    )
    return FeatureSet(
        [Lookup(["specialty"], means)], {"prov_specialty_deviation": relative_deviation}
    )


def peer_volume(claims: DataFrame) -> DataFrame:
    """Compare each provider's patient count in a specialty with the mean of that specialty's other providers."""
    volumes = (
        claims.filter("provider_id IS NOT NULL AND specialty IS NOT NULL")
        .groupBy("provider_id", "specialty")
        .agg(F.count_distinct("patient_id").alias("unique_patients"))
    )
    specialty_totals = volumes.groupBy("specialty").agg(
        F.expr("count(*) - 1 AS peer_count"),
        F.sum("unique_patients").alias("all_patients"),
    )
    return (
        attach(
            volumes, Lookup(["specialty"], specialty_totals), spread_by="provider_id"
        )
        .withColumn(
            "peer_mean_patients",
            F.expr("try_divide(all_patients - unique_patients, peer_count)"),
        )
        .withColumn(
            "relative_volume", safe_divide("unique_patients", "peer_mean_patients")
        )
        .drop("all_patients")
    )


def out_of_network_shares(claims: DataFrame, network_periods: DataFrame) -> DataFrame:
    """Compute the fraction of each provider's dated claims that fall outside all of its network periods.

    To avoid a range join, claims and periods are aggregated to one row per provider and calendar day.
    A running count of open periods then determines whether each day is covered.
    """
    claim_events = claims.filter(
        "provider_id IS NOT NULL AND claim_date IS NOT NULL"
    ).selectExpr(
        "provider_id",
        "unix_date(to_date(claim_date)) AS day",
        "0 AS opened",
        "1 AS claims",
    )
    period_events = (
        network_periods.selectExpr(
            "provider_id",
            f"coalesce(unix_date(start_date), {-(2**30)}) AS first_day",
            f"coalesce(unix_date(end_date), {2**30}) AS last_day",
        )
        .filter("first_day <= last_day")
        .selectExpr(
            "provider_id",
            "stack(2, first_day, 1, last_day + 1, -1) AS (day, opened)",
            "0 AS claims",
        )
    )
    daily_totals = (
        claim_events.unionByName(period_events)
        .groupBy("provider_id", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("claims").alias("claims"))
    )
    return (
        daily_totals.withColumn(
            "open_periods",
            F.sum("opened").over(Window.partitionBy("provider_id").orderBy("day")),
        )
        .groupBy("provider_id")
        .agg(
            F.expr("sum(claims) AS dated_claims"),
            F.expr("sum(IF(open_periods = 0, claims, 0)) AS out_of_network_claims"),
        )
        .filter("dated_claims > 0")
        .withColumn(
            "out_of_network_ratio", F.expr("out_of_network_claims / dated_claims")
        )
    )


def _drop_null_providers(df: DataFrame) -> DataFrame:
    return df.filter("provider_id IS NOT NULL")


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null values so that the HLL sketch counts empty strings, which it would otherwise skip."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))
