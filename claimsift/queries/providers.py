"""Provider profile queries."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.features import provider
from claimsift.queries.tables import HISTORY, history, table
from claimsift.schema import ID


def provider_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's claim count, amount statistics (mean, stddev, max) and distinct patient count."""
    return provider.provider_statistics(history(spark, data_dir))


def provider_stats_sql(relation: str) -> str:
    return f"""
    SELECT provider_id, count(claim_amount) AS total_claims, avg(claim_amount) AS mean_amount,
           stddev_samp(claim_amount) AS std_amount, max(claim_amount) AS max_amount,
           count(DISTINCT patient_id) AS unique_patients
    FROM {relation} WHERE provider_id IS NOT NULL GROUP BY provider_id
    """


PROVIDER_STATS_SQL = provider_stats_sql(HISTORY)


def provider_billing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's claim amount statistics, deviation from the global mean and approval rate."""
    return provider.billing_profile(history(spark, data_dir))


PROVIDER_BILLING_PROFILE_SQL = f"""
SELECT provider_id, count(claim_amount) AS prov_claim_count, avg(claim_amount) AS prov_mean_amount,
       stddev_samp(claim_amount) AS prov_std_amount, median(claim_amount) AS prov_median_amount,
       max(claim_amount) AS prov_max_amount, min(claim_amount) AS prov_min_amount,
       coalesce(sum(claim_amount), 0) AS prov_sum_amount,
       prov_max_amount - prov_min_amount AS prov_amount_range,
       prov_std_amount / IF(prov_mean_amount = 0, 1, prov_mean_amount) AS prov_cv_amount,
       (prov_mean_amount - overall) / greatest(overall, 1) AS prov_amount_vs_global,
       count(*) FILTER (approved_amount > 0) / count(*) AS prov_approval_rate
FROM (SELECT *, avg(claim_amount) OVER () AS overall FROM {HISTORY})
WHERE provider_id IS NOT NULL GROUP BY provider_id, overall
"""


def provider_patient_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's distinct patient and code counts and claims-per-patient statistics."""
    return provider.patient_mix(history(spark, data_dir))


PROVIDER_PATIENT_MIX_SQL = """
SELECT provider_id, count(DISTINCT patient_id) AS prov_unique_patients,
       list_avg(map_values(histogram(patient_id))) AS prov_avg_claims_per_patient,
       list_max(map_values(histogram(patient_id)))::BIGINT AS prov_max_claims_per_patient,
       list_stddev_samp(map_values(histogram(patient_id))) AS prov_std_claims_per_patient,
       count(DISTINCT diagnosis_code) AS prov_diagnosis_diversity,
       count(DISTINCT procedure_code) AS prov_procedure_diversity
FROM claims WHERE provider_id IS NOT NULL GROUP BY provider_id
"""


def provider_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's distinct patient and code counts and median amount using bounded memory."""
    return provider.approximate_profile(history(spark, data_dir))


def specialty_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relative deviation of each claim amount from its specialty mean."""
    claims = history(spark, data_dir)
    features = provider.specialty_features(claims).apply(claims)
    return features.select(ID, "specialty_mean_amount", "prov_specialty_deviation")


SPECIALTY_DEVIATION_SQL = f"""
SELECT claim_id, IF(specialty IS NULL, NULL, avg(claim_amount) OVER (PARTITION BY specialty)) AS specialty_mean_amount,
       (claim_amount - specialty_mean_amount) / IF(specialty_mean_amount = 0, 1, specialty_mean_amount)
           AS prov_specialty_deviation
FROM {HISTORY}
"""


def provider_peer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's distinct patient count with the mean of the other providers in the same specialty."""
    return provider.peer_volume(history(spark, data_dir))


PROVIDER_PEER_VOLUME_SQL = """
SELECT *, count(*) OVER peers AS peer_count, avg(unique_patients) OVER peers AS peer_mean_patients,
       unique_patients / IF(peer_mean_patients = 0, 1, peer_mean_patients) AS relative_volume
FROM (
    SELECT provider_id, specialty, count(DISTINCT patient_id) AS unique_patients
    FROM claims WHERE provider_id IS NOT NULL AND specialty IS NOT NULL GROUP BY ALL
)
WINDOW peers AS (PARTITION BY specialty ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
"""


def out_of_network_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each provider's claims billed while out of network."""
    return provider.out_of_network_shares(
        history(spark, data_dir), table(spark, data_dir, "network_periods")
    )


OUT_OF_NETWORK_RATIO_SQL = """
SELECT provider_id, count(*) AS dated_claims, count(*) FILTER (outside) AS out_of_network_claims,
       out_of_network_claims / dated_claims AS out_of_network_ratio
FROM (
    SELECT provider_id, NOT EXISTS (
        FROM network_periods period
        WHERE period.provider_id = claim.provider_id
          AND (start_date IS NULL OR start_date <= claim_date::DATE)
          AND (end_date IS NULL OR claim_date::DATE <= end_date)
    ) AS outside
    FROM claims claim WHERE provider_id IS NOT NULL AND claim_date IS NOT NULL
) GROUP BY provider_id
"""
