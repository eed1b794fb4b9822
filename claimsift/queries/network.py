"""Queries on the network of providers, patients, referrers and states."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.features import network, rings
from claimsift.queries.tables import history
from claimsift.schema import ID


def provider_patient_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's provider-patient pair frequency and z-score, and the patient's distinct provider count."""
    claims = history(spark, data_dir)
    features = network.pair_features(network.visit_graph(claims)).apply(claims)
    return features.select(
        ID, "net_pair_frequency", "net_pair_zscore", "net_patient_provider_count"
    )


PROVIDER_PATIENT_PAIR_FEATURES_SQL = """
SELECT claim_id, net_pair_frequency, net_pair_zscore, net_patient_provider_count
FROM claims
LEFT JOIN (
    SELECT provider_id, patient_id, count(*) AS net_pair_frequency,
           (count(*) - avg(count(*)) OVER ()) / greatest(stddev_samp(count(*)) OVER (), 1e-6) AS net_pair_zscore
    FROM claims WHERE provider_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY provider_id, patient_id
) USING (provider_id, patient_id)
LEFT JOIN (
    SELECT patient_id, count(DISTINCT provider_id) AS net_patient_provider_count FROM claims GROUP BY patient_id
) USING (patient_id)
"""


def shared_patient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of providers that share patients, with the shared patient count."""
    return rings.shared_patients(history(spark, data_dir))


SHARED_PATIENT_PAIRS_SQL = """
WITH visits AS (
    SELECT provider_id, patient_id, count(*) OVER (PARTITION BY provider_id) AS patients
    FROM claims WHERE provider_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY provider_id, patient_id
)
SELECT a.provider_id AS provider_a, b.provider_id AS provider_b, count(*) AS shared_patients,
       a.patients AS patients_a, b.patients AS patients_b
FROM visits a JOIN visits b ON a.patient_id = b.patient_id AND a.provider_id < b.provider_id GROUP BY ALL
"""


def shared_patient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each provider's shared patient counts across all other providers."""
    return network.shared_patient_sums(network.visit_graph(history(spark, data_dir)))


SHARED_PATIENT_TOTALS_SQL = f"""
SELECT provider_id, coalesce(sum(shared_patients), 0)::BIGINT AS net_shared_patient_total
FROM (SELECT DISTINCT provider_id FROM claims WHERE provider_id IS NOT NULL)
LEFT JOIN (
    SELECT unnest([provider_a, provider_b]) AS provider_id, shared_patients FROM ({SHARED_PATIENT_PAIRS_SQL})
) USING (provider_id)
GROUP BY provider_id
"""


def shared_patient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate fraud rings: connected components of providers linked by high patient overlap."""
    return rings.find_provider_groups(history(spark, data_dir))


SHARED_PATIENT_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT unnest([provider_a, provider_b]) AS one, unnest([provider_b, provider_a]) AS other
    FROM ({SHARED_PATIENT_PAIRS_SQL})
    WHERE shared_patients >= 3 AND 4 * shared_patients >= greatest(patients_a, patients_b)
), reach AS (
    SELECT DISTINCT provider_id, provider_id AS reached FROM claims WHERE provider_id IS NOT NULL
    UNION
    SELECT provider_id, other FROM reach JOIN links ON one = reached
), members AS (
    SELECT provider_id, min(reached) AS group_id FROM reach GROUP BY provider_id
)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT provider_id) AS group_size, avg(is_fraud) AS group_fraud_rate
    FROM members JOIN claims USING (provider_id) GROUP BY group_id
) USING (group_id)
"""


def referral_state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's referral flag, its provider's referrer and state counts, and its state's provider count."""
    claims = history(spark, data_dir)
    features = network.referral_and_state_features(claims).apply(claims)
    state_columns = (
        "net_state_provider_density",
        "net_provider_state_count",
        "net_multi_state_flag",
    )
    return features.select(
        ID, "net_referral_chain_depth", "has_referral", *state_columns
    )


REFERRAL_STATE_FEATURES_SQL = """
SELECT claim_id, net_referral_chain_depth, (referring_provider IS NOT NULL)::INT AS has_referral,
       net_state_provider_density, net_provider_state_count,
       IF(net_provider_state_count > 1, 1, 0) AS net_multi_state_flag
FROM claims
LEFT JOIN (
    SELECT provider_id, count(DISTINCT referring_provider) AS net_referral_chain_depth,
           count(DISTINCT state) AS net_provider_state_count
    FROM claims GROUP BY provider_id
) USING (provider_id)
LEFT JOIN (
    SELECT state, count(DISTINCT provider_id) AS net_state_provider_density FROM claims GROUP BY state
) USING (state)
"""


def referral_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's depth in the referral graph and the root of its referral chain."""
    return rings.find_referral_chains(history(spark, data_dir))


REFERRAL_CHAIN_DEPTH_SQL = """
WITH RECURSIVE referrals AS (
    SELECT DISTINCT referring_provider AS source, provider_id AS target
    FROM claims WHERE referring_provider != provider_id
), providers AS (
    SELECT provider_id, (SELECT count(*) FROM referrals WHERE target = provider_id) AS referrer_count
    FROM (SELECT provider_id FROM claims UNION SELECT referring_provider FROM claims) WHERE provider_id IS NOT NULL
), reached (provider_id, chain_depth, origin_id) USING KEY (provider_id) AS (
    SELECT provider_id, 0, provider_id FROM providers WHERE referrer_count = 0
    UNION ALL
    SELECT target, min(chain_depth) + 1, min(origin_id) FROM reached JOIN referrals ON source = provider_id
    WHERE target NOT IN (SELECT provider_id FROM recurring.reached) GROUP BY target
)
SELECT * FROM providers LEFT JOIN reached USING (provider_id)
"""


def geographic_outlier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusual each claim's state is for its provider and patient, in the range [0, 1)."""
    claims = history(spark, data_dir)
    features = network.geographic_features(claims).apply(claims)
    return features.select(
        ID,
        "state",
        "provider_state_share",
        "patient_state_share",
        "geographic_outlier_score",
    )


GEOGRAPHIC_OUTLIER_SCORE_SQL = """
SELECT *, 1 - list_avg([provider_state_share, patient_state_share]) AS geographic_outlier_score
FROM (
    SELECT claim_id, state,
           CASE WHEN provider_id IS NOT NULL AND state IS NOT NULL
                THEN count(*) OVER (PARTITION BY provider_id, state) / count(state) OVER (PARTITION BY provider_id)
           END AS provider_state_share,
           CASE WHEN patient_id IS NOT NULL AND state IS NOT NULL
                THEN count(*) OVER (PARTITION BY patient_id, state) / count(state) OVER (PARTITION BY patient_id)
           END AS patient_state_share
    FROM claims
)
"""
