"""Queries for calendar, rolling-window and claim velocity features."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.features import activity, temporal
from claimsift.features.temporal import HOLIDAYS, PATIENT_WINDOWS, PROVIDER_WINDOWS
from claimsift.queries.tables import HISTORY, expand_template, history
from claimsift.schema import ID


def _counts_sql(
    relation: str, entity_col: str, prefix: str, window_days: tuple[int, ...]
) -> str:
    template = f"nullif(count(*) FILTER (earlier.claim_date > claim.claim_date - INTERVAL # DAY), 0) AS {prefix}_#d"
    return f"""
    SELECT claim.claim_id, {expand_template(template, window_days)}
    FROM {relation} claim LEFT JOIN {relation} earlier
      ON earlier.{entity_col} = claim.{entity_col} AND earlier.claim_date <= claim.claim_date
     AND (earlier.claim_date, earlier.claim_id) <= (claim.claim_date, claim.claim_id)
    GROUP BY claim.claim_id
    """


def _gap_sql(entity_col: str) -> str:
    previous_date = f"lag(claim_date) OVER (PARTITION BY {entity_col} ORDER BY claim_date NULLS LAST, claim_id)"
    return f"IF({entity_col} IS NULL, 0, coalesce((epoch_us(claim_date) - epoch_us({previous_date})) / 86400e6, 0))"


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's date parts and its weekend, month start/end and near-holiday flags."""
    claims = history(spark, data_dir)
    features = temporal.calendar_features(claims)
    return features.apply(claims).select(ID, *features.formulas)


_NEAR_HOLIDAY = " OR ".join(
    f"month = {month} AND abs(day_of_month - {day}) <= 2" for month, day in HOLIDAYS
)

CALENDAR_FEATURES_SQL = f"""
SELECT claim_id, (isodow(claim_date) - 1)::INT AS day_of_week, IF(day_of_week >= 5, 1, 0) AS is_weekend,
       month(claim_date)::INT AS month, quarter(claim_date)::INT AS quarter, day(claim_date)::INT AS day_of_month,
       IF(day_of_month >= 28, 1, 0) AS is_month_end, IF(day_of_month <= 3, 1, 0) AS is_month_start,
       IF({_NEAR_HOLIDAY}, 1, 0) AS is_near_holiday
FROM claims
"""


def provider_rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's rolling 7 to 90-day claim counts and 7-day/90-day velocity ratio for each claim."""
    features = temporal.with_provider_timeline(history(spark, data_dir), mean_claims=())
    return features.select(
        ID,
        *(f"prov_claims_{days}d" for days in PROVIDER_WINDOWS),
        "prov_velocity_ratio",
    )


PROVIDER_ROLLING_COUNTS_SQL = f"""
SELECT *, prov_claims_7d / prov_claims_90d AS prov_velocity_ratio
FROM ({_counts_sql("claims", "provider_id", "prov_claims", PROVIDER_WINDOWS)})
"""


def provider_rolling_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling mean amount over the provider's last 7 to 90 claims, as of each claim."""
    features = temporal.with_provider_timeline(history(spark, data_dir), count_days=())
    return features.select(ID, *(f"prov_amount_{size}d" for size in PROVIDER_WINDOWS))


_ROLLING_MEAN = "IF(provider_id IS NULL, NULL, avg(claim_amount) OVER (billed ROWS # - 1 PRECEDING)) AS prov_amount_#d"

PROVIDER_ROLLING_AMOUNTS_SQL = f"""
SELECT claim_id, {expand_template(_ROLLING_MEAN, PROVIDER_WINDOWS)} FROM {HISTORY}
WINDOW billed AS (PARTITION BY provider_id ORDER BY claim_date NULLS LAST, claim_id)
"""


def provider_claim_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since the provider's previous claim and the derived claim velocity."""
    features = temporal.with_provider_timeline(
        history(spark, data_dir), count_days=(), mean_claims=()
    )
    return features.select(ID, "prov_days_since_last_claim", "prov_claim_velocity")


PROVIDER_CLAIM_GAPS_SQL = f"""
SELECT *, 1 / IF(prov_days_since_last_claim = 0, 999, prov_days_since_last_claim) AS prov_claim_velocity
FROM (SELECT claim_id, {_gap_sql("provider_id")} AS prov_days_since_last_claim FROM claims)
"""


def patient_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since the patient's previous claim and their rolling 7 and 30-day claim counts."""
    features = temporal.with_patient_timeline(history(spark, data_dir))
    return features.select(ID, *temporal.PATIENT_MEASURES.columns)


def patient_time_features_sql(relation: str) -> str:
    return f"""
    SELECT * FROM (SELECT claim_id, {_gap_sql("patient_id")} AS patient_days_since_last_claim FROM {relation})
    JOIN ({_counts_sql(relation, "patient_id", "patient_claims", PATIENT_WINDOWS)}) USING (claim_id)
    """


PATIENT_TIME_FEATURES_SQL = patient_time_features_sql("claims")


def provider_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time provider features for each claim, using only strictly earlier claims."""
    features = activity.with_prior_profile(history(spark, data_dir))
    return features.select(ID, features.colRegex("`prior_.*`"))


_PRIOR_PROFILE = {
    "prior_claim_count": "count(claim_amount)",
    "prior_mean_amount": "avg(claim_amount)",
    "prior_max_amount": "max(claim_amount)",
    "prior_unique_patients": "count(DISTINCT patient_id)",
    "prior_approval_rate": "avg(IF(approved_amount > 0, 1, 0))",
}

PROVIDER_FEATURES_AS_OF_SQL = f"""
SELECT * FROM (SELECT claim_id FROM claims) LEFT JOIN (
    SELECT claim_id, {", ".join(f"{aggregate} OVER earlier AS {name}" for name, aggregate in _PRIOR_PROFILE.items())}
    FROM {HISTORY} WHERE provider_id IS NOT NULL AND claim_date IS NOT NULL
    WINDOW earlier AS (PARTITION BY provider_id ORDER BY epoch_us(claim_date)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) USING (claim_id)
"""


def provider_claim_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's daily, weekly and monthly claim counts with the period-over-period change."""
    return activity.period_counts(history(spark, data_dir))


_PERIOD_COUNTS = """
SELECT provider_id, '#' AS grain, date_trunc('#', claim_date)::DATE AS period_start,
       (period_start - INTERVAL 1 #)::DATE AS previous_start, count(*) AS claim_count
FROM claims WHERE provider_id IS NOT NULL AND claim_date IS NOT NULL GROUP BY ALL
"""

PROVIDER_CLAIM_FREQUENCY_SQL = f"""
WITH periods AS ({expand_template(_PERIOD_COUNTS, ("day", "week", "month"), " UNION ALL ")})
SELECT own.* EXCLUDE (previous_start), own.claim_count - coalesce(previous.claim_count, 0) AS acceleration
FROM periods own LEFT JOIN periods previous
  ON previous.provider_id = own.provider_id AND previous.grain = own.grain
 AND previous.period_start = own.previous_start
"""
