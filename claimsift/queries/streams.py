"""Streaming queries that read a table as a stream and run until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.risk import RISK_BANDS
from claimsift.models.boosting import Overrides
from claimsift.preparation.splitting import FOLDS
from claimsift.queries.evaluation import RISK_CATEGORY
from claimsift.queries.models import train_and_save_stack
from claimsift.queries.providers import provider_stats_sql
from claimsift.queries.tables import (
    HISTORY,
    LATEST_MESSAGES,
    MESSAGES,
    expand_template,
    history,
    output_path,
    table_path,
)
from claimsift.queries.timelines import patient_time_features_sql
from claimsift.schema import CLAIM_FEED_SCHEMA, CLAIMS_SCHEMA, SCORE_LOG_SCHEMA
from claimsift.streaming.alerts import ClaimAlerts
from claimsift.streaming.corrections import PatientFeatures, ProviderProfiles
from claimsift.streaming.job import read_stream
from claimsift.streaming.monitoring import DailyScoreSummary
from claimsift.streaming.scoring import ClaimScoring
from claimsift.streaming.velocity import ProviderVelocity


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "claim_feed"), CLAIM_FEED_SCHEMA)


def stream_claim_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per message whose amount, procedure count or duration is an outlier against historical claims."""
    job = ClaimAlerts(
        spark, output_path(spark, output, "alerts"), history(spark, data_dir)
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_CLAIM_ALERTS_SQL = f"""
SELECT message_id, claim_id, provider_id, sent_at,
       IF(claim_amount > (SELECT quantile_cont(claim_amount, 0.95) FROM {HISTORY}), 1, 0) AS claim_is_high_value,
       IF(num_procedures > (SELECT quantile_cont(num_procedures::DOUBLE, 0.95) FROM claims), 1, 0)
           AS high_procedure_count,
       IF(abs(service_days - (SELECT avg(service_days) FROM claims))
          > (SELECT 2 * greatest(stddev_samp(service_days), 1e-6) FROM claims), 1, 0) AS service_duration_anomaly
FROM {MESSAGES} WHERE claim_is_high_value + high_procedure_count + service_duration_anomaly > 0
"""


def stream_provider_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute running statistics per provider over the latest version of each claim in the feed."""
    return ProviderProfiles(spark, output_path(spark, output, "profiles")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_PROVIDER_PROFILE_SQL = provider_stats_sql(LATEST_MESSAGES)


def stream_patient_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute days since the patient's previous claim and rolling counts for the latest version of each feed claim."""
    return PatientFeatures(spark, output_path(spark, output, "patients")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_PATIENT_FEATURES_SQL = f"""
WITH current AS (
    SELECT claim_id, patient_id, claim_date FROM {LATEST_MESSAGES}
    WHERE patient_id IS NOT NULL AND claim_date IS NOT NULL
)
SELECT * FROM current JOIN ({patient_time_features_sql("current")}) USING (claim_id)
"""


def stream_provider_velocity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute rolling 1, 7, 30 and 90-day claim counts for each day on which a provider has claims."""
    claims = read_stream(spark, table_path(data_dir, "claims"), CLAIMS_SCHEMA)
    return ProviderVelocity(spark, output_path(spark, output, "velocity")).catch_up(
        claims
    )


STREAM_PROVIDER_VELOCITY_SQL = f"""
SELECT provider_id, claim_day,
       {expand_template("count(*) FILTER (claim_day - claim_date::DATE BETWEEN 0 AND # - 1) AS claims_#d", (1, 7, 30, 90))},
       claims_7d / claims_90d AS velocity_ratio
FROM (SELECT DISTINCT provider_id, claim_date::DATE AS claim_day FROM claims WHERE claim_date IS NOT NULL)
JOIN claims USING (provider_id) GROUP BY provider_id, claim_day
"""


def stream_score_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise each model's daily flag rate, risk band counts and scoring failures."""
    score_log = read_stream(
        spark, table_path(data_dir, "model_scores"), SCORE_LOG_SCHEMA
    )
    return DailyScoreSummary(spark, output_path(spark, output, "monitoring")).catch_up(
        score_log
    )


STREAM_SCORE_SUMMARY_SQL = f"""
SELECT model_name, scored_at::DATE AS score_day, count(score) AS total_claims, count(*) - count(score) AS failed_scores,
       count(*) FILTER (score >= 0.5) AS flagged_claims, avg((score >= 0.5)::INT) AS flag_rate,
       avg(score) AS mean_score, max(score) AS max_score,
       {expand_template(f"count(*) FILTER ({RISK_CATEGORY} = '#') AS #_claims", RISK_BANDS)}
FROM (SELECT DISTINCT * REPLACE (IF(score BETWEEN 0 AND 1, score, NULL) AS score) FROM model_scores)
GROUP BY model_name, score_day
"""


def stream_score_claims(
    spark: SparkSession,
    data_dir: str,
    settings: Overrides | None = None,
    folds: int = FOLDS,
    output: str | None = None,
) -> DataFrame:
    """Return the latest prediction per claim in the feed, using a stacked ensemble trained on historical claims."""
    model_dir = train_and_save_stack(spark, data_dir, settings, folds, output)
    job = ClaimScoring(
        spark,
        output_path(spark, output, "scoring"),
        model_dir,
        history(spark, data_dir),
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))
