"""Queries that rank and evaluate the scores logged by external models."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.evaluation import decisions, estimates, predictions, ranking
from claimsift.functions.risk import PREDICTION_COLUMNS, RISK_BANDS
from claimsift.plans.report import write_report
from claimsift.plans.score import export
from claimsift.queries.tables import (
    HISTORY,
    expand_template,
    history,
    read_labelled_scores,
    output_path,
    table,
)
from claimsift.schema import ID, ENTITY_COLUMNS
from claimsift.sources.scratch import materialize

_USABLE_SCORES = "(SELECT DISTINCT model_name, claim_id, score FROM model_scores WHERE score BETWEEN 0 AND 1)"

_SCORED_CLAIMS = f"""(
    SELECT model_name, claim_id, score, is_fraud, claim_date, (score >= 0.5)::INT AS flagged
    FROM {_USABLE_SCORES} JOIN claims USING (claim_id) WHERE is_fraud IN (0, 1)
)"""

RISK_CATEGORY = """CASE WHEN score <= 0.2 THEN 'low' WHEN score <= 0.5 THEN 'medium'
                        WHEN score <= 0.8 THEN 'high' WHEN score <= 1 THEN 'critical' END"""


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.with_predictions(
        predictions.get_valid_scores(table(spark, data_dir, "model_scores"))
    )


def _metrics_sql(scores_table: str, group_keys: str) -> str:
    """Build the metrics SQL. ROC AUC uses the rank-sum formula; average precision averages over the positives."""
    return f"""
    SELECT {group_keys}, avg((flagged = is_fraud)::INT) AS accuracy,
           coalesce(avg(is_fraud) FILTER (flagged = 1), 0) AS precision,
           coalesce(avg(flagged) FILTER (is_fraud = 1), 0) AS recall,
           2 * sum(flagged * is_fraud) / greatest(sum(flagged + is_fraud), 1) AS f1_score,
           (sum(mid_rank * is_fraud) - sum(is_fraud) * (sum(is_fraud) + 1) / 2)
               / nullif(sum(is_fraud) * sum(1 - is_fraud), 0) AS auc_roc,
           avg(precision_here) FILTER (is_fraud = 1) AS auc_pr,
           count(*) AS total_samples, count(*) FILTER (is_fraud = 1) AS total_fraud,
           count(*) FILTER (is_fraud = 0) AS total_legitimate, count(*) FILTER (flagged = 1) AS predicted_fraud,
           count(*) FILTER (flagged = 1 AND is_fraud = 1) AS true_positives,
           count(*) FILTER (flagged = 1 AND is_fraud = 0) AS false_positives,
           count(*) FILTER (flagged = 0 AND is_fraud = 0) AS true_negatives,
           count(*) FILTER (flagged = 0 AND is_fraud = 1) AS false_negatives
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
               avg(is_fraud) OVER falling AS precision_here
        FROM {scores_table}
        WINDOW rising AS (PARTITION BY {group_keys} ORDER BY score), falling AS (PARTITION BY {group_keys} ORDER BY score DESC)
    ) GROUP BY {group_keys}
    """


def export_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each model's predictions, with fraud flag, risk band and rank, to Parquet and CSV."""
    export_dir = output_path(spark, output, "export")
    score_log = table(spark, data_dir, "model_scores")
    parquet_df, _ = export(
        score_log, f"{export_dir}/predictions.parquet", f"{export_dir}/predictions.csv"
    )
    return parquet_df


EXPORT_PREDICTIONS_SQL = f"""
SELECT model_name, claim_id, round_even(score * 1e6, 0) / 1e6 AS fraud_probability,
       (score >= 0.5)::INT AS fraud_prediction, {RISK_CATEGORY} AS risk_category,
       row_number() OVER (PARTITION BY model_name ORDER BY fraud_probability DESC, claim_id) AS risk_rank
FROM {_USABLE_SCORES}
"""


def top_risk_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 100 highest-risk claims, enriched with claim details for investigators."""
    detail_columns = (*ENTITY_COLUMNS, "claim_date", "claim_amount")
    top_claims = predictions.get_top_risk_predictions(
        _predictions(spark, data_dir),
        history(spark, data_dir).select(ID, *detail_columns),
    )
    return top_claims.select(
        "model_name", "risk_rank", ID, *PREDICTION_COLUMNS, *detail_columns
    )


TOP_RISK_CLAIMS_SQL = f"""
SELECT model_name, risk_rank::INT AS risk_rank, claim_id, fraud_probability, fraud_prediction, risk_category,
       provider_id, patient_id, claim_date, claim_amount
FROM ({EXPORT_PREDICTIONS_SQL}) LEFT JOIN {HISTORY} USING (claim_id) WHERE risk_rank <= 100
"""


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's flagged claim count, probability statistics and risk band distribution."""
    return predictions.summarise_predictions(
        materialize(_predictions(spark, data_dir).drop(ID), "predictions")
    )


SCORE_SUMMARY_SQL = f"""
SELECT model_name, count(*) AS total_claims, count(*) FILTER (fraud_prediction = 1) AS flagged_claims,
       avg(fraud_prediction) AS flag_rate, avg(fraud_probability) AS mean_probability,
       median(fraud_probability) AS median_probability, max(fraud_probability) AS max_probability,
       {expand_template("count(*) FILTER (risk_category = '#') AS #_claims", RISK_BANDS)},
       {expand_template("#_claims / total_claims AS #_share", RISK_BANDS)}
FROM ({EXPORT_PREDICTIONS_SQL}) GROUP BY model_name
"""


def evaluation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full evaluation report for the logged models and return 14 metrics per model."""
    return write_report(
        read_labelled_scores(spark, data_dir), output_path(spark, output, "report")
    )


EVALUATION_REPORT_SQL = _metrics_sql(_SCORED_CLAIMS, "model_name")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's classification report: per-class precision, recall and F1, plus their averages."""
    return decisions.per_class_report(read_labelled_scores(spark, data_dir))


CLASS_REPORT_SQL = f"""
WITH classes AS (
    SELECT model_name, IF(class = 1, 'Fraud', 'Legitimate') AS report_line,
           coalesce(avg((is_fraud = class)::INT) FILTER (flagged = class), 0) AS precision,
           coalesce(avg((flagged = class)::INT) FILTER (is_fraud = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score,
           count(*) FILTER (is_fraud = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM {_SCORED_CLAIMS}) GROUP BY model_name, class
)
SELECT * FROM classes
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, avg((flagged = is_fraud)::INT), count(*) FROM {_SCORED_CLAIMS} GROUP BY 1
UNION ALL SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT
          FROM classes GROUP BY 1
UNION ALL SELECT model_name, 'weighted avg',
                 {expand_template("sum(# * support) / sum(support)", ("precision", "recall", "f1_score"))}, sum(support)::BIGINT
          FROM classes GROUP BY 1
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, both as counts and normalised by true class."""
    return decisions.confusion_cells(read_labelled_scores(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
SELECT model_name, true_label, predicted_label,
       count(*) FILTER (is_fraud = true_label AND flagged = predicted_label) AS claim_count,
       avg((flagged = predicted_label)::INT) FILTER (is_fraud = true_label) AS true_class_share
FROM (SELECT *, unnest([0, 0, 1, 1]) AS true_label, unnest([0, 1, 0, 1]) AS predicted_label FROM {_SCORED_CLAIMS})
GROUP BY model_name, true_label, predicted_label
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and flagged claim count at 19 thresholds."""
    return decisions.sweep_thresholds(read_labelled_scores(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
SELECT model_name, round(cut, 2) AS threshold, coalesce(avg(is_fraud) FILTER (score >= cut), 0) AS precision,
       coalesce(avg((score >= cut)::INT) FILTER (is_fraud = 1), 0) AS recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
       count(*) FILTER (score >= cut) AS flagged_claims,
       count(*) FILTER (score >= cut AND is_fraud = 1) AS true_positives,
       count(*) FILTER (score >= cut AND is_fraud = 0) AS false_positives, avg((score >= cut)::INT) AS flag_rate
FROM (SELECT *, 0.05::DOUBLE + unnest(range(19)) * 0.05::DOUBLE AS cut FROM {_SCORED_CLAIMS}) GROUP BY model_name, cut
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each model's ROC curve."""
    return ranking.compute_roc_curve(
        ranking.compute_operating_points(read_labelled_scores(spark, data_dir))
    )


_WINDOWS = "WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)"

ROC_CURVE_SQL = f"""
SELECT DISTINCT model_name, count(*) OVER above AS flagged_claims, score AS threshold,
       sum(1 - is_fraud) OVER above / nullif(sum(1 - is_fraud) OVER model, 0) AS fpr,
       sum(is_fraud) OVER above / nullif(sum(is_fraud) OVER model, 0) AS tpr
FROM {_SCORED_CLAIMS} {_WINDOWS}
UNION ALL
SELECT model_name, 0, NULL, min(0) FILTER (is_fraud = 0), min(0) FILTER (is_fraud = 1) FROM {_SCORED_CLAIMS} GROUP BY 1
"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each model's precision-recall curve, with the fraud rate as the baseline."""
    return ranking.compute_precision_recall_curve(
        ranking.compute_operating_points(read_labelled_scores(spark, data_dir))
    )


PRECISION_RECALL_CURVE_SQL = f"""
SELECT DISTINCT model_name, count(*) OVER above AS flagged_claims, score AS threshold,
       sum(is_fraud) OVER above / count(*) OVER above AS precision,
       sum(is_fraud) OVER above / greatest(sum(is_fraud) OVER model, 1) AS recall, avg(is_fraud) OVER model AS baseline
FROM {_SCORED_CLAIMS} {_WINDOWS}
UNION ALL SELECT model_name, 0, NULL, 1, 0, avg(is_fraud) FROM {_SCORED_CLAIMS} GROUP BY 1
"""


def precision_at_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's highest-precision threshold with at least 90% recall."""
    return ranking.find_best_precision_threshold(
        ranking.compute_operating_points(read_labelled_scores(spark, data_dir))
    )


PRECISION_AT_RECALL_SQL = f"""
SELECT model_name, threshold, flagged_claims, precision, recall FROM ({PRECISION_RECALL_CURVE_SQL}) WHERE recall >= 0.9
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY precision DESC, threshold DESC) = 1
"""


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics on five stratified folds, with their variation across folds."""
    return ranking.compute_metrics_by_fold(read_labelled_scores(spark, data_dir))


_SCORED_WITH_FOLD = f"""(
    SELECT *, row_number() OVER (PARTITION BY model_name, is_fraud ORDER BY md5('42:fold:' || claim_id)) AS place,
           ((place - 1) % 5 + 1)::INT AS fold
    FROM {_SCORED_CLAIMS}
)"""

FOLD_METRICS_SQL = f"""
SELECT *, {expand_template("avg(#) OVER model AS mean_#, stddev_samp(#) OVER model AS std_#", ("auc_roc", "auc_pr", "f1"))}
FROM (
    SELECT model_name, fold, auc_roc, auc_pr, f1_score AS f1, precision, recall
    FROM ({_metrics_sql(_SCORED_WITH_FOLD, "model_name, fold")})
) WINDOW model AS (PARTITION BY model_name)
"""

_MONTHLY_COLUMNS = (
    "total_samples",
    "total_fraud",
    "predicted_fraud",
    "precision",
    "recall",
    "auc_roc",
    "auc_pr",
)


def monthly_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's evaluation metrics by claim month."""
    monthly_metrics = ranking.compute_metrics_by_month(
        read_labelled_scores(spark, data_dir, "claim_date")
    )
    return monthly_metrics.select("model_name", "claim_month", *_MONTHLY_COLUMNS)


_SCORED_WITH_MONTH = f"""(
    SELECT *, date_trunc('month', claim_date)::DATE AS claim_month FROM {_SCORED_CLAIMS} WHERE claim_date IS NOT NULL
)"""

MONTHLY_MODEL_METRICS_SQL = f"""
SELECT model_name, claim_month, {expand_template("#", _MONTHLY_COLUMNS)} FROM ({_metrics_sql(_SCORED_WITH_MONTH, "model_name, claim_month")})
"""


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC (within 0.002) and average precision (within 0.01) without ranking its scores."""
    return estimates.estimate_auc(read_labelled_scores(spark, data_dir))
