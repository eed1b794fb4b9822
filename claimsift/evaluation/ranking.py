"""Ranking metrics and curves for fraud scores across all thresholds.

Results are exact, with no binning or sampling. All tables derive from :func:`compute_operating_points`,
whose cumulative counts over distinct scores are distributed across the cluster even for a single model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.evaluation.decisions import quality
from claimsift.evaluation.predictions import MODEL_KEYS
from claimsift.functions.arithmetic import to_exact_fraction, number, divide_or_zero
from claimsift.functions.randomness import DEFAULT_SEED, portable_random_key
from claimsift.functions.risk import DEFAULT_THRESHOLD
from claimsift.operators.running import with_running_aggregates, with_row_number
from claimsift.operators.slices import Slices
from claimsift.schema import ID, LABEL
from claimsift.sources.scratch import materialize

TARGET_RECALL = 0.9

# Aggregate expressions over operating points. Ties get half credit in ROC AUC. PR AUC is step-wise
# average precision, which differs from Spark ML's areaUnderPR.
AUC_ROC = "try_divide(sum(legitimate * (tp - frauds / 2)), double(sum(frauds)) * sum(legitimate))"
AUC_PR = "try_divide(sum(frauds * (tp / (tp + fp))), sum(frauds))"


def compute_operating_points(
    scored: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return one row per group and distinct score. Requires ``score`` and ``is_fraud`` columns.

    ``frauds`` and ``legitimate`` count claims at that score, ``tp`` and ``fp`` count claims at or above
    it, and ``all_frauds`` and ``all_legitimate`` are the group totals.
    """
    score_counts = scored.groupBy(*keys, "score").agg(
        F.expr(f"count_if({LABEL} = 1) AS frauds"),
        F.expr(f"count_if({LABEL} = 0) AS legitimate"),
    )
    score_counts = materialize(score_counts, "score_levels")
    return with_running_aggregates(
        score_counts,
        Slices.find(score_counts, keys, [F.expr("-score")]),
        sums={"tp": "frauds", "fp": "legitimate"},
        totals={"all_frauds": "frauds", "all_legitimate": "legitimate"},
    )


def compute_metrics(
    points: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute classification metrics per group.

    Returns accuracy, precision, recall, F1 and the confusion matrix at ``threshold``, along with
    ROC AUC, PR AUC and claim totals.
    """
    is_flagged = f"score >= {number(threshold)}"
    precision, recall, f1 = quality(
        "true_positives", "false_positives", "false_negatives"
    )
    return (
        points.groupBy(*keys)
        .agg(
            F.expr(f"{AUC_ROC} AS auc_roc"),
            F.expr(f"{AUC_PR} AS auc_pr"),
            F.expr("sum(frauds + legitimate) AS total_samples"),
            F.expr(f"sum(IF({is_flagged}, frauds, 0)) AS true_positives"),
            F.expr(f"sum(IF({is_flagged}, legitimate, 0)) AS false_positives"),
            F.expr(f"sum(IF({is_flagged}, 0, legitimate)) AS true_negatives"),
            F.expr(f"sum(IF({is_flagged}, 0, frauds)) AS false_negatives"),
        )
        .select(
            *keys,
            divide_or_zero("true_positives + true_negatives", "total_samples").alias(
                "accuracy"
            ),
            precision.alias("precision"),
            recall.alias("recall"),
            f1.alias("f1_score"),
            "auc_roc",
            "auc_pr",
            "total_samples",
            F.expr("true_positives + false_negatives AS total_fraud"),
            F.expr("true_negatives + false_positives AS total_legitimate"),
            F.expr("true_positives + false_positives AS predicted_fraud"),
            "true_positives",
            "false_positives",
            "true_negatives",
            "false_negatives",
        )
    )


def compute_roc_curve(points: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute the ROC curve, including the origin. TPR or FPR is null if its class has no samples."""
    return _add_curve_origin(points).selectExpr(
        *keys,
        "tp + fp AS flagged_claims",
        "threshold",
        "try_divide(fp, all_legitimate) AS fpr",
        "try_divide(tp, all_frauds) AS tpr",
    )


def compute_precision_recall_curve(
    points: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute the precision-recall curve, including its (1, 0) endpoint, with the fraud rate as ``baseline``."""
    return _add_curve_origin(points).selectExpr(
        *keys,
        "tp + fp AS flagged_claims",
        "threshold",
        "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
        "coalesce(try_divide(tp, all_frauds), 0D) AS recall",
        "all_frauds / (all_frauds + all_legitimate) AS baseline",
    )


def find_best_precision_threshold(
    points: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    min_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find the threshold per group that maximises precision while reaching ``min_recall``.

    Ties resolve to the highest threshold. Groups with no fraudulent claims are omitted.
    """
    target = to_exact_fraction(min_recall)
    argmax = "max(struct(tp / (tp + fp) AS precision, score, tp + fp AS flagged_claims, tp / all_frauds AS recall))"
    return (
        points.filter(
            f"tp > 0 AND tp * {target.denominator} >= all_frauds * {target.numerator}"
        )
        .groupBy(*keys)
        .agg(F.expr(argmax).alias("best"))
        .selectExpr(
            *keys,
            "best.score AS threshold",
            "best.flagged_claims",
            "best.precision",
            "best.recall",
        )
    )


def compute_metrics_by_month(
    scored: DataFrame, keys: Sequence[str] = MODEL_KEYS, date_col: str = "claim_date"
) -> DataFrame:
    """Run :func:`compute_metrics` per ``claim_month`` to detect model decay. Claims with a null date are excluded."""
    month_keys = [*keys, "claim_month"]
    dated_scores = scored.filter(f"{date_col} IS NOT NULL").withColumn(
        "claim_month", F.trunc(date_col, "month")
    )
    return compute_metrics(
        compute_operating_points(dated_scores, month_keys), month_keys
    )


def compute_metrics_by_fold(
    scored: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure how metrics vary across stratified folds of existing scores. Models are not refitted."""
    keyed = scored.select(
        *keys,
        LABEL,
        "score",
        portable_random_key(seed, "fold", ID).alias("shuffle_key"),
    )
    shuffled = with_row_number(
        materialize(keyed, "shuffled"), [*keys, LABEL], ["shuffle_key"], "place"
    )
    fold_scores = shuffled.withColumn("fold", F.expr(f"int((place - 1) % {folds} + 1)"))
    fold_keys = [*keys, "fold"]
    cross_fold_stats = {
        f"{statistic}_{metric}": agg_func(metric).over(Window.partitionBy(*keys))
        for metric in ("auc_roc", "auc_pr", "f1")
        for statistic, agg_func in (("mean", F.avg), ("std", F.stddev_samp))
    }
    return (
        compute_metrics(compute_operating_points(fold_scores, fold_keys), fold_keys)
        .selectExpr(
            *fold_keys, "auc_roc", "auc_pr", "f1_score AS f1", "precision", "recall"
        )
        .withColumns(cross_fold_stats)
    )


def _add_curve_origin(points: DataFrame) -> DataFrame:
    """Copy ``score`` to ``threshold`` and add an origin row per group, where no claims are flagged."""
    is_top_score = "tp + fp = frauds + legitimate"
    exploded = points.withColumn(
        "is_origin",
        F.expr(f"explode(IF({is_top_score}, array(true, false), array(false)))"),
    )
    return exploded.withColumns(
        {
            "threshold": F.expr("IF(is_origin, NULL, score)"),
            "tp": F.expr("IF(is_origin, 0, tp)"),
            "fp": F.expr("IF(is_origin, 0, fp)"),
        }
    )
