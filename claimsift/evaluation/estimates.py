"""Histogram-based approximations of ROC AUC and average precision, with computed error bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.evaluation.predictions import MODEL_KEYS
from claimsift.evaluation.ranking import (
    AUC_PR,
    AUC_ROC,
    compute_metrics,
    compute_operating_points,
)
from claimsift.operators.lookup import Lookup, attach
from claimsift.schema import LABEL
from claimsift.sources.scratch import materialize

# Bins have equal width in log-odds, for finer resolution near 0 and 1. Each group has at most about 8,300 bins.
BINS_PER_LOGIT = 200
MIN_ODDS = 1e-9


def estimate_auc(
    scored: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    roc_tolerance: float = 0.002,
    pr_tolerance: float = 0.01,
) -> DataFrame:
    """Estimate ROC AUC and PR AUC per group within the given tolerances, along with exact counts.

    Binning only loses the order of claims within a bin, and the resulting worst-case error is computed
    with each estimate. Groups whose error bound exceeds a tolerance fall back to exact evaluation.
    """
    roc_error = F.expr(
        "try_divide(sum(unordered_pairs) / 2, double(sum(frauds)) * sum(legitimate))"
    )
    pr_error = F.expr("try_divide(sum(frauds * precision_doubt), sum(frauds))")
    exceeds_tolerance = F.coalesce(
        (roc_error > roc_tolerance) | (pr_error > pr_tolerance), F.lit(False)
    )
    estimates = (
        _bin_operating_points(scored, keys)
        .groupBy(*keys)
        .agg(
            F.expr("sum(frauds + legitimate) AS total_samples"),
            F.expr("sum(frauds) AS total_fraud"),
            F.expr(f"{AUC_ROC} AS auc_roc"),
            F.expr(f"{AUC_PR} AS auc_pr"),
            exceeds_tolerance.alias("too_coarse"),
        )
    )
    estimates = materialize(estimates, "estimates")
    accepted = estimates.filter("NOT too_coarse").drop("too_coarse")
    rejected = estimates.filter("too_coarse")
    if rejected.isEmpty():
        return accepted
    fallback_df = attach(
        scored, Lookup(keys, rejected.select(*keys)), spread_by="score", how="left_semi"
    )
    return accepted.unionByName(
        compute_metrics(compute_operating_points(fallback_df, keys), keys).select(
            *accepted.columns
        )
    )


def _bin_operating_points(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute operating points treating all scores in a bin as tied, plus per-bin error bounds."""
    bin_window = Window.partitionBy(*keys).orderBy(F.desc("bin_no"))
    log_odds = f"ln((score + {MIN_ODDS}) / (1 - score + {MIN_ODDS}))"
    # Precision at a fraudulent claim is highest when all frauds in its bin rank first, and lowest when
    # it ranks immediately after the bin's legitimate claims.
    upper = "tp / (tp + fp - legitimate)"
    approx = "tp / (tp + fp)"
    lower = "(tp - frauds + 1) / (tp - frauds + 1 + fp)"
    return (
        scored.groupBy(*keys, F.expr(f"floor({log_odds} * {BINS_PER_LOGIT}) AS bin_no"))
        .agg(
            F.expr(f"count_if({LABEL} = 1) AS frauds"),
            F.expr(f"count_if({LABEL} = 0) AS legitimate"),
            F.expr("min(score) = max(score) AS tied"),
        )
        .withColumns(
            {
                "tp": F.sum("frauds").over(bin_window),
                "fp": F.sum("legitimate").over(bin_window),
            }
        )
        .selectExpr(
            "*",
            "IF(tied, 0, double(frauds) * legitimate) AS unordered_pairs",
            f"IF(tied OR frauds = 0, 0, greatest({upper} - {approx}, {approx} - {lower})) AS precision_doubt",
        )
    )
