"""Map fraud probabilities to binary predictions and risk bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import flag, number

DEFAULT_THRESHOLD = 0.5

# Inclusive upper probability bound of each risk band.
RISK_BANDS = {"low": 0.2, "medium": 0.5, "high": 0.8, "critical": 1.0}

PREDICTION_COLUMNS = ("fraud_probability", "fraud_prediction", "risk_category")


def is_probability(score: str) -> Column:
    """Check that the score is in [0, 1], rejecting null, NaN and out-of-range values from failed model calls."""
    return F.expr(f"{score} IS NOT NULL AND {score} >= 0 AND {score} <= 1")


def is_flagged(score: str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    return flag(f"{score} >= {number(threshold)}")


def risk_category(score: str) -> Column:
    when_clauses = " ".join(
        f"WHEN {score} <= {number(upper_bound)} THEN '{band}'"
        for band, upper_bound in RISK_BANDS.items()
    )
    return F.expr(f"CASE WHEN {score} < 0 THEN NULL {when_clauses} END")


def prediction_columns(
    score: str, threshold: float = DEFAULT_THRESHOLD
) -> dict[str, Column]:
    """Return the probability rounded to six decimals, and the prediction and risk band of the unrounded score."""
    return {
        "fraud_probability": F.expr(f"rint({score} * 1e6D) / 1e6D"),
        "fraud_prediction": is_flagged(score, threshold),
        "risk_category": risk_category(score),
    }


def band_counts() -> list[Column]:
    """Return aggregate expressions that count the rows in each ``risk_category``."""
    return [
        F.expr(f"count_if(risk_category = '{band}') AS {band}_claims")
        for band in RISK_BANDS
    ]
