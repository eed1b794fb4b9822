"""Convert logged or newly computed scores into predictions with a fraud flag, risk band and rank."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import divide_or_zero
from claimsift.functions.risk import (
    DEFAULT_THRESHOLD,
    RISK_BANDS,
    band_counts,
    is_probability,
    prediction_columns,
)
from claimsift.operators.lookup import Lookup, attach
from claimsift.operators.quantiles import exact_quantiles
from claimsift.operators.running import with_row_number
from claimsift.schema import ID, LABEL, labelled
from claimsift.sources.scratch import materialize

MODEL_KEYS = ("model_name",)


def get_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return deduplicated ``(model_name, claim_id, score)`` rows, excluding failed scoring calls."""
    return (
        score_log.filter(is_probability("score"))
        .select(*MODEL_KEYS, ID, "score")
        .distinct()
    )


def get_labelled_scores(
    score_log: DataFrame, claims: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join valid scores to labelled claims, adding the label and any ``extra_cols``."""
    return get_valid_scores(score_log).join(
        labelled(claims).select(ID, LABEL, *extra_cols), ID
    )


def with_predictions(
    scored: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Replace ``score`` with the output columns for probability, prediction and risk band."""
    return scored.withColumns(prediction_columns("score", threshold)).drop("score")


def with_risk_rank(
    predictions: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Add ``risk_rank``, the row number within each group by descending fraud probability."""
    return with_row_number(
        materialize(predictions, "predictions"), keys, _risk_sort_order(), "risk_rank"
    )


def get_top_risk_predictions(
    predictions: DataFrame,
    claims: DataFrame,
    count: int = 100,
    keys: Sequence[str] = MODEL_KEYS,
) -> DataFrame:
    """Return the ``count`` highest-risk predictions per group, left-joined to ``claims``.

    For a small ``count``, Spark's window group limit keeps only the top rows in each task. The full
    claims table is not shuffled.
    """
    if count <= int(
        predictions.sparkSession.conf.get(
            "spark.sql.optimizer.windowGroupLimitThreshold"
        )
    ):
        risk_window = Window.partitionBy(*keys).orderBy(*_risk_sort_order())
        ranked = predictions.withColumn("risk_rank", F.row_number().over(risk_window))
    else:
        ranked = with_risk_rank(predictions, keys)
    top_n = materialize(
        ranked.filter(f"risk_rank <= {count}").withColumn(
            "risk_rank", F.expr("int(risk_rank)")
        ),
        "top",
    )
    claim_details = attach(
        claims, Lookup([ID], top_n.select(ID).distinct()), how="left_semi"
    )
    return top_n.join(claim_details, ID, "left")


def summarise_predictions(
    predictions: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Summarise flagged claims, probability statistics and the risk band distribution per group.

    ``predictions`` is scanned twice.
    """
    medians = exact_quantiles(
        predictions, keys, "fraud_probability", {"median_probability": 0.5}
    )
    totals = predictions.groupBy(*keys).agg(
        F.count("*").alias("total_claims"),
        F.sum("fraud_prediction").alias("flagged_claims"),
        F.avg("fraud_probability").alias("mean_probability"),
        F.max("fraud_probability").alias("max_probability"),
        *band_counts(),
    )
    return totals.join(medians, list(keys)).select(
        *keys,
        "total_claims",
        "flagged_claims",
        divide_or_zero("flagged_claims", "total_claims").alias("flag_rate"),
        "mean_probability",
        "median_probability",
        "max_probability",
        *(f"{band}_claims" for band in RISK_BANDS),
        *(
            divide_or_zero(f"{band}_claims", "total_claims").alias(f"{band}_share")
            for band in RISK_BANDS
        ),
    )


def _risk_sort_order() -> list[Column | str]:
    return [F.expr("-fraud_probability"), ID]
