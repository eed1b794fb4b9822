"""Profile fraud rates by category, calendar period and provider."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.operators.reshape import column_name_at, stack_columns
from claimsift.operators.running import with_row_number
from claimsift.schema import CATEGORY_COLUMNS, LABEL, existing_columns, labelled
from claimsift.sources.scratch import materialize

logger = logging.getLogger(__name__)

HIGH_RISK_RATE = 0.1
TOP_CATEGORIES = {"state": 15}


def rates_by_category(
    claims: DataFrame,
    dimensions: Sequence[str] = CATEGORY_COLUMNS,
    top: Mapping[str, int] = TOP_CATEGORIES,
) -> DataFrame:
    """Rank the categories of each dimension by fraud rate. ``top`` sets optional top-N limits per dimension."""
    dimensions = existing_columns(claims, dimensions)
    categories = stack_columns(
        labelled(claims), dimensions, "STRING", keep=[LABEL]
    ).filter("value IS NOT NULL")
    rates = _aggregate_fraud_rates(
        categories,
        column_name_at(dimensions).alias("dimension"),
        F.expr("string(value) AS category"),
    )
    order_by = [F.expr("-fraud_rate"), "category"]
    ranked = with_row_number(
        materialize(rates, "rates"), ["dimension"], order_by, "rate_rank"
    )
    for dimension, limit in top.items():
        ranked = ranked.filter(
            (F.col("dimension") != dimension) | (F.col("rate_rank") <= limit)
        )
    return ranked.withColumn("rate_rank", F.col("rate_rank").cast("int"))


def rates_by_calendar(claims: DataFrame, date: str = "claim_date") -> DataFrame:
    """Compute the fraud rate by day of week (Monday is 0) and by month of year."""
    stack_expr = f"stack(2, 'day_of_week', weekday({date}), 'month', month({date})) AS (dimension, period_no)"
    return _aggregate_fraud_rates(
        labelled(claims).filter(f"{date} IS NOT NULL").selectExpr(stack_expr, LABEL),
        "dimension",
        "period_no",
    )


def provider_risk(
    claims: DataFrame, high_risk_rate: float = HIGH_RISK_RATE
) -> DataFrame:
    """Compute each provider's claim count, mean amount, fraud rate, distinct patient count and high-risk flag."""
    return (
        claims.filter("provider_id IS NOT NULL")
        .groupBy("provider_id")
        .agg(
            F.count("claim_amount").alias("total_claims"),
            F.avg("claim_amount").alias("mean_amount"),
            F.avg(LABEL).alias("fraud_rate"),
            F.count_distinct("patient_id").alias("unique_patients"),
        )
        .withColumn(
            "is_high_risk",
            F.coalesce(F.col("fraud_rate") > high_risk_rate, F.lit(False)),
        )
    )


def report_provider_risk(profile: DataFrame) -> tuple[int, int]:
    """Log and return the high-risk and total provider counts."""
    high_risk_count, provider_count = profile.agg(
        F.count_if("is_high_risk"), F.count("*")
    ).first()
    logger.info("%d of %d providers are high risk", high_risk_count, provider_count)
    return high_risk_count, provider_count


def _aggregate_fraud_rates(df: DataFrame, *group_keys: Column | str) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        F.count("*").alias("labelled_claims"), F.avg(LABEL).alias("fraud_rate")
    )
