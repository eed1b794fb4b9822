"""Provider billing activity over time: point-in-time profiles and claim counts per calendar period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import flag, safe_divide
from claimsift.functions.dates import timestamp_sort_key
from claimsift.operators.as_of import as_of_join
from claimsift.operators.running import with_running_aggregates
from claimsift.operators.sizes import repartition_by_row_count
from claimsift.operators.slices import Slices
from claimsift.sources.scratch import materialize

_HAS_PROVIDER_AND_DATE = "provider_id IS NOT NULL AND claim_date IS NOT NULL"


def with_prior_profile(claims: DataFrame) -> DataFrame:
    """Add a point-in-time provider profile from strictly earlier claims, to avoid leakage in backtests.

    Each patient is counted at their first claim with the provider, so the distinct count is a running sum.
    """
    dated_claims = claims.filter(_HAS_PROVIDER_AND_DATE).withColumn(
        "_time", timestamp_sort_key("claim_date")
    )
    first_visits = dated_claims.groupBy("provider_id", "patient_id").agg(
        F.min("_time").alias("_time")
    )
    timestamp_stats = materialize(
        dated_claims.select(
            "provider_id",
            "_time",
            "claim_amount",
            flag("approved_amount > 0").alias("approved"),
        )
        .unionByName(first_visits, allowMissingColumns=True)
        .groupBy("provider_id", "_time")
        .agg(
            F.count("approved").alias("claims"),
            F.sum("approved").alias("approved"),
            F.count("claim_amount").alias("amounts"),
            F.sum("claim_amount").alias("billed"),
            F.max("claim_amount").alias("largest"),
            F.count("patient_id").alias("patients"),
        ),
        "instants",
    )
    running_stats = with_running_aggregates(
        timestamp_stats,
        Slices.find(timestamp_stats, ["provider_id"], ["_time"]),
        sums={
            name: name
            for name in ("claims", "approved", "amounts", "billed", "patients")
        },
        maxima={"largest": "largest"},
    )
    claims_with_cutoff = claims.withColumn(
        "_time", timestamp_sort_key("claim_date") - 1
    )
    profile = {
        "prior_claim_count": "coalesce(_prior.amounts, 0)",
        "prior_mean_amount": "try_divide(_prior.billed, _prior.amounts)",
        "prior_max_amount": "_prior.largest",
        "prior_unique_patients": "coalesce(_prior.patients, 0)",
        "prior_approval_rate": "_prior.approved / _prior.claims",
    }
    return (
        as_of_join(claims_with_cutoff, running_stats, "provider_id", "_time", "_prior")
        .withColumns(
            {
                name: F.expr(f"IF({_HAS_PROVIDER_AND_DATE}, {expr}, NULL)")
                for name, expr in profile.items()
            }
        )
        .drop("_time", "_prior")
    )


def daily_counts(claims: DataFrame) -> DataFrame:
    """Count claims per provider and day as ``(provider_id, claim_day, claims_1d)``. Supports streaming input.

    Each provider has at most one row per calendar day, so windows over the result are safe from skew.
    """
    return (
        claims.filter(_HAS_PROVIDER_AND_DATE)
        .groupBy("provider_id", F.to_date("claim_date").alias("claim_day"))
        .agg(F.count("*").alias("claims_1d"))
    )


def with_sliding_counts(daily_df: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Add trailing calendar-day counts to :func:`daily_counts`, plus the ratio of the first window to the last."""
    day_window = Window.partitionBy("provider_id").orderBy(F.unix_date("claim_day"))
    counts = {
        f"claims_{size}d": F.sum("claims_1d").over(day_window.rangeBetween(1 - size, 0))
        for size in windows
    }
    shortest, *_, longest = counts
    return daily_df.withColumns(counts).withColumn(
        "velocity_ratio", safe_divide(shortest, longest)
    )


def period_counts(claims: DataFrame) -> DataFrame:
    """Count each provider's claims per day, week and month, with the period-over-period change."""
    periods_expr = """stack(3,
        'day', claim_day, date_sub(claim_day, 1),
        'week', trunc(claim_day, 'week'), date_sub(trunc(claim_day, 'week'), 7),
        'month', trunc(claim_day, 'month'), add_months(trunc(claim_day, 'month'), -1)
    ) AS (grain, period_start, previous_start)"""
    period_window = Window.partitionBy("provider_id", "grain").orderBy("period_start")
    is_consecutive = F.lag("period_start").over(period_window) == F.col(
        "previous_start"
    )
    previous_count = F.when(
        is_consecutive, F.lag("claim_count").over(period_window)
    ).otherwise(0)
    return (
        repartition_by_row_count(daily_counts(claims), claims.count(), "provider_id")
        .selectExpr("provider_id", periods_expr, "claims_1d")
        .groupBy("provider_id", "grain", "period_start", "previous_start")
        .agg(F.sum("claims_1d").alias("claim_count"))
        .withColumn("acceleration", F.col("claim_count") - previous_count)
        .drop("previous_start")
    )
