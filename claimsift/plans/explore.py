"""Jobs that profile historical claims and measure a batch's data drift against them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.preparation.splitting import class_sizes
from claimsift.profiling import correlations, distributions, fraud_rates
from claimsift.profiling.drift import column_drift
from claimsift.schema import LABEL, ENTITY_COLUMNS, require_columns
from claimsift.session import run_concurrently, create_small_dataframe
from claimsift.sources.claims import read_claims
from claimsift.sources.scratch import materialize
from claimsift.sources.sinks import write_table

PROFILE_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "numeric_statistics": distributions.describe,
    "boxes": distributions.boxes,
    "class_balance": distributions.class_balance,
    "correlation_matrix": correlations.pairwise_correlations,
    "amount_histograms": distributions.amount_histograms,
    "fraud_rate_by_category": fraud_rates.rates_by_category,
    "label_correlations": correlations.strongest_correlations,
    "provider_risk": fraud_rates.provider_risk,
    "missing_values": distributions.missing_values,
    "fraud_rate_by_calendar": fraud_rates.rates_by_calendar,
    "first_claims": distributions.first_claims,
    "column_types": distributions.column_types,
}

SUMMARY_SCHEMA = (
    "total_claims bigint, total_columns int, legitimate_claims bigint, fraud_claims bigint, fraud_rate double, "
    "total_providers bigint, high_risk_providers bigint, missing_values bigint, "
    "top_feature string, top_correlation double"
)


def explore(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write each of ``PROFILE_TABLES`` to ``output_dir`` as Parquet, and return one row of summary metrics."""
    claims_df = read_claims(spark, input_path)
    require_columns(claims_df, LABEL, *ENTITY_COLUMNS, "claim_date", "claim_amount")

    def write_profile(name: str) -> DataFrame:
        return write_table(
            PROFILE_TABLES[name](claims_df), f"{output_dir}/{name}.parquet"
        )

    tables = dict(
        zip(
            PROFILE_TABLES,
            run_concurrently(
                spark, [partial(write_profile, name) for name in PROFILE_TABLES]
            ),
        )
    )
    top_feature_df = tables["label_correlations"].filter(
        "feature_rank = 1 AND correlation IS NOT NULL"
    )
    (
        num_claims,
        class_counts,
        (num_high_risk, num_providers),
        (num_missing,),
        top_feature,
    ) = run_concurrently(
        spark,
        [
            claims_df.count,
            partial(class_sizes, claims_df),
            partial(fraud_rates.report_provider_risk, tables["provider_risk"]),
            tables["missing_values"].agg(F.sum("missing_count")).first,
            top_feature_df.select("feature", "correlation").first,
        ],
    )
    fraud_rate = (
        class_counts[1] / (class_counts[0] + class_counts[1])
        if any(class_counts.values())
        else None
    )
    metrics = (
        num_claims,
        len(claims_df.columns),
        class_counts[0],
        class_counts[1],
        fraud_rate,
        num_providers,
        num_high_risk,
        num_missing or 0,
    )
    return create_small_dataframe(
        spark, [(*metrics, *(top_feature or (None, None)))], SUMMARY_SCHEMA
    )


def report_drift(
    spark: SparkSession, history_path: str, batch_path: str, output_dir: str
) -> DataFrame:
    """Compare a batch, whose repeated rows count once, with the history, and write ``drift.parquet`` to the folder."""
    batch_df = materialize(read_claims(spark, batch_path).distinct(), "batch")
    return write_table(
        column_drift(read_claims(spark, history_path), batch_df).coalesce(1),
        f"{output_dir}/drift.parquet",
    )
