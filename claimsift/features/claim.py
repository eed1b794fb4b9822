"""Claim-level anomaly features for amounts, services and diagnosis-procedure code pairs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.features.feature_set import FeatureSet
from claimsift.functions.aggregates import sample_stddev, mean
from claimsift.functions.arithmetic import flag, number, safe_divide, zscore
from claimsift.operators.lookup import Lookup
from claimsift.operators.quantiles import column_quantiles
from claimsift.schema import (
    CODE_COLUMNS,
    existing_columns,
    has_columns,
    require_columns,
)
from claimsift.session import run_concurrently
from claimsift.sources.scratch import materialize

HIGH_QUANTILE = 0.95
ANOMALY_DEVIATIONS = 2


class Norms(NamedTuple):
    """Baseline statistics over all claims: means, standard deviations and high-value thresholds."""

    moments: dict[str, list[float | None]]
    high_limits: dict[str, float | None]

    @classmethod
    def of(
        cls,
        claims: DataFrame,
        scaled: Sequence[str] = ("claim_amount", "service_days"),
        limited: Sequence[str] = ("claim_amount", "num_procedures"),
    ) -> "Norms":
        """Compute moments for the ``scaled`` columns and high-value thresholds for the ``limited`` columns.

        Runs one aggregation and one quantile pass. Missing columns are skipped.
        """
        scaled = existing_columns(claims, scaled)
        agg_exprs = [F.array(mean(name), sample_stddev(name)) for name in scaled]
        moments, thresholds = run_concurrently(
            claims.sparkSession,
            [
                lambda: claims.agg(*agg_exprs).first() if scaled else (),
                lambda: column_quantiles(
                    claims, existing_columns(claims, limited), HIGH_QUANTILE
                ),
            ],
        )
        return cls(dict(zip(scaled, moments)), thresholds)

    def standard_score(self, column: str) -> str:
        return zscore(column, *self.moments[column])

    def is_high(self, column: str) -> str:
        return f"{column} > {number(self.high_limits[column])}"


def amount_scale_features(norms: Norms) -> FeatureSet:
    """Build z-score and log-transformed features for the claim amount."""
    return FeatureSet(
        formulas={
            "claim_amount_zscore": F.expr(norms.standard_score("claim_amount")),
            "claim_amount_log": F.expr("log1p(IF(claim_amount < 0, 0, claim_amount))"),
        }
    )


def amount_features(claims: DataFrame, norms: Norms | None = None) -> FeatureSet:
    """Build scaled amounts, amount ratios, and flags for high values, multiples of 100 and denials."""
    require_columns(claims, "claim_amount")
    norms = norms or Norms.of(claims.select("claim_amount"))
    exprs = {
        "claim_is_high_value": flag(norms.is_high("claim_amount")),
        "claim_is_round_number": flag("claim_amount % 100 = 0"),
        # Floors the binary floating-point value, so 19.99 yields 98 cents.
        "claim_amount_cents": F.expr("int(floor(pmod(claim_amount * 100, 100)))"),
    }
    if has_columns(claims, "approved_amount"):
        exprs["claim_approval_ratio"] = safe_divide("approved_amount", "claim_amount")
        exprs["claim_denied"] = flag("approved_amount = 0")
        exprs["claim_partial_denial"] = flag(
            "approved_amount > 0 AND approved_amount < claim_amount"
        )
    if has_columns(claims, "deductible"):
        exprs["claim_deductible_ratio"] = safe_divide("deductible", "claim_amount")
    return amount_scale_features(norms) + FeatureSet(formulas=exprs)


def service_features(claims: DataFrame, norms: Norms | None = None) -> FeatureSet:
    """Build outlier features for service duration and procedure count."""
    exprs = {}
    norms = norms or Norms.of(claims.drop("claim_amount"))
    has_service_days = has_columns(claims, "service_days")
    if has_service_days:
        duration_zscore = norms.standard_score("service_days")
        exprs["service_duration_zscore"] = F.expr(duration_zscore)
        exprs["service_duration_anomaly"] = flag(
            f"abs({duration_zscore}) > {ANOMALY_DEVIATIONS}"
        )
    if has_columns(claims, "num_procedures"):
        exprs["procedures_per_day"] = safe_divide(
            "num_procedures", "service_days" if has_service_days else "1"
        )
        exprs["high_procedure_count"] = flag(norms.is_high("num_procedures"))
    return FeatureSet(formulas=exprs)


def code_pairs(claims: DataFrame) -> DataFrame:
    """Materialize the claim ``count`` for each diagnosis-procedure pair."""
    return materialize(claims.groupBy(*CODE_COLUMNS).count(), "code_pairs")


def code_features(pair_counts: DataFrame) -> FeatureSet:
    """Build frequency and rarity features for diagnoses, procedures and their pairs from :func:`code_pairs`."""
    if not has_columns(pair_counts, *CODE_COLUMNS):
        return FeatureSet()

    def build_frequency_lookup(output_col: str, *keys: str) -> Lookup:
        return Lookup(
            keys, pair_counts.groupBy(*keys).agg(F.sum("count").alias(output_col))
        )

    (total_claims,) = pair_counts.agg(F.sum("count")).first()
    return FeatureSet(
        [
            build_frequency_lookup("diag_proc_frequency", *CODE_COLUMNS),
            build_frequency_lookup("diagnosis_frequency", "diagnosis_code"),
            build_frequency_lookup("procedure_frequency", "procedure_code"),
        ],
        {
            "diag_proc_rarity": F.expr(
                f"1 - try_divide(diag_proc_frequency, {total_claims or 0})"
            ),
            "diag_proc_mismatch_score": F.expr(
                "diag_proc_rarity / (log1p(diagnosis_frequency) * log1p(procedure_frequency))"
            ),
        },
    )
