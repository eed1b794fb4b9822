"""Interaction features: products, ratios, differences and powers of other features."""

from collections.abc import Collection
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import safe_divide
from claimsift.schema import AMOUNT_COLUMNS

# Feature pairs used for product and ratio interactions.
CROSSED_FEATURES = (
    ("claim_amount_zscore", "prov_claim_count"),
    ("claim_amount_zscore", "net_pair_frequency"),
    ("prov_mean_amount", "prov_claim_count"),
    ("claim_amount_log", "prov_cv_amount"),
)


def amount_interaction_exprs(columns: Collection[str]) -> dict[str, Column]:
    """Build pairwise ratios and differences of the amount columns, and powers of the claim amount."""
    exprs = {}
    for left, right in combinations(
        [name for name in AMOUNT_COLUMNS if name in columns], 2
    ):
        exprs[f"ix_ratio_{left}_{right}"] = safe_divide(left, right)
        exprs[f"ix_diff_{left}_{right}"] = F.expr(f"{left} - {right}")
    return exprs | {
        "claim_amount_sq": F.expr("double(claim_amount) * claim_amount"),
        "claim_amount_sqrt": F.expr("sqrt(IF(claim_amount < 0, 0, claim_amount))"),
        "claim_amount_cubert": F.cbrt("claim_amount"),
    }


def provider_interaction_exprs(columns: Collection[str]) -> dict[str, Column]:
    """Build interactions between the claim amount and provider profile, skipping any with missing input columns."""
    exprs = {}
    for left, right in CROSSED_FEATURES:
        if {left, right}.issubset(columns):
            exprs[f"ix_{left}_x_{right}"] = F.expr(f"{left} * {right}")
            exprs[f"ix_{left}_div_{right}"] = safe_divide(left, right)
    if "prov_unique_patients" in columns:
        exprs["ix_claims_per_patient"] = safe_divide(
            "prov_claim_count", "prov_unique_patients"
        )
    if "prov_median_amount" in columns:
        exprs["ix_amount_skewness_proxy"] = safe_divide(
            "prov_mean_amount - prov_median_amount", "prov_std_amount"
        )
    return exprs
