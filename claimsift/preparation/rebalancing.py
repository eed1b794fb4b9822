"""Class imbalance handling through class weights or synthetic oversampling of fraud claims."""

import logging
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import to_exact_fraction, number, quoted
from claimsift.functions.randomness import DEFAULT_SEED, random_index, uniform
from claimsift.operators.neighbours import nearest_neighbours
from claimsift.operators.quantiles import column_quantiles
from claimsift.operators.running import with_row_number
from claimsift.preparation.splitting import class_sizes
from claimsift.schema import ID, LABEL, labelled, numeric_features
from claimsift.session import run_concurrently, shuffle_partitions
from claimsift.sources.scratch import materialize

logger = logging.getLogger(__name__)

WEIGHTINGS = ("none", "positive", "balanced")
OVERSAMPLERS = ("smote", "adasyn")

FRAUD_TO_LEGITIMATE = 0.3
NEIGHBOURS = 5
APPROXIMATE_SLACK = 2.0
SAMPLES_PER_BLOCK = 10_000


def class_weight(class_counts: dict[int, int], weighting: str | float) -> Column:
    """Return each claim's training weight, given the class counts.

    ``positive`` weights fraud claims by the legitimate-to-fraud ratio, rounded down and at least 1. ``balanced``
    gives both classes the total weight of the majority class. A number is used as a fixed fraud weight.
    """
    if weighting == "balanced":
        legitimate_weight, fraud_weight = (
            max(class_counts.values()) / max(1, class_counts[label]) for label in (0, 1)
        )
    elif weighting == "positive":
        legitimate_weight = 1
        fraud_weight = max(1, class_counts[0] // max(1, class_counts[1]))
    elif weighting == "none":
        legitimate_weight, fraud_weight = 1, 1
    elif isinstance(weighting, (int, float)) and weighting > 0:
        legitimate_weight, fraud_weight = 1, weighting
    else:
        raise ValueError(
            f"Choose a weighting from {WEIGHTINGS} or a positive number, not {weighting!r}"
        )
    return F.expr(
        f"IF({LABEL} = 1, {number(fraud_weight)}, {number(legitimate_weight)})"
    )


def oversample_claims(
    claims: DataFrame,
    method: str = "smote",
    columns: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Impute numeric ``columns`` with their medians, then :func:`oversample` the labelled claims on them."""
    labelled_df = labelled(claims)
    columns = columns or numeric_features(labelled_df)
    medians = column_quantiles(labelled_df, columns, 0.5)
    imputed_sql = ", ".join(
        f"coalesce(double({quoted(name)}), {number(medians[name] or 0)})"
        for name in columns
    )
    result = oversample(
        labelled_df.selectExpr(ID, LABEL, f"array({imputed_sql}) AS vector"),
        method,
        **options,
    )
    feature_exprs = (
        f"vector[{index}] AS {quoted(name)}" for index, name in enumerate(columns)
    )
    return result.selectExpr(
        ID, "sample_no", "neighbor_id", "step", LABEL, *feature_exprs
    )


def oversample(
    df: DataFrame,
    method: str = "smote",
    *,
    ratio: float = FRAUD_TO_LEGITIMATE,
    neighbours: int = NEIGHBOURS,
    exact: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add synthetic fraud samples to ``(claim_id, is_fraud, vector)`` rows to reach a fraud-to-legitimate ``ratio``.

    Each sample is interpolated by a random ``step`` from a parent fraud claim towards ``neighbor_id``, one of its
    nearest fraud neighbours. It keeps the parent's id and gets a 1-based ``sample_no``; original rows have 0.
    ``smote`` (Chawla et al., 2002) samples parents uniformly. ``adasyn`` (He et al., 2008) weights each
    parent by the number of legitimate claims among its nearest neighbours. If ``exact`` is false,
    a neighbour may be up to ``APPROXIMATE_SLACK`` times as far away as the true nearest neighbours.
    """
    if method not in OVERSAMPLERS:
        raise ValueError(
            f"Choose an oversampling method from {OVERSAMPLERS}, not {method!r}"
        )
    class_counts = class_sizes(df)
    samples_needed = (
        math.floor(class_counts[0] * to_exact_fraction(ratio)) - class_counts[1]
    )
    if class_counts[1] <= neighbours:
        raise ValueError(
            f"Oversampling needs more than {neighbours} fraud claims, but there are {class_counts[1]}"
        )
    if samples_needed <= 0:
        raise ValueError(
            f"There is nothing to add: frauds already reach {ratio} of the legitimate claims"
        )

    approx_factor = 1.0 if exact else APPROXIMATE_SLACK
    fraud_df = materialize(df.filter(f"{LABEL} = 1").select(ID, "vector"), "frauds")

    def compute_quotas() -> tuple[DataFrame, int]:
        if method == "smote":
            return (
                _uniform_quotas(fraud_df, class_counts[1], samples_needed, seed),
                samples_needed,
            )
        candidates_df = df.select(ID, LABEL, "vector")
        neighbours_df = nearest_neighbours(
            fraud_df, candidates_df, neighbours, approx_factor, fields=[ID, LABEL]
        )
        return _quotas_by_difficulty(neighbours_df, samples_needed)

    (quotas, synthetic_count), parents = run_concurrently(
        df.sparkSession,
        [
            compute_quotas,
            lambda: nearest_neighbours(fraud_df, fraud_df, neighbours, approx_factor),
        ],
    )
    total = sum(class_counts.values())
    rate_before = class_counts[1] / total
    rate_after = (class_counts[1] + synthetic_count) / (total + synthetic_count)
    logger.info(
        "The fraud rate is %.4f before %s and %.4f after",
        rate_before,
        method,
        rate_after,
    )
    original_df = df.selectExpr(ID, "0L AS sample_no", LABEL, "vector")
    return _interpolate(parents.join(quotas, ID), seed).unionByName(
        original_df, allowMissingColumns=True
    )


def _uniform_quotas(
    fraud_df: DataFrame, fraud_count: int, samples_needed: int, seed: int
) -> DataFrame:
    """Sample ``samples_needed`` fraud claims uniformly with replacement and return the count per claim."""
    rank = random_index(fraud_count, seed, "parent", "id") + 1
    quotas = (
        fraud_df.sparkSession.range(samples_needed)
        .groupBy(rank.alias("place"))
        .agg(F.count("*").alias("quota"))
    )
    return (
        with_row_number(fraud_df.select(ID), [], [ID], "place")
        .join(quotas, "place")
        .drop("place")
    )


def _quotas_by_difficulty(
    neighbours_df: DataFrame, samples_needed: int
) -> tuple[DataFrame, int]:
    """Shares of the shortfall by legitimate neighbours, rounded half to even, and their sum."""
    legitimate_count_sql = (
        f"size(filter(neighbours.{LABEL}, label -> label = 0)) AS legitimate"
    )
    difficulty_df = materialize(
        neighbours_df.selectExpr(ID, legitimate_count_sql), "difficulty"
    )
    counts_by_level = dict(difficulty_df.groupBy("legitimate").count().collect())
    total_weight = sum(
        level * fraud_count for level, fraud_count in counts_by_level.items()
    )
    if total_weight == 0:
        raise ValueError(
            "No fraud claim has a legitimate neighbour, so adasyn has nowhere to add; use smote"
        )
    quotas = [
        round(Fraction(level * samples_needed, total_weight))
        for level in range(max(counts_by_level) + 1)
    ]
    synthetic_count = sum(
        quotas[level] * fraud_count for level, fraud_count in counts_by_level.items()
    )
    if synthetic_count == 0:
        raise ValueError(
            "There is nothing to add: every claim's share of the shortfall is below one half"
        )
    return (
        difficulty_df.select(
            ID, F.lit(quotas)[F.col("legitimate")].cast("long").alias("quota")
        ),
        synthetic_count,
    )


def _interpolate(parents: DataFrame, seed: int) -> DataFrame:
    """Generate the synthetic samples. Large quotas are split into blocks and repartitioned to avoid task skew."""
    neighbour_index = random_index(
        F.size("neighbours"), seed, "neighbour", ID, "sample_no"
    ).cast("int")
    return (
        parents.filter("quota > 0")
        .withColumn(
            "block", F.expr(f"explode(sequence(1L, quota, {SAMPLES_PER_BLOCK}))")
        )
        .repartition(shuffle_partitions(parents), ID, "block")
        .withColumn(
            "sample_no",
            F.expr(
                f"explode(sequence(block, least(quota, block + {SAMPLES_PER_BLOCK - 1})))"
            ),
        )
        .withColumns(
            {
                "other": F.col("neighbours")[neighbour_index],
                "step": uniform(seed, "step", ID, "sample_no"),
            }
        )
        .selectExpr(
            ID,
            "sample_no",
            f"string(other.{ID}) AS neighbor_id",
            "step",
            f"1 AS {LABEL}",
            "zip_with(vector, other.vector, (own, theirs) -> own + step * (theirs - own)) AS vector",
        )
    )
