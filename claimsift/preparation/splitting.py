"""Train/test splits and cross-validation folds with exact sizes.

None of these functions sorts or shuffles the full dataset. The few boundary rows between splits or folds
are selected first, and each claim is then assigned by comparing its sort key with those boundaries.
"""

import logging
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import to_exact_fraction
from claimsift.functions.dates import timestamp_sort_key
from claimsift.functions.randomness import DEFAULT_SEED, random_key
from claimsift.operators.running import rows_at_ranks
from claimsift.operators.slices import Census
from claimsift.schema import ID, LABEL, labelled, require_columns

logger = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
TEST_SHARE = 0.2
FOLDS = 5
SPLIT_STRATEGIES = ("stratified", "temporal", "random")


def split_temporal(
    claims: DataFrame, test_share: float = TEST_SHARE, date: str = "claim_date"
) -> DataFrame:
    """Return the labelled claims with a ``split`` column that holds out the most recent ones."""
    return _with_split(claims, temporal_holdout_condition(claims, test_share, date))


def split_random(
    claims: DataFrame, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the labelled claims with a random, unstratified ``split`` column."""
    return _with_split(claims, holdout_condition("random", claims, test_share, seed))


def split_stratified(
    claims: DataFrame, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the labelled claims with a random ``split`` column that preserves the fraud rate in both sets."""
    return _with_split(claims, stratified_holdout_condition(claims, test_share, seed))


def split_claims(
    strategy: str,
    claims: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the labelled claims with a ``split`` column assigned by one of the :data:`SPLIT_STRATEGIES`."""
    return _with_split(claims, holdout_condition(strategy, claims, test_share, seed))


def holdout_condition(
    strategy: str,
    claims: DataFrame,
    fraction: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a condition that selects the test claims for one of the :data:`SPLIT_STRATEGIES`."""
    if strategy == "stratified":
        return stratified_holdout_condition(claims, fraction, seed)
    if strategy == "temporal":
        return temporal_holdout_condition(claims, fraction)
    if strategy == "random":
        return _last_fraction_condition(
            labelled(claims), random_key(seed, "split", ID), fraction
        )
    raise ValueError(f"Choose a split from {SPLIT_STRATEGIES}, not {strategy!r}")


def temporal_holdout_condition(
    claims: DataFrame, fraction: float = TEST_SHARE, date: str = "claim_date"
) -> Column:
    """Return a condition that selects the latest ``fraction`` of the labelled claims. Null dates count as latest."""
    require_columns(claims, date)
    return _last_fraction_condition(
        labelled(claims), timestamp_sort_key(date), fraction
    )


def stratified_holdout_condition(
    claims: DataFrame, fraction: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> Column:
    """Return a condition that selects a random ``fraction`` of the labelled claims in each class."""
    rows = labelled(claims)
    legitimate_count, fraud_count = class_sizes(rows).values()
    total = legitimate_count + fraud_count
    test_count = _test_size(total, fraction)
    # Rounding one class to the nearest integer is equivalent to largest remainder allocation.
    test_fraud_count = (2 * fraud_count * test_count + total) // max(1, 2 * total)
    first_test_rank = _by_class(
        legitimate_count - (test_count - test_fraud_count),
        fraud_count - test_fraud_count,
    )
    return (
        _count_boundaries_reached(
            rows, total, [LABEL], random_key(seed, "split", ID), [first_test_rank]
        )
        > 0
    )


def get_train_test(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test claims as separate DataFrames."""
    return split.filter(F.col("split") == TRAIN).drop("split"), split.filter(
        F.col("split") == TEST
    ).drop("split")


def stratified_folds(
    claims: DataFrame, folds: int = FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the labelled claims with a random 1-based ``fold``. Fold sizes are balanced per class and overall."""
    rows = labelled(claims)
    return rows.withColumn("fold", fold_number(rows, folds, seed))


def fold_number(
    rows: DataFrame, folds: int = FOLDS, seed: int = DEFAULT_SEED
) -> Column:
    """Return the :func:`stratified_folds` assignment as an expression over the id and label of labelled rows."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")

    def get_start_ranks(size: int, offset: int) -> list[int]:
        # Assign the remainder round-robin, continuing from the fold where the previous class stopped.
        fold_sizes = [
            size // folds + ((fold - offset) % folds < size % folds)
            for fold in range(folds)
        ]
        return list(accumulate(fold_sizes[:-1]))

    legitimate_count, fraud_count = class_sizes(rows).values()
    ranks = list(
        map(
            _by_class,
            get_start_ranks(legitimate_count, 0),
            get_start_ranks(fraud_count, legitimate_count),
        )
    )
    return (
        _count_boundaries_reached(
            rows,
            legitimate_count + fraud_count,
            [LABEL],
            random_key(seed, "fold", ID),
            ranks,
        )
        + 1
    )


def class_sizes(rows: DataFrame) -> dict[int, int]:
    """Return the number of legitimate (0) and fraud (1) claims."""
    legitimate_count, fraud_count = rows.selectExpr(
        f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
    ).first()
    return {0: legitimate_count, 1: fraud_count}


def report_split(split: DataFrame) -> list[Row]:
    """Log and return the size and fraud rate of the training and test sets."""
    split_stats = (
        split.groupBy("split")
        .agg(F.count("*").alias("claims"), F.avg(LABEL).alias("fraud_rate"))
        .collect()
    )
    for row in split_stats:
        logger.info("The %s side has %d claims with a fraud rate of %.4f", *row)
    return split_stats


def _test_size(total: int, test_share: float) -> int:
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    return math.ceil(total * to_exact_fraction(test_share))


def _last_fraction_condition(rows: DataFrame, key: Column, fraction: float) -> Column:
    total = rows.count()
    first_test_rank = total - _test_size(total, fraction)
    return _count_boundaries_reached(rows, total, [], key, [str(first_test_rank)]) > 0


def _with_split(claims: DataFrame, is_test: Column) -> DataFrame:
    return labelled(claims).withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def _by_class(legitimate: int, fraud: int) -> str:
    return f"IF({LABEL} = 0, {legitimate}, {fraud})"


def _count_boundaries_reached(
    rows: DataFrame,
    total: int,
    strata: Sequence[str],
    key: Column,
    ranks: Sequence[str],
) -> Column:
    """Count the 0-based boundary ``ranks`` at or before each row, ordering its stratum by ``key`` and id."""
    keys_df = rows.select(*strata, key.alias("key"), ID)
    boundaries = rows_at_ranks(
        keys_df, Census.of(keys_df, total).slices(strata, ["key", ID]), ranks
    )
    # Several boundary ranks map to the same claim when a split or fold is empty.
    matching_rank_count = F.expr(
        " + ".join(f"int(first_rank = {rank})" for rank in ranks)
    )
    boundary_count = F.lit(0)
    for boundary in boundaries.withColumn("ranks_here", matching_rank_count).collect():
        is_at_or_after = (key > boundary.key) | (
            (key == boundary.key) & (F.col(ID) >= boundary[ID])
        )
        for stratum in strata:
            is_at_or_after = (F.col(stratum) == boundary[stratum]) & is_at_or_after
        boundary_count += F.when(is_at_or_after, boundary.ranks_here).otherwise(0)
    return boundary_count
