"""Train/test splitting, class weighting and oversampling of labelled claims."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.preparation import splitting
from claimsift.preparation.rebalancing import class_weight, oversample_claims
from claimsift.queries.tables import LABELLED, history
from claimsift.schema import ID, LABEL, labelled


def _select_split_columns(split_df: DataFrame) -> DataFrame:
    splitting.report_split(split_df)
    return split_df.select(ID, LABEL, "split")


def split_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled claims to train or test, holding out the most recent 20%."""
    return _select_split_columns(splitting.split_temporal(history(spark, data_dir)))


SPLIT_TEMPORAL_SQL = f"""
SELECT claim_id, is_fraud,
       IF(row_number() OVER (ORDER BY claim_date NULLS LAST, claim_id) <= 4 * count(*) OVER () // 5,
          'train', 'test') AS split
FROM {LABELLED}
"""


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled claims to train or test, holding out a random 20% of each class."""
    return _select_split_columns(splitting.split_stratified(history(spark, data_dir)))


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled claims to train or test, holding out a random 20% without stratification."""
    return _select_split_columns(splitting.split_random(history(spark, data_dir)))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled claim to one of five stratified cross-validation folds."""
    return splitting.stratified_folds(history(spark, data_dir)).select(
        ID, LABEL, "fold"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled claim's ``positive`` and ``balanced`` training weights, which offset class imbalance."""
    claims = labelled(history(spark, data_dir))
    class_counts = splitting.class_sizes(claims)
    weights = {
        f"{strategy}_weight": class_weight(class_counts, strategy)
        for strategy in ("positive", "balanced")
    }
    return claims.select(ID, LABEL).withColumns(weights)


CLASS_WEIGHTS_SQL = f"""
SELECT claim_id, is_fraud,
       IF(is_fraud = 1, greatest(1, legitimate // fraud), 1)::DOUBLE AS positive_weight,
       greatest(legitimate, fraud) / IF(is_fraud = 1, fraud, legitimate) AS balanced_weight
FROM (SELECT *, sum(1 - is_fraud) OVER () AS legitimate, sum(is_fraud) OVER () AS fraud FROM {LABELLED})
"""


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled claims with the fraud class oversampled by SMOTE to 30% of the legitimate count."""
    return oversample_claims(history(spark, data_dir), "smote")


def smote_oversample_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`smote_oversample`, but with a cheaper approximate neighbour search (within 2x the exact distance)."""
    return oversample_claims(history(spark, data_dir), "smote", exact=False)


def adasyn_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled claims plus ADASYN samples generated around fraud claims with legitimate neighbours."""
    return oversample_claims(history(spark, data_dir), "adasyn")
