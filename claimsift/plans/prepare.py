"""Job that builds model-ready training and test tables from a claims table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.preparation.fitted import Preparation, PreparationSettings
from claimsift.preparation.splitting import (
    TEST,
    TEST_SHARE,
    TRAIN,
    report_split,
    get_train_test,
    split_claims,
)
from claimsift.schema import DATE_COLUMNS, labelled
from claimsift.session import run_concurrently
from claimsift.sources.claims import read_claims
from claimsift.sources.sinks import write_table


def prepare(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    test_fraction: float = TEST_SHARE,
    split_strategy: str = "temporal",
    settings: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Split labelled claims (by date by default), fit imputation and encoding on the training set, and transform both sets.

    Writes ``train.parquet``, ``test.parquet`` and ``preparation`` to ``output_dir``, and returns the
    union of both tables with a ``split`` column.
    """
    claims_df = read_claims(spark, input_path)
    split_df = split_claims(split_strategy, claims_df, test_fraction)
    train_df, test_df = get_train_test(split_df)
    preparation = Preparation.fit(train_df, settings).save(
        spark, f"{output_dir}/preparation"
    )

    def write_split(df: DataFrame, split_name: str) -> DataFrame:
        prepared_df = preparation.apply(df.drop(*DATE_COLUMNS))
        return write_table(
            prepared_df, f"{output_dir}/{split_name}.parquet"
        ).withColumn("split", F.lit(split_name))

    train_df, test_df, *_ = run_concurrently(
        spark,
        [
            partial(write_split, train_df, TRAIN),
            partial(write_split, test_df, TEST),
            partial(report_split, split_df),
            partial(preparation.fills.report, labelled(claims_df)),
        ],
    )
    return train_df.unionByName(test_df)
