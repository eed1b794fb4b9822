import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsift.plans.prepare import prepare
from claimsift.preparation import splitting
from claimsift.preparation.encoding import Encodings
from claimsift.preparation.fitted import Preparation
from claimsift.preparation.imputation import Fills
from claimsift.preparation.out_of_fold import encode_out_of_fold
from claimsift.schema import labelled, text_features
from claimsift.session import create_small_dataframe
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    collect_by_id,
    configured,
)


def test_median_and_mode_imputation_with_ties_and_all_null_columns(few_claims):
    null_columns = {
        "copay": F.expr("double(NULL)"),
        "claim_type": F.expr("string(NULL)"),
    }
    claims_df = few_claims.withColumns(
        null_columns | {"referring_provider": F.expr("string(NULL)")}
    )
    fills = Fills.fit(claims_df)
    assert fills.values == {
        "claim_amount": 87.5,
        "approved_amount": 50,
        "copay": None,
        "provider_id": "A",
        "patient_id": "u1",
        "specialty": "X",
        "state": "CA",
        "claim_type": "UNKNOWN",
    }
    assert fills.report(claims_df) == (28, 17)


def test_drop_strategy_removes_only_claims_with_null_categoricals(few_claims):
    fills = Fills.fit(few_claims, "zero", "drop")
    approved_amounts = collect_by_id(fills.apply(few_claims), "approved_amount")
    assert approved_amounts == {
        "c1": 100,
        "c2": 0,
        "c3": 150,
        "c4": 0,
        "c6": 10,
        "c7": 50,
    }
    assert fills.report(few_claims) == (4, 1)
    with pytest.raises(ValueError):
        Fills.fit(few_claims, "most common")


def test_target_frequency_and_one_hot_encodings(few_claims):
    encoded_df = Encodings.fit(few_claims, by_frequency=["specialty"]).apply(few_claims)
    rows_by_id = {row.claim_id: row for row in encoded_df.collect()}
    rates = [
        rows_by_id[claim_id].provider_id_target_enc
        for claim_id in ("c1", "c5", "c7", "c8")
    ]
    assert rates == pytest.approx([4.5 / 14, 2.5 / 12, 2.5 / 11, 0.25])
    assert [
        rows_by_id[claim_id].specialty_freq_enc for claim_id in ("c1", "c8", "c5")
    ] == pytest.approx([3 / 7, 1 / 7, 0])
    states = [
        (rows_by_id[claim_id].state_1_ny, rows_by_id[claim_id].state_2_tx)
        for claim_id in ("c1", "c7", "c3")
    ]
    assert states == [(0, 0), (1, 0), (0, 1)]
    assert text_features(encoded_df) == []


def test_id_columns_are_not_encoded_without_label(few_claims):
    unlabelled_df = few_claims.drop("is_fraud")
    assert text_features(Encodings.fit(unlabelled_df).apply(unlabelled_df)) == [
        "provider_id",
        "patient_id",
    ]


def test_similar_values_get_distinct_indicators_up_to_max_levels(spark):
    values = ["", "Ward", "ward", "Ward ", "W.ard", "W`ard", "W'ard", None]
    df = create_small_dataframe(
        spark, enumerate(values), "claim_id int, `odd. name` string"
    )
    encodings = Encodings.fit(df, max_levels=7)
    assert len({indicator.column.lower() for indicator in encodings.indicators}) == 6
    indicators_by_id = collect_by_id(
        encodings.apply(df), encodings.indicator_list("odd. name")
    )
    levels = sorted(values[1:7])
    assert indicators_by_id == {
        index: [int(value == level) for level in levels]
        for index, value in enumerate(values)
    }
    assert Encodings.fit(df, max_levels=6).apply(df).columns == [
        "claim_id",
        "odd. name_freq_enc",
    ]


def test_saved_preparation_handles_unseen_values_without_training_data(
    spark, few_claims, tmp_path
):
    fitted = Preparation.fit(few_claims)
    fitted.save(spark, str(tmp_path))
    batch_df = few_claims.drop("is_fraud").replace({"B": "new", "TX": "ZZ"})
    prepared_df = Preparation.load(spark, str(tmp_path)).apply(batch_df)
    assert_same_rows(prepared_df, fitted.apply(batch_df))
    assert prepared_df.where("claim_id = 'c5'").select(
        "provider_id_target_enc", "state_2_tx"
    ).first() == (0.25, 0)
    assert all(str(tmp_path) in path for path in prepared_df.inputFiles())


def test_out_of_fold_target_encoding_uses_only_other_folds(claims, as_if_huge):
    encoded_df = encode_out_of_fold(splitting.stratified_folds(claims)).toPandas()
    for fold, fold_df in encoded_df.groupby("fold"):
        train_df = encoded_df[encoded_df.fold != fold]
        overall_rate = train_df.is_fraud.mean()
        for column in ("provider_id", "patient_id"):
            labels = train_df.groupby(column).is_fraud
            expected = (
                fold_df[column]
                .map((labels.sum() + 10 * overall_rate) / (labels.count() + 10))
                .fillna(overall_rate)
            )
            np.testing.assert_allclose(fold_df[f"{column}_target_enc"], expected)


@pytest.mark.parametrize(
    "legitimate, fraud", [(0, 0), (1, 0), (2, 1), (12, 3), (103, 14)]
)
def test_splits_and_folds_have_exact_sizes(spark, legitimate, fraud):
    labels = [0] * legitimate + [1] * fraud + [None] * 2
    df = create_small_dataframe(spark, enumerate(labels), "claim_id long, is_fraud int")
    total = legitimate + fraud
    test_size = math.ceil((legitimate + fraud) / 5)

    split_counts = Counter(row.split for row in splitting.split_random(df).collect())
    assert (split_counts["train"], split_counts["test"]) == (
        total - test_size,
        test_size,
    )

    test_label_counts = Counter(
        row.is_fraud
        for row in splitting.split_stratified(df).collect()
        if row.split == "test"
    )
    assert test_label_counts.total() == test_size
    assert abs(test_label_counts[1] - fraud * test_size / max(total, 1)) <= 0.5

    fold_rows = splitting.stratified_folds(df).collect()
    for classes in ({0}, {1}, {0, 1}):
        sizes = [
            sum(row.fold == fold and row.is_fraud in classes for row in fold_rows)
            for fold in range(1, 6)
        ]
        assert max(sizes) - min(sizes) <= 1 and sum(sizes) == sum(
            label in classes for label in labels
        )


@pytest.mark.parametrize(
    "divide",
    [splitting.split_stratified, splitting.split_random, splitting.stratified_folds],
)
def test_random_splits_depend_on_seed_and_not_on_partitioning(spark, claims, divide):
    split_df = divide(claims)
    with configured(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(
            divide(claims.repartition(7).sortWithinPartitions("claim_amount")), split_df
        )
    assert divide(claims, seed=1).exceptAll(split_df).count() > 300
    split_codes = split_df.toPandas().sort_values("claim_id").iloc[:, -1].factorize()[0]
    assert abs(np.corrcoef(split_codes, range(len(split_codes)))[0, 1]) < 0.08


def test_random_split_ignores_labels(claims):
    flipped_df = claims.withColumn("is_fraud", F.expr("1 - is_fraud"))
    assert collect_by_id(splitting.split_random(flipped_df), "split") == collect_by_id(
        splitting.split_random(claims), "split"
    )


@pytest.mark.parametrize(
    "split",
    [splitting.split_temporal, splitting.split_stratified, splitting.split_random],
)
def test_splitting_requires_label_column(few_claims, split):
    with pytest.raises(ValueError, match="is_fraud"):
        split(few_claims.drop("is_fraud"))


def test_prepared_tables_are_numeric_and_have_no_nulls(
    spark, data_dir, claims, tmp_path
):
    prepare(spark, f"{data_dir}/claims.parquet", str(tmp_path))
    train_df, test_df = (
        spark.read.parquet(f"{tmp_path}/{split}.parquet").toPandas()
        for split in ("train", "test")
    )
    assert len(train_df) == labelled(claims).count() * 4 // 5
    for split_df in (train_df, test_df):
        assert list(split_df.select_dtypes(exclude="number")) == [
            "claim_id"
        ] and split_df.notna().all(axis=None)
    saved = Preparation.load(spark, f"{tmp_path}/preparation")
    assert saved.encodings.overall_rate == pytest.approx(train_df.is_fraud.mean())
