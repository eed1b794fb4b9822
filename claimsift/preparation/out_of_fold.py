"""Out-of-fold target encoding, which prevents a training claim's own label from leaking into its features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.features.feature_set import FeatureSet
from claimsift.operators.lookup import Lookup
from claimsift.preparation.encoding import smoothed_rate, target_column
from claimsift.schema import LABEL, ENTITY_COLUMNS, existing_columns


class Tally(NamedTuple):
    claims: int
    frauds: int


@dataclass(frozen=True)
class LabelCounts:
    """Labelled claim and fraud counts per training fold, both overall and per value of each source column.

    Once the counts are joined to the claims, the rate over any subset of folds is a column expression. All
    encodings in a cross-validation run therefore need only one aggregation and one join per column.
    """

    overall: dict[int, Tally]
    tables: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        fold_column: str,
        sources: Sequence[str] = ENTITY_COLUMNS,
    ) -> "LabelCounts":
        """Count claims and frauds by ``fold_column``, which can be any low-cardinality integer column."""
        fold_counts = (
            train_df.groupBy(fold_column).agg(F.count(LABEL), F.sum(LABEL)).collect()
        )
        overall = {
            fold: Tally(claims, frauds) for fold, claims, frauds in sorted(fold_counts)
        } or {0: Tally(0, 0)}
        fields = []
        for fold in overall:
            fields.append(F.expr(f"count_if({fold_column} = {fold}) AS claims_{fold}"))
            fields.append(
                F.expr(
                    f"count_if({fold_column} = {fold} AND {LABEL} = 1) AS frauds_{fold}"
                )
            )
        tables = {
            source: train_df.groupBy(source).agg(
                F.struct(*fields).alias(_counts_column(source))
            )
            for source in existing_columns(train_df, sources)
        }
        return cls(overall, tables)

    @property
    def features(self) -> FeatureSet:
        return FeatureSet(
            [Lookup([source], table) for source, table in self.tables.items()]
        )

    @property
    def columns(self) -> list[str]:
        """The columns that :attr:`features` adds and :meth:`rates` reads."""
        return [_counts_column(source) for source in self.tables]

    def class_sizes(self, excluded_folds: Sequence[int] = ()) -> dict[int, int]:
        """Return the number of legitimate (0) and fraud (1) claims outside ``excluded_folds``."""
        fold_counts = [
            counts
            for fold, counts in self.overall.items()
            if fold not in excluded_folds
        ]
        fraud_count = sum(counts.frauds for counts in fold_counts)
        return {
            0: sum(counts.claims for counts in fold_counts) - fraud_count,
            1: fraud_count,
        }

    def rates(
        self, fold_column: str, excluded_folds: Sequence[int] = ()
    ) -> dict[str, Column]:
        """Return each source's smoothed fraud rate over all folds except the claim's own and ``excluded_folds``."""
        folds = [fold for fold in self.overall if fold not in excluded_folds]

        def sum_out_of_fold(terms: list[str | int]) -> str:
            return (
                " + ".join(
                    f"IF({fold_column} = {fold}, 0L, {term})"
                    for fold, term in zip(folds, terms)
                )
                or "0L"
            )

        total_frauds = sum_out_of_fold([self.overall[fold].frauds for fold in folds])
        total_claims = sum_out_of_fold([self.overall[fold].claims for fold in folds])
        rates = {}
        for source, counts in zip(self.tables, self.columns):
            frauds = sum_out_of_fold(
                [f"coalesce({counts}.frauds_{fold}, 0)" for fold in folds]
            )
            claims = sum_out_of_fold(
                [f"coalesce({counts}.claims_{fold}, 0)" for fold in folds]
            )
            rates[target_column(source)] = smoothed_rate(
                frauds, claims, f"try_divide({total_frauds}, {total_claims})"
            )
        return rates


def encode_out_of_fold(
    train_df: DataFrame, fold: str = "fold", sources: Sequence[str] = ENTITY_COLUMNS
) -> DataFrame:
    """Add smoothed out-of-fold target encodings to labelled claims."""
    counts = LabelCounts.fit(train_df, fold, sources)
    return (
        counts.features.apply(train_df)
        .withColumns(counts.rates(fold))
        .drop(*counts.columns)
    )


def _counts_column(source: str) -> str:
    return f"_{source}_labels"
