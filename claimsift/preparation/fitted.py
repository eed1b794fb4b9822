"""An imputation and encoding pipeline that is fitted once, saved, and applied to later batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimsift.features.temporal import PROVIDER_WINDOWS
from claimsift.preparation.encoding import MAX_INDICATOR_LEVELS, Encodings
from claimsift.preparation.imputation import Fills
from claimsift.schema import CODE_COLUMNS, ENTITY_COLUMNS


@dataclass(frozen=True)
class PreparationSettings:
    """Parameters for :meth:`Fills.fit` and :meth:`Encodings.fit`, plus the provider window lengths."""

    numeric_fill: str = "median"
    text_fill: str = "mode"
    by_target: Sequence[str] = ENTITY_COLUMNS
    by_frequency: Sequence[str] = CODE_COLUMNS
    max_levels: int = MAX_INDICATOR_LEVELS
    windows: Sequence[int] = PROVIDER_WINDOWS

    def fit_fills(self, train_df: DataFrame) -> Fills:
        return Fills.fit(train_df, self.numeric_fill, self.text_fill)

    def fit_encodings(self, imputed_df: DataFrame) -> Encodings:
        by_frequency = [
            name for name in self.by_frequency if name not in self.by_target
        ]
        return Encodings.fit(imputed_df, self.by_target, by_frequency, self.max_levels)


@dataclass(frozen=True)
class Preparation:
    fills: Fills
    encodings: Encodings

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: PreparationSettings = PreparationSettings()
    ) -> "Preparation":
        """Fit the fill values, then fit the encodings on the imputed claims."""
        fills = settings.fit_fills(train_df)
        return cls(fills, settings.fit_encodings(fills.apply(train_df)))

    def apply(self, claims: DataFrame) -> DataFrame:
        """Impute and encode claims. Each claim's result is independent of the rest of its batch."""
        return self.encodings.apply(self.fills.apply(claims))

    def save(self, spark: SparkSession, directory: str) -> "Preparation":
        """Write to ``directory`` and return a preparation whose lineage no longer includes the training claims."""
        self.fills.save(spark, directory)
        return Preparation(self.fills, self.encodings.save(spark, directory))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Preparation":
        return cls(Fills.load(spark, directory), Encodings.load(spark, directory))
