"""Missing value imputation for claims, using fill values that are fitted once and reused."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import quoted
from claimsift.operators.quantiles import column_quantiles
from claimsift.operators.reshape import stack_columns
from claimsift.schema import numeric_features, text_features
from claimsift.session import run_concurrently
from claimsift.sources import files

logger = logging.getLogger(__name__)

NUMERIC_STRATEGIES = ("median", "mean", "zero")
TEXT_STRATEGIES = ("mode", "missing", "unknown", "drop")

# Placeholders for the "missing" and "unknown" strategies. UNKNOWN is also the fallback mode of an all-null column.
MISSING, UNKNOWN = "MISSING", "UNKNOWN"

# Null is meaningful here: it indicates that the claim had no referral.
IMPUTATION_EXCLUDED_COLUMNS = ("referring_provider",)


@dataclass(frozen=True)
class Fills:
    """Per-column fill values, and the required columns in which a null causes the claim to be dropped.

    The id, label and date columns are never imputed.
    """

    values: dict[str, float | int | str | None]
    required: list[str]

    @classmethod
    def fit(
        cls, claims: DataFrame, numeric: str = "median", text: str = "mode"
    ) -> "Fills":
        """Compute fill values for the given strategies. Medians are exact; mode ties resolve to the smallest value."""
        if numeric not in NUMERIC_STRATEGIES or text not in TEXT_STRATEGIES:
            raise ValueError(
                f"Choose numeric from {NUMERIC_STRATEGIES} and text from {TEXT_STRATEGIES}"
            )
        text_columns = [
            name
            for name in text_features(claims)
            if name not in IMPUTATION_EXCLUDED_COLUMNS
        ]
        numeric_fills, text_fills = run_concurrently(
            claims.sparkSession,
            [
                lambda: _numeric_fill_values(claims, numeric),
                lambda: _text_fill_values(claims, text_columns, text),
            ],
        )
        return cls(numeric_fills | text_fills, text_columns if text == "drop" else [])

    def apply(self, claims: DataFrame) -> DataFrame:
        """Impute the columns present in ``claims``. Median and mean imputation widen integer columns to double."""
        return claims.filter(self._is_kept(claims)).withColumns(self._filled(claims))

    def report(self, claims: DataFrame) -> tuple[int, int]:
        """Log and return the number of missing values before and after :meth:`apply`."""
        fill_exprs = self._filled(claims)
        null_count = F.expr(
            " + ".join(f"int({quoted(name)} IS NULL)" for name in claims.columns)
        )
        before, after = (
            claims.withColumns(
                {"_gaps": null_count, "_kept": self._is_kept(claims), **fill_exprs}
            )
            .agg(F.sum("_gaps"), F.sum(F.when(F.col("_kept"), null_count)))
            .first()
        )
        logger.info(
            "Missing values: %d before filling, %d after", before or 0, after or 0
        )
        return before or 0, after or 0

    def save(self, spark: SparkSession, directory: str) -> None:
        files.write_json(spark, f"{directory}/fills.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Fills":
        return cls(**files.read_json(spark, f"{directory}/fills.json"))

    def _filled(self, claims: DataFrame) -> dict[str, Column]:
        input_columns = set(claims.columns)
        return {
            name: F.coalesce(
                quoted(name), F.expr("double(NULL)") if value is None else F.lit(value)
            )
            for name, value in self.values.items()
            if name in input_columns
        }

    def _is_kept(self, claims: DataFrame) -> Column:
        conditions = [
            f"{quoted(name)} IS NOT NULL"
            for name in self.required
            if name in claims.columns
        ]
        return F.expr(" AND ".join(conditions) or "true")


def _numeric_fill_values(
    claims: DataFrame, strategy: str
) -> dict[str, float | int | None]:
    columns = numeric_features(claims)
    if strategy == "zero" or not columns:
        return dict.fromkeys(columns, 0)
    if strategy == "mean":
        means = claims.selectExpr(
            *(f"avg(double({quoted(name)}))" for name in columns)
        ).first()
        return dict(zip(columns, means))
    return column_quantiles(claims, columns, 0.5)


def _text_fill_values(
    claims: DataFrame, columns: list[str], strategy: str
) -> dict[str, str]:
    if strategy == "drop" or not columns:
        return {}
    if strategy != "mode":
        return dict.fromkeys(columns, MISSING if strategy == "missing" else UNKNOWN)
    # Aggregate in two stages, because the built-in mode() buffers every distinct patient in a single task.
    counts = (
        stack_columns(claims, columns, "STRING")
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .count()
    )
    modes = dict(
        counts.groupBy("column_no")
        .agg(F.expr("min(struct(-count, value)).value"))
        .collect()
    )
    return {name: modes.get(index, UNKNOWN) for index, name in enumerate(columns)}
