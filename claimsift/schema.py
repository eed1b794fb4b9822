"""Column names and table schemas of the claims data model."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = "claim_id"
LABEL = "is_fraud"

DATE_COLUMNS = ("claim_date", "service_date", "submission_date")
AMOUNT_COLUMNS = (
    "claim_amount",
    "approved_amount",
    "deductible",
    "copay",
    "coinsurance",
)
COUNT_COLUMNS = ("service_days", "num_procedures", "patient_age")
NUMERIC_INPUTS = AMOUNT_COLUMNS + COUNT_COLUMNS
ENTITY_COLUMNS = ("provider_id", "patient_id")
CODE_COLUMNS = ("diagnosis_code", "procedure_code")
CATEGORY_COLUMNS = ("specialty", "state", "claim_type", "place_of_service")

CLAIMS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (ID, *ENTITY_COLUMNS)]
    + [StructField(name, TimestampNTZType()) for name in DATE_COLUMNS]
    + [StructField(name, DoubleType()) for name in AMOUNT_COLUMNS]
    + [StructField(name, StringType()) for name in CODE_COLUMNS + CATEGORY_COLUMNS]
    + [StructField(name, LongType()) for name in COUNT_COLUMNS]
    + [
        StructField("referring_provider", StringType()),
        StructField(LABEL, IntegerType()),
    ]
)

CLAIM_FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        *CLAIMS_SCHEMA,
    ]
)

SCORE_LOG_SCHEMA = StructType(
    [
        StructField(ID, StringType()),
        StructField("model_name", StringType()),
        StructField("score", DoubleType()),
        StructField("scored_at", TimestampNTZType()),
    ]
)


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if any of the named columns are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"The claims lack required columns: {', '.join(missing)}")


def has_columns(df: DataFrame, *names: str) -> bool:
    return set(names) <= set(df.columns)


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the named columns that exist in ``df``. Most jobs skip steps whose input columns are missing."""
    return [name for name in names if name in df.columns]


def numeric_features(df: DataFrame) -> list[str]:
    """Return the numeric feature columns, excluding the ID and label."""
    return _columns_of_type(df, NumericType)


def text_features(df: DataFrame) -> list[str]:
    """Return the string feature columns, excluding the ID and label."""
    return _columns_of_type(df, StringType)


def labelled(claims: DataFrame) -> DataFrame:
    """Return the claims that investigators have labelled as legitimate (0) or fraudulent (1)."""
    require_columns(claims, LABEL)
    return claims.filter(f"{LABEL} IN (0, 1)")


def _columns_of_type(df: DataFrame, data_type: type) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in (ID, LABEL)
    ]
