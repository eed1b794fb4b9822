"""Parquet and CSV readers for claims tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from claimsift.functions.arithmetic import quoted
from claimsift.functions.parsing import parse_value
from claimsift.schema import CLAIMS_SCHEMA, COUNT_COLUMNS, DATE_COLUMNS, ID
from claimsift.sources import files
from claimsift.sources.scratch import materialize

logger = logging.getLogger(__name__)

_FLOAT_TYPES = (DoubleType, FloatType)
_CORRUPT_RECORD_COLUMN = "_malformed_record"


def read_claims(
    spark: SparkSession, path: str, date_columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Read claims from a file or directory ending in ``.parquet`` or ``.csv`` and :func:`normalise` them."""
    path = path.rstrip("/")
    if not path.endswith((".parquet", ".csv")):
        raise ValueError(f"Claims must be in a .parquet or .csv path, not {path}")
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    if path.endswith(".csv"):
        return _read_csv(spark, path, date_columns)
    return normalise(spark.read.parquet(path), date_columns)


def load_claims(
    spark: SparkSession, path: str, date_columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Read claims with :func:`read_claims` and log the row and column counts."""
    claims = read_claims(spark, path, date_columns)
    logger.info(
        "%s holds %d claims in %d columns", path, claims.count(), len(claims.columns)
    )
    return claims


def normalise(
    claims: DataFrame, date_columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Normalise batch or streaming claims to the expected column types.

    Replace NaN with null and cast any known columns to their declared types: dates become ``TIMESTAMP_NTZ``
    (in UTC if timezone-aware) and numeric provider IDs become strings. Values that cannot be cast become null.
    """
    declared_types = _declared_types(date_columns)
    casts = {}
    for field in claims.schema:
        source_type = field.dataType
        # Count columns may hold fractional values after imputation.
        preserve_type = field.name == ID or (
            field.name in COUNT_COLUMNS and isinstance(source_type, NumericType)
        )
        target_type = (
            source_type
            if preserve_type
            else declared_types.get(field.name, source_type)
        )
        if target_type != source_type or isinstance(source_type, _FLOAT_TYPES):
            casts[field.name] = _cast_column(field.name, source_type, target_type)
    return claims.withColumns(casts)


def _declared_types(date_columns: Sequence[str]) -> dict[str, DataType]:
    return {field.name: field.dataType for field in CLAIMS_SCHEMA} | dict.fromkeys(
        date_columns, TimestampNTZType()
    )


def _cast_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, StringType):
        return _parse_column(name, target_type)
    expr = (
        f"nanvl({quoted(name)}, NULL)"
        if isinstance(source_type, _FLOAT_TYPES)
        else quoted(name)
    )
    if isinstance(source_type, TimestampType):
        expr = f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({expr}) * INTERVAL '0.000001' SECOND"
    elif isinstance(target_type, TimestampNTZType):
        expr = f"string({expr})"
    return F.expr(f"try_cast({expr} AS {target_type.simpleString()})")


def _read_csv(spark: SparkSession, path: str, date_columns: Sequence[str]) -> DataFrame:
    """Parse CSV files with the same header once into a scratch table. For differing headers, see ``csv_deliveries``.

    Raise ``ValueError`` if a record has the wrong number of fields or a quote is unclosed.
    """
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": _has_quoted_line_breaks(spark, path),
    }
    header_df = spark.read.csv(path, **options)
    names = header_df.columns
    declared_types = _declared_types(date_columns)
    schema = header_df.schema.add(_CORRUPT_RECORD_COLUMN, "string")
    raw_df = spark.read.csv(
        path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, **options
    )
    parsed_columns = {
        name: _parse_csv_field(name, declared_types[name])
        for name in names
        if name in declared_types
    }
    claims = materialize(raw_df.withColumns(parsed_columns), "claims")
    if malformed := claims.select(_CORRUPT_RECORD_COLUMN).dropna().first():
        raise ValueError(
            f"A record in {path} does not fit the header; it starts with {malformed[0][:40]!r}"
        )
    inferred_types = _infer_types(
        claims, [name for name in names if name not in declared_types]
    )
    return claims.drop(_CORRUPT_RECORD_COLUMN).withColumns(
        {
            name: _parse_column(name, data_type)
            for name, data_type in inferred_types.items()
        }
    )


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Check for line breaks in quoted fields. ``multiLine`` makes files unsplittable, so use it only when needed."""
    unbalanced_lines = spark.read.text(path).filter(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    counts_by_file = unbalanced_lines.groupBy("_metadata.file_path").count()
    file_count, bad_file = counts_by_file.agg(
        F.count("*"), F.expr("min(IF(count % 2 = 1, file_path, NULL))")
    ).first()
    if bad_file:
        raise ValueError(f"A quote in {bad_file} is never closed")
    return file_count > 0


def _parse_csv_field(name: str, target_type: DataType) -> Column:
    """Like :func:`_parse_column`, but also accept timestamps with fractional seconds, as written by ``write_table``."""
    if not isinstance(target_type, TimestampNTZType):
        return _parse_column(name, target_type)
    raw_col = F.col(quoted(name))
    truncated_timestamp = parse_value(
        F.regexp_replace(raw_col, r"(?<=:\d\d)\.\d{1,6}\z", ""), target_type
    )
    return F.when(truncated_timestamp.isNotNull(), raw_col.try_cast(target_type))


def _infer_types(df: DataFrame, names: list[str]) -> dict[str, DataType]:
    """Infer the narrowest type that can represent all values of each named column."""
    if not names:
        return {}
    candidate_types = (LongType(), DoubleType(), StringType())
    parsed_counts = df.agg(
        *(
            F.array(
                *(
                    F.count(_parse_column(name, data_type))
                    for data_type in candidate_types
                )
            )
            for name in names
        )
    ).first()
    return {
        name: candidate_types[counts.index(counts[-1])]
        for name, counts in zip(names, parsed_counts)
    }


def _parse_column(name: str, target_type: DataType) -> Column:
    return parse_value(F.col(quoted(name)), target_type)
