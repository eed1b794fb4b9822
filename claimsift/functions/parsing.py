"""Strict parsing of raw input strings. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, TimestampNTZType

# Strings that represent missing values in the source data.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN")

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Possessive quantifiers keep Java's regex engine from recursing through long fields.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date, optionally followed by a space or ``T`` and a valid ``HH:MM:SS`` time."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a raw field as ``data_type``. Values such as ``30.0`` and ``3e1`` are accepted as integers."""
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(data_type, IntegralType):
        value = text.try_cast("decimal(38, 19)")
        return F.when(
            text.rlike(_NUMBER_PATTERN) & (value % 1 == 0), value.try_cast(data_type)
        )
    if isinstance(data_type, DoubleType):
        value = text.try_cast(data_type)
        return F.when(
            text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
        )
    return F.when(~text.isin(*NULL_VALUES), text)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    is_well_formed = terminated_line.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)++\z")
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_csv_line`."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
