"""Arithmetic and SQL helpers shared by all feature formulas.

Operands are column names or SQL expression strings, which keeps formulas readable.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STDDEV = 1e-6


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def to_exact_fraction(value: float) -> Fraction:
    """Convert a float to a fraction via its decimal representation, so that 0.2 of 15 rows is exactly 3."""
    return Fraction(str(value))


def flag(condition: str) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.expr(f"IF({condition}, 1, 0)")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide, replacing a zero denominator with 1."""
    return F.expr(f"({numerator}) / IF(({denominator}) = 0, 1, {denominator})")


def divide_or_zero(numerator: str, denominator: str) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def zscore(value: str, mean: float | None, stddev: float | None) -> str:
    """Build a SQL z-score expression, clamping ``stddev`` to at least ``MIN_STDDEV`` to avoid division by zero."""
    return f"(({value} - {number(mean)}) / {number(max(stddev or 0.0, MIN_STDDEV))})"


def array_of(columns: Sequence[str], element_type: str) -> Column:
    """Cast the columns to ``element_type`` and combine them into an array."""
    return F.expr(
        f"array({', '.join(f'CAST({quoted(name)} AS {element_type})' for name in columns)})"
    )
