"""Helpers for unpivoting columns into rows, so that one small aggregation handles any number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import array_of, quoted


def stack_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into one ``(column_no, value)`` row per input row and column, retaining the ``keep`` columns."""
    packed_df = df.select(*keep, array_of(columns, value_type).alias("_values"))
    return packed_df.select(*keep, F.posexplode("_values").alias("column_no", "value"))


def column_name_at(columns: Sequence[str], index_expr: str = "column_no") -> Column:
    """Look up a column name by its index in ``columns``."""
    return F.lit(list(columns)).cast("array<string>")[F.expr(index_expr)]


def with_null_row(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and append an all-null row, which aggregates ignore, so even empty input yields every group."""
    null_row_df = df.sparkSession.range(1, numPartitions=1).drop("id")
    return df.select(*map(quoted, columns)).unionByName(
        null_row_df, allowMissingColumns=True
    )
