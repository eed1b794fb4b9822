"""Pearson correlations over pairwise-complete observations (claims where both columns are non-null)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import array_of
from claimsift.operators.reshape import column_name_at, stack_columns, with_null_row
from claimsift.profiling.distributions import numeric_columns
from claimsift.schema import LABEL, labelled, numeric_features

# Detect constant columns with min and max, because merging partial variances leaves floating-point error.
_CORRELATION = """IF(
    min(x) < max(x) AND min(y) < max(y),
    greatest(-1, least(1, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))))),
    NULL
)"""


def pairwise_correlations(
    claims: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the correlation matrix in a single pass, returning one row per ordered pair of numeric columns."""
    columns = columns or numeric_columns(claims)
    upper_triangle = (
        with_null_row(claims, columns)
        .select(array_of(columns, "DOUBLE").alias("values"))
        .selectExpr("values", "posexplode(values) AS (a, first)")
        .selectExpr("a", "first", "posexplode(values) AS (b, second)")
        .filter("a <= b")
        .selectExpr("a", "b", *_pairwise_complete_exprs("first", "second"))
        .groupBy("a", "b")
        .agg(
            F.count("x").alias("pair_count"), F.expr(_CORRELATION).alias("correlation")
        )
    )
    full_matrix = upper_triangle.withColumn(
        "row_no", F.expr("explode(array_distinct(array(a, b)))")
    )
    return full_matrix.select(
        column_name_at(columns, "row_no").alias("column_a"),
        column_name_at(columns, "a + b - row_no").alias("column_b"),
        "pair_count",
        F.expr("IF(a = b, sign(correlation), correlation) AS correlation"),
    )


def correlations_with_label(claims: DataFrame) -> DataFrame:
    """Return each numeric feature's correlation with the label and its mean per class."""
    features = numeric_features(claims)
    labelled_df = with_null_row(labelled(claims), [*features, LABEL])
    return (
        stack_columns(labelled_df, features, "DOUBLE", keep=[LABEL])
        .selectExpr("column_no", *_pairwise_complete_exprs("value", f"double({LABEL})"))
        .groupBy("column_no")
        .agg(
            F.expr(_CORRELATION).alias("correlation"),
            F.expr("avg(IF(y = 0, x, NULL)) AS mean_legitimate"),
            F.expr("avg(IF(y = 1, x, NULL)) AS mean_fraud"),
        )
        .select(
            column_name_at(features).alias("feature"),
            "correlation",
            "mean_legitimate",
            "mean_fraud",
        )
    )


def strongest_correlations(claims: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` numeric features by absolute correlation with the label, with nulls last."""
    ranking_sql = "sort_array(collect_list(struct(coalesce(-abs(correlation), 1), feature, correlation)))"
    return (
        correlations_with_label(claims)
        .agg(F.expr(f"slice({ranking_sql}, 1, {count}) AS ranked"))
        .selectExpr("posexplode(ranked) AS (position, entry)")
        .selectExpr(
            "entry.feature", "entry.correlation", "position + 1 AS feature_rank"
        )
    )


def _pairwise_complete_exprs(x_expr: str, y_expr: str) -> list[str]:
    return [
        f"IF({y_expr} IS NULL, NULL, {x_expr}) AS x",
        f"IF({x_expr} IS NULL, NULL, {y_expr}) AS y",
    ]
