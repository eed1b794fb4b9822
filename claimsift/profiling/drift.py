"""Per-column data drift between historical claims and a new batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import quoted
from claimsift.operators.reshape import stack_columns
from claimsift.operators.running import with_running_aggregates
from claimsift.operators.slices import Slices
from claimsift.schema import (
    CATEGORY_COLUMNS,
    CODE_COLUMNS,
    NUMERIC_INPUTS,
    ENTITY_COLUMNS,
    existing_columns,
)
from claimsift.session import run_concurrently, create_small_dataframe
from claimsift.sources.scratch import materialize

DRIFT_SCHEMA = (
    "column_name string, history_missing_share double, batch_missing_share double, distance double, "
    "unseen_claims bigint"
)


def column_drift(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return null rates, distribution distance and the batch's unseen count for each input column of ``history``.

    The distance is Kolmogorov-Smirnov for numeric columns and total variation for categorical ones. Both are
    exact, and null if either dataset has no values. A numeric value is unseen if it is outside the historical
    range. A column missing from the batch is treated as all null. Both datasets are pre-aggregated to
    value counts before any shuffle.
    """
    numeric_columns = existing_columns(history, NUMERIC_INPUTS)
    text_columns = existing_columns(
        history, ENTITY_COLUMNS + CODE_COLUMNS + CATEGORY_COLUMNS
    )
    columns = numeric_columns + text_columns
    spark = history.sparkSession
    batch = batch.withColumns(
        {name: F.lit(None) for name in columns if name not in batch.columns}
    )
    count_exprs = [
        F.count("*"),
        *(F.count(quoted(name)).alias(name) for name in columns),
    ]
    count_rows = run_concurrently(
        spark, [df.agg(*count_exprs).first for df in (history, batch)]
    )

    def compute_drift(names: Sequence[str], data_type: str) -> dict[str, tuple]:
        if not names:
            return {}
        totals = [
            F.lit([row[name] for name in names]).cast("array<long>")[F.col("column_no")]
            for row in count_rows
        ]
        frequency_diff = F.try_divide("in_history", totals[0]) - F.try_divide(
            "in_batch", totals[1]
        )
        counts = _value_counts(history, batch, names, data_type).withColumn(
            "gap", frequency_diff
        )
        drift_df = (
            _numeric_drift(counts)
            if data_type == "DOUBLE"
            else _categorical_drift(counts)
        )
        return {
            names[index]: (distance, unseen_count)
            for index, distance, unseen_count in drift_df.collect()
        }

    numeric_drift, text_drift = run_concurrently(
        spark,
        [
            lambda: compute_drift(numeric_columns, "DOUBLE"),
            lambda: compute_drift(text_columns, "STRING"),
        ],
    )
    drift_by_column = numeric_drift | text_drift
    rows = [
        (
            name,
            *(1 - row[name] / row[0] if row[0] else None for row in count_rows),
            *drift_by_column.get(name, (None, 0)),
        )
        for name in columns
    ]
    return create_small_dataframe(spark, rows, DRIFT_SCHEMA)


def _value_counts(
    history: DataFrame, batch: DataFrame, names: Sequence[str], data_type: str
) -> DataFrame:
    history_values = stack_columns(history, names, data_type).withColumn(
        "is_new", F.lit(False)
    )
    batch_values = stack_columns(batch, names, data_type).withColumn(
        "is_new", F.lit(True)
    )
    return (
        history_values.union(batch_values)
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(
            F.expr("count_if(NOT is_new) AS in_history"),
            F.expr("count_if(is_new) AS in_batch"),
        )
    )


def _categorical_drift(counts: DataFrame) -> DataFrame:
    return counts.groupBy("column_no").agg(
        F.expr("sum(abs(gap)) / 2"), F.expr("sum(IF(in_history = 0, in_batch, 0))")
    )


def _numeric_drift(counts: DataFrame) -> DataFrame:
    counts = materialize(counts, "value_counts")
    cumulative = with_running_aggregates(
        counts,
        Slices.find(counts, ["column_no"], ["value"]),
        sums={"gap_so_far": "gap", "history_so_far": "in_history"},
        totals={"all_history": "in_history"},
    )
    out_of_range_count = F.expr(
        "sum(IF(in_history = 0 AND history_so_far IN (0, all_history), in_batch, 0))"
    )
    return cumulative.groupBy("column_no").agg(
        F.expr("max(abs(gap_so_far))"), out_of_range_count
    )
