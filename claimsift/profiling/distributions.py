"""Value distributions and summary statistics, overall and by class (fraud versus legitimate)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from claimsift.functions.aggregates import sample_stddev, mean
from claimsift.functions.arithmetic import number, quoted
from claimsift.operators.lookup import Lookup, attach
from claimsift.operators.quantiles import QUARTILES, column_statistics, exact_quantiles
from claimsift.operators.reshape import column_name_at, stack_columns
from claimsift.schema import AMOUNT_COLUMNS, ID, LABEL, existing_columns, labelled
from claimsift.session import create_small_dataframe
from claimsift.sources.scratch import materialize

AMOUNT_QUANTILES = {
    "median": 0.5,
    "q25": 0.25,
    "q75": 0.75,
    "q90": 0.9,
    "q95": 0.95,
    "q99": 0.99,
}
HISTOGRAM_BINS = 50
BOX_COLUMNS = ("claim_amount", "service_days")
WHISKER_LENGTH = 1.5


def numeric_columns(claims: DataFrame) -> list[str]:
    """Return the numeric columns to profile, including the label but excluding the id."""
    return [
        field.name
        for field in claims.schema
        if isinstance(field.dataType, NumericType) and field.name != ID
    ]


def column_types(claims: DataFrame) -> DataFrame:
    return create_small_dataframe(
        claims.sparkSession, claims.dtypes, "column_name string, column_type string"
    ).coalesce(1)


def first_claims(claims: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` claims by id as a preview."""
    return claims.orderBy(ID).limit(count)


def describe(claims: DataFrame) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return column_statistics(claims, numeric_columns(claims), QUARTILES)


def amount_statistics(claims: DataFrame) -> DataFrame:
    """Return the mean, standard deviation and exact percentiles of each amount column."""
    statistics = column_statistics(
        claims, existing_columns(claims, AMOUNT_COLUMNS), AMOUNT_QUANTILES
    )
    return statistics.drop("value_count", "min_value", "max_value")


def class_balance(claims: DataFrame) -> DataFrame:
    """Return the claim count, proportion and billed amount statistics of each class."""
    labelled_df = labelled(claims)
    class_stats = labelled_df.groupBy(LABEL).agg(
        F.count("*").alias("claim_count"),
        F.try_divide(F.count("*"), F.lit(labelled_df.count())).alias("class_share"),
        mean("claim_amount").alias("mean_amount"),
        sample_stddev("claim_amount").alias("std_amount"),
        F.min("claim_amount").alias("min_amount"),
        F.max("claim_amount").alias("max_amount"),
    )
    medians = exact_quantiles(
        labelled_df, [LABEL], "claim_amount", {"median_amount": 0.5}
    )
    return class_stats.join(medians, LABEL, "left").select(
        LABEL,
        "claim_count",
        "class_share",
        "mean_amount",
        "median_amount",
        "std_amount",
        "min_amount",
        "max_amount",
    )


def amount_histograms(claims: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute density histograms of the amount and of ``ln(1 + amount)`` over each class's own range.

    Bins include their lower edge, and the last bin includes both edges. A class with a single
    distinct value uses a range of width 1 centred on that value.
    """
    keys, last_bin = [LABEL, "measure"], bins - 1
    measures = "stack(2, 'amount', double(claim_amount), 'log_amount', ln(1 + claim_amount)) AS (measure, value)"
    values = (
        labelled(claims).selectExpr(ID, LABEL, measures).filter("value IS NOT NULL")
    )
    ranges = (
        values.groupBy(*keys)
        .agg(
            F.count("*").alias("total"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("padding", F.expr("IF(low = high, 0.5D, 0)"))
        .selectExpr(*keys, "total", "low - padding AS start", "high + padding AS stop")
        .withColumn("width", F.expr(f"(stop - start) / {bins}"))
    )
    ranges = materialize(ranges, "ranges")

    # Floating-point division can be off by one bin near an edge, so correct the index against the output edges.
    too_high = "int(value < start + guess * width)"
    too_low = f"int(guess < {last_bin} AND value >= start + (guess + 1) * width)"
    counts = (
        attach(values, Lookup(keys, ranges))
        .withColumn(
            "guess", F.expr(f"least({last_bin}, int(floor((value - start) / width)))")
        )
        .groupBy(*keys, F.expr(f"guess - {too_high} + {too_low} AS bin_no"))
        .count()
    )
    return (
        ranges.withColumn("bin_no", F.expr(f"explode(sequence(0, {last_bin}))"))
        .join(counts, [*keys, "bin_no"], "left")
        .selectExpr(
            *keys,
            "bin_no",
            "start + bin_no * width AS lower_edge",
            f"IF(bin_no = {last_bin}, stop, start + (bin_no + 1) * width) AS upper_edge",
            "coalesce(count, 0) AS claim_count",
            "coalesce(count, 0) / (total * width) AS density",
        )
    )


def boxes(claims: DataFrame, columns: Sequence[str] = BOX_COLUMNS) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outlier counts) per class, skipping absent columns."""
    columns = existing_columns(claims, columns)
    keys = [LABEL, "column_no"]
    values = stack_columns(
        labelled(claims), columns, "DOUBLE", keep=[ID, LABEL]
    ).filter("value IS NOT NULL")
    scaled_iqr = f"{number(WHISKER_LENGTH)} * (q75 - q25)"
    return (
        attach(values, Lookup(keys, exact_quantiles(values, keys, "value", QUARTILES)))
        .groupBy(LABEL, column_name_at(columns).alias("column_name"), *QUARTILES)
        .agg(
            F.expr(
                f"least(q25, min(IF(value >= q25 - {scaled_iqr}, value, NULL))) AS lower_whisker"
            ),
            F.expr(
                f"greatest(q75, max(IF(value <= q75 + {scaled_iqr}, value, NULL))) AS upper_whisker"
            ),
            F.expr(f"count_if(value < q25 - {scaled_iqr}) AS low_outliers"),
            F.expr(f"count_if(value > q75 + {scaled_iqr}) AS high_outliers"),
        )
    )


def missing_values(claims: DataFrame) -> DataFrame:
    """Rank columns containing nulls by descending null count, with the percentage rounded to two decimal places."""
    non_null_counts = (
        F.struct(
            F.count(quoted(name)).alias("present"), F.lit(name).alias("column_name")
        )
        for name in claims.columns
    )
    return (
        claims.agg(
            F.sort_array(F.array(*non_null_counts)).alias("emptiest_first"),
            F.count("*").alias("claims"),
        )
        .selectExpr("claims", "posexplode(emptiest_first) AS (position, entry)")
        .withColumn("missing_count", F.expr("claims - entry.present"))
        .filter("missing_count > 0")
        .selectExpr(
            "entry.column_name",
            "missing_count",
            "rint(missing_count / claims * 100 * 100) / 100 AS missing_percent",
            "position + 1 AS missing_rank",
        )
    )
