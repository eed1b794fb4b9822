"""Data profiling queries for historical claims."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators.quantiles import approximate_percentiles
from claimsift.plans.explore import explore, report_drift
from claimsift.profiling import correlations, distributions, fraud_rates
from claimsift.queries.tables import (
    HISTORY,
    LABELLED,
    NEW_CLAIMS,
    expand_template,
    history,
    output_path,
    table_path,
)
from claimsift.schema import (
    AMOUNT_COLUMNS,
    CATEGORY_COLUMNS,
    CLAIMS_SCHEMA,
    CODE_COLUMNS,
    LABEL,
    NUMERIC_INPUTS,
    ENTITY_COLUMNS,
)
from claimsift.sources.scratch import materialize

_NUMERIC_COLUMNS = (*NUMERIC_INPUTS, LABEL)


def _unpivot_sql(
    relation: str,
    columns: tuple[str, ...],
    name_col: str = "column_name",
    value_col: str = "value",
) -> str:
    values = expand_template("#::DOUBLE", columns)
    return f"(SELECT *, unnest({list(columns)}) AS {name_col}, unnest([{values}]) AS {value_col} FROM {relation})"


def describe_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and quartiles of each numeric column."""
    return distributions.describe(history(spark, data_dir))


DESCRIBE_CLAIMS_SQL = f"""
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q25, median(value) AS median, quantile_cont(value, 0.75) AS q75,
       max(value) AS max_value
FROM {_unpivot_sql(HISTORY, _NUMERIC_COLUMNS)} GROUP BY column_name
"""


def global_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and exact percentiles of each amount column."""
    return distributions.amount_statistics(history(spark, data_dir))


GLOBAL_AMOUNT_STATS_SQL = f"""
SELECT column_name, avg(value) AS mean, stddev_samp(value) AS std, median(value) AS median,
       {expand_template("quantile_cont(value, 0.#) AS q#", (25, 75, 90, 95, 99))}
FROM {_unpivot_sql(HISTORY, AMOUNT_COLUMNS)} GROUP BY column_name
"""


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six approximate percentiles of each amount column in a single pass."""
    return approximate_percentiles(
        history(spark, data_dir), AMOUNT_COLUMNS, (25, 50, 75, 90, 95, 99)
    )


def class_balance_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance and amount statistics for fraudulent and legitimate claims."""
    return distributions.class_balance(history(spark, data_dir))


CLASS_BALANCE_AMOUNTS_SQL = f"""
SELECT is_fraud, count(*) AS claim_count, count(*) / sum(count(*)) OVER () AS class_share,
       avg(claim_amount) AS mean_amount, median(claim_amount) AS median_amount, stddev_samp(claim_amount) AS std_amount,
       min(claim_amount) AS min_amount, max(claim_amount) AS max_amount
FROM {LABELLED} GROUP BY is_fraud
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density histograms of raw and log-transformed claim amounts for each class."""
    return distributions.amount_histograms(history(spark, data_dir))


AMOUNT_HISTOGRAM_SQL = f"""
WITH measured AS (
    SELECT is_fraud, 'amount' AS measure, claim_amount AS value FROM {LABELLED} WHERE claim_amount IS NOT NULL
    UNION ALL SELECT is_fraud, 'log_amount', ln(1 + claim_amount) FROM {LABELLED} WHERE claim_amount > -1
), ranges AS (
    SELECT is_fraud, measure, count(*) AS total, IF(min(value) = max(value), 0.5, 0) AS padding,
           min(value) - padding AS low, max(value) + padding AS high, (high - low) / 50 AS width
    FROM measured GROUP BY is_fraud, measure
), bins AS (
    SELECT *, low + bin_no * width AS lower_edge, IF(bin_no = 49, high, low + (bin_no + 1) * width) AS upper_edge
    FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges)
)
SELECT is_fraud, measure, bin_no, lower_edge, upper_edge,
       count(*) FILTER (value >= lower_edge AND (value < upper_edge OR bin_no = 49)) AS claim_count,
       claim_count / (total * width) AS density
FROM bins JOIN measured USING (is_fraud, measure)
GROUP BY is_fraud, measure, bin_no, lower_edge, upper_edge, total, width
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot quartiles, whiskers and outlier counts of amount and service duration for each class."""
    return distributions.boxes(history(spark, data_dir))


BOX_STATS_SQL = f"""
WITH quartiles AS (
    SELECT is_fraud, column_name, list(value) AS seen, quantile_cont(value, 0.25) AS q25, median(value) AS median,
           quantile_cont(value, 0.75) AS q75
    FROM {_unpivot_sql(LABELLED, distributions.BOX_COLUMNS)} WHERE value IS NOT NULL GROUP BY is_fraud, column_name
), whiskers AS (
    SELECT *, least(q25, list_min([v FOR v IN seen IF v >= q25 - 1.5 * (q75 - q25)])) AS lower_whisker,
           greatest(q75, list_max([v FOR v IN seen IF v <= q75 + 1.5 * (q75 - q25)])) AS upper_whisker
    FROM quartiles
)
SELECT * EXCLUDE (seen), len([v FOR v IN seen IF v < lower_whisker]) AS low_outliers,
       len([v FOR v IN seen IF v > upper_whisker]) AS high_outliers
FROM whiskers
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between the numeric columns."""
    return correlations.pairwise_correlations(history(spark, data_dir))


CORRELATION_MATRIX_SQL = f"""
SELECT column_a, column_b, count(a + b) AS pair_count,
       IF(count(DISTINCT a + 0 * b) > 1 AND count(DISTINCT b + 0 * a) > 1, corr(a, b), NULL) AS correlation
FROM {_unpivot_sql(_unpivot_sql(HISTORY, _NUMERIC_COLUMNS, "column_a", "a"), _NUMERIC_COLUMNS, "column_b", "b")}
GROUP BY column_a, column_b
"""


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw numeric columns by absolute correlation with the fraud label."""
    return correlations.strongest_correlations(history(spark, data_dir))


LABEL_CORRELATIONS_SQL = f"""
SELECT column_a AS feature, correlation,
       row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, column_a)::INT AS feature_rank
FROM ({CORRELATION_MATRIX_SQL}) WHERE column_b = 'is_fraud' AND column_a != 'is_fraud' QUALIFY feature_rank <= 10
"""


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank specialties, states, claim types and places of service by fraud rate."""
    return fraud_rates.rates_by_category(history(spark, data_dir))


FRAUD_RATE_BY_CATEGORY_SQL = f"""
SELECT dimension, category, count(*) AS labelled_claims, sum(is_fraud) / count(*) AS fraud_rate,
       row_number() OVER (PARTITION BY dimension ORDER BY fraud_rate DESC, category)::INT AS rate_rank
FROM {LABELLED} UNPIVOT (category FOR dimension IN ({expand_template("#", CATEGORY_COLUMNS)}))
GROUP BY dimension, category QUALIFY dimension != 'state' OR rate_rank <= 15
"""


def fraud_rate_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate by day of week and by month of year."""
    return fraud_rates.rates_by_calendar(history(spark, data_dir))


FRAUD_RATE_BY_CALENDAR_SQL = f"""
SELECT dimension, period_no::INT AS period_no, count(*) AS labelled_claims, avg(is_fraud) AS fraud_rate
FROM (SELECT is_fraud, isodow(claim_date) - 1 AS day_of_week, month(claim_date) AS month FROM {LABELLED})
UNPIVOT (period_no FOR dimension IN (day_of_week, month)) GROUP BY ALL
"""


def provider_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's claim count, mean amount, fraud rate and high-risk flag (fraud rate above 10%)."""
    profile = materialize(
        fraud_rates.provider_risk(history(spark, data_dir)), "provider_risk"
    )
    fraud_rates.report_provider_risk(profile)
    return profile


PROVIDER_RISK_PROFILE_SQL = f"""
SELECT provider_id, count(claim_amount) AS total_claims, avg(claim_amount) AS mean_amount, avg(is_fraud) AS fraud_rate,
       count(DISTINCT patient_id) AS unique_patients,
       coalesce(10 * sum(is_fraud) > count(is_fraud), false) AS is_high_risk
FROM {HISTORY} WHERE provider_id IS NOT NULL GROUP BY provider_id
"""


def high_risk_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers with a fraud rate above 10%."""
    return (
        fraud_rates.provider_risk(history(spark, data_dir))
        .filter("is_high_risk")
        .drop("is_high_risk")
    )


HIGH_RISK_PROVIDERS_SQL = f"SELECT * EXCLUDE (is_high_risk) FROM ({PROVIDER_RISK_PROFILE_SQL}) WHERE is_high_risk"


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns with missing values by descending null count."""
    return distributions.missing_values(history(spark, data_dir))


MISSING_REPORT_SQL = f"""
SELECT column_name, missing_count, round_even(missing_count / total * 100 * 100, 0) / 100 AS missing_percent,
       row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS missing_rank
FROM (SELECT count(*) AS total, {expand_template("count(*) - count(#) AS #", CLAIMS_SCHEMA.names)} FROM {HISTORY})
UNPIVOT (missing_count FOR column_name IN ({expand_template("#", CLAIMS_SCHEMA.names)})) WHERE missing_count > 0
"""


def explore_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all profiling tables for the historical claims and return summary metrics."""
    return explore(
        spark, table_path(data_dir, "claims"), output_path(spark, output, "profile")
    )


EXPLORE_CLAIMS_SQL = f"""
WITH top AS (SELECT * FROM ({LABEL_CORRELATIONS_SQL}) WHERE feature_rank = 1 AND correlation IS NOT NULL)
SELECT count(*) AS total_claims, (SELECT count(*)::INT FROM (DESCRIBE claims)) AS total_columns,
       count(*) FILTER (is_fraud = 0) AS legitimate_claims, count(*) FILTER (is_fraud = 1) AS fraud_claims,
       avg(is_fraud) AS fraud_rate, count(DISTINCT provider_id) AS total_providers,
       (SELECT count(*) FROM ({HIGH_RISK_PROVIDERS_SQL})) AS high_risk_providers,
       (SELECT coalesce(sum(missing_count), 0)::BIGINT FROM ({MISSING_REPORT_SQL})) AS missing_values,
       (SELECT feature FROM top) AS top_feature, (SELECT correlation FROM top) AS top_correlation
FROM claims
"""


def batch_drift_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the new batch's drift from historical claims per input column. Review before relying on its scores."""
    paths = table_path(data_dir, "claims"), table_path(data_dir, "new_claims")
    return report_drift(spark, *paths, output_path(spark, output, "drift"))


def _drift_sql(distance_expr: str, unseen_predicate: str) -> str:
    return f"""
    SELECT '#' AS column_name, (SELECT avg((# IS NULL)::INT) FROM old) AS history_missing_share,
           (SELECT avg((# IS NULL)::INT) FROM new) AS batch_missing_share,
           (SELECT {distance_expr} FROM (
                SELECT sum(share) AS gap, sum(sum(share)) OVER (ORDER BY #) AS gap_so_far FROM (
                    SELECT #, 1 / count(#) OVER () AS share FROM old UNION ALL SELECT #, -1 / count(#) OVER () FROM new
                ) WHERE # IS NOT NULL GROUP BY #
            ) WHERE (SELECT count(#) FROM old) > 0 AND (SELECT count(#) FROM new) > 0) AS distance,
           (SELECT count(#) FROM new WHERE {unseen_predicate}) AS unseen_claims"""


_OUT_OF_RANGE = (
    "(# BETWEEN (SELECT min(#) FROM old) AND (SELECT max(#) FROM old)) IS NOT TRUE"
)
_NUMERIC_DRIFT = _drift_sql("max(abs(gap_so_far))", _OUT_OF_RANGE)
_CATEGORICAL_DRIFT = _drift_sql(
    "sum(abs(gap)) / 2", "(# IN (SELECT # FROM old)) IS NOT TRUE"
)

BATCH_DRIFT_REPORT_SQL = f"""
WITH old AS {HISTORY}, new AS (SELECT DISTINCT * FROM {NEW_CLAIMS})
{expand_template(_NUMERIC_DRIFT, NUMERIC_INPUTS, " UNION ALL ")} UNION ALL
{expand_template(_CATEGORICAL_DRIFT, ENTITY_COLUMNS + CODE_COLUMNS + CATEGORY_COLUMNS, " UNION ALL ")}
"""
