"""Queries that impute missing values and encode categorical columns in claims."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.plans.prepare import prepare
from claimsift.preparation import splitting
from claimsift.preparation.encoding import Encodings, frequency_column, target_column
from claimsift.preparation.fitted import Preparation
from claimsift.preparation.imputation import Fills
from claimsift.preparation.out_of_fold import encode_out_of_fold
from claimsift.queries.sampling import SPLIT_TEMPORAL_SQL
from claimsift.queries.tables import (
    HISTORY,
    NEW_CLAIMS,
    expand_template,
    history,
    read_new_batch,
    output_path,
    table_path,
)
from claimsift.schema import (
    CATEGORY_COLUMNS,
    CODE_COLUMNS,
    ID,
    LABEL,
    NUMERIC_INPUTS,
    ENTITY_COLUMNS,
)
from claimsift.sources.sinks import write_table

_TEXT_COLUMNS = ENTITY_COLUMNS + CODE_COLUMNS + CATEGORY_COLUMNS
_ONE_HOT_COLUMNS = ("state", "claim_type", "place_of_service")
_TARGET_ENCODED_COLUMNS = [target_column(name) for name in ENTITY_COLUMNS]
_FREQUENCY_ENCODED_COLUMNS = [frequency_column(name) for name in CODE_COLUMNS]


def _impute(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    numeric_strategy: str,
    categorical_strategy: str,
) -> DataFrame:
    claims = history(spark, data_dir)
    imputer = Fills.fit(claims, numeric_strategy, categorical_strategy)
    imputer.save(spark, output_path(spark, output, "fills"))
    imputer.report(claims)
    return imputer.apply(claims)


def _fit_and_save_encodings(claims: DataFrame, output: str | None) -> Encodings:
    return Encodings.fit(claims).save(
        claims.sparkSession, output_path(claims.sparkSession, output, "encodings")
    )


def _imputation_sql(input_table: str, training_table: str) -> str:
    median_fill_template = (
        f"coalesce(#, (SELECT median(#::DOUBLE) FROM {training_table})) AS #"
    )
    mode_subquery = f"(SELECT # FROM {training_table} WHERE # IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    mode_fill_exprs = expand_template(
        f"coalesce(#, {mode_subquery}, 'UNKNOWN') AS #", _TEXT_COLUMNS
    )
    return f"SELECT * REPLACE ({expand_template(median_fill_template, NUMERIC_INPUTS)}, {mode_fill_exprs}) FROM {input_table}"


def _target_encoding_sql(training_table: str) -> str:
    return f"""(
        SELECT (coalesce(sum(is_fraud), 0) + 10 * (SELECT avg(is_fraud) FROM {training_table})) / (count(is_fraud) + 10)
        FROM {training_table} other WHERE other.# = claim.#
    )"""


def _frequency_encoding_sql(training_table: str) -> str:
    return f"""(
        (SELECT count(*) FROM {training_table} other WHERE other.# = claim.#) / (SELECT greatest(count(#), 1) FROM {training_table})
    )"""


def _prepared_sql(
    input_table: str, training_table: str, passthrough_columns: str
) -> str:
    return f"""
    WITH source AS (SELECT * FROM {training_table}),
         known AS ({_imputation_sql("source", "source")}),
         filled AS ({_imputation_sql(input_table, "source")})
    SELECT {passthrough_columns}, {expand_template("#", NUMERIC_INPUTS)},
           {expand_template(_target_encoding_sql("known") + " AS #_target_enc", ENTITY_COLUMNS)},
           {expand_template(_frequency_encoding_sql("known") + " AS #_freq_enc", CODE_COLUMNS)}
    FROM filled claim
    """


def impute_median_mode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing numeric values with the median and missing categorical values with the mode."""
    return _impute(spark, data_dir, output, "median", "mode")


IMPUTE_MEDIAN_MODE_SQL = _imputation_sql(HISTORY, HISTORY)


def impute_mean_constant(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing numeric values with the mean and missing categorical values with ``MISSING``."""
    return _impute(spark, data_dir, output, "mean", "missing")


IMPUTE_MEAN_CONSTANT_SQL = f"""
SELECT * REPLACE ({expand_template("coalesce(#, avg(#) OVER ()) AS #", NUMERIC_INPUTS)},
                  {expand_template("coalesce(#, 'MISSING') AS #", _TEXT_COLUMNS)})
FROM {HISTORY}
"""


def impute_zero_drop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing numeric values with 0 and drop claims with any missing categorical value."""
    return _impute(spark, data_dir, output, "zero", "drop")


IMPUTE_ZERO_DROP_SQL = f"""
SELECT * REPLACE ({expand_template("coalesce(#, 0) AS #", NUMERIC_INPUTS)}) FROM {HISTORY}
WHERE {expand_template("# IS NOT NULL", _TEXT_COLUMNS, " AND ")}
"""


def target_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Target-encode each claim's provider and patient as smoothed fraud rates."""
    claims = history(spark, data_dir).select(ID, LABEL, *ENTITY_COLUMNS)
    return (
        _fit_and_save_encodings(claims, output)
        .apply(claims)
        .select(ID, *_TARGET_ENCODED_COLUMNS)
    )


TARGET_ENCODE_SQL = f"""
SELECT claim_id, {expand_template(_target_encoding_sql("claims") + " AS #_target_enc", ENTITY_COLUMNS)} FROM claims claim
"""


def target_encode_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled claim to a fold and target-encode it with smoothed fraud rates from the other folds."""
    return encode_out_of_fold(
        splitting.stratified_folds(history(spark, data_dir))
    ).select(ID, LABEL, "fold", *_TARGET_ENCODED_COLUMNS)


def frequency_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each claim's diagnosis and procedure codes as their relative frequencies."""
    claims = history(spark, data_dir).select(ID, *CODE_COLUMNS)
    return (
        _fit_and_save_encodings(claims, output)
        .apply(claims)
        .select(ID, *_FREQUENCY_ENCODED_COLUMNS)
    )


FREQUENCY_ENCODE_SQL = f"""
SELECT claim_id, {expand_template(_frequency_encoding_sql("claims") + " AS #_freq_enc", CODE_COLUMNS)} FROM claims claim
"""


def one_hot_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode each claim's state, type and place of service as indicator arrays, dropping the first level."""
    claims = history(spark, data_dir).select(ID, *_ONE_HOT_COLUMNS)
    encodings = _fit_and_save_encodings(claims, output)
    indicator_arrays = (
        encodings.indicator_list(name).alias(f"{name}_onehot")
        for name in _ONE_HOT_COLUMNS
    )
    return encodings.apply(claims).select(ID, *indicator_arrays)


_LEVELS = "(SELECT list_sort(list_distinct(list(#))) FROM claims) AS #_levels"
_INDICATORS = "[(level IS NOT DISTINCT FROM #)::INT FOR level IN #_levels[2:]]"

ONE_HOT_ENCODE_SQL = f"""
SELECT claim_id, {expand_template(f"CASE WHEN len(#_levels) <= 20 THEN {_INDICATORS} END AS #_onehot", _ONE_HOT_COLUMNS)}
FROM (SELECT *, {expand_template(_LEVELS, _ONE_HOT_COLUMNS)} FROM claims)
"""


def encode_categoricals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the claims with all categorical columns encoded, and return the encoded values in long format."""
    claims = history(spark, data_dir)
    encodings = _fit_and_save_encodings(claims, output)
    return encodings.long_form(
        write_table(
            encodings.apply(claims), output_path(spark, output, "encoded.parquet")
        )
    )


_BY_CARDINALITY = f"""
SELECT claim_id, '#', '#_freq_enc', {_frequency_encoding_sql("claims")} FROM claims claim
WHERE (SELECT count(DISTINCT #) FROM claims) > 20
UNION ALL
SELECT claim_id, '#', '#_' || #, 1 FROM claims
WHERE (SELECT count(DISTINCT #) FROM claims) <= 20 AND # > (SELECT min(#) FROM claims)
"""
_BY_TARGET = f"SELECT claim_id, '#', '#_target_enc', {_target_encoding_sql('claims')} FROM claims claim"
_BY_FREQUENCY = f"SELECT claim_id, '#', '#_freq_enc', {_frequency_encoding_sql('claims')} FROM claims claim"

ENCODE_CATEGORICALS_SQL = f"""
SELECT * FROM (
    {expand_template(_BY_TARGET, ENTITY_COLUMNS, " UNION ALL ")}
    UNION ALL {expand_template(_BY_FREQUENCY, CODE_COLUMNS, " UNION ALL ")}
    UNION ALL {expand_template(_BY_CARDINALITY, (*CATEGORY_COLUMNS, "referring_provider"), " UNION ALL ")}
) encoded (claim_id, source_column, feature, value)
"""


def apply_saved_preparation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the preprocessing steps on the history, save and reload them, then impute and encode the new batch."""
    preparation_dir = output_path(spark, output, "preparation")
    columns = [ID, *NUMERIC_INPUTS, *ENTITY_COLUMNS, *CODE_COLUMNS]
    Preparation.fit(history(spark, data_dir).select(*columns, LABEL)).save(
        spark, preparation_dir
    )
    prepared = Preparation.load(spark, preparation_dir).apply(
        read_new_batch(spark, data_dir).select(*columns)
    )
    return prepared.select(
        ID, *NUMERIC_INPUTS, *_TARGET_ENCODED_COLUMNS, *_FREQUENCY_ENCODED_COLUMNS
    )


APPLY_SAVED_PREPARATION_SQL = _prepared_sql(
    f"(SELECT DISTINCT * FROM {NEW_CLAIMS})", HISTORY, "claim_id"
)


def prepare_train_test_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write model-ready train and test tables, and return their numeric inputs and target and frequency encodings."""
    prepared = prepare(
        spark, table_path(data_dir, "claims"), output_path(spark, output, "prepared")
    )
    return prepared.select(
        ID,
        "split",
        LABEL,
        *NUMERIC_INPUTS,
        *_TARGET_ENCODED_COLUMNS,
        *_FREQUENCY_ENCODED_COLUMNS,
    )


_SPLIT_CLAIMS = (
    f"(SELECT * FROM {HISTORY} JOIN ({SPLIT_TEMPORAL_SQL}) USING (claim_id, is_fraud))"
)

PREPARE_TRAIN_TEST_SETS_SQL = _prepared_sql(
    _SPLIT_CLAIMS, f"{_SPLIT_CLAIMS} WHERE split = 'train'", "claim_id, split, is_fraud"
)
