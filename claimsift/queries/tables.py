"""Table readers for a data directory and SQL fragments shared across queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from claimsift.evaluation.predictions import get_labelled_scores
from claimsift.schema import AMOUNT_COLUMNS, DATE_COLUMNS
from claimsift.sources.claims import read_claims
from claimsift.sources.scratch import scratch_path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return an artifact path under ``output`` if set, or a scratch path that lasts until the application ends."""
    return f"{output}/{name}" if output else scratch_path(spark, name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical (settled) claims."""
    return read_claims(spark, table_path(data_dir, "claims"))


def read_new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the unlabelled claims to be scored."""
    return read_claims(spark, table_path(data_dir, "new_claims")).distinct()


def read_labelled_scores(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the valid logged model scores for labelled claims."""
    return get_labelled_scores(
        table(spark, data_dir, "model_scores"), history(spark, data_dir), *extra_columns
    )


def expand_template(template: str, values: Iterable, separator: str = ", ") -> str:
    """Substitute each value for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", str(value)) for value in values)


def timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN try_cast({expr} AS TIMESTAMP) END"


_WITHOUT_NAN = expand_template("nullif(#, 'NaN') AS #", AMOUNT_COLUMNS)

HISTORY = f"(SELECT * REPLACE ({_WITHOUT_NAN}) FROM claims)"

LABELLED = f"(SELECT * FROM {HISTORY} WHERE is_fraud IN (0, 1))"

NEW_CLAIMS = f"(SELECT * REPLACE ({_WITHOUT_NAN}, {expand_template(timestamp_sql('#') + ' AS #', DATE_COLUMNS)}) FROM new_claims)"

MESSAGES = f"(SELECT DISTINCT * REPLACE ({_WITHOUT_NAN}) FROM claim_feed)"

LATEST_MESSAGES = f"""(
    SELECT * FROM {MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY sent_at DESC, message_id DESC) = 1
)"""
