"""Queries that ingest claim batches, CSV deliveries and the claim feed."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.plans.ingest import ingest_deliveries, merge_feed
from claimsift.queries.tables import (
    HISTORY,
    LATEST_MESSAGES,
    NEW_CLAIMS,
    expand_template,
    history,
    output_path,
    table,
    table_path,
    timestamp_sql,
)
from claimsift.schema import AMOUNT_COLUMNS, CLAIMS_SCHEMA, COUNT_COLUMNS, DATE_COLUMNS
from claimsift.sources.claims import load_claims, read_claims


def load_claims_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new batch and parse its date strings as timestamps. Unparseable dates become null."""
    return load_claims(spark, table_path(data_dir, "new_claims"))


LOAD_CLAIMS_PARQUET_SQL = f"SELECT * FROM {NEW_CLAIMS}"


def load_claims_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every CSV record with its status and typed values, writing accepted and rejected records separately."""
    return ingest_deliveries(
        table(spark, data_dir, "claim_csv_lines"),
        output_path(spark, output, "deliveries"),
    )


_FIELD = '"(?:[^"]|"")*"|[^",]*'
_NUMBER = r"CASE WHEN regexp_full_match(#, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN #::DOUBLE END"
_WHOLE_NUMBER = f"CASE WHEN {_NUMBER} % 1 = 0 THEN #::DOUBLE END"

LOAD_CLAIMS_CSV_SQL = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_FIELD}),)+') THEN
        [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
         FOR f IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)] END AS fields
    FROM claim_csv_lines WHERE line_text != ''
), judged AS (
    SELECT line.file_name, line.line_no, header.fields AS names,
           [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN') THEN f END
            FOR f IN line.fields] AS fields,
           CASE WHEN NOT ends_with(line.file_name, '.csv') THEN 'unsupported_file'
                WHEN len(line.fields) <= len(header.fields) THEN 'ok' ELSE 'malformed' END AS status
    FROM split line LEFT JOIN split header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.line_no > 1
), texts AS (
    SELECT file_name, line_no, status,
           {expand_template("CASE WHEN status = 'ok' THEN fields[list_position(names, '#')] END AS #", CLAIMS_SCHEMA.names)}
    FROM judged
)
SELECT * REPLACE (
    {expand_template(timestamp_sql("#") + " AS #", DATE_COLUMNS)},
    {expand_template(_NUMBER + " AS #", AMOUNT_COLUMNS)},
    {expand_template(f"try_cast({_WHOLE_NUMBER} AS BIGINT) AS #", COUNT_COLUMNS)},
    {expand_template(f"try_cast({_WHOLE_NUMBER} AS INT) AS #", ["is_fraud"])}
) FROM texts
"""


def merge_claim_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the claim feed into a stored copy of the history and return the current row for each claim."""
    messages = read_claims(spark, table_path(data_dir, "claim_feed"))
    return merge_feed(
        messages, output_path(spark, output, "current_claims"), history(spark, data_dir)
    )


MERGE_CLAIM_FEED_SQL = f"""
SELECT {expand_template("#", CLAIMS_SCHEMA.names)}, message_id,
       CASE WHEN claim_id IN (SELECT claim_id FROM claims) THEN 'updated' ELSE 'inserted' END AS change_type
FROM {LATEST_MESSAGES}
UNION ALL
SELECT *, NULL, 'kept' FROM {HISTORY} WHERE claim_id NOT IN (SELECT claim_id FROM claim_feed)
"""
