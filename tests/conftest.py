import os
from collections.abc import Iterator

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from claimsift.queries.tables import history
from claimsift.session import get_session
from tests.support import LARGE_DATA_SETTINGS, TABLES, configured

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Results must not depend on the time zone, so test in one with daylight saving time.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.driver.memory": "4g",
    # Thousands of tiny jobs run faster without the optimising (C2) JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}

# Inject skew and bad data: provider, date, patient, amount and score each get one hot value,
# other rows get null keys, and some claims fall into a daylight saving time gap.
_SKEWED_CLAIM_COLUMNS = """
    CASE hash(claim_id, 1) % 6 WHEN 0 THEN 'LAB' WHEN 1 THEN 'LAB' WHEN 2 THEN NULL ELSE provider_id END AS provider_id,
    CASE hash(claim_id, 2) % 8 WHEN 0 THEN '' WHEN 1 THEN '' WHEN 2 THEN NULL ELSE patient_id END AS patient_id,
    CASE hash(claim_id, 3) % 9 WHEN 0 THEN NULL
        WHEN 1 THEN TIMESTAMP '2024-03-03' WHEN 2 THEN TIMESTAMP '2024-03-03'
        WHEN 3 THEN TIMESTAMP '2024-03-10' + to_minutes((hash(claim_id) % 240)::INT) ELSE claim_date END AS claim_date,
    CASE hash(claim_id, 4) % 7 WHEN 0 THEN 'NaN' WHEN 1 THEN 100 WHEN 2 THEN 100 ELSE claim_amount END AS claim_amount
"""
_SKEWED_TABLE_SQL = {
    "claims": f"SELECT * REPLACE ({_SKEWED_CLAIM_COLUMNS}) FROM source",
    "claim_feed": f"SELECT * REPLACE ({_SKEWED_CLAIM_COLUMNS.replace('(claim_id', '(message_id')}) FROM source",
    "model_scores": """
        SELECT * REPLACE (IF(hash(claim_id) % 3 = 0, 0.5, score) AS score) FROM source
        UNION ALL SELECT min(claim_id), 'lone', 0.15, min(scored_at) FROM source""",
    "claim_csv_lines": """
        SELECT * REPLACE (IF(line_no % 17 = 0, line_text || '"', line_text) AS line_text) FROM source
        UNION ALL SELECT 'headless.csv', 2, 'CL1,PV1'""",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session("claimsift-tests", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def lopsided_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("lopsided")
    with duckdb.connect() as connection:
        for name in TABLES:
            query = f"WITH source AS (FROM '{data_dir}/{name}.parquet') {_SKEWED_TABLE_SQL.get(name, 'FROM source')}"
            connection.sql(query).write_parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir)


@pytest.fixture(scope="session")
def few_claims(spark: SparkSession) -> DataFrame:
    """Synthetic claims with ties, nulls, a zero amount and a single-claim provider."""
    return spark.sql("""
        SELECT claim_id, provider_id, patient_id, CAST(day AS TIMESTAMP_NTZ) AS claim_date,
               double(billed) AS claim_amount, double(approved) AS approved_amount, specialty, state, is_fraud
        FROM VALUES
            ('c1', 'A',  'u1', '2023-01-01', 100,   100,  'X',  'CA', 0),
            ('c2', 'A',  'u1', '2023-01-01', 200,   0,    'X',  'CA', 1),
            ('c3', 'A',  'u2', '2023-01-07', 300,   150,  'Y',  'TX', 0),
            ('c4', 'A',  'u3', '2023-01-08', 1000,  NULL, 'Y',  'CA', 1),
            ('c5', 'B',  'u1', '2023-07-06', 0,     0,    NULL, 'TX', 0),
            ('c6', 'B',  'u2', '2023-12-31', 19.99, 10,   'Y',  'TX', 0),
            ('c7', 'C',  'u1', NULL,         50,    50,   'X',  'NY', 0),
            ('c8', NULL, 'u3', '2023-11-30', 75,    75,   'Z',  'NY', 0)
            AS claims (claim_id, provider_id, patient_id, day, billed, approved, specialty, state, is_fraud)
        """)
