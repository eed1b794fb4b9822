"""Test streaming jobs with out-of-order micro-batches, a restart and a replayed batch."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimsift.queries import streams
from claimsift.queries.tables import history
from claimsift.schema import CLAIM_FEED_SCHEMA, CLAIMS_SCHEMA, SCORE_LOG_SCHEMA
from claimsift.sources.keyed_table import KeyedTable
from claimsift.streaming.alerts import ClaimAlerts
from claimsift.streaming.corrections import PatientFeatures, ProviderProfiles
from claimsift.streaming.job import STATE_STORE_SETTING, read_stream
from claimsift.streaming.monitoring import DailyScoreSummary
from claimsift.streaming.velocity import ProviderVelocity
from tests.support import assert_same_rows, run_sql


def run_with_restarts(job, source_path, schema, tmp_path):
    table = pq.read_table(source_path)
    batches = [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(6).permutation(len(table)), 3
        )
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream = read_stream(job.spark, str(input_dir), schema, files_per_batch=1)

    pq.write_table(batches[0], input_dir / "first.parquet")
    pq.write_table(batches[1], input_dir / "second.parquet")
    job.catch_up(stream)
    # Simulate a crash after the second batch is written but before Spark commits it to the checkpoint.
    for file_name in ("1", ".1.crc"):
        (tmp_path / "job" / "checkpoint" / "commits" / file_name).unlink()
    # Feed messages and logged scores can be redelivered; settled claims are unique.
    duplicates = batches[0][: 0 if schema == CLAIMS_SCHEMA else 40]
    pq.write_table(
        pa.concat_tables([batches[2], duplicates]), input_dir / "third.parquet"
    )
    return job.catch_up(stream)


@pytest.mark.parametrize(
    "job, source, schema, sql",
    [
        pytest.param(
            ProviderProfiles,
            "claim_feed",
            CLAIM_FEED_SCHEMA,
            streams.STREAM_PROVIDER_PROFILE_SQL,
            id="profiles",
        ),
        pytest.param(
            PatientFeatures,
            "claim_feed",
            CLAIM_FEED_SCHEMA,
            streams.STREAM_PATIENT_FEATURES_SQL,
            id="patients",
        ),
        pytest.param(
            ProviderVelocity,
            "claims",
            CLAIMS_SCHEMA,
            streams.STREAM_PROVIDER_VELOCITY_SQL,
            id="velocity",
        ),
        pytest.param(
            DailyScoreSummary,
            "model_scores",
            SCORE_LOG_SCHEMA,
            streams.STREAM_SCORE_SUMMARY_SQL,
            id="summary",
        ),
    ],
)
def test_restarts_do_not_change_results(
    spark, lopsided_dir, tmp_path, job, source, schema, sql
):
    result_df = run_with_restarts(
        job(spark, f"{tmp_path}/job"),
        f"{lopsided_dir}/{source}.parquet",
        schema,
        tmp_path,
    )
    assert_same_rows(result_df, run_sql(lopsided_dir, sql))
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_alerts_are_emitted_exactly_once(spark, data_dir, tmp_path):
    job = ClaimAlerts(spark, f"{tmp_path}/job", history(spark, data_dir))
    result_df = run_with_restarts(
        job, f"{data_dir}/claim_feed.parquet", CLAIM_FEED_SCHEMA, tmp_path
    )
    assert_same_rows(result_df, run_sql(data_dir, streams.STREAM_CLAIM_ALERTS_SQL))


def test_corrections_retract_stale_maximum_provider_and_patient(spark, tmp_path):
    def process_messages(*messages):
        columns = "message_id, claim_id, provider_id, patient_id, claim_amount"
        feed_df = spark.sql(
            f"SELECT * FROM VALUES {', '.join(messages)} AS feed ({columns})"
        )
        feed_df = feed_df.selectExpr(
            "*", "TIMESTAMP_NTZ '2026-01-01' AS sent_at", "sent_at AS claim_date"
        )
        feed_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        stream = read_stream(spark, f"{tmp_path}/inbox", CLAIM_FEED_SCHEMA)
        jobs = ProviderProfiles(spark, f"{tmp_path}/providers"), PatientFeatures(
            spark, f"{tmp_path}/patients"
        )
        return [job.catch_up(stream) for job in jobs]

    process_messages(
        "(1L, 'a', 'P', 'u', 1e9)",
        "(2L, 'b', 'P', 'u', 2D)",
        "(3L, 'c', 'Q', 'v', 4D)",
        "(9L, 'd', 'P', 'u', 6D)",
    )
    profiles_df, patients_df = process_messages(
        "(4L, 'a', NULL, NULL, 1e9)",
        "(5L, 'c', 'P', 'u', 4D)",
        "(8L, 'd', 'R', 'w', 7D)",
    )
    assert profiles_df.collect() == [("P", 3, 4.0, 2.0, 6.0, 1)]
    assert sorted(patients_df.select("claim_id", "patient_claims_7d").collect()) == [
        ("b", 1),
        ("c", 2),
        ("d", 3),
    ]


@pytest.mark.parametrize(
    "job, most_buckets",
    [(ProviderProfiles, 2), (PatientFeatures, 2), (ProviderVelocity, 1)],
)
def test_single_message_reads_one_bucket_per_table(
    spark, data_dir, tmp_path, monkeypatch, job, most_buckets
):
    feed = pq.read_table(f"{data_dir}/claim_feed.parquet")
    input_dir = tmp_path / "inbox"
    scanned_buckets = set()
    input_dir.mkdir()
    pq.write_table(feed, input_dir / "first.parquet")
    job_instance = job(spark, f"{tmp_path}/job")
    stream = read_stream(spark, str(input_dir), CLAIM_FEED_SCHEMA)
    job_instance.catch_up(stream)

    def spy_read(table, *args, original_read=KeyedTable.read, **kwargs):
        df = original_read(table, *args, **kwargs)
        scanned_buckets.update(
            path.rpartition("/")[0]
            for path in df.inputFiles()
            if "/0000000000/" in path
        )
        return df

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    message = (
        feed.drop_columns(["claim_id", "is_fraud"])
        .drop_null()[:1]
        .append_column("claim_id", [["new"]])
    )
    pq.write_table(message, input_dir / "second.parquet")
    job_instance.start(stream).awaitTermination()
    assert 0 < len(scanned_buckets) <= most_buckets
