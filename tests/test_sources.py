from collections import Counter
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimsift.plans.ingest import ingest_deliveries, merge_feed
from claimsift.queries.loading import MERGE_CLAIM_FEED_SQL
from claimsift.session import run_concurrently, create_small_dataframe
from claimsift.sources import files
from claimsift.sources.claims import normalise, read_claims
from claimsift.sources.csv_deliveries import parse_lines, read_lines
from claimsift.sources.keyed_table import KeyedTable
from claimsift.sources.scratch import materialize, scratch_path, scratch_scope
from claimsift.sources.sinks import write_table
from tests.support import assert_same_rows, collect_by_id, configured, run_sql

# Synthetic files with intentionally malformed lines.
CSV_FILES = {
    "desk 1+a.csv": [
        "claim_id,claim_amount,remarks,service_days,specialty",
        f'A,12.50,"{'long, ""quoted"" ' * 2000}",30.0,"Ear, ""Nose"""',
        "",
        'B,$140.00,,2.5,"NA"',
        "C,-3",
        "D,1,,2, spaced ,extra",
        'E,1,"unclosed,2,x',
    ],
    "desk2.csv": ['"claim_date","claim_id"', "2024-03-10T02:30:00,F", "2026-02-30, G"],
    "notes.txt": ["claim_id", "H"],
}


def test_parses_only_valid_dates_in_supported_formats(spark, tmp_path):
    valid_dates = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-11-03T01:30:59": datetime(2024, 11, 3, 1, 30, 59),
    }
    invalid_dates = [
        "",
        "pending",
        "2026-01",
        "2026-02-30",
        "17/01/2026",
        " 2026-01-01",
        "2026-01-01\n",
        "2026-1-1",
    ]
    invalid_dates += [
        "2026-01-01 24:00:00",
        "2026-01-01 10:00",
        "2026-01-01T10:00:00Z",
        "0000-01-01",
    ]
    df = create_small_dataframe(
        spark,
        [(text, text) for text in [*valid_dates, *invalid_dates]],
        "claim_id string, claim_date string",
    )
    write_table(df, f"{tmp_path}/batch.parquet")
    assert collect_by_id(
        read_claims(spark, f"{tmp_path}/batch.parquet"), "claim_date"
    ) == valid_dates | dict.fromkeys(invalid_dates)


def test_normalise_casts_columns_to_schema_types(spark):
    raw_df = spark.sql(
        """SELECT 7 AS claim_id, 42 AS provider_id, DATE '2024-01-02' AS claim_date, int(NULL) AS service_date,
                  19.99 AS claim_amount, '2.5' AS copay, 2.5D AS service_days, double('NaN') AS is_fraud"""
    )
    assert normalise(raw_df).collect() == [
        (7, "42", datetime(2024, 1, 2), None, 19.99, 2.5, 2.5, None)
    ]
    assert dict(normalise(raw_df).dtypes)["is_fraud"] == "int"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_reads_zoned_timestamps_as_utc_in_any_session_timezone(spark, tmp_path, zone):
    timestamps_expr = "explode(array(TIMESTAMP '2026-01-01 02:00:00.25Z', TIMESTAMP '2024-03-10 02:30:00Z')) AS claim_date"
    write_table(spark.sql(f"SELECT {timestamps_expr}"), f"{tmp_path}/zoned.parquet")
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        dates = (
            read_claims(spark, f"{tmp_path}/zoned.parquet")
            .selectExpr("string(claim_date)")
            .collect()
        )
    assert sorted(dates) == [("2024-03-10 02:30:00",), ("2026-01-01 02:00:00.25",)]


def test_csv_round_trip_preserves_newlines_and_fractional_seconds(spark, tmp_path):
    records = [
        ("A", 'two\n"lines"', datetime(2024, 1, 2, 3, 4, 5, 120), 7.5),
        ("B", "one", datetime(2024, 1, 2), 1e21),
    ]
    schema = "claim_id string, specialty string, claim_date timestamp_ntz, claim_amount double"
    df = create_small_dataframe(spark, records, schema)
    assert sorted(write_table(df, f"{tmp_path}/claims.csv").collect()) == records
    assert sorted(read_claims(spark, f"{tmp_path}/claims.csv").collect()) == records


# Synthetic, intentionally malformed records.
@pytest.mark.parametrize("broken", ["B,surplus,1,0", "B,2", 'B,2,"0'])
def test_malformed_csv_record_raises(spark, tmp_path, broken):
    (tmp_path / "claims.csv").write_text(
        f"claim_id,claim_amount,is_fraud\nA,1,0\n{broken}\nC,3,1\n"
    )
    with pytest.raises(ValueError, match="claims.csv"):
        read_claims(spark, f"{tmp_path}/claims.csv")


def test_csv_is_materialized_with_consistent_numeric_parsing(spark, tmp_path):
    (tmp_path / "claims.csv").write_text(
        "claim_id,claim_amount,service_days\nA,1e3,3e1\nB,.5,25e-1\nC,1f,1e30\n"
    )
    loaded_df = read_claims(spark, f"{tmp_path}/claims.csv")
    assert sorted(loaded_df.collect()) == [
        ("A", 1000, 30),
        ("B", 0.5, None),
        ("C", None, None),
    ]
    assert all(path.endswith(".parquet") for path in loaded_df.inputFiles())


def test_distinguishes_same_file_name_in_different_subdirectories(spark, tmp_path):
    csv_by_subdir = {
        "desk=a": "claim_id,claim_amount\nA,10\n",
        "desk b/late": "claim_amount,claim_id\n20,B\n",
    }
    for subdir, text in csv_by_subdir.items():
        (tmp_path / "in box" / subdir).mkdir(parents=True)
        (tmp_path / "in box" / subdir / "claims.csv").write_text(text)
    parsed_df = parse_lines(read_lines(spark, f"{tmp_path}/in box/")).select(
        "file_name", "claim_id", "claim_amount"
    )
    assert sorted(parsed_df.collect()) == [
        ("desk b/late/claims.csv", "B", 20),
        ("desk=a/claims.csv", "A", 10),
    ]
    assert (
        read_lines(spark, f"{tmp_path}/in box/desk=a/claims.csv").first().file_name
        == "claims.csv"
    )


def test_rejects_missing_paths_and_unsupported_formats(spark, tmp_path):
    (tmp_path / "claims.json").write_text("{}")
    with pytest.raises(ValueError, match="parquet or .csv"):
        read_claims(spark, f"{tmp_path}/claims.json")
    with pytest.raises(FileNotFoundError):
        read_claims(spark, f"{tmp_path}/absent.csv")


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_claims_round_trip_and_rerun_overwrites_output(spark, claims, tmp_path, suffix):
    path = f"{tmp_path}/new/folder/claims.{suffix}"
    write_table(claims.limit(3), path)
    assert_same_rows(write_table(claims, path), claims)
    # Empty CSV fields are read as null.
    assert_same_rows(
        read_claims(spark, path),
        claims.replace("", None) if suffix == "csv" else claims,
    )


def test_write_table_does_not_overwrite_unrelated_files(few_claims, tmp_path):
    (tmp_path / "notes.csv").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.csv"):
        with pytest.raises(FileExistsError, match="notes.csv"):
            write_table(few_claims, str(path))
    assert (tmp_path / "notes.csv").read_text() == "keep"


def test_infers_narrowest_type_for_extra_csv_columns(spark, tmp_path):
    (tmp_path / "claims.csv").write_text(
        "claim_id,visits,weight,note\n007,3,1.5,1\n008,NA,2,two\n"
    )
    loaded_df = read_claims(spark, f"{tmp_path}/claims.csv")
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
    ]
    assert sorted(loaded_df.collect()) == [
        ("007", 3, 1.5, "1"),
        ("008", None, 2.0, "two"),
    ]


def test_ingest_splits_mixed_files_into_claims_and_rejected_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for file_name, lines in CSV_FILES.items():
        (tmp_path / "in" / file_name).write_text("\r\n".join(lines) + "\r\n")
    for _ in range(2):
        ingest_deliveries(read_lines(spark, f"{tmp_path}/in"), f"{tmp_path}/out")
    loaded_df = read_claims(spark, f"{tmp_path}/out/claims.parquet")
    assert sorted(
        loaded_df.select(
            "claim_id", "claim_amount", "service_days", "specialty", "claim_date"
        ).collect()
    ) == [
        (" G", None, None, None, None),
        ("A", 12.5, 30, 'Ear, "Nose"', None),
        ("B", None, None, None, None),
        ("C", -3.0, None, None, None),
        ("F", None, None, None, datetime(2024, 3, 10, 2, 30)),
    ]
    assert sorted(spark.read.parquet(f"{tmp_path}/out/refused.parquet").collect()) == [
        (
            "desk 1+a.csv",
            6,
            "D,1,,2, spaced ,extra",
            "malformed",
            "more fields than the header",
        ),
        ("desk 1+a.csv", 7, 'E,1,"unclosed,2,x', "malformed", "broken quoting"),
        ("notes.txt", 2, "H", "unsupported_file", "not a .csv file"),
    ]


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path, as_if_huge):
    (tmp_path / "large.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert collect_by_id(lines_df, "line_text", "line_no") == {
        line_no: str(line_no) for line_no in range(1, 3001)
    }


def test_keyed_table_handles_upserts_deletes_and_replays_across_snapshots(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=3)
    batches = [
        ({"a": 1, "b": 1}, ""),
        ({"b": 2, "c": 2}, "b"),
        ({}, "a"),
        ({"a": 4}, "c"),
    ]
    batches += [({"d": 5}, "az"), ({"b": 6}, "")]
    expected_states = [{}]
    for version, (upserts, deleted_keys) in enumerate(batches):
        deletes_df = create_small_dataframe(spark, deleted_keys, "key string")
        table.upsert(
            version,
            create_small_dataframe(spark, upserts.items(), "key string, value int"),
            deletes_df,
        )
        table.upsert(
            version,
            create_small_dataframe(spark, [("replayed", 0)], "key string, value int"),
        )
        expected_states.append(
            {
                key: value
                for key, value in expected_states[-1].items()
                if key not in deleted_keys
            }
            | upserts
        )
        assert sorted(table.read().collect()) == sorted(expected_states[-1].items())
    assert dict(table.read(before=2).collect()) == expected_states[2]
    bucket_dirs = {tuple(path.split("/")[-3:-1]) for path in table.read().inputFiles()}
    assert max(Counter(bucket for _, bucket in bucket_dirs).values()) <= 3


def test_keyed_table_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=1)
    single_key_df = spark.range(7, 8)
    table.upsert(0, spark.range(800))
    table.upsert(1, single_key_df)
    bucket_df = table.read(near=single_key_df)
    assert (
        bucket_df.count() == spark.read.parquet(f"{tmp_path}/0000000001").count() < 150
    )
    assert bucket_df.filter("id = 7").count() == 1 and table.read().count() == 800
    assert table.read(near=single_key_df.limit(0)).collect() == []


def test_failed_upsert_leaves_previous_version_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(0, spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            1,
            spark.range(3, 9).filter(
                F.isnull(F.assert_true(F.col("id") < 8, "stopped"))
            ),
        )
    assert (table.read().count(), table.next_version()) == (3, 1)
    table.upsert(1, spark.range(3, 9))
    assert table.read().count() == 9


def test_merge_feed_handles_out_of_order_batches_and_duplicates(
    spark, data_dir, claims, tmp_path
):
    feed_df = read_claims(spark, f"{data_dir}/claim_feed.parquet")
    with pytest.raises(FileNotFoundError):
        merge_feed(feed_df, str(tmp_path))
    for predicate in (
        "sent_at >= '2026-02-15'",
        "sent_at < '2026-02-15'",
        "message_id % 2 = 0",
    ):
        merged_df = merge_feed(feed_df.filter(predicate), str(tmp_path), claims)
    assert_same_rows(merged_df, run_sql(data_dir, MERGE_CLAIM_FEED_SQL))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3)).inputFiles()[0]]
        )
        assert files.exists(spark, scoped_file)
    assert not files.exists(spark, scoped_file) and outer_df.count() == 3


def test_scratch_path_requires_shared_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")
