from claimsift.operators.screening import split_by_bitmap_if_large
from claimsift.sources.keyed_table import KeyedTable
from tests.support import get_physical_plan


def test_bitmap_filter_selects_only_matching_keys_as_candidates(spark, as_if_huge):
    candidates_df, unmatched_df = split_by_bitmap_if_large(
        spark.range(1000), spark.range(0, 1000, 10)
    )
    assert (candidates_df.filter("id % 10 = 0").count(), unmatched_df.count()) == (
        100,
        900,
    )


def test_bitmap_filter_keeps_all_rows_on_key_type_mismatch(spark, as_if_huge):
    candidates_df, unmatched_df = split_by_bitmap_if_large(
        spark.range(10), spark.range(5).selectExpr("int(id) AS id")
    )
    assert (candidates_df.count(), unmatched_df.count()) == (10, 0)


def test_unchanged_keyed_table_rows_bypass_join_with_large_delta(
    spark, tmp_path, as_if_huge
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(0, spark.range(300).selectExpr("id", "0 AS value"))
    table.upsert(
        1, spark.range(250, 350).selectExpr("id", "1 AS value"), spark.range(20)
    )
    assert "BroadcastHashJoin" in get_physical_plan(table.read())
    assert sorted(table.read().collect()) == [
        (key, int(key >= 250)) for key in range(20, 350)
    ]
