import pytest
from pyspark.sql import functions as F

from claimsift.llm.frames import salted_join
from claimsift.operators.slices import LARGE_GROUP_SETTING
from claimsift.sources.scratch import materialize
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    configured,
    get_physical_plan,
)

ROW_COUNT = 9000


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed input: two thirds of the rows share one key, a few keys are null, and most other keys are unmatched."""
    return spark.range(ROW_COUNT).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN 0 WHEN id > 30 THEN id END AS key"
    )


@pytest.fixture(scope="module")
def table(spark):
    return materialize(spark.range(2000).selectExpr("id % 1000 AS key", "id AS value"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_skewed_key_and_matches_plain_join(
    spark, rows, table, how
):
    with configured(
        spark,
        LARGE_DATA_SETTINGS
        | {LARGE_GROUP_SETTING: "200", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = salted_join(rows, table, ["key"], "id", how)
        assert_same_rows(joined_df, rows.join(table, "key", how))
        partition_sizes = [
            size
            for _, size in joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy(1)
            .count()
            .collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_joins_small_table_without_shuffle(rows, table):
    assert "hashpartitioning" not in get_physical_plan(
        salted_join(rows, table, ["key"], "id")
    )
