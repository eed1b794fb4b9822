"""Query plan inspection and size estimates for broadcast and partitioning decisions."""

import math

from pyspark.sql import DataFrame

from claimsift.session import shuffle_partitions

TASK_ROWS_SETTING = "spark.claimsift.taskRows"
DEFAULT_TASK_ROWS = 200_000
WAVE_BYTES_SETTING = "spark.claimsift.waveBytes"
DEFAULT_WAVE_BYTES = 256 * 2**20
# Capped because each wave rescans the table.
MAX_WAVES = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate is the size of the files for a plain scan, and that of the input for an aggregate.
    """
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_plain_scan(df: DataFrame) -> bool:
    return _plan(df).children().isEmpty()


def is_narrow_plan(df: DataFrame) -> bool:
    """Return whether the plan is one scan with only deterministic filters and projections, so materializing gains little."""
    plan = _plan(df)
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return plan.children().isEmpty()


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition input that is too small to give every core a split. Use before work that costs more than the shuffle."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    min_split_bytes = spark._jconf.filesOpenCostInBytes()
    return (
        df.repartition(num_cores)
        if _estimated_bytes(df) < num_cores * min_split_bytes
        else df
    )


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys`` into partitions small enough to sort in memory.

    If the required tasks can all run at once, the partition count is left unset so that AQE can coalesce partitions.
    """
    spark = df.sparkSession
    min_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if min_partitions <= min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(df)
    ):
        return df.repartition(*keys)
    return df.repartition(max(min_partitions, shuffle_partitions(df)), *keys)


def wave_count(df: DataFrame) -> int:
    """Return the number of waves for shuffling a materialized table, with one wave's shuffle files on disk at a time."""
    wave_bytes = int(
        df.sparkSession.conf.get(WAVE_BYTES_SETTING, str(DEFAULT_WAVE_BYTES))
    )
    return min(MAX_WAVES, _estimated_bytes(df) // wave_bytes + 1)


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(_plan(df).stats().sizeInBytes()))


def _plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()
