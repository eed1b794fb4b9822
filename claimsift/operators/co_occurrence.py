"""Count pairwise co-occurrences of members across groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.session import shuffle_partitions

TILE_SIZE = 256


def count_co_occurrences(
    memberships: DataFrame, group_col: str, member_col: str, group_size: str
) -> DataFrame:
    """Return ``(member_a, member_b, shared)`` for each pair that shares a group, with ``member_a < member_b``.

    ``memberships`` must be deduplicated and include a group size column. The output is quadratic in the
    size of the largest group, so use this only when the pairs themselves are needed or the groups have
    been pruned first. The work is still evenly distributed: each group is hashed into blocks of about
    ``TILE_SIZE`` members, and each pair of blocks gets its own join key.
    """
    num_blocks = f"CAST(ceil({group_size} / {TILE_SIZE}) AS INT)"
    bucketed = memberships.filter(f"{group_size} > 1").selectExpr(
        group_col,
        member_col,
        f"{num_blocks} AS blocks",
        f"CAST(pmod(xxhash64({member_col}), {num_blocks}) AS INT) AS block",
    )
    # The join fans out, so adaptive query execution must not coalesce its small input partitions.
    num_partitions = shuffle_partitions(memberships)
    join_keys = [group_col, "low", "high"]
    low_side = bucketed.selectExpr(
        group_col,
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        f"{member_col} AS one",
    )
    high_side = bucketed.selectExpr(
        group_col,
        "explode(sequence(0, block)) AS low",
        "block AS high",
        f"{member_col} AS other",
    )
    return (
        low_side.repartition(num_partitions, *join_keys)
        .join(high_side.repartition(num_partitions, *join_keys), join_keys)
        .filter("low < high OR one < other")
        .groupBy(
            F.least("one", "other").alias("member_a"),
            F.greatest("one", "other").alias("member_b"),
        )
        .agg(F.count("*").alias("shared"))
    )
