"""Claim versioning. Each feed message is a full claim record that supersedes any older version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.operators.screening import split_by_bitmap_if_large
from claimsift.schema import ID
from claimsift.sources.keyed_table import KeyedTable
from claimsift.sources.scratch import materialize

VERSION_COLUMNS = ("sent_at", "message_id")


def latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest message for each claim. Each task shuffles only its own latest message per claim."""
    latest_first = Window.partitionBy(ID).orderBy(*map(F.desc, VERSION_COLUMNS))
    return (
        messages.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def news(messages: DataFrame, table: KeyedTable, version: int) -> DataFrame:
    """Materialize each claim's latest message if it is newer than the row stored before ``version``.

    ``previous`` is the row that the message replaces, or null. A stored row with null version columns
    is treated as older than any message.
    """
    latest = latest_versions(messages)
    if not table.exists(before=version):
        return materialize(
            latest.withColumn("previous", F.lit(None).cast(latest.schema)), "news"
        )
    latest = materialize(latest, "latest")
    candidates, _ = split_by_bitmap_if_large(
        table.read(before=version, near=latest), latest.select(ID)
    )
    existing = candidates.join(latest.select(ID), ID, "left_semi")
    joined = latest.join(
        existing.select(ID, F.struct("*").alias("previous")), ID, "left"
    )
    # In a struct comparison, a null field sorts before any value.
    return materialize(
        joined.filter(
            "(sent_at, message_id) > (previous.sent_at, previous.message_id)"
        ),
        "news",
    )
