"""Sliding-window claim counts per provider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimsift.features.activity import daily_counts, with_sliding_counts
from claimsift.operators.lookup import Lookup, attach
from claimsift.sources.keyed_table import KeyedTable
from claimsift.streaming.job import StreamingJob, for_each_batch

WINDOWS = (7, 30, 90)


class ProviderVelocity(StreamingJob):
    """Maintain one row per provider and active day with trailing 7-, 30- and 90-day claim counts.

    The input is settled claims, each delivered once, so the state store holds daily counts and no claim ids.
    Each batch recomputes only the days whose windows may include an updated day.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return for_each_batch(daily_counts(stream), self._revise)

    def result(self) -> DataFrame:
        return self._days.read()

    @property
    def _days(self) -> KeyedTable:
        return self.table("days", "provider_id", "claim_day")

    def _revise(self, updates: DataFrame, batch_id: int) -> None:
        if not self._days.exists(before=batch_id):
            self._days.upsert(batch_id, with_sliding_counts(updates, WINDOWS))
            return
        bounds = updates.groupBy("provider_id").agg(
            F.min("claim_day").alias("first"), F.max("claim_day").alias("last")
        )
        lookback_days = max(WINDOWS) - 1
        counts = (
            attach(
                updates.unionByName(
                    self._days.read(before=batch_id, near=updates).select(
                        *updates.columns
                    )
                ),
                Lookup(["provider_id"], bounds),
                spread_by="claim_day",
                how="inner",
            )
            .filter(
                f"claim_day BETWEEN date_sub(first, {lookback_days}) AND date_add(last, {lookback_days})"
            )
            # Daily counts increase monotonically, so the max of the stored and new values is the latest.
            .groupBy("provider_id", "claim_day", "first")
            .agg(F.max("claims_1d").alias("claims_1d"))
        )
        self._days.upsert(
            batch_id,
            with_sliding_counts(counts, WINDOWS)
            .filter("claim_day >= first")
            .drop("first"),
        )
