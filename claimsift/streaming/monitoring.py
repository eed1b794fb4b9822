"""Daily monitoring metrics for each model, updated as scores are logged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimsift.functions.risk import (
    band_counts,
    is_flagged,
    is_probability,
    risk_category,
)
from claimsift.schema import ID
from claimsift.sources.keyed_table import KeyedTable
from claimsift.streaming.job import StreamingJob, for_each_batch, deduplicate_stream


class DailyScoreSummary(StreamingJob):
    """Maintain one row per model and day with its flag rate, risk band counts and scoring failures."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        flagged_count = F.sum(is_flagged("score"))
        daily_metrics = (
            deduplicate_stream(stream, [ID, "model_name"])
            .withColumn("score", F.when(is_probability("score"), F.col("score")))
            .withColumn("risk_category", risk_category("score"))
            .groupBy("model_name", F.to_date("scored_at").alias("score_day"))
            .agg(
                F.count("score").alias("total_claims"),
                F.count_if(F.isnull("score")).alias("failed_scores"),
                flagged_count.alias("flagged_claims"),
                F.try_divide(flagged_count, F.count("score")).alias("flag_rate"),
                F.avg("score").alias("mean_score"),
                F.max("score").alias("max_score"),
                *band_counts(),
            )
        )
        return for_each_batch(
            daily_metrics,
            lambda updates, batch_id: self._days.upsert(batch_id, updates),
        )

    def result(self) -> DataFrame:
        return self._days.read()

    @property
    def _days(self) -> KeyedTable:
        return self.table("days", "model_name", "score_day")
