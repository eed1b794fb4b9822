"""Real-time alerts for outlier claims."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, StructField, StructType

from claimsift.features.claim import Norms, amount_features, service_features
from claimsift.schema import CLAIM_FEED_SCHEMA, ID
from claimsift.streaming.job import StreamingJob, deduplicate_stream

ALERT_FLAGS = (
    "claim_is_high_value",
    "high_procedure_count",
    "service_duration_anomaly",
)
ALERT_SCHEMA = StructType(
    [CLAIM_FEED_SCHEMA[name] for name in ("message_id", ID, "provider_id", "sent_at")]
    + [StructField(name, IntegerType()) for name in ALERT_FLAGS]
)


@dataclass
class ClaimAlerts(StreamingJob):
    """Append one alert per message whose amount, procedure count or duration is an outlier relative to ``history``.

    Redelivered messages alert only once. The deduplication state holds only the ids of alerted messages.
    """

    history: DataFrame

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        norms = Norms.of(self.history)
        flags = (
            (amount_features(stream, norms) + service_features(stream, norms))
            .apply(stream)
            .select(*ALERT_SCHEMA.names)
        )
        alerts = deduplicate_stream(
            flags.filter(f"{' + '.join(ALERT_FLAGS)} > 0"), ["message_id"]
        )
        return alerts.writeStream.format("parquet").option(
            "path", f"{self.folder}/alerts"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(ALERT_SCHEMA).parquet(f"{self.folder}/alerts")
