"""Tables derived from each claim's latest version. A correction can change a claim's provider or patient."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimsift.features.provider import provider_statistics
from claimsift.features.temporal import PATIENT_MEASURES, with_patient_timeline
from claimsift.operators.lookup import Lookup, attach
from claimsift.schema import ID
from claimsift.session import run_concurrently
from claimsift.sources.feed import VERSION_COLUMNS, news
from claimsift.sources.keyed_table import KeyedTable
from claimsift.sources.scratch import materialize
from claimsift.streaming.job import StreamingJob, for_each_batch


class ProviderProfiles(StreamingJob):
    """Maintain claim volume, amount and patient statistics for each provider.

    A max aggregate does not support retractions, so the providers affected by a batch are re-aggregated
    from a narrow table of current claims. Only those providers' buckets are read.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        messages = stream.select(
            ID, *VERSION_COLUMNS, "provider_id", "patient_id", "claim_amount"
        )
        return for_each_batch(messages, self._revise)

    def result(self) -> DataFrame:
        return self.table("profiles", "provider_id").read()

    def _revise(self, messages: DataFrame, batch_id: int) -> None:
        changes = news(messages, self.table("claims", ID), batch_id)
        affected = (
            changes.selectExpr(
                "stack(2, provider_id, previous.provider_id) AS provider_id"
            )
            .dropna()
            .distinct()
        )
        candidates = _upsert_claims(self, changes, "provider_id", batch_id).read(
            near=affected
        )
        claims = attach(candidates, Lookup(["provider_id"], affected), how="left_semi")
        self.table("profiles", "provider_id").upsert(
            batch_id, provider_statistics(claims), deleted_keys=affected
        )


class PatientFeatures(StreamingJob):
    """Maintain per-claim features: the gap since the patient's previous claim and recent claim counts.

    Each batch recomputes the features of affected patients, from each one's earliest changed date onwards.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            stream.select(ID, *VERSION_COLUMNS, "patient_id", "claim_date"),
            self._revise,
        )

    def result(self) -> DataFrame:
        return self.table("features", ID).read()

    def _revise(self, messages: DataFrame, batch_id: int) -> None:
        changes = news(messages, self.table("claims", ID), batch_id)
        versions = changes.selectExpr(
            "stack(2, patient_id, claim_date, previous.patient_id, previous.claim_date)"
        )
        affected = (
            versions.toDF("patient_id", "date")
            .dropna()
            .groupBy("patient_id")
            .agg(F.min("date").alias("since"))
        )
        candidates = (
            _upsert_claims(self, changes, "patient_id", batch_id)
            .read(near=affected)
            .filter("claim_date IS NOT NULL")
        )
        claims = materialize(
            attach(candidates, Lookup(["patient_id"], affected), how="inner"), "claims"
        )
        updated_features = (
            with_patient_timeline(claims)
            .filter("claim_date >= since")
            .select(ID, "patient_id", "claim_date", *PATIENT_MEASURES.columns)
        )
        incomplete_claims = changes.filter("patient_id IS NULL OR claim_date IS NULL")
        self.table("features", ID).upsert(
            batch_id, updated_features, deleted_keys=incomplete_claims
        )


def _upsert_claims(
    job: StreamingJob, changes: DataFrame, entity_key: str, batch_id: int
) -> KeyedTable:
    """Upsert changed claims into two tables, bucketed by claim id and by ``entity_key``, and return the latter."""
    by_entity = job.table(f"claims_by_{entity_key}", entity_key, ID)
    updates = changes.drop("previous")
    old_keys = changes.select(f"previous.{entity_key}", ID).dropna()
    run_concurrently(
        job.spark,
        [
            lambda: job.table("claims", ID).upsert(batch_id, updates),
            lambda: by_entity.upsert(
                batch_id,
                updates.dropna(subset=entity_key).drop(*VERSION_COLUMNS),
                old_keys,
            ),
        ],
    )
    return by_entity
