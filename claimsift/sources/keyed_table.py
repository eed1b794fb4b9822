"""Upserts into plain Parquet."""

from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsift.operators.screening import split_by_bitmap_if_large
from claimsift.session import shuffle_partitions
from claimsift.sources import files
from claimsift.sources.scratch import materialize


class _Manifest(NamedTuple):
    """Table metadata listing the versions that make up each bucket: a snapshot followed by deltas."""

    version: int
    schema: dict
    buckets: list[list[int]]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per non-null value of ``keys``, hash-bucketed by the first key.

    The bucket count is the session's shuffle partition count at the first write. Each version stores
    only the changed rows and is committed by writing its manifest, so an interrupted write leaves the
    previous version readable. A bucket with ``snapshot_every`` versions is compacted the next time it
    changes. Files are never deleted; those not referenced by the last two manifests can be expired.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    snapshot_every: int = 16

    def next_version(self) -> int:
        manifest = self._contents()
        return manifest.version + 1 if manifest else 0

    def exists(self, before: int | None = None) -> bool:
        return self._contents(before) is not None

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or those before a version. ``near`` prunes the scan to its keys' buckets."""
        manifest = self._contents(before)
        if manifest is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        bucket_ids = (
            range(len(manifest.buckets))
            if near is None
            else self._buckets_of(near, manifest)
        )
        return self._rows(manifest, bucket_ids).drop("_version", "_deleted")

    def upsert(
        self, version: int, rows: DataFrame, deleted_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete any ``deleted_keys`` that are not among them.

        Writing an already committed version is a no-op, so batch replays are idempotent.
        """
        manifest = self._contents()
        changes = rows.withColumns(
            {"_version": F.lit(version).cast("long"), "_deleted": F.lit(False)}
        )
        if manifest is None:
            manifest = _Manifest(
                -1,
                changes.schema.jsonValue(),
                [[] for _ in range(shuffle_partitions(rows))],
            )
        elif deleted_keys is not None:
            tombstones = deleted_keys.selectExpr(
                *self.keys, f"{version}L AS _version", "true AS _deleted"
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if version <= manifest.version:
            return

        bucket_col = self._bucket(manifest)
        to_compact = {
            bucket_id
            for bucket_id, versions in enumerate(manifest.buckets)
            if len(versions) >= self.snapshot_every
        }
        if to_compact:
            changes = materialize(changes, "changes")
            to_compact &= self._buckets_of(changes, manifest)
            merged = self._merge(
                self._rows(manifest, to_compact),
                changes.filter(bucket_col.isin(to_compact)),
            )
            changes = merged.unionByName(changes.filter(~bucket_col.isin(to_compact)))
        path = self._folder(version)
        changes.withColumn("_bucket", bucket_col).hint(
            "rebalance", "_bucket"
        ).write.parquet(path, "overwrite", "_bucket")

        written = files.list_names(self.spark, path)
        bucket_versions = [
            ([] if bucket_id in to_compact else versions)
            + ([version] if f"_bucket={bucket_id}" in written else [])
            for bucket_id, versions in enumerate(manifest.buckets)
        ]
        files.write_json(
            self.spark,
            f"{path}.json",
            _Manifest(version, manifest.schema, bucket_versions)._asdict(),
        )

    def _rows(self, manifest: _Manifest, bucket_ids: Iterable[int]) -> DataFrame:
        bucket_paths = [
            [
                f"{self._folder(version)}/_bucket={bucket_id}"
                for version in manifest.buckets[bucket_id]
            ]
            for bucket_id in bucket_ids
        ]
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        snapshot = reader.parquet(
            *(paths[0] for paths in bucket_paths if paths)
        ).filter("NOT _deleted")
        delta_paths = [path for paths in bucket_paths for path in paths[1:]]
        return (
            self._merge(snapshot, reader.parquet(*delta_paths))
            if delta_paths
            else snapshot
        )

    def _merge(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.keys).orderBy(
            F.desc("_version"), "_deleted"
        )
        upserts = changes.withColumn("_age", F.row_number().over(latest_first)).filter(
            "_age = 1 AND NOT _deleted"
        )
        changed_keys = changes.select(*self.keys)
        candidates, unmatched = split_by_bitmap_if_large(rows, changed_keys)
        unchanged = candidates.join(
            changed_keys, list(self.keys), "left_anti"
        ).unionByName(unmatched)
        return upserts.select(*rows.columns).unionByName(unchanged)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"

    def _bucket(self, manifest: _Manifest) -> Column:
        return F.pmod(F.hash(self.keys[0]), F.lit(len(manifest.buckets)))

    def _buckets_of(self, rows: DataFrame, manifest: _Manifest) -> set[int]:
        return {
            bucket_id
            for (bucket_id,) in rows.select(self._bucket(manifest)).distinct().collect()
        }

    def _contents(self, before: int | None = None) -> _Manifest | None:
        for path in reversed(files.glob_paths(self.spark, f"{self.path}/[0-9]*.json")):
            with suppress(FileNotFoundError):
                manifest = _Manifest(**files.read_json(self.spark, path))
                if before is None or manifest.version < before:
                    return manifest
        return None
