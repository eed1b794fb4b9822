"""Shuffle large claims tables in sequential batches (waves), keeping one wave's shuffle files on disk at a time.

Shuffle data takes about five times as much space as the same rows in Parquet.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.randomness import DEFAULT_SEED, random_index

WAVE_CLAIMS_SETTING = "spark.claimsift.waveClaims"
DEFAULT_WAVE_CLAIMS = 500_000
# Each wave rescans the claims. At this limit, a wave's shuffle data is already smaller than the stored table.
MAX_CLAIM_WAVES = 8


@dataclass(frozen=True)
class Wave:
    """One of ``count`` batches. Every key value, including null, belongs to exactly one batch."""

    number: int
    count: int

    def holds(self, *keys: Column | str) -> Column:
        if self.count == 1:
            return F.lit(True)
        return random_index(self.count, DEFAULT_SEED, "wave", *keys) == self.number


SINGLE_WAVE = Wave(0, 1)


def plan_waves(spark: SparkSession, num_claims: int) -> list[Wave]:
    """Return the waves needed to shuffle ``num_claims`` claims."""
    claims_per_wave = int(spark.conf.get(WAVE_CLAIMS_SETTING, str(DEFAULT_WAVE_CLAIMS)))
    num_waves = min(MAX_CLAIM_WAVES, max(1, math.ceil(num_claims / claims_per_wave)))
    return [Wave(index, num_waves) for index in range(num_waves)]
