"""Deterministic pseudorandom values derived by hashing columns.

Unlike ``rand()``, they do not depend on partitioning or row order, so reruns and task retries produce
the same values. Each use has its own ``salt``, which keeps a data split independent of fold assignment.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_key(seed: int, salt: str, *columns: str) -> Column:
    """Return a 64-bit hash for sorting rows in pseudorandom order."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *columns)


def random_index(size: Column | int, seed: int, salt: str, *columns: str) -> Column:
    """Return a pseudorandom integer from 0 to ``size - 1``."""
    return F.pmod(random_key(seed, salt, *columns), F.lit(size))


def uniform(seed: int, salt: str, *columns: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_key(seed, salt, *columns), 11) / float(2**53)


def portable_random_key(seed: int, salt: str, column: str) -> Column:
    """Return the MD5 of ``seed:salt:value`` as a pseudorandom sort key that other tools can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:"), column))
