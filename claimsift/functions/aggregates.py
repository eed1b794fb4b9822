"""Mean and standard deviation aggregates that are exact when all values are equal.

Merging partial aggregates introduces small floating-point errors. These are usually harmless, but if a
provider always bills the same amount, any feature that divides by its standard deviation would be noise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(column: str) -> Column:
    return F.expr(f"IF(min({column}) = max({column}), min({column}), avg({column}))")


def sample_stddev(column: str) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return F.expr(
        f"IF(min({column}) = max({column}) AND count({column}) > 1, 0, stddev_samp({column}))"
    )
