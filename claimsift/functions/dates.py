"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import quoted

MICROS_PER_DAY = 86_400 * 1_000_000

# Sorts after any timestamp, with headroom to add an interval without overflow.
NULL_DATE_SORT_KEY = 2**62


def timestamp_sort_key(timestamp_col: str) -> Column:
    """Return epoch microseconds as a sort key, mapping nulls to :data:`NULL_DATE_SORT_KEY` so they sort last.

    ``timestampdiff`` and ``unix_micros`` use the session time zone and shift times that fall in a
    daylight saving gap. Subtracting two ``TIMESTAMP_NTZ`` values avoids this.
    """
    since_epoch = (
        f"CAST({quoted(timestamp_col)} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01'"
    )
    return F.expr(
        f"coalesce(({since_epoch}) DIV INTERVAL '0.000001' SECOND, {NULL_DATE_SORT_KEY})"
    )
