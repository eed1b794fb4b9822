"""As-of (point-in-time) join against a timeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.operators.running import with_running_aggregates
from claimsift.operators.slices import Slices
from claimsift.schema import ID


def as_of_join(
    df: DataFrame,
    timeline: DataFrame,
    key: str,
    time_col: str,
    output_col: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add a struct of the latest same-key timeline row at or before each row's ``time_col`` and ``tiebreakers``.

    The timeline must be unique on the key and ordering columns, with no null keys. Both sides are unioned
    and scanned once in time order, so the cost is the sum of their sizes rather than the product.
    """
    order_cols = [time_col, *tiebreakers]
    state = F.struct(*order_cols, *timeline.drop(key, *order_cols).columns)
    merged = df.unionByName(
        timeline.select(key, *order_cols, state.alias("_state")),
        allowMissingColumns=True,
    )
    # Timeline rows have a null id, so they sort before input rows with the same time.
    slices = Slices.find(merged, [key], [*order_cols, ID])
    return (
        with_running_aggregates(merged, slices, maxima={output_col: "_state"})
        .filter("_state IS NULL")
        .drop("_state")
    )
