"""Join helpers: broadcast only behind a measured size bound.

A side is broadcast only after it has been materialized in the shared
checkpoint folder and counted: at most ``max_rows`` rows ship to every
executor. Beyond that the join stays a shuffle join, where adaptive
execution splits a skewed partition of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import checkpoint_root

# Rows a one-row-per-key side may hold and still be broadcast (a few MB).
DEFAULT_BROADCAST_ROWS = 200_000


def sized_side(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` materialized once, and marked for broadcast when it holds at
    most ``max_rows`` rows. The materialized copy cuts lineage, so the count
    and the join read the same rows without computing them twice."""
    checkpoint_root(small.sparkSession)
    materialized = small.checkpoint(eager=True)
    if materialized.count() <= max_rows:
        return F.broadcast(materialized)
    return materialized
