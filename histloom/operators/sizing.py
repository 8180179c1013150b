"""Size checks before broadcasting.

A side is broadcast only after counting it.  Above the bound the join stays a
shuffled join, and adaptive execution may still broadcast it at run time if
its measured size turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups above this many rows are joined by shuffle instead of broadcast.
MAX_LOOKUP_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
