"""Size-checked broadcasts for tables derived from the (small but growing) catalogues.

Spark's static size estimate does not grow through ``explode``, so a table
expanded from the campaign catalogue (campaign x day, campaign pairs) can look
small to the optimizer while holding millions of rows. Such tables are counted
first, a cheap job over catalogue-sized data, and broadcast only under a row
limit; above it the join is left to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a derived catalogue table that are still broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else for a sort-merge join."""
    return F.broadcast(df) if df.count() <= max_rows else df.hint("merge")
