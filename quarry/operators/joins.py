"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` really is small.

    The table is checkpointed first (reliably, to the shared checkpoint folder)
    so the count and the join read the same materialised rows.  Above
    ``max_rows`` the table is returned unhinted and Spark shuffles both sides.
    """
    small = df.checkpoint()
    return F.broadcast(small) if small.count() <= max_rows else small
