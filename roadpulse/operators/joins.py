"""Join helpers: broadcast only a side whose size was checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest data-derived side broadcast without a shuffle join (rows).
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows, else leave it to a shuffle join.

    The check counts at most ``max_rows + 1`` rows, so it stops early on a large
    side. Call it on a side that is cheap to evaluate (a stored or cached table).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
