"""Size-checked broadcast of small dimensions.

A side is broadcast only after counting it up to a bound (``limit(n + 1)``
keeps that count cheap even when the side turns out to be large).  Beyond
the bound the DataFrame is returned unchanged and Spark plans an ordinary
shuffle join, with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
