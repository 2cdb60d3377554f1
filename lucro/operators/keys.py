"""One row per key.

``first_per_key`` keeps, for each key, the row that sorts first.  It is an
aggregate (``min_by``/``max_by`` over a struct of the row), not a window, so
Spark combines map-side: a key that holds a third of all rows still sends only
one partial row per map task across the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], descending: bool = False) -> DataFrame:
    """Keep one row per ``keys``: the one with the smallest ``order`` tuple
    (largest when ``descending``).  ``order`` must break all ties."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    pick = F.max_by if descending else F.min_by
    order_key = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    picked = df.groupBy(*keys).agg(pick(F.struct(*[F.col(c) for c in rest]), order_key).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)
