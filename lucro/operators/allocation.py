"""Split group totals over the group's rows by weight, with exact remainders.

Shares are rounded to 4 places; the rounding remainder goes to the row with
the largest weight (ties to the lowest ``tie_key``) so the shares add up to
the total exactly.  Groups whose weights sum to 0 are split equally.  The
windows are partitioned by the group key: callers pass data already
partitioned by it (an order's lines), so no extra exchange is planned, and
a group is bounded by the business (lines of one order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lucro.functions.money import dec, to_dec


def prorate(df: DataFrame, group: str, weight: str, tie_key: str, totals: dict[str, str]) -> DataFrame:
    """Add one share column per ``totals`` item (share name -> group total column)."""
    per_group = Window.partitionBy(group)
    ranked = Window.partitionBy(group).orderBy(F.desc(weight), tie_key)
    base = df.withColumns({
        "_w_sum": F.sum(weight).over(per_group),
        "_w_n": F.count(F.lit(1)).over(per_group),
        "_w_first": F.row_number().over(ranked) == 1,
    })

    def share(total: str) -> Column:
        weighted = (to_dec(total, 16, 4) * to_dec(weight, 16, 4)).cast(dec(28, 8)) / to_dec("_w_sum", 20, 4)
        equal = to_dec(total, 16, 4) / F.col("_w_n").cast(dec(20, 0))
        return F.round(F.when(F.col("_w_sum") != 0, weighted).otherwise(equal), 4)

    rounded = base.withColumns({f"_r_{name}": share(total) for name, total in totals.items()})
    fixed = rounded.withColumns({
        name: (
            F.col(f"_r_{name}")
            + F.when(F.col("_w_first"), F.col(total) - F.sum(f"_r_{name}").over(per_group)).otherwise(0)
        ).cast(dec(16, 4))
        for name, total in totals.items()
    })
    return fixed.drop("_w_sum", "_w_n", "_w_first", *[f"_r_{name}" for name in totals])
