"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lucro.session import shared_dir


def running_total(df: DataFrame, group: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows before this one in ``order``.

    ``order`` must be unique within the group.  Rows are range-partitioned on
    (group, order) and checkpointed, so a group that holds a large share of
    all rows spreads over several parts; each part sums its own rows and adds
    the totals of the group's parts before it.
    """
    shared_dir(df.sparkSession)
    parts = df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier_parts = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy(group, "_part").agg(F.sum(value).alias("_sum")).select(
        group, "_part", F.coalesce(F.sum("_sum").over(earlier_parts), F.lit(0)).alias("_before"))
    earlier_rows = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = parts.withColumn("_within", F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)))
    return within.join(totals, [group, "_part"]).withColumn(name, F.col("_before") + F.col("_within")).drop(
        "_part", "_before", "_within")
