"""Attach to each row the last entry of a history that had begun by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lucro.session import shared_dir


def attach_latest(rows: DataFrame, key: str, at: str, history: DataFrame, history_key: str, since: str, name: str) -> DataFrame:
    """Add the struct column ``name``: the history row of the same key with the largest ``since <= at``, or null.

    ``since`` is unique within a key.  Rows and history are sorted together by
    (key, time) into ranges and written to the shared folder; each range carries
    the latest entry forward over its own rows and starts from the latest entry
    of the ranges before.  A row thus meets one entry however long the history
    is, and a key with many rows, even at one time, spreads over many ranges.
    """
    shared_dir(rows.sparkSession)
    entry = F.struct(*history.columns)
    whole = F.struct(*rows.columns)
    placed = history.where(F.col(history_key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(history_key).alias("key"), F.col(since).alias("at"), F.lit(0).cast("long").alias("place"), entry.alias("entry")
    ).unionByName(rows.select(  # entries come first, rows of one time in any order
        F.col(key).alias("key"), F.col(at).alias("at"), (F.shiftrightunsigned(F.xxhash64(*rows.columns), 2) + 1).alias("place"),
        whole.alias("row")), allowMissingColumns=True)
    order = ["key", "at", "place"]
    parts = placed.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    last = parts.groupBy("key", "part").agg(F.max_by("entry", F.when(F.col("entry").isNotNull(), F.col("at"))).alias("entry"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select(F.col("key").alias("_key"), F.col("part").alias("_part"), F.last("entry", ignorenulls=True).over(earlier).alias("_before"))
    so_far = Window.partitionBy("key", "part").orderBy("at", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = parts.withColumn("entry", F.last("entry", ignorenulls=True).over(so_far)).where("row is not null")
    joined = found.join(before, F.col("key").eqNullSafe(F.col("_key")) & (F.col("part") == F.col("_part")))
    return joined.select("row.*", F.coalesce("entry", "_before").alias(name))
