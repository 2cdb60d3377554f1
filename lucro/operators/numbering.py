"""Consecutive numbering of a whole table without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the ordering key and sorted within each
partition; ``monotonically_increasing_id`` then holds the partition index in
its upper bits and the position inside the partition in its lower 33 bits.
The partition counts (one row per partition) give each partition's offset,
so the number of a row is ``offset + position + start``.  The ranged rows are
checkpointed to the shared folder first, so the counts and the numbering read
the very same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lucro.session import shared_dir

_LOW_BITS = 1 << 33


def number_rows(df: DataFrame, order: Sequence[str], name: str = "n", start: int | Column = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ascending ``order`` (which must be unique).

    ``start`` may be a column, typically a scalar subquery such as one more
    than a table's largest id; Spark evaluates it once, not per row.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.col("_pid").cast("long") * F.lit(_LOW_BITS))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # One row per partition: bounded by the partition count, not by the data.
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    first = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(name, (F.col("_off") + F.col("_pos") + first).cast("long")).drop(
        "_pid", "_pos", "_off"
    )


def next_id(table: DataFrame, id_col: str) -> Column:
    """One more than the largest ``id_col`` of ``table`` (1 when it is empty).

    An uncorrelated scalar subquery: Spark computes the one value once (a
    partial max per map task) and uses it as a constant, so no join is needed.
    """
    return table.agg((F.coalesce(F.max(id_col), F.lit(0)) + 1).cast("long")).scalar()
