"""What earlier micro-batches left behind, kept in tables instead of Spark's state store.

Every micro-batch adds its rows under its own number, and every sixteen
neighbouring runs are merged into one of the next level, so a reader opens few
files however long the stream has run.  A replayed batch sees only the batches
before it, and its own rows count once.  Merged runs stay on disk; nothing reads
them any more, so they may be deleted while no stream runs.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lucro.sources.publish import finished_batches, read_batches, write_batch

MERGED_RUNS = 16
#: Most ranges of ids in the condition that keeps a lookup from reading all seen ids.
MOST_RANGES = 64


def _level(root: str, level: int) -> str:
    return os.path.join(root, f"level-{level}")


def _runs(spark: SparkSession, root: str, before: int) -> dict[int, list[int]]:
    """By level, the runs that together hold every batch below ``before`` once."""
    top = 0
    while MERGED_RUNS ** (top + 1) <= before:
        top += 1
    runs: dict[int, list[int]] = {}
    for level in range(top, -1, -1):
        size = MERGED_RUNS ** level
        merged = [(MERGED_RUNS ** (above - level), set(numbers)) for above, numbers in runs.items()]
        runs[level] = [k for k in finished_batches(spark, _level(root, level))
                       if (k + 1) * size <= before and not any(k // ratio in numbers for ratio, numbers in merged)]
    return runs


def read_history(spark: SparkSession, root: str, schema: T.StructType, before: int) -> DataFrame:
    """The rows that batches below ``before`` added, or what merging made of them."""
    found = spark.createDataFrame([], schema)
    for level, numbers in _runs(spark, root, before).items():
        if numbers:
            found = found.unionByName(read_batches(spark, _level(root, level), schema, only=numbers).select(*schema.names))
    return found


def add_to_history(rows: DataFrame, root: str, batch: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add a batch's rows; where it completes a group of runs, write what ``merge`` makes of them as one."""
    write_batch(merge(rows), _level(root, 0), batch)
    level, number = 1, batch + 1
    while number % MERGED_RUNS == 0:
        number //= MERGED_RUNS
        below = range((number - 1) * MERGED_RUNS, number * MERGED_RUNS)
        runs = read_batches(rows.sparkSession, _level(root, level - 1), rows.schema, only=list(below)).select(*rows.columns)
        write_batch(merge(runs), _level(root, level), number - 1)
        level += 1


def _near(rows: DataFrame, id: str) -> Column:
    """A condition that all ids of the rows meet and few others: a number of ranges, by which Parquet skips data."""
    low, high = rows.agg(F.min(id), F.max(id)).first()
    if low is None:
        return F.lit(False)
    width = (high - low) // 1000 + 1
    blocks = sorted(r[0] for r in rows.where(F.col(id).isNotNull()).select(F.expr(f"(`{id}` - {low}) div {width}")).distinct().collect())
    gaps = sorted(((b - a, a, b) for a, b in zip(blocks, blocks[1:]) if b - a > 1), reverse=True)[:MOST_RANGES - 1]
    edges = [blocks[0], *(edge for _, a, b in sorted(gaps, key=lambda gap: gap[1]) for edge in (a, b)), blocks[-1]]
    held = F.lit(False)
    for first, last in zip(edges[::2], edges[1::2]):
        held |= F.col(id).between(low + first * width, low + (last + 1) * width - 1)
    return held


def unseen(rows: DataFrame, id: str, root: str, batch: int) -> DataFrame:
    """The rows whose id no earlier batch has marked as seen."""
    seen = read_history(rows.sparkSession, root, T.StructType([rows.schema[id]]), batch)
    return rows.join(seen.where(_near(rows, id)), id, "left_anti")


def mark_seen(rows: DataFrame, id: str, root: str, batch: int) -> None:
    """Remember the ids of a batch's rows."""
    add_to_history(rows.select(id), root, batch, lambda ids: ids.repartitionByRange(id).sortWithinPartitions(id))
