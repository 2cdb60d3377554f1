"""Join values to the ranges that hold them, without comparing all pairs.

Ranges of one table can be short and long.  Each range falls in at most two
buckets of a width chosen for its own length, and each value in one bucket of
every width in use, so both sides meet in an ordinary equi-join on (width,
bucket).  A bucket is at most sixteen times as wide as its ranges; the exact
bounds are tested after the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bucket widths are powers of 2 ** STEP.
STEP = 3
OPEN = 63  # bits of a bucket that holds all numbers of one sign


def _number(column: Column, kind: T.DataType) -> Column:
    """A whole number in the same order as the values."""
    if isinstance(kind, T.DateType):
        return F.unix_date(column).cast("long")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(column.cast("timestamp"))
    return F.floor(column).cast("long")


def range_join(values: DataFrame, ranges: DataFrame, value: str, low: str, high: str, keys: dict[str, str] | None = None,
               include_high: bool = False) -> DataFrame:
    """Every pair of a row of ``values`` and a row of ``ranges`` with ``low <= value < high``.

    ``keys`` names columns that must also be equal: those of ``values`` with
    those of ``ranges``.  ``include_high`` makes it ``value <= high``.  A range
    without ``high`` has no end; a missing ``value`` or ``low`` matches nothing.
    Values are numbers, dates or timestamps.  The two tables share no column names.
    """
    keys = keys or {}
    kind = values.schema[value].dataType
    first, last = _number(F.col(low), kind), _number(F.col(high), kind)
    bits = F.when(F.col(high).isNull(), OPEN).otherwise(F.ceil(F.length(F.bin(last - first)) / STEP) * STEP).cast("int")
    holding = ranges.where(F.col(low).isNotNull() & (F.col(high).isNull() | (F.col(low) <= F.col(high))))
    holding = holding.withColumns({"_first": first, "_last": F.coalesce(last, F.greatest(first, F.lit(0))), "_bits": F.least(bits, F.lit(OPEN))})
    widths = sorted(r["_bits"] for r in holding.select("_bits").distinct().collect())  # at most 22 numbers

    spread = holding.withColumn("_bucket", F.explode(F.array_distinct(F.expr(
        "array(shiftright(_first, _bits), shiftright(_last, _bits))")))).drop("_first", "_last").withColumnRenamed("_bits", "_width")
    probes = values.where(F.col(value).isNotNull()).withColumn("_value", _number(F.col(value), kind)).withColumn(
        "_bits", F.explode(F.array(*map(F.lit, widths)).cast("array<int>"))).withColumn("_value", F.expr("shiftright(_value, _bits)"))
    same = (F.col("_bits") == F.col("_width")) & (F.col("_value") == F.col("_bucket"))
    for left, right in keys.items():
        same &= F.col(left) == F.col(right)
    within = F.col(value) <= F.col(high) if include_high else F.col(value) < F.col(high)
    return probes.join(spread, same & (F.col(value) >= F.col(low)) & (F.col(high).isNull() | within)).drop(
        "_bits", "_value", "_width", "_bucket")
