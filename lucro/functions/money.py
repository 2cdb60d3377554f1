"""Exact decimal arithmetic for money columns.

Spark keeps decimals exact but caps precision at 38 digits by giving up
scale.  The helpers below narrow operands to business-sized precisions before
multiplying or dividing, so quotients keep 14 to 20 fractional digits and a
single final ``round`` (half away from zero, as ``ROUND`` does on decimals)
gives the exactly rounded value.  Under ANSI mode a value that outgrows a
narrowed type raises instead of being cut.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def dec(p: int, s: int) -> DecimalType:
    return DecimalType(p, s)


def to_dec(col: Column | str, p: int, s: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(DecimalType(p, s))


def rounded(col: Column, scale: int, precision: int) -> Column:
    """Round half away from zero to ``scale`` places and type as decimal(precision, scale)."""
    return F.round(col, scale).cast(DecimalType(precision, scale))


def ratio_pct(numerator_sum: Column, denominator_sum: Column, precision: int = 26) -> Column:
    """``round(100 * num / den, 2)``; NULL when the denominator is 0 or NULL.

    Sums of 4-place money are divided as decimal(24,4) / decimal(26,4), which
    keeps 14 fractional digits before the final rounding.
    """
    num = (to_dec(numerator_sum, 22, 4) * F.lit(100)).cast(dec(24, 4))
    quotient = F.try_divide(num, to_dec(denominator_sum, 26, 4))
    return rounded(quotient, 2, precision)


def mean_of(sum_col: Column, count_col: Column, scale: int, precision: int) -> Column:
    """Exact mean ``sum / count`` rounded once; NULL for an empty group.

    ``avg`` on decimals keeps only four extra digits, so the mean is taken
    from the sum and count and rounded a single time.
    """
    quotient = F.try_divide(sum_col, count_col.cast(dec(20, 0)))
    return rounded(quotient, scale, precision)


def per_rate(amount: Column, rate: Column) -> Column:
    """Local amount to USD: ``amount / rate`` exactly (decimal(37,19)); 0 when the rate is not positive."""
    return F.when(rate > 0, to_dec(amount, 16, 4) / to_dec(rate, 14, 6)).otherwise(F.lit(0).cast(dec(37, 19)))
