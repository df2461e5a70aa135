"""Means that are exact and reproducible across engines and partitionings.

Summing doubles gives results that depend on the order of the rows.  Means
here sum a fixed-point copy of the values, which is exact for ratings and
popularity scores (at most six decimals), then divide once.  ``mean_key``
keeps the quotient as a decimal with 19 places, so that two films whose means
are equal as fractions compare equal when ranked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_TYPE = T.DecimalType(24, 6)
_KEY_TYPE = T.DecimalType(37, 19)
_LARGEST_KEY = 999_999_999_999_999_872.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: str | Column) -> Column:
    return F.sum(_col(c).cast(SUM_TYPE))


def _fits(col: Column) -> Column:
    """Whether every value of the group has a fixed-point copy."""
    return F.count(col.try_cast(SUM_TYPE)) == F.count(col)


def mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as double; NULL when there are none.

    If a value is too large for a fixed-point copy, the doubles are summed.
    """
    col = _col(c)
    exact = F.sum(col.try_cast(SUM_TYPE)).cast(T.DoubleType())
    return F.try_divide(F.when(_fits(col), exact).otherwise(F.sum(col.cast(T.DoubleType()))), F.count(col))


def mean_key(c: str | Column) -> Column:
    """Mean of the non-NULL values as an exact decimal(37,19), for ranking.

    Groups with a value too large for a fixed-point copy all get the largest or smallest key.
    """
    col = _col(c)
    total = F.sum(col.try_cast(SUM_TYPE)).try_cast(SUM_TYPE)
    exact = F.try_divide(total, F.count(col).cast(T.DecimalType(12, 0)))
    end = F.signum(F.sum(col.cast(T.DoubleType()))) * F.lit(_LARGEST_KEY)
    return F.when(_fits(col), exact).otherwise(end.cast(_KEY_TYPE))
