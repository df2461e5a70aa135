"""Keep one row per key with a fixed survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__keep_rank"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form one group): the first under ``order``.

    ``order`` holds sort expressions (``asc_nulls_last`` and so on).  Rows tied
    on every key and order expression are interchangeable.  Spark plans the
    ``row_number() == 1`` filter as a partial window group limit before the
    shuffle and a final one after it, so each map task forwards at most one
    row per key: a key holding a third of all rows costs no more shuffle than
    any other key.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn(_RANK, F.row_number().over(window))
        .filter(F.col(_RANK) == 1)
        .drop(_RANK)
    )
