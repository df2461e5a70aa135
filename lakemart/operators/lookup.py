"""Attach a dimension's surrogate key to rows by their natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def attach_key(rows: DataFrame, dim: DataFrame, natural_key: str, id_col: str) -> DataFrame:
    """Left-join ``dim``'s ``id_col`` onto ``rows`` by plain equality of ``natural_key``.

    A NULL natural key matches nothing and gets a NULL id; every input row is kept.
    """
    lookup = dim.select(F.col(natural_key).alias("__nk"), F.col(id_col))
    return rows.join(lookup, rows[natural_key] == lookup["__nk"], "left").drop("__nk")
