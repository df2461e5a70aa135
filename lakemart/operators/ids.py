"""Dense surrogate ids 1..N in a stated order, without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.session import checkpoint_root

_POS, _PART, _COUNT, _FIRST, _OFFSET = "__pos", "__part", "__count", "__first", "__offset"


def dense_ids(df: DataFrame, order: Sequence[Column], id_col: str) -> DataFrame:
    """Add ``id_col`` numbering rows 1..N without gaps in ``order``.

    A window ``row_number()`` without a partition would pull every row into one
    task.  Instead the rows are range-partitioned and sorted (``orderBy``), each
    row records its partition and position, and the result is checkpointed to
    the shared checkpoint folder: range bounds are sampled, so the layout must
    be frozen before it is counted.  Per-partition counts (one row per
    partition, a bounded size) give running offsets that are broadcast back.
    Rows tied on the whole order are interchangeable.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn(_POS, F.monotonically_increasing_id())
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias(_COUNT), F.min(_POS).alias(_FIRST))
        .withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)))
        .drop(_COUNT)
    )
    columns = [c for c in df.columns]
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (F.col(_OFFSET) + F.col(_POS) - F.col(_FIRST) + 1).cast(T.LongType()))
        .select(id_col, *columns)
    )
