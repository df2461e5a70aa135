"""Ranking of films by mean scores, globally or within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.stats import mean, mean_key
from lakemart.session import checkpoint_root

_RATING_KEY, _POPULARITY_KEY = "__rating_key", "__popularity_key"


def film_scores(rows: DataFrame, groups: Sequence[str] = (), film: str = "film") -> DataFrame:
    """Per (groups, film): ``avg_rating`` and ``avg_popularity`` plus exact ranking keys."""
    return rows.groupBy(*groups, film).agg(
        mean("rating").alias("avg_rating"),
        mean("popularity").alias("avg_popularity"),
        mean_key("rating").alias(_RATING_KEY),
        mean_key("popularity").alias(_POPULARITY_KEY),
    )


def best_order(film: str = "film"):
    """Best first: mean rating, then mean popularity, descending, NULLs last; then name."""
    return [
        F.col(_RATING_KEY).desc_nulls_last(),
        F.col(_POPULARITY_KEY).desc_nulls_last(),
        F.col(film).asc_nulls_last(),
    ]


def top_films(rows: DataFrame, k: int, film: str = "film") -> DataFrame:
    """The ``k`` best films of ``rows`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its own k best and only those reach the final merge.
    """
    scores = film_scores(rows, (), film)
    best = scores.orderBy(*best_order(film)).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*best_order(film))).cast("int"))
    return ranked.select("rank", film, "avg_rating", "avg_popularity")


def top_films_per_group(rows: DataFrame, group: str, k: int, film: str = "film") -> DataFrame:
    """The ``k`` best films within each value of ``group``, with ``rank`` 1..k per group.

    Film means are aggregated first (partial aggregation before the shuffle),
    and the per-group ``row_number() <= k`` filter runs as a partial window
    group limit, so a large group forwards only k rows per task.
    """
    scores = film_scores(rows, (group,), film)
    window = Window.partitionBy(group).orderBy(*best_order(film))
    return (
        scores.withColumn("rank", F.row_number().over(window).cast("int"))
        .filter(F.col("rank") <= k)
        .select(group, "rank", film, "avg_rating", "avg_popularity")
    )


_PART, _COUNT, _OFFSET = "__part", "__count", "__offset"


def rank_within(df: DataFrame, group: str, order: Column, rank_col: str = "rank") -> DataFrame:
    """SQL ``RANK()`` of rows within each ``group`` value by the sort expression ``order``.

    A window partitioned by ``group`` sorts each group in one task.  Here the
    rows are range-partitioned on (group, order) and checkpointed, so a large
    group spreads over many partitions; rows with equal (group, order) values
    always share a partition, so ties never straddle two.  Each row's rank is
    its rank inside its partition plus the number of rows of its group in
    earlier partitions (a small table, one row per partition and group).
    """
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(F.col(group).asc_nulls_last(), order)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = F.rank().over(Window.partitionBy(_PART, group).orderBy(order))
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy(_PART, group)
        .agg(F.count(F.lit(1)).alias(_COUNT))
        .withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)))
        .drop(_COUNT)
    )
    ranked = ordered.withColumn(rank_col, local)
    joined = ranked.join(offsets, (ranked[_PART] == offsets[_PART]) & ranked[group].eqNullSafe(offsets[group]))
    return joined.select(
        *[ranked[c] for c in df.columns], (ranked[rank_col] + offsets[_OFFSET]).cast("int").alias(rank_col)
    )
