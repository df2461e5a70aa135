"""Make written datasets queryable by name in the session catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def forget_external_table(spark: SparkSession, name: str) -> None:
    """Remove the catalog entry ``name`` if it is an external table (its files stay).

    A managed table of that name owns its data, so it is never dropped here;
    registering over it is refused instead.
    """
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"table {name} is a managed table; choose another name to register under")
    spark.sql(f"DROP TABLE `{name}`")


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register (or re-register) an external Parquet table over ``path``.

    A table over ``key=value`` folders lists no partition until they are
    recovered, so partitions are recovered whenever the table has partition
    columns.
    """
    forget_external_table(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet")
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)


def register_tables(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Register every ``name -> path`` and return ``table_name, row_count`` by querying each name."""
    for name, path in paths.items():
        register_table(spark, name, path)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in paths
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
