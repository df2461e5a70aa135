"""Readers and writers for the lake's zones.

Raw files are text (pipe-separated CSV, JSON Lines); trusted and refined
datasets are Parquet.  Readers take declared schemas so no job scans data to
guess types, and the CSV options are stated both ways so that landed text
reads back exactly as it was written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV dialect of landed credits files: a header, '|' between fields, RFC 4180
# quoting (a quote inside a quoted field is doubled), and white space kept.
# NULL is written as an empty field and an empty string as "".  When reading,
# the null text is a character that never occurs in the data, so an empty
# field still reads as NULL while "" reads back as an empty string.
CSV_OPTIONS = {
    "header": "true",
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000", "mode": "PERMISSIVE"}


def by_folder(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows by output folder before a partitioned write.

    Without it every task writes a small file into every folder it meets.  The
    rebalance hint shuffles rows by the partition columns, and adaptive
    execution splits a folder with a very large share of the rows over several
    tasks (several files) and merges small ones, so file sizes stay even.
    """
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by)


def read_delimited(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None, **options) -> DataFrame:
    """Read pipe-separated CSV with a header; every column is text unless ``schema`` says otherwise.

    Types are never inferred: numbers are parsed later by the cleaning step.
    Empty and missing fields read as NULL; surplus fields are ignored.
    """
    reader = spark.read.options(**{**CSV_READ_OPTIONS, **options})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def _partitioned_writer(df: DataFrame, partition_by: list[str] | None, new_root: bool):
    """A writer that replaces only the partitions present in ``df``.

    Into a ``new_root`` nothing needs replacing: rows are written straight to
    their folders and the write fails if the folder already exists, which
    saves the staging and renaming that per-partition replacement costs.
    """
    writer = by_folder(df, partition_by).write
    if new_root:
        writer = writer.mode("errorifexists")
    else:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_delimited(df: DataFrame, path: str, partition_by: list[str] | None = None, new_root: bool = False) -> None:
    """Write pipe-separated CSV, replacing only the partitions present in ``df``."""
    _partitioned_writer(df, partition_by, new_root).options(**CSV_WRITE_OPTIONS).csv(path)


def read_json_lines(spark: SparkSession, path: str | list[str], schema: T.StructType, recursive: bool = False, **options) -> DataFrame:
    """Read JSON Lines with a declared schema (an inferred one would widen ints to bigint)."""
    reader = spark.read.options(**options).schema(schema).option("multiLine", "false").option("mode", "PERMISSIVE")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.json(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files that each hold one JSON array of records."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def write_json_lines(df: DataFrame, path: str, partition_by: list[str] | None = None, new_root: bool = False) -> None:
    """Write JSON Lines, replacing only the partitions present in ``df``.  Times keep their microseconds."""
    _partitioned_writer(df, partition_by, new_root).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)


def read_parquet(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read a Parquet dataset.  ``recursive`` also reads files in nested folders
    that are not ``key=value`` partitions (partition columns are then not derived)."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one Parquet dataset; ``mode='error'`` fails when it already exists."""
    df.write.mode(mode).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], root: str, mode: str = "error") -> dict[str, str]:
    """Write each table to its own folder under ``root``, in the given order."""
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        write_table(df, path, mode)
        paths[name] = path
    return paths


def count_rows(spark: SparkSession, path: str) -> int:
    """Row count of a written Parquet dataset (answered from file footers)."""
    return spark.read.parquet(path).count()
