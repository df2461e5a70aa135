"""Landing: raw inputs into dated folders of the raw zone, and API responses parsed into rows.

Folders are ``key=value`` partitions (``category=Movies/year=2024/month=1/day=5``)
so later jobs prune them by date.  Writes replace only the partitions being
landed (dynamic partition overwrite), so reloading one date leaves one copy
of it and never touches other dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.schemas import (
    CREDIT_RAW_COLUMNS,
    CREDIT_RAW_SCHEMA,
    GENRE_BODY_SCHEMA,
    HORROR_GENRE_ID,
    RESPONSE_BODY_SCHEMA,
)
from lakemart.sources.catalog import forget_external_table
from lakemart.sources.files import (
    CSV_READ_OPTIONS,
    read_delimited,
    read_json_lines,
    write_delimited,
    write_json_lines,
)

DATE_PARTS = ["year", "month", "day"]


def date_parts(date: Column) -> list[Column]:
    """Unpadded year, month and day of a date, as partition columns."""
    return [F.year(date).alias("year"), F.month(date).alias("month"), F.dayofmonth(date).alias("day")]


def with_horror(df: DataFrame, genre_id: int = HORROR_GENRE_ID) -> DataFrame:
    """Keep rows whose ``genre_ids`` list contains ``genre_id``."""
    return df.filter(F.array_contains("genre_ids", genre_id))


# ---------------------------------------------------------------- credit files

LANDED_CREDIT_SCHEMA = T.StructType(
    CREDIT_RAW_SCHEMA.fields
    + [
        T.StructField("category", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)


def land_credit_files(credit_lines: DataFrame, root: str, new_root: bool = False) -> None:
    """Write the fifteen raw columns as CSV under ``category=/year=/month=/day=`` of ``load_date``.

    Values are written verbatim (white space and the null marker kept, NULL as
    an empty field); fields holding the separator, quotes or line breaks are
    quoted.  Only the (category, date) folders present in ``credit_lines``
    are replaced; ``new_root`` says ``root`` does not exist yet.
    """
    rows = credit_lines.select(*CREDIT_RAW_COLUMNS, "category", *date_parts(F.col("load_date")))
    write_delimited(rows, root, partition_by=["category", *DATE_PARTS], new_root=new_root)


def read_landed_credits(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    """Landed credit files, or only ``files`` among them, with their partition columns (``category``, ``year``, ``month``, ``day``)."""
    return read_delimited(spark, files or root, schema=LANDED_CREDIT_SCHEMA, basePath=root)


def landed_credits_for(spark: SparkSession, root: str, load_date: str, category: str | None = None) -> DataFrame:
    """Only the folders of one load date (partition pruning reads no other folder)."""
    rows = read_landed_credits(spark, root)
    date = F.to_date(F.lit(load_date))
    cond = (F.col("year") == F.year(date)) & (F.col("month") == F.month(date)) & (F.col("day") == F.dayofmonth(date))
    if category is not None:
        cond = cond & (F.col("category") == F.lit(category))
    return rows.filter(cond)


# ------------------------------------------------------ similar-films responses

PARSED = "__parsed"


def is_whole_json(text: str | Column) -> Column:
    """Whether the text is exactly one JSON value, with nothing but white space around it.

    Spark's JSON functions ignore what follows the first value.  So the text is
    read as the first of two elements, and the second, a digest that the text
    can't contain, must be found in its place.
    """
    body = F.col(text) if isinstance(text, str) else text
    digest = F.sha2(body.cast("binary"), 256)
    both = F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]'))
    return (F.json_array_length(both) == 2) & (F.get_json_object(both, "$[1]") == digest)


def parse_body(schema: T.StructType) -> Column:
    """The ``body`` column parsed as one JSON value; NULL unless the whole text is valid JSON."""
    return F.when(is_whole_json("body"), F.from_json("body", schema, {"allowSingleQuotes": "false"}))


def parse_responses(pages: DataFrame) -> DataFrame:
    """Parse response bodies; ``results`` is NULL unless the body is valid JSON with a results array."""
    return pages.withColumn(PARSED, parse_body(RESPONSE_BODY_SCHEMA))


def response_records(pages: DataFrame) -> DataFrame:
    """One row per results element of every 200 response with a results array.

    Carries ``response_id``, ``seed_ref``, ``fetched_at`` of the response and
    the element's ``position`` in its array.  A field missing from an element
    reads as NULL.
    """
    parsed = parse_responses(pages).filter(F.col("status_code") == 200)
    return parsed.select(
        "response_id",
        "seed_ref",
        "fetched_at",
        F.posexplode(F.col(f"{PARSED}.results")).alias("position", "r"),
    ).select(
        F.col("r.id").alias("film_ref"),
        F.col("r.title").alias("film_name"),
        F.col("r.original_title").alias("original_title"),
        F.col("r.genre_ids").alias("genre_ids"),
        F.col("r.vote_count").alias("vote_count"),
        F.col("r.popularity").alias("popularity"),
        F.col("r.vote_average").alias("vote_average"),
        F.col("r.release_date").alias("release_date"),
        F.col("r.original_language").alias("original_language"),
        F.col("r.overview").alias("overview"),
        "seed_ref",
        "response_id",
        "fetched_at",
        "position",
    )


def page_fetch_errors(pages: DataFrame) -> DataFrame:
    """Responses that yield no records: 'http_error' (not 200) or 'bad_body' (no parsable results array)."""
    parsed = parse_responses(pages)
    reason = F.when(F.col("status_code") != 200, F.lit("http_error")).when(
        F.col(f"{PARSED}.results").isNull(), F.lit("bad_body")
    )
    return (
        parsed.select("response_id", "seed_ref", "page", "status_code", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


LANDED_RECORD_COLUMNS = [
    "film_ref",
    "film_name",
    "original_title",
    "genre_ids",
    "vote_count",
    "popularity",
    "vote_average",
    "release_date",
    "original_language",
    "overview",
    "seed_ref",
]

LANDED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("film_ref", T.LongType()),
        T.StructField("film_name", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.IntegerType(), True)),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("seed_ref", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)


def land_catalog_responses(pages: DataFrame, root: str, rejects_root: str | None = None,
                           new_root: bool = False) -> None:
    """Land the horror records of parsed responses as JSON Lines per fetch date.

    Responses that yield nothing are written to ``rejects_root`` with their
    ``response_id`` for refetching.  Only the dates present are replaced.
    """
    records = with_horror(response_records(pages))
    rows = records.select(*LANDED_RECORD_COLUMNS, *date_parts(F.to_date("fetched_at")))
    write_json_lines(rows, root, partition_by=DATE_PARTS, new_root=new_root)
    if rejects_root is not None:
        page_fetch_errors(pages).write.mode("overwrite").parquet(rejects_root)


def read_landed_records(spark: SparkSession, root: str) -> DataFrame:
    return read_json_lines(spark, root, LANDED_RECORD_SCHEMA)


# ---------------------------------------------------------------- genre lists


def genre_pairs(genre_lists: DataFrame) -> DataFrame:
    """One row per distinct (genre_id, genre) pair in any parsable body; names are exact strings."""
    parsed = genre_lists.select(F.explode(parse_body(GENRE_BODY_SCHEMA).getField("genres")).alias("g"))
    return parsed.select(F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre")).filter(
        F.col("genre_id").isNotNull() | F.col("genre").isNotNull()
    ).distinct()


def land_genre_list(genre_lists: DataFrame, path: str) -> None:
    genre_pairs(genre_lists).write.mode("overwrite").json(path)


GENRE_PAIR_SCHEMA = T.StructType(
    [T.StructField("genre_id", T.IntegerType()), T.StructField("genre", T.StringType())]
)


def read_landed_genres(spark: SparkSession, path: str) -> DataFrame:
    return read_json_lines(spark, path, GENRE_PAIR_SCHEMA)


# ---------------------------------------------------------- newest folders


def newest_partitions(spark: SparkSession, table: str, group: str = "category") -> DataFrame:
    """Per ``group`` value, the newest ``year/month/day`` partition of a registered table.

    Reads only the catalog's partition list (``SHOW PARTITIONS``), never the data.
    """
    parts = spark.sql(f"SHOW PARTITIONS `{table}`").select(
        F.regexp_extract("partition", rf"{group}=([^/]*)", 1).alias(group),
        F.make_date(
            F.regexp_extract("partition", r"year=(\d+)", 1).cast("int"),
            F.regexp_extract("partition", r"month=(\d+)", 1).cast("int"),
            F.regexp_extract("partition", r"day=(\d+)", 1).cast("int"),
        ).alias("load_date"),
    )
    return parts.groupBy(group).agg(F.max("load_date").alias("load_date"))


def register_landed_credits(spark: SparkSession, table: str, root: str) -> None:
    """Register the landed credit files as a CSV table partitioned by category and date folders."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LANDED_CREDIT_SCHEMA.fields)
    options = ", ".join(f"'{k}' '{v}'" for k, v in CSV_READ_OPTIONS.items() if k != "nullValue")
    forget_external_table(spark, table)
    spark.sql(
        f"CREATE TABLE `{table}` ({columns}) USING csv "
        f"OPTIONS ({options}, 'nullValue' '\\u0000') "
        f"PARTITIONED BY (category, year, month, day) LOCATION '{root}'"
    )
    spark.catalog.recoverPartitions(table)


def newest_landed_credits(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the newest landed folder of each category, reading no other folder.

    The newest dates (one per category) are collected to build a partition
    filter, so the scan is pruned to exactly those folders.
    """
    newest = newest_partitions(spark, table).collect()
    rows = spark.table(table)
    if not newest:
        return rows.limit(0).select(*CREDIT_RAW_COLUMNS, "category", F.lit(None).cast("date").alias("load_date"))
    cond = None
    for r in newest:
        one = ((F.col("category") == F.lit(r["category"])) & (F.col("year") == r["load_date"].year)
               & (F.col("month") == r["load_date"].month) & (F.col("day") == r["load_date"].day))
        cond = one if cond is None else (cond | one)
    return rows.filter(cond).select(
        *CREDIT_RAW_COLUMNS, "category", F.make_date("year", "month", "day").alias("load_date")
    )
