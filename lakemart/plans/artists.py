"""What the raw credits tell about artists beyond the reporting view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import parse_integer
from lakemart.plans.trusted import without_null_marker


def artist_careers(credit_lines: DataFrame) -> DataFrame:
    """Movies, series, active years and posthumous releases of every artist.

    Artists are told apart by name and birth year; a missing or unreadable
    birth year counts as one value of its own.  Titles are counted once however
    many credits the artist has in them: the first aggregation makes one row per
    artist and title, so no distinct count has to hold an artist's titles.
    """
    columns = ["artist_name", "title_code", "category", "release_year", "birth_year", "death_year"]
    rows = without_null_marker(credit_lines.select(*columns)).dropna(subset=["artist_name", "title_code"])
    years = rows.select("artist_name", "title_code", "category", *[parse_integer(c).alias(c) for c in columns[3:]])
    titles = years.groupBy("artist_name", "birth_year", "title_code").agg(
        F.max((F.col("category") == "Movies").cast("int")).alias("movie"),
        F.max((F.col("category") == "Series").cast("int")).alias("series"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.max((F.col("release_year") > F.col("death_year")).cast("int")).alias("posthumous"),
    )
    count = lambda flag: F.coalesce(F.sum(flag), F.lit(0)).cast("bigint")
    return titles.groupBy("artist_name", "birth_year").agg(
        count("movie").alias("movies"), count("series").alias("series"), F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"), count("posthumous").alias("posthumous"))
