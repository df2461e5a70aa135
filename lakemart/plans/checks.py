"""Data-quality checks on raw and trusted data: what the jobs drop, merge or multiply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import NULL_MARKER, is_bad_number, normalize_title
from lakemart.schemas import HORROR_GENRE_ID


def unmatched_credit_titles(credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Credit titles equal to no catalog title (exact strings), with how many credits carry each."""
    titles = catalog.select("original_title").filter(F.col("original_title").isNotNull()).distinct()
    stranded = credits.join(titles, "original_title", "left_anti")
    return stranded.groupBy("original_title").agg(F.count(F.lit(1)).alias("artists"))


def unknown_genre_ids(catalog: DataFrame, genres: DataFrame) -> DataFrame:
    """Non-NULL genre ids, other than horror and the lookup's ids, with the number of films carrying each."""
    ids = catalog.select(F.explode(F.array_distinct("genre_ids")).alias("genre_id")).filter(
        F.col("genre_id").isNotNull() & (F.col("genre_id") != HORROR_GENRE_ID)
    )
    unknown = ids.join(F.broadcast(genres.select("genre_id")), "genre_id", "left_anti")
    return unknown.groupBy("genre_id").agg(F.count(F.lit(1)).alias("films"))


def title_collisions(catalog: DataFrame) -> DataFrame:
    """Original titles held by two or more catalog films, with their sorted names (NULL last)."""
    names = F.array_sort(
        F.collect_list(F.struct(F.col("film_name").isNull().alias("n"), F.col("film_name").alias("v")))
    )
    return (
        catalog.filter(F.col("original_title").isNotNull())
        .groupBy("original_title")
        .agg(F.count(F.lit(1)).alias("films"), names.alias("names"))
        .filter(F.col("films") >= 2)
        .select("original_title", "films", F.transform("names", lambda s: s["v"]).alias("film_names"))
    )


def namesake_artists(complete_credits: DataFrame) -> DataFrame:
    """Names carried with more than one distinct raw (birth_year, death_year) pair."""
    per_pair = complete_credits.groupBy("artist_name", "birth_year", "death_year").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return (
        per_pair.groupBy("artist_name")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("rows").alias("rows"))
        .filter(F.col("pairs") > 1)
    )


def normalized_title_matches(credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many credits match a catalog title exactly, and how many after normalising titles.

    The title normal form is computed once per distinct title on each side (a
    small Arrow-batched helper), then joined back, so the UDF never runs per credit.
    """
    catalog_titles = catalog.select("original_title").filter(F.col("original_title").isNotNull()).distinct()
    catalog_forms = catalog_titles.select(normalize_title("original_title").alias("form")).distinct()
    credit_titles = credits.select("original_title").distinct()
    title_flags = (
        credit_titles.join(catalog_titles.withColumn("exact", F.lit(True)), "original_title", "left")
        .withColumn("form", normalize_title("original_title"))
        .join(catalog_forms.withColumn("normal", F.lit(True)), "form", "left")
        .select(
            "original_title",
            F.coalesce("exact", F.lit(False)).alias("exact_match"),
            F.coalesce("normal", F.lit(False)).alias("normalized_match"),
        )
    )
    per_title = credits.groupBy("original_title").agg(F.count(F.lit(1)).alias("credits"))
    return (
        per_title.join(title_flags, per_title["original_title"].eqNullSafe(title_flags["original_title"]))
        .groupBy("exact_match", "normalized_match")
        .agg(F.sum("credits").alias("credits"))
    )


# Raw credit columns that hold numbers; rating is a decimal, the rest integers.
NUMERIC_CREDIT_COLUMNS = ["release_year", "runtime_minutes", "rating", "vote_total", "birth_year", "death_year"]


def bad_numeric_values(credit_lines: DataFrame) -> DataFrame:
    """Per numeric raw column: rows with text that is not a valid number, and distinct such texts."""
    cells = credit_lines.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.when(is_bad_number(c, decimal=(c == "rating"), marker=NULL_MARKER), F.col(c)).alias("bad"),
                    )
                    for c in NUMERIC_CREDIT_COLUMNS
                ]
            )
        ).alias("cell")
    ).select("cell.column_name", "cell.bad")
    return cells.groupBy("column_name").agg(
        F.count("bad").alias("bad_rows"), F.countDistinct("bad").alias("distinct_values")
    )


def duplicate_landings(credit_lines: DataFrame) -> DataFrame:
    """Per (category, load_date): rows, distinct rows over every column, and exact repeats."""
    columns = credit_lines.columns
    per_row = credit_lines.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("category", "load_date")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
    )


def genre_lookup_drift(api_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre id in the lookup or the API lists: presence on each side and the API's name count."""
    api = api_genres.filter(F.col("genre_id").isNotNull()).groupBy("genre_id").agg(
        F.countDistinct("genre").alias("api_names")
    ).withColumn("in_api", F.lit(True))
    lookup = genres.select("genre_id").distinct().withColumn("in_lookup", F.lit(True))
    return lookup.join(api, "genre_id", "full").select(
        "genre_id",
        F.coalesce("in_lookup", F.lit(False)).alias("in_lookup"),
        F.coalesce("in_api", F.lit(False)).alias("in_api"),
        F.coalesce("api_names", F.lit(0)).cast("bigint").alias("api_names"),
    )


HOT_REPORT_SHARE = 0.01


def hot_titles(credit_lines: DataFrame) -> DataFrame:
    """Original titles with at least 1% of all credit lines, with their exact row counts.

    The count is partially aggregated before the shuffle, so a title that
    holds a large share of the rows sends one row per task.
    """
    least = HOT_REPORT_SHARE * credit_lines.count()
    counts = credit_lines.filter(F.col("original_title").isNotNull()).groupBy("original_title").agg(F.count("*").alias("rows"))
    return counts.filter(F.col("rows") >= least).select("original_title", F.col("rows").cast("double").alias("rows_estimate"))
