"""Matching credits and film records: by source ids, and where the exact title join loses matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import normalize_title, parse_integer, release_date_year
from lakemart.operators.fuzzy import similar_pairs
from lakemart.plans.trusted import movie_credits, without_null_marker


def film_crosswalk(credit_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Pairs of both sources' film ids that share an original title and a release year.

    The year keeps remakes of one title apart.  Titles compare as exact strings,
    and a film whose rows differ can match through any of them.  ``one_to_one``
    is true if neither id is in another pair.  Each side is reduced to its
    distinct (id, title, year) first, so a title with very many credits joins
    as few rows.
    """
    credits = without_null_marker(movie_credits(credit_lines).select("title_code", "original_title", "release_year", "category"))
    codes = credits.select("title_code", "original_title", parse_integer("release_year").alias("year")).dropna().distinct()
    films = records.select("film_ref", "original_title", release_date_year("release_date").alias("year")).dropna().distinct()
    pairs = codes.join(films, ["original_title", "year"]).select("title_code", "film_ref").distinct()
    single_codes = pairs.groupBy("title_code").agg(F.min("film_ref").alias("film_ref"), F.count("*").alias("n")).filter("n = 1")
    single_films = pairs.groupBy("film_ref").agg(F.min("title_code").alias("title_code"), F.count("*").alias("n")).filter("n = 1")
    both = single_codes.drop("n").join(single_films.drop("n"), ["title_code", "film_ref"]).withColumn("one_to_one", F.lit(True))
    return pairs.join(both, ["title_code", "film_ref"], "left").select(
        "title_code", "film_ref", F.coalesce("one_to_one", F.lit(False)).alias("one_to_one"))


def title_fuzzy_match(credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Link credit titles that match no catalog title exactly to catalog titles that differ only in spelling.

    Titles are compared by their normal form (NFC, lower case, single
    spaces), so case and spacing differences have distance 0.  One row per
    (credit title, catalog title) at most one typo apart, which keeps the links
    of short titles few; ``artists`` is the number of trusted credits the link
    recovers.  The normal form is computed once per distinct title.
    """
    catalog_titles = catalog.select("original_title").filter(F.col("original_title").isNotNull()).distinct()
    lost = credits.join(catalog_titles, "original_title", "left_anti")
    per_title = lost.groupBy("original_title").agg(F.count(F.lit(1)).alias("artists"))
    credit_forms = per_title.select("original_title", normalize_title("original_title").alias("form"))
    catalog_forms = catalog_titles.select("original_title", normalize_title("original_title").alias("form"))
    pairs = similar_pairs(
        credit_forms.select("form").distinct(), catalog_forms.select("form").distinct(), "form"
    )
    return (
        pairs.join(credit_forms.withColumnRenamed("form", "left_text"), "left_text")
        .withColumnRenamed("original_title", "credit_title")
        .join(catalog_forms.withColumnRenamed("form", "right_text"), "right_text")
        .withColumnRenamed("original_title", "catalog_title")
        .join(per_title.withColumnRenamed("original_title", "credit_title"), "credit_title")
        .select("credit_title", "catalog_title", F.col("distance").cast("int").alias("distance"), "artists")
    )
