"""Trusted to refined: the wide rows, the star schema and the reporting view."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import age_at_death, decade_index, decade_start, nulls_last_key, recode
from lakemart.operators.ids import dense_ids
from lakemart.operators.lookup import attach_key
from lakemart.schemas import DIM_GENRE_SCHEMA, GENRE_LOOKUP, HORROR_GENRE_ID, VIEW_GENRE_RENAMES

WIDE_COLUMNS = [
    "film_name",
    "original_title",
    "release_year",
    "rating",
    "sex",
    "artist_name",
    "birth_year",
    "death_year",
    "genre_id",
    "vote_count",
    "decade_index",
    "popularity",
]

VIEW_COLUMNS = ["film", "genre", "decade", "rating", "popularity", "artist", "sex", "age_at_death"]


def join_on_title(credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner equi-join on the exact original title; every credit pairs with every film of its title.

    The planner picks the join from the sides' bytes and splits the partition
    of a title that carries a large share of the credits at run time.
    """
    return credits.join(catalog, "original_title", "inner")


def explode_genres(joined: DataFrame) -> DataFrame:
    """One row per genre element; empty and NULL lists give none, repeats repeat."""
    return joined.select(*[c for c in joined.columns if c != "genre_ids"], F.explode("genre_ids").alias("genre_id"))


def drop_genre(exploded: DataFrame, genre_id: int = HORROR_GENRE_ID) -> DataFrame:
    """Drop rows whose element is ``genre_id`` or NULL."""
    return exploded.filter(F.col("genre_id") != F.lit(genre_id))


def with_decade(rows: DataFrame) -> DataFrame:
    return rows.withColumn("decade_index", decade_index("release_year"))


def refined_wide(credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Trusted credits and catalog to the wide rows (a multiset)."""
    wide = drop_genre(explode_genres(join_on_title(credits, catalog)))
    return with_decade(wide).select(*WIDE_COLUMNS)


def dim_genre(spark: SparkSession) -> DataFrame:
    """The fixed 18-row subgenre lookup."""
    return spark.createDataFrame(GENRE_LOOKUP, DIM_GENRE_SCHEMA)


def film_rows(wide: DataFrame) -> DataFrame:
    """One row per film name (NULL names form one row) with its original title."""
    return wide.groupBy("film_name").agg(F.min("original_title").alias("original_title"))


def year_rows(wide: DataFrame) -> DataFrame:
    """One row per release year (NULL years form one row) with its decade index."""
    return with_decade(wide.select("release_year").distinct())


def artist_rows(wide: DataFrame) -> DataFrame:
    """One row per artist name with sex and life years (equal on all of the artist's rows)."""
    artists = wide.groupBy("artist_name").agg(
        F.min(F.struct(nulls_last_key("sex"), "sex", "birth_year", "death_year")).alias("a")
    )
    return artists.select("artist_name", "a.sex", "a.birth_year", "a.death_year")


def dim_film(wide: DataFrame) -> DataFrame:
    """Film dimension: ids in binary name order, the NULL name last."""
    return dense_ids(film_rows(wide), [F.col("film_name").asc_nulls_last()], "film_id")


def dim_date(wide: DataFrame) -> DataFrame:
    """Date dimension: ids in year order, the NULL year last."""
    return dense_ids(year_rows(wide), [F.col("release_year").asc_nulls_last()], "date_id")


def dim_artist(wide: DataFrame) -> DataFrame:
    """Artist dimension: ids in binary name order."""
    return dense_ids(artist_rows(wide), [F.col("artist_name").asc_nulls_last()], "artist_id")


FACT_ORDER = ["film_id", "artist_id", "date_id", "genre_id", "rating", "popularity", "vote_count"]


def fact_rows(
    wide: DataFrame,
    films: DataFrame,
    artists: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """One fact per wide row with its three surrogate keys and a dense ``fact_id``.

    Keys are attached with left joins on plain equality, so a NULL natural key
    gives a NULL id and the fact is still kept.
    """
    rows = attach_key(wide, films, "film_name", "film_id")
    rows = attach_key(rows, artists, "artist_name", "artist_id")
    rows = attach_key(rows, dates, "release_year", "date_id")
    rows = rows.select("film_id", "artist_id", "date_id", "genre_id", "rating", "popularity", "vote_count")
    return dense_ids(rows, [F.col(c).asc_nulls_last() for c in FACT_ORDER], "fact_id").select(
        "fact_id", "film_id", "artist_id", "date_id", "genre_id", "rating", "popularity", "vote_count"
    )


@dataclass
class Star:
    dim_genre: DataFrame
    dim_film: DataFrame
    dim_date: DataFrame
    dim_artist: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_genre": self.dim_genre,
            "dim_film": self.dim_film,
            "dim_date": self.dim_date,
            "dim_artist": self.dim_artist,
            "fact": self.fact,
        }


def genre_names(genres: DataFrame) -> DataFrame:
    return genres.select("genre_id", recode("genre", VIEW_GENRE_RENAMES).alias("genre"))


def subgenre_view(star: Star) -> DataFrame:
    """The reporting view: facts whose four keys resolve, with readable columns."""
    fact = star.fact
    return (
        fact.join(star.dim_film.select("film_id", "film_name"), "film_id")
        .join(star.dim_artist.select("artist_id", "artist_name", "sex", "birth_year", "death_year"), "artist_id")
        .join(star.dim_date.select("date_id", "decade_index"), "date_id")
        .join(F.broadcast(genre_names(star.dim_genre)), "genre_id")
        .select(
            F.col("film_name").alias("film"),
            "genre",
            decade_start("decade_index").alias("decade"),
            "rating",
            "popularity",
            F.col("artist_name").alias("artist"),
            "sex",
            age_at_death("birth_year", "death_year").alias("age_at_death"),
        )
    )


def view_from_wide(wide: DataFrame, genres: DataFrame) -> DataFrame:
    """The reporting view's rows computed straight from the wide rows.

    A fact resolves all four keys exactly when its wide row has a film name, a
    release year and one of the lookup's genre ids, so reports can run on one
    plan from raw data without materialising the star.
    """
    return (
        wide.filter(F.col("film_name").isNotNull() & F.col("release_year").isNotNull())
        .join(F.broadcast(genre_names(genres)), "genre_id")
        .select(
            F.col("film_name").alias("film"),
            "genre",
            decade_start("decade_index").alias("decade"),
            "rating",
            "popularity",
            F.col("artist_name").alias("artist"),
            "sex",
            age_at_death("birth_year", "death_year").alias("age_at_death"),
        )
    )


def star_join_check(star: Star) -> DataFrame:
    """Facts joined to all four dimensions; facts with an unresolved key drop out."""
    return (
        star.fact.join(star.dim_film.select("film_id", "film_name"), "film_id")
        .join(star.dim_artist.select("artist_id", "artist_name"), "artist_id")
        .join(star.dim_date.select("date_id", "release_year"), "date_id")
        .join(F.broadcast(star.dim_genre), "genre_id")
        .select("fact_id", "film_name", "artist_name", "popularity", "rating", "release_year", "genre")
    )


def orphan_fact_rows(star: Star) -> DataFrame:
    """Facts the reporting view leaves out, with the first reason that applies."""
    known = F.broadcast(star.dim_genre.select(F.col("genre_id").alias("__known")))
    rows = star.fact.join(known, star.fact["genre_id"] == known["__known"], "left")
    reason = (
        F.when(F.col("film_id").isNull(), F.lit("no_film"))
        .when(F.col("artist_id").isNull(), F.lit("no_artist"))
        .when(F.col("date_id").isNull(), F.lit("no_date"))
        .when(F.col("__known").isNull(), F.lit("unknown_genre"))
    )
    return rows.select("fact_id", "genre_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
