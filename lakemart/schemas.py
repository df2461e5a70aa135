"""Declared schemas and the fixed genre lookup."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen text columns of a landed credits CSV file, in file order.
CREDIT_RAW_COLUMNS = [
    "title_code",
    "principal_title",
    "original_title",
    "release_year",
    "runtime_minutes",
    "genre_text",
    "rating",
    "vote_total",
    "artist_sex",
    "character_name",
    "artist_name",
    "birth_year",
    "death_year",
    "profession",
    "known_titles",
]

CREDIT_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CREDIT_RAW_COLUMNS])

# Trusted credits: one row per artist name.
TRUSTED_CREDITS_SCHEMA = T.StructType(
    [
        T.StructField("original_title", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("sex", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("death_year", T.IntegerType()),
    ]
)

# Trusted catalog: one row per film name.
TRUSTED_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("film_name", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.IntegerType(), True)),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("popularity", T.DoubleType()),
    ]
)

# A film record as landed from a similar-films response (JSON Lines).
CATALOG_RECORD_SCHEMA = T.StructType(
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
        T.StructField("source_ref", T.LongType()),
    ]
)

# One element of the "results" array of a similar-films response body.
RESPONSE_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.IntegerType(), True)),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("overview", T.StringType()),
    ]
)

RESPONSE_BODY_SCHEMA = T.StructType(
    [
        T.StructField("page", T.IntegerType()),
        T.StructField("results", T.ArrayType(RESPONSE_RESULT_SCHEMA, True)),
        T.StructField("total_pages", T.IntegerType()),
        T.StructField("total_results", T.IntegerType()),
    ]
)

GENRE_BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "genres",
            T.ArrayType(
                T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())]),
                True,
            ),
        )
    ]
)

# Genre id of horror, the genre every film of the lake belongs to.
HORROR_GENRE_ID = 27

# Subgenre lookup used by the genre dimension: the film API's genre ids with the
# Portuguese names the dashboard shows, ascending by id.  Horror (27) is absent.
GENRE_LOOKUP = [
    (12, "Aventura"),
    (14, "Fantasia"),
    (16, "Animação"),
    (18, "Drama"),
    (28, "Ação"),
    (35, "Comédia"),
    (36, "História"),
    (37, "Faroeste"),
    (53, "Thriller"),
    (80, "Crime"),
    (99, "Documentário"),
    (878, "Ficção científica"),
    (9648, "Mistério"),
    (10402, "Música"),
    (10749, "Romance"),
    (10751, "Família"),
    (10752, "Guerra"),
    (10770, "Cinema TV"),
]

# Renames applied to genre names in the reporting view only.
VIEW_GENRE_RENAMES = {"Thriller": "Suspense"}

DIM_GENRE_SCHEMA = T.StructType(
    [T.StructField("genre_id", T.IntegerType()), T.StructField("genre", T.StringType())]
)
