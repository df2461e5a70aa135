"""Raw to trusted: cleaned, typed, one row per artist and one row per film.

Step order is part of the meaning.  The incomplete-row drop runs before the
projection, so a NULL in a column that is later discarded still removes the
row.  Deduplication runs before the title join, so an artist whose surviving
credit has no catalog film drops out even if another of their credits would
have matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.functions import (
    NULL_MARKER,
    has_ascii_letter,
    is_bad_number,
    nulls_last_key,
    parse_decimal,
    parse_integer,
    recode_sex,
    without_marker,
)
from lakemart.operators.dedup import keep_first
from lakemart.schemas import CREDIT_RAW_COLUMNS

MOVIES = "Movies"

# Raw credit columns whose text order picks an artist's surviving credit.
CREDIT_SURVIVOR_ORDER = ["original_title", "release_year", "rating", "artist_sex", "birth_year", "death_year"]

# Columns that pick a film's surviving catalog record, in order.
CATALOG_SURVIVOR_ORDER = ["original_title", "vote_count", "popularity", "genre_ids"]

INTEGER_COLUMNS = ["release_year", "birth_year", "death_year"]
DECIMAL_COLUMNS = ["rating"]


def movie_credits(credit_lines: DataFrame, category: str = MOVIES) -> DataFrame:
    """Credit lines of one landed category (the filter reaches the Parquet scan)."""
    return credit_lines.filter(F.col("category") == F.lit(category))


def without_null_marker(df: DataFrame, marker: str = NULL_MARKER) -> DataFrame:
    """Every string cell that is exactly ``marker`` becomes NULL."""
    return df.select(
        *[
            without_marker(c.name, marker).alias(c.name) if isinstance(c.dataType, T.StringType) else F.col(c.name)
            for c in df.schema.fields
        ]
    )


def complete_credits(credits: DataFrame, marker: str = NULL_MARKER) -> DataFrame:
    """Null marker to NULL, then drop every row with a NULL in any column."""
    return without_null_marker(credits, marker).dropna(how="any")


def surviving_credits(complete: DataFrame) -> DataFrame:
    """One raw credit per exact artist name: the first in ascending binary order of the raw text."""
    return keep_first(complete, ["artist_name"], [F.col(c).asc_nulls_last() for c in CREDIT_SURVIVOR_ORDER])


def typed_credits(survivors: DataFrame) -> DataFrame:
    """Seven renamed, recoded and typed columns of trusted credits."""
    return survivors.select(
        F.col("original_title"),
        parse_integer("release_year").alias("release_year"),
        parse_decimal("rating").alias("rating"),
        recode_sex("artist_sex").alias("sex"),
        F.col("artist_name"),
        parse_integer("birth_year").alias("birth_year"),
        parse_integer("death_year").alias("death_year"),
    )


def trusted_credits(credit_lines: DataFrame, category: str = MOVIES) -> DataFrame:
    """Raw credit lines to trusted credits, one row per artist name."""
    return typed_credits(surviving_credits(complete_credits(movie_credits(credit_lines, category))))


def titled_catalog(records: DataFrame) -> DataFrame:
    """Records whose original title holds an ASCII letter; NULL titles fail."""
    return records.filter(has_ascii_letter("original_title"))


TRUSTED_CATALOG_COLUMNS = ["film_name", "original_title", "genre_ids", "vote_count", "popularity"]


def catalog_survivor_order(records: DataFrame, whole_record: bool = False) -> list:
    """Survivor order of catalog records; ``whole_record`` adds the remaining columns as tie-breakers.

    The trusted catalog only keeps the ordering columns, so ties among them are
    interchangeable there and the scan can skip every other column.  Naming
    which record was dropped needs the whole record to break ties.
    """
    types = {f.name: f.dataType for f in records.schema.fields}
    names = list(CATALOG_SURVIVOR_ORDER)
    if whole_record:
        names += [c for c in records.columns if c not in CATALOG_SURVIVOR_ORDER + ["film_name"]]
    return [nulls_last_key(c, types[c]).asc() for c in names]


def surviving_records(titled: DataFrame, whole_record: bool = False) -> DataFrame:
    """One record per film name (NULL names form one group), the first in survivor order."""
    return keep_first(titled, ["film_name"], catalog_survivor_order(titled, whole_record))


def trusted_catalog(records: DataFrame) -> DataFrame:
    """Raw film records to trusted catalog, one row per film name (reads five columns only)."""
    return surviving_records(titled_catalog(records.select(*TRUSTED_CATALOG_COLUMNS)))


def quarantine_credits(credit_lines: DataFrame, category: str = MOVIES, marker: str = NULL_MARKER) -> DataFrame:
    """Movie credit rows the trusted credits job drops or cannot type, with the reason.

    'missing': some column is NULL or the null marker (the row is dropped).
    'bad_number': a year is not a plain integer or the rating not a plain
    decimal (the row is kept with NULL there).
    """
    rows = movie_credits(credit_lines, category)
    missing = None
    for c in rows.schema.fields:
        cell = F.col(c.name).isNull()
        if isinstance(c.dataType, T.StringType):
            cell = cell | (F.col(c.name) == F.lit(marker))
        missing = cell if missing is None else (missing | cell)
    bad = None
    for c in INTEGER_COLUMNS + DECIMAL_COLUMNS:
        cell = is_bad_number(c, decimal=c in DECIMAL_COLUMNS, marker=marker)
        bad = cell if bad is None else (bad | cell)
    reason = F.when(missing, F.lit("missing")).when(bad, F.lit("bad_number"))
    return (
        rows.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*CREDIT_RAW_COLUMNS, "load_date", "reason")
    )


def quarantine_catalog(records: DataFrame) -> DataFrame:
    """Film records the trusted catalog job drops, with the reason.

    'no_letter': the original title is NULL or has no ASCII letter.
    'duplicate_name': another record of the same film name survives.  The
    losers are the titled records minus one copy of each survivor (a multiset
    difference), which needs no per-name sort, so a very common name is no
    hot spot.
    """
    no_letter = records.filter(~F.coalesce(has_ascii_letter("original_title"), F.lit(False)))
    titled = titled_catalog(records)
    losers = titled.exceptAll(surviving_records(titled, whole_record=True))
    columns = ["film_ref", "film_name", "original_title", "load_date", "fetched_at"]
    return no_letter.select(*columns, F.lit("no_letter").alias("reason")).unionByName(
        losers.select(*columns, F.lit("duplicate_name").alias("reason"))
    )
