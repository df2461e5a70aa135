"""The whole lake on a hand-made edge case set, landed as real CSV and JSON files.

All rows are made up for the test.  They cover: an artist credited twice, an
artist without a death year, a NULL in a column that is not kept, the null
marker, a stray credit type, remakes sharing a title, a film name used by two
titles, all-digit, non-Latin and NULL titles, horror-only, empty and NULL
genre lists, an unknown genre id, a NULL genre element, a bad year and a
repeated genre element, a film without a name, and a repeated input row.
"""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from lakemart.plans import lake, reports
from lakemart.schemas import CATALOG_RECORD_SCHEMA, CREDIT_RAW_COLUMNS
from lakemart.sources.files import count_rows, read_json_lines, read_parquet
from lakemart.sources.landing import read_landed_credits

NA = "\\N"
# (original_title, release_year, rating, artist_sex, artist_name, birth_year, death_year, profession)
CREDITS = [
    ("Night Fog", "1987", "7.5", "actor", "Artist A", "1920", "1999", "x"),
    ("Zero Hour", "1991", "6.0", "actor", "Artist A", "1920", "1999", "x"),
    ("Night Fog", "1987", "7.5", "actress", "Artist B", "1930", "2010", "x"),
    ("Night Fog", "1987", "7.5", "actor", "Artist C", "1960", NA, "x"),
    ("Night Fog", "1987", "7.5", "actor", "Artist D", "1925", "2001", NA),
    ("The Well", "1959", "6.5", "self", "Artist E", "1900", "1970", "x"),
    ("1313", "2007", "6.8", "actor", "Artist F", "1940", "2015", "x"),
    ("Pure Dread", "1975", "5.0", "actress", "Artist G", "1935", "2005", "x"),
    ("Odd Year", "n/a", "4.0", "actor", "Artist H", "1910", "1980", "x"),
    ("A Comedy", "1950", "8.0", "actor", "Artist I", "1905", "1985", "x"),
    ("Night Fog", "1987", "7.5", "actor", "Artist I", "1905", "1985", "x"),
    ("No Name", "1964", "5.5", "actress", "Artist J", "1915", "1990", "x"),
    ("Empty List", "1970", "3.0", "actor", "Artist K", "1911", "1971", "x"),
    ("Null List", "1971", "3.5", "actor", "Artist L", "1912", "1982", "x"),
    ("Null List", "1971", "3.5", "actor", "Artist L", "1912", "1982", "x"),
]

RECORDS = [
    ("Névoa", "Night Fog", [27, 53, 9648], 900, 40.5),
    ("Névoa", "Zero Hour", [27, 18], 10, 1.0),
    ("O Poço", "The Well", [27, 18], 300, 55.25),
    ("O Poço II", "The Well", [27, 999, None], 80, 9.0),
    ("Quarto", "1313", [27, 53], 70, 8.0),
    ("Sombra", "映画", [27, 14], 60, 7.0),
    ("Sem Título", None, [27, 14], 50, 6.0),
    ("Pavor", "Pure Dread", [27], 40, 5.0),
    ("Ano Ímpar", "Odd Year", [35, 35], 30, 4.0),
    (None, "No Name", [27, 80], 20, 3.0),
    ("Vazio", "Empty List", [], 5, 2.0),
    ("Nulo", "Null List", None, 1, 0.5),
]

EXPECTED_VIEW = {
    ("Névoa", "Suspense", 1980, 7.5, 40.5, "Artist A", "M", 79),
    ("Névoa", "Mistério", 1980, 7.5, 40.5, "Artist A", "M", 79),
    ("Névoa", "Suspense", 1980, 7.5, 40.5, "Artist B", "F", 80),
    ("Névoa", "Mistério", 1980, 7.5, 40.5, "Artist B", "F", 80),
    ("O Poço", "Drama", 1950, 6.5, 55.25, "Artist E", "self", 70),
}


def _credit_lines(spark):
    rows = []
    for i, (title, year, rating, sex, name, birth, death, profession) in enumerate(CREDITS):
        raw = {c: "x" for c in CREDIT_RAW_COLUMNS}
        raw.update(title_code=f"tt{i:04d}", original_title=title, release_year=year, rating=rating,
                   artist_sex=sex, artist_name=name, birth_year=birth, death_year=death, profession=profession)
        rows.append(tuple(raw[c] for c in CREDIT_RAW_COLUMNS)
                    + ("Movies", datetime.date(2024, 3, 1), datetime.datetime(2024, 3, 1, 9, 0)))
    schema = ", ".join(f"{c} string" for c in CREDIT_RAW_COLUMNS) + ", category string, load_date date, landed_at timestamp_ntz"
    series = spark.createDataFrame([rows[0][:15] + ("Series", datetime.date(2024, 3, 1), datetime.datetime(2024, 3, 1))], schema)
    return spark.createDataFrame(rows, schema).unionByName(series)


def _records(spark):
    rows = [(1000 + i, name, title, genres, votes, pop, 6.0, "2000-01-01", "en", "made up", 1, datetime.date(2024, 3, 1),
             datetime.datetime(2024, 3, 1, 10, 0)) for i, (name, title, genres, votes, pop) in enumerate(RECORDS)]
    return spark.createDataFrame(rows, lake.LANDED_CATALOG_SCHEMA)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edge-lake"))
    return lake.build_lake(spark, _credit_lines(spark), _records(spark), root, land=True)


def test_stage_counts(built):
    counts = built.stages.counts(*[s for s in lake.STAGES if s != "subgenre_view"])
    assert counts["raw_credits"] == 15
    assert counts["complete_credits"] == 13  # Artist C (no death year) and Artist D (NULL elsewhere) drop
    assert counts["trusted_credits"] == 10  # one row per artist: A to L without C and D
    assert counts["raw_catalog"] == 12
    assert counts["titled_catalog"] == 9  # '1313', '映画' and NULL titles fail
    assert counts["trusted_catalog"] == 8  # 'Névoa' twice
    assert counts["wide"] == 9
    assert counts["fact"] == 9


def test_subgenre_view_rows(spark, built):
    view = built.define_view(spark)
    got = {tuple(r) for r in view.collect()}
    assert got == EXPECTED_VIEW
    assert view.count() == len(EXPECTED_VIEW)


def test_star_keys(spark, built):
    star = built.star
    fact = star.fact
    n = fact.count()
    assert sorted(r.fact_id for r in fact.collect()) == list(range(1, n + 1))
    for dim, key in [(star.dim_film, "film_id"), (star.dim_date, "date_id"), (star.dim_artist, "artist_id")]:
        ids = sorted(r[0] for r in dim.select(key).collect())
        assert ids == list(range(1, len(ids) + 1))
        dangling = fact.filter(F.col(key).isNotNull()).join(dim, key, "left_anti").count()
        assert dangling == 0
    assert fact.filter(F.col("date_id").isNull()).count() == 2  # Artist H, bad year, repeated genre 35
    assert fact.filter(F.col("film_id").isNull()).count() == 1  # the nameless film
    assert fact.filter(F.col("genre_id") == 27).count() == 0
    assert fact.filter(F.col("genre_id") == 999).count() == 1
    assert star.dim_genre.count() == 18


def test_landed_credits_read_back_as_strings(spark, built):
    landed = read_landed_credits(spark, built.paths["raw_credits"])
    assert landed.count() == 16
    assert landed.filter(F.col("death_year") == "\\N").count() == 1
    assert {(r.category, r.year, r.month, r.day) for r in landed.select("category", "year", "month", "day").distinct().collect()} == {
        ("Movies", 2024, 3, 1), ("Series", 2024, 3, 1)}


def test_rewriting_the_star_fails_unless_overwrite(spark, built):
    wide = read_parquet(spark, built.paths["wide"])
    with pytest.raises(Exception):
        lake.star_job(spark, wide, f"{built.root}/refined", mode="error")
    star = lake.star_job(spark, wide, f"{built.root}/refined", mode="overwrite")
    assert star.fact.count() == 9


def test_registered_tables_count_their_rows(spark, built):
    counts = {r.table_name: r.row_count for r in built.register(spark).collect()}
    assert counts == {"trusted_credits": 10, "trusted_catalog": 8, "dim_genre": 18, "dim_film": 5,
                      "dim_date": 4, "dim_artist": 5, "fact": 9}


def test_report_with_and_without_decades(spark, built):
    view = built.define_view(spark)
    everything = {r.genre: (r.films, r.avg_rating) for r in reports.subgenre_report(view).collect()}
    assert everything == {"Suspense": (1, 7.5), "Mistério": (1, 7.5), "Drama": (1, 6.5)}
    fifties = {r.genre for r in reports.subgenre_report(view, [1950]).collect()}
    assert fifties == {"Drama"}


def test_json_array_and_lines_read_the_same(spark, tmp_path):
    rows = [{"film_ref": 1, "film_name": "A", "original_title": "A", "genre_ids": [27, None]},
            {"film_ref": 2, "film_name": "B", "original_title": "B", "genre_ids": []}]
    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "a.json").write_text("\n".join(json.dumps(r) for r in rows))
    array = tmp_path / "array"
    array.mkdir()
    (array / "a.json").write_text(json.dumps(rows))
    from lakemart.sources.files import read_json_array
    a = {str(r) for r in read_json_lines(spark, str(lines), CATALOG_RECORD_SCHEMA).collect()}
    b = {str(r) for r in read_json_array(spark, str(array), CATALOG_RECORD_SCHEMA).collect()}
    assert a == b and len(a) == 2


def test_nested_folders_read_every_row_once(spark, tmp_path):
    df = spark.range(10).withColumnRenamed("id", "v")
    df.filter("v < 4").write.parquet(str(tmp_path / "t" / "a"))
    df.filter("v >= 4").write.parquet(str(tmp_path / "t" / "b" / "c"))
    got = sorted(r.v for r in read_parquet(spark, str(tmp_path / "t"), recursive=True).collect())
    assert got == list(range(10))
    assert count_rows(spark, os.path.join(tmp_path, "t", "a")) == 4
