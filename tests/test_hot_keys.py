"""Jobs stay exact when one title or artist name carries a third of all rows."""

import datetime

from pyspark.sql import functions as F

from lakemart.plans import refined, reports, trusted
from lakemart.schemas import CATALOG_RECORD_SCHEMA, CREDIT_RAW_COLUMNS
from tests.compare import spark_rows

SCHEMA = ", ".join(f"{c} string" for c in CREDIT_RAW_COLUMNS) + ", category string, load_date date, landed_at timestamp_ntz"


def _credits(spark, n=900):
    """Made-up credits: a third share the title 'Hot Title', a third the artist name 'Common Name'."""
    rows = []
    for i in range(n):
        raw = {c: "x" for c in CREDIT_RAW_COLUMNS}
        title = "Hot Title" if i % 3 == 0 else f"Title {i % 40}"
        name = "Common Name" if i % 3 == 1 else f"Artist {i}"
        raw.update(original_title=title, release_year=str(1950 + i % 60), rating=f"{1 + i % 9}.{i % 10}",
                   artist_sex="actor" if i % 2 else "actress", artist_name=name,
                   birth_year=str(1900 + i % 50), death_year=str(1960 + i % 50))
        rows.append(tuple(raw[c] for c in CREDIT_RAW_COLUMNS)
                    + ("Movies", datetime.date(2024, 1, 1 + i % 28), datetime.datetime(2024, 2, 1)))
    return spark.createDataFrame(rows, SCHEMA)


def _records(spark):
    rows = [(i, f"Film {i}", "Hot Title" if i < 3 else f"Title {i % 40}", [27, [18, 53, 9648][i % 3]], i, float(i),
             6.0, "", "en", "", 1, datetime.date(2024, 1, 1), datetime.datetime(2024, 1, 1)) for i in range(60)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CATALOG_RECORD_SCHEMA.fields)
    return spark.createDataFrame(rows, schema + ", load_date date, fetched_at timestamp_ntz")


def test_hot_title_and_name_give_exact_results(spark):
    credits, records = _credits(spark), _records(spark)
    trusted_credits = trusted.trusted_credits(credits)
    rows = {r.artist_name: r for r in trusted_credits.collect()}
    common = [r for r in credits.collect() if r.artist_name == "Common Name"]
    best = min(common, key=lambda r: (r.original_title, r.release_year, r.rating, r.artist_sex, r.birth_year, r.death_year))
    assert rows["Common Name"].original_title == best.original_title
    assert rows["Common Name"].release_year == int(best.release_year)
    wide = refined.refined_wide(trusted_credits, trusted.trusted_catalog(records))
    hot_artists = trusted_credits.filter(F.col("original_title") == "Hot Title").count()
    assert wide.filter(F.col("original_title") == "Hot Title").count() == hot_artists * 3
    view = refined.view_from_wide(wide, refined.dim_genre(spark))
    small = refined.view_from_wide(
        refined.refined_wide(trusted_credits.coalesce(1), trusted.trusted_catalog(records).coalesce(1)),
        refined.dim_genre(spark),
    )
    assert spark_rows(reports.subgenre_report(view)) == spark_rows(reports.subgenre_report(small))


