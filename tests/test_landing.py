"""Landing: exact CSV round trips, per-date replacement, and parsing of captured responses."""

import datetime
import json

from pyspark.sql import functions as F

from lakemart.schemas import CREDIT_RAW_COLUMNS
from lakemart.sources import landing

SCHEMA = ", ".join(f"{c} string" for c in CREDIT_RAW_COLUMNS) + ", category string, load_date date, landed_at timestamp_ntz"


def _row(code, title, day, category="Movies", **extra):
    raw = {c: f"{c}-{code}" for c in CREDIT_RAW_COLUMNS}
    raw.update(title_code=code, original_title=title, **extra)
    return tuple(raw[c] for c in CREDIT_RAW_COLUMNS) + (category, day, datetime.datetime(2024, 1, 1))


def test_csv_landing_reads_back_every_value_exactly(spark, scratch):
    d1, d2 = datetime.date(2024, 1, 5), datetime.date(2024, 11, 30)
    # Made-up awkward values: separators, quotes, line breaks, spaces, the null marker, NULL.
    rows = [
        _row("tt1", 'He said "Run" | now', d1),
        _row("tt2", "  padded title  ", d1, character_name="line one\nline two"),
        _row("tt3", "\\N", d2, death_year="\\N"),
        _row("tt4", None, d2, category="Series"),
        _row("tt4", None, d2, category="Series"),
        _row("tt5", "", d2, rating=" 7,5 "),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    landing.land_credit_files(df, scratch)
    back = landing.read_landed_credits(spark, scratch)
    expected = sorted(
        [tuple(r[c] for c in CREDIT_RAW_COLUMNS) + (r.category, r.load_date.year, r.load_date.month, r.load_date.day)
         for r in df.collect()],
        key=str,
    )
    got = sorted((tuple(r) for r in back.collect()), key=str)
    assert got == expected


def test_reloading_one_date_replaces_only_that_date(spark, scratch):
    d1, d2 = datetime.date(2024, 1, 5), datetime.date(2024, 11, 30)
    first = spark.createDataFrame([_row("a", "A", d1), _row("b", "B", d2), _row("c", "C", d2, category="Series")], SCHEMA)
    landing.land_credit_files(first, scratch)
    again = spark.createDataFrame([_row("b2", "B2", d2)], SCHEMA)
    landing.land_credit_files(again, scratch)
    landing.land_credit_files(again, scratch)
    got = sorted((r.title_code, r.category, r.day) for r in landing.read_landed_credits(spark, scratch).collect())
    assert got == [("a", "Movies", 5), ("b2", "Movies", 30), ("c", "Series", 30)]
    one_day = landing.landed_credits_for(spark, scratch, "2024-11-30", "Movies")
    assert [r.title_code for r in one_day.collect()] == ["b2"]


def _pages(spark):
    good = {"page": 1, "results": [
        {"id": 1, "title": "Um", "original_title": "One", "genre_ids": [27, None, 27], "vote_count": 3,
         "popularity": 1.5, "vote_average": 6.1, "release_date": "", "original_language": "pt", "overview": "x"},
        {"id": 2, "title": "Dois", "original_title": "Two", "genre_ids": [18]},
        {"id": 3, "original_title": "Three", "genre_ids": [27]},
    ], "total_pages": 1, "total_results": 3}
    # Made-up captured responses: valid, cut off, rate-limited, HTML error, empty results, retried copy.
    rows = [
        (1, 10, 1, datetime.datetime(2024, 2, 1, 8), 200, json.dumps(good)),
        (2, 10, 2, datetime.datetime(2024, 2, 1, 8), 200, json.dumps(good)[:50]),
        (3, 11, 1, datetime.datetime(2024, 2, 2, 8), 429, '{"status_code": 25, "success": false}'),
        (4, 12, 1, datetime.datetime(2024, 2, 2, 9), 500, "<html>error</html>"),
        (5, 13, 1, datetime.datetime(2024, 2, 3, 9), 200, '{"page": 1, "results": []}'),
        (6, 10, 1, datetime.datetime(2024, 2, 1, 8, 0, 30), 200, json.dumps(good)),
        (7, 14, 1, datetime.datetime(2024, 2, 3, 9), 200, '{"page": 1}'),
    ]
    return spark.createDataFrame(rows, "response_id long, seed_ref long, page int, fetched_at timestamp_ntz, "
                                       "status_code int, body string")


def test_response_landing_keeps_horror_records_and_sets_aside_failures(spark, scratch):
    pages = _pages(spark)
    landing.land_catalog_responses(pages, f"{scratch}/records", f"{scratch}/rejects")
    records = landing.read_landed_records(spark, f"{scratch}/records")
    got = sorted((r.film_ref, r.film_name, tuple(r.genre_ids), r.seed_ref, r.day) for r in records.collect())
    assert got == [(1, "Um", (27, None, 27), 10, 1), (1, "Um", (27, None, 27), 10, 1),
                   (3, None, (27,), 10, 1), (3, None, (27,), 10, 1)]
    rejects = {r.response_id: r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejects == {2: "bad_body", 3: "http_error", 4: "http_error", 7: "bad_body"}


def test_genre_pairs_keep_exact_names(spark):
    bodies = [
        (1, datetime.datetime(2024, 1, 1), "en-US", '{"genres": [{"id": 53, "name": "Thriller"}, {"id": 27, "name": "Horror"}]}'),
        (2, datetime.datetime(2024, 1, 1), "pt-BR", '{"genres": [{"id": 53, "name": "THRILLER"}, {"id": 27, "name": "Horror"}]}'),
        (3, datetime.datetime(2024, 1, 1), "en-US", '{"genres": [{"id": 53, "na'),
    ]
    df = spark.createDataFrame(bodies, "response_id long, fetched_at timestamp_ntz, language string, body string")
    got = sorted(tuple(r) for r in landing.genre_pairs(df).collect())
    assert got == [(27, "Horror"), (53, "THRILLER"), (53, "Thriller")]


def test_latest_date_filter_prunes_partitions(spark, scratch):
    rows = [_row(f"t{i}", "T", datetime.date(2024, 1, 1 + i)) for i in range(5)]
    landing.land_credit_files(spark.createDataFrame(rows, SCHEMA), scratch)
    plan = landing.landed_credits_for(spark, scratch, "2024-01-03")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan


def test_registering_plain_and_partitioned_folders_returns_all_rows(spark, scratch):
    from lakemart.sources.catalog import register_tables

    df = spark.range(12).selectExpr("id", "id % 3 AS part")
    df.write.parquet(f"{scratch}/plain")
    df.write.partitionBy("part").parquet(f"{scratch}/parted")
    paths = {"plain_table": f"{scratch}/plain", "parted_table": f"{scratch}/parted"}
    first = {r.table_name: r.row_count for r in register_tables(spark, paths).collect()}
    again = {r.table_name: r.row_count for r in register_tables(spark, paths).collect()}
    assert first == again == {"plain_table": 12, "parted_table": 12}


def test_registering_never_drops_a_managed_table(spark, scratch):
    import pytest

    from lakemart.sources.catalog import register_table

    spark.range(3).write.mode("overwrite").saveAsTable("managed_numbers")
    try:
        with pytest.raises(ValueError):
            register_table(spark, "managed_numbers", scratch)
        assert spark.table("managed_numbers").count() == 3
    finally:
        spark.sql("DROP TABLE IF EXISTS managed_numbers")


def test_only_whole_valid_json_bodies_count(spark):
    # Deliberately damaged bodies, made up for the test.
    good = '{"page": 1, "results": [{"id": 7, "genre_ids": [27]}], "genres": [{"id": 1, "name": "A"}]}'
    bodies = [good, good + "<html>", good.replace('"', "'"), good[:-9], good + "," + good, "", None]
    pages = spark.createDataFrame([(i, 1, 1, 200, b) for i, b in enumerate(bodies)],
                                  "response_id long, seed_ref long, page int, status_code int, body string").withColumn(
        "fetched_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    assert [r.response_id for r in landing.response_records(pages).collect()] == [0]
    assert {r.response_id for r in landing.page_fetch_errors(pages).collect()} == {1, 2, 3, 4, 5, 6}
    assert landing.genre_pairs(pages.filter("response_id > 0")).count() == 0
    assert [tuple(r) for r in landing.genre_pairs(pages).collect()] == [(1, "A")]
