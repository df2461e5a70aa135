"""Publishing behind business rules, crawl planning, film links and strict JSON, on small made-up rows."""

import datetime
import json
from collections import Counter

import pytest

from lakemart.plans import artists, crawl, dashboard, matching, publish, reports
from lakemart.schemas import CREDIT_RAW_COLUMNS
from lakemart.sources import landing
from lakemart.sources.snapshots import SnapshotTable
from tests.compare import spark_rows

DAY, TIME = datetime.date(2024, 3, 1), datetime.datetime(2024, 3, 1, 12)
CREDITS = ", ".join(f"{c} string" for c in CREDIT_RAW_COLUMNS) + ", category string, load_date date, landed_at timestamp_ntz"
RECORDS = ("film_ref long, film_name string, original_title string, genre_ids array<int>, vote_count int, popularity double, "
           "vote_average double, release_date string, original_language string, overview string, source_ref long, load_date date, fetched_at timestamp_ntz")
PAGES = "response_id long, seed_ref long, page int, fetched_at timestamp_ntz, status_code int, body string"


def _credit(code, title, artist, category="Movies", **values):
    raw = dict.fromkeys(CREDIT_RAW_COLUMNS, "x") | {
        "title_code": code, "original_title": title, "artist_name": artist, "release_year": "1980", "rating": "7.5",
        "artist_sex": "actor", "birth_year": "1900", "death_year": "1990"} | values
    return (*[raw[c] for c in CREDIT_RAW_COLUMNS], category, DAY, TIME)


def _record(ref, title, genres=(27, 18), date="1980-05-01", source=1):
    return ref, f"{title} {ref}", title, list(genres), 10, 5.0, 6.0, date, "en", "", source, DAY, TIME


def _published(table):
    star = publish.published_star(table)
    return None if star is None else {name: spark_rows(rows) for name, rows in star.tables().items()}


def test_a_broken_rule_leaves_the_published_star_as_it_was(spark, scratch):
    table = SnapshotTable(spark, scratch)
    records = spark.createDataFrame([_record(1, "Fog"), _record(2, "Crypt")], RECORDS)
    alive = spark.createDataFrame([_credit("a", "Fog", "Ann", death_year="n/a")], CREDITS)
    good = spark.createDataFrame([_credit("a", "Fog", "Ann"), _credit("b", "Crypt", "Bob")], CREDITS)

    found = spark_rows(publish.publish_star(table, alive, records))
    assert found == Counter([("horror", 1, 0), ("deceased", 1, 1), ("one_film", 1, 0), ("keys", 1, 0)])
    assert _published(table) is None

    assert {r["violations"] for r in publish.publish_star(table, good, records).collect()} == {0}
    first = _published(table)
    assert sum(first["fact"].values()) == 2

    shared = spark.createDataFrame([_record(1, "Fog"), _record(3, "Fog", genres=[18, 999])], RECORDS)
    found = {r["rule"]: (r["checked"], r["violations"]) for r in publish.publish_star(table, good, shared).collect()}
    assert found == {"horror": (2, 1), "deceased": (1, 0), "one_film": (1, 1), "keys": (3, 1)}
    assert _published(table) == first

    publish.publish_star(table, good.filter("title_code = 'b'"), records)
    assert sum(_published(table)["fact"].values()) == 1


@pytest.mark.parametrize("body", [
    '{"results": [{"id": 1}]}]', '{"results": [{"id": 1}]}] <html>', '{"results": [{"id": 1}]} tail', '{"results": []}, {"results": []}',
    '{"results": [{"id": 1}]}, 5] more', "{'results': [{'id': 1}]}", '{"results": [{"id": 1}', '{"results": 5}', "", "<html></html>"])
def test_only_whole_json_bodies_yield_records(spark, body):
    pages = spark.createDataFrame([(1, 7, 1, TIME, 200, body), (2, 7, 2, TIME, 200, ' {"results": [{"id": 2}]}\n')], PAGES)
    assert [r["film_ref"] for r in landing.response_records(pages).collect()] == [2]
    assert [(r["response_id"], r["reason"]) for r in landing.page_fetch_errors(pages).collect()] == [(1, "bad_body")]
    genres = pages.filter("response_id = 1").replace("results", "genres")
    assert landing.genre_pairs(genres).isEmpty()


def test_crawl_requests_match_brute_force(spark):
    def body(total, *films):
        return json.dumps({"results": [{"id": i, "genre_ids": [g]} for i, g in films], "total_pages": total})

    responses = [
        (1, 1, 200, body(4, (50, 27), (51, 18))), (1, 1, 500, "{}"), (1, 2, 500, "{}"), (1, 2, 500, "{}"), (1, 6, 429, ""),
        (2, 2, 200, body(3)), (2, 2, 200, body(2)), (3, 1, 200, "{cut"), (4, 1, 200, body(None, (1, 27))), (5, 1, 200, body(0)), (6, 1, 500, body(9))]
    pages = spark.createDataFrame([(i, seed, page, TIME, status, text) for i, (seed, page, status, text) in enumerate(responses)], PAGES)
    records = spark.createDataFrame([_record(60, "New"), _record(60, "New"), _record(61, "Plain", genres=[18]), _record(9, "Known", source=9)], RECORDS)

    good = {(s, p) for s, p, status, text in responses if status == 200 and text != "{cut"}
    asked = {(s, p) for s, p, _, _ in responses}
    totals = {1: 4, 2: 3}
    expected = {(s, p, "retry") for s, p in asked - good}
    expected |= {(s, p, "missing") for s, n in totals.items() for p in range(1, n + 1) if (s, p) not in asked}
    expected |= {(50, 1, "new"), (60, 1, "new")}
    assert spark_rows(crawl.next_crawl_requests(records, pages)) == Counter(expected)


def test_remakes_of_one_title_stay_apart(spark):
    credits = spark.createDataFrame([
        _credit("old", "Fog", "A"), _credit("old", "Fog", "B", death_year=None), _credit("new", "Fog", "A", release_year=" 2005 "),
        _credit("twin", "Crypt", "C"), _credit("twin2", "Crypt", "C"), _credit("bad", "Fog", "D", release_year="1980.0"),
        _credit("show", "Fog", "A", category="Series"), _credit("\\N", "Fog", "A"), _credit("none", "\\N", "A")], CREDITS)
    records = spark.createDataFrame([
        _record(1, "Fog"), _record(1, "Fog", source=2), _record(2, "Fog", date="2005-01-31"), _record(3, "Crypt"),
        _record(4, "Fog", date="1980-02-31"), _record(5, "Fog", date=""), _record(6, "\\N")], RECORDS)
    assert spark_rows(matching.film_crosswalk(credits, records)) == Counter(
        [("old", 1, True), ("new", 2, True), ("twin", 3, False), ("twin2", 3, False)])


def test_artist_careers_count_titles_once(spark):
    credits = spark.createDataFrame([
        _credit("a", "T", "Ann"), _credit("a", "T", "Ann", character_name="other"), _credit("b", "U", "Ann", release_year="1995"),
        _credit("b", "U", "Ann", category="Series", release_year="n/a"), _credit("c", "V", "Ann", birth_year="c. 1900", death_year="\\N"),
        _credit("d", "V", "\\N"), _credit(None, "V", "Ann")], CREDITS)
    assert spark_rows(artists.artist_careers(credits)) == Counter(
        [("Ann", 1900, 2, 1, 1980, 1995, 1), ("Ann", None, 1, 0, 1980, 1980, 0)])


def test_an_empty_view_gives_empty_charts(spark, scratch):
    view = spark.createDataFrame([], "film string, genre string, decade int, rating double, popularity double, artist string, sex string, age_at_death int")
    assert dashboard.write_charts(spark, view, f"{scratch}/charts").isEmpty()


def test_the_last_possible_year_has_a_change(spark):
    rows = spark.createDataFrame([(2147483647, "A"), (2147483646, "B"), (2147483646, "C")], "release_year int, film_name string")
    found = reports.releases_by_year_change(rows)
    assert found.schema["release_year"].dataType.simpleString() == "int"
    assert spark_rows(found) == Counter([(2147483647, 1, 2, -1), (2147483646, 2, 0, 2)])
