"""Incremental jobs end the same whatever the batch order or size, and re-applying a batch changes nothing."""

import pytest
from pyspark.sql import functions as F

from lakemart.plans import incremental, lake, trusted
from lakemart.plans.queries import catalog_records, credit_lines
from lakemart.sources import landing
from lakemart.sources.snapshots import SnapshotTable
from tests.conftest import data_dir


def _rows(df):
    return sorted(str(r) for r in df.collect())


def test_catalog_upsert_ignores_order_and_repeats(spark, scratch):
    records = catalog_records(spark, data_dir("odd"))
    all_at_once = incremental.upsert_catalog(None, records)
    early, late = records.filter(F.month("load_date") <= 4), records.filter(F.month("load_date") > 4)
    for name, deliveries in {"f": [early, records], "b": [late, early, records]}.items():
        table = SnapshotTable(spark, f"{scratch}/{name}")
        for delivery in deliveries:
            stored = incremental.apply_catalog(table, delivery)
        assert _rows(stored) == _rows(all_at_once)
    assert all_at_once.count() == records.select("film_ref").distinct().count()


def test_credit_merge_takes_more_dates_and_late_rows(spark, scratch):
    lines = credit_lines(spark, data_dir("odd")).withColumn("late", F.xxhash64("artist_name", "landed_at") % 5 == 0).checkpoint()
    table = SnapshotTable(spark, f"{scratch}/m")
    on_time = lines.filter("NOT late OR late IS NULL").drop("late")
    january = incremental.merge_credit_lines(table, on_time.filter(F.month("load_date") == 1))
    assert _rows(january) == _rows(trusted.trusted_credits(on_time.filter(F.month("load_date") == 1)))
    # a second call with more dates, then rows that arrive late for dates already merged
    assert _rows(incremental.merge_credit_lines(table, on_time)) == _rows(trusted.trusted_credits(on_time))
    assert _rows(incremental.merge_credit_lines(table, lines.drop("late"))) == _rows(trusted.trusted_credits(lines.drop("late")))
    version = table.latest_version()
    incremental.merge_credit_lines(table, lines.drop("late"))
    assert table.latest_version() == version == 3


def test_merge_resumes_after_a_stop(spark, scratch):
    lines = credit_lines(spark, data_dir("sf0.001"))
    table = SnapshotTable(spark, f"{scratch}/r")
    incremental.merge_credit_lines(table, lines.filter(F.month("load_date") <= 3))
    # A stopped run: version 2's data written, its commit marker never written.
    lines.limit(3).write.parquet(table.new_folder(2)[0])
    assert table.latest_version() == 1
    assert _rows(incremental.merge_credit_lines(table, lines)) == _rows(trusted.trusted_credits(lines))


def test_unreadable_tables_are_not_taken_for_missing(spark, scratch):
    assert SnapshotTable(spark, f"{scratch}/none").read() is None
    spark.createDataFrame([("x",)], "v string").write.text(f"{scratch}/bad/_commits")
    with pytest.raises(Exception):
        SnapshotTable(spark, f"{scratch}/bad").latest_version()


def test_artist_versions_follow_state_changes(spark, scratch):
    import datetime

    rows = [
        ("Ann", "actress", "1900", "1950", datetime.date(2024, 1, 1)),
        ("Ann", "actress", "1900", "1950", datetime.date(2024, 1, 2)),
        ("Ann", "actress", "1900", "\\N", datetime.date(2024, 1, 3)),
        ("Ann", "self", "1900", None, datetime.date(2024, 1, 3)),
        ("Ann", "actress", "1900", "1950", datetime.date(2024, 1, 5)),
        ("Bob", "actor", "1910", "1990", datetime.date(2024, 1, 4)),
        (None, "actor", "1910", "1990", datetime.date(2024, 1, 4)),
    ]
    df = spark.createDataFrame(
        [(n, s, b, d, day, "Movies") for n, s, b, d, day in rows],
        "artist_name string, artist_sex string, birth_year string, death_year string, load_date date, category string",
    )
    versions = incremental.artist_versions(incremental.daily_artist_states(df))
    got = sorted((r.artist_name, str(r.valid_from), str(r.valid_to), r.artist_sex, r.death_year, r.is_current)
                 for r in versions.collect())
    assert got == [
        ("Ann", "2024-01-01", "2024-01-03", "actress", "1950", False),
        ("Ann", "2024-01-03", "2024-01-05", "actress", None, False),
        ("Ann", "2024-01-05", "None", "actress", "1950", True),
        ("Bob", "2024-01-04", "None", "actor", "1990", True),
    ]
    batched = df.withColumn("load_batch", F.dayofmonth("load_date") % 2)
    by_batches = incremental.merge_artist_history(f"{scratch}/h", batched)
    assert _rows(by_batches) == _rows(versions)
    # Delivering a day again, also with a changed row, keeps the least state of that day.
    again = incremental.merge_artist_history(f"{scratch}/h", batched.filter(F.col("load_batch") == 1))
    assert _rows(again) == _rows(versions)


def test_landed_merges_take_only_new_files(spark, scratch):
    lines = credit_lines(spark, data_dir("odd")).withColumn("late", F.xxhash64("artist_name", "landed_at") % 5 == 0).checkpoint()
    table, raw = SnapshotTable(spark, f"{scratch}/landed/t"), f"{scratch}/landed/raw files"
    early, january = F.month("load_date") <= 3, F.month("load_date") == 1
    on_time = lines.filter("NOT late OR late IS NULL")
    deliveries = [(on_time.filter(early), "/month="), (on_time.filter(~early), "/month="), (lines.filter(january), "/month=1/")]
    for number, (delivery, folder) in enumerate(deliveries, 1):
        landing.land_credit_files(delivery, raw)
        files = incremental.new_files(table, landing.read_landed_credits(spark, raw))
        assert files and all(folder in f for f in files)
        merged = incremental.merge_landed_credits(table, raw)
        assert _rows(merged) == _rows(trusted.trusted_credits(landing.read_landed_credits(spark, raw)))
        assert incremental.merge_landed_credits(table, raw).count() == merged.count() and table.latest_version() == number
    every = on_time.filter(~january).unionByName(lines.filter(january)).drop("late")
    assert _rows(merged) == _rows(trusted.trusted_credits(every))


def test_landed_catalog_upsert_keeps_whole_records(spark, scratch):
    records = catalog_records(spark, data_dir("odd")).withColumn("fetched_at", F.expr("fetched_at + INTERVAL '0.000123' SECOND"))
    table, raw = SnapshotTable(spark, f"{scratch}/films/t"), f"{scratch}/films/raw"
    for delivery in (records.filter(F.month("load_date") > 4), records.filter(F.month("load_date") <= 4)):
        lake.land_catalog_records(delivery, raw)
        stored = incremental.merge_landed_catalog(table, raw)
    assert _rows(stored) == _rows(incremental.upsert_catalog(None, records))
