"""The daily run is restartable and date-scoped; estimates stay within their stated error."""

from pyspark.sql import functions as F

from lakemart.plans import checks, daily, reports
from lakemart.plans.queries import catalog_records, credit_lines, report_view
from lakemart.sources.landing import read_landed_credits
from lakemart.sources.snapshots import SnapshotTable
from tests.compare import spark_rows
from tests.conftest import data_dir


# a load date on which credits and film records share titles, so that its report has rows
LOAD_DATE = "2024-01-01"


def test_daily_run_is_repeatable_and_scoped_to_its_date(spark, scratch):
    lines, records = credit_lines(spark, data_dir("sf0.01")), catalog_records(spark, data_dir("sf0.01"))
    day = LOAD_DATE
    other = "2024-01-02"
    daily.daily_run(spark, lines, records, scratch, other)
    before_other = sorted(str(r) for r in read_landed_credits(spark, f"{scratch}/raw/credits").filter(
        (F.col("month") == 1) & (F.col("day") == 2)).collect())
    first = spark_rows(daily.daily_run(spark, lines, records, scratch, day))
    # A stopped run: an attempt folder with tables but no commit marker.
    attempts = SnapshotTable(spark, f"{scratch}/runs/load_date={day}")
    stopped = f"{attempts.folder(attempts.latest_version() + 1)}/run=stopped/trusted/credits"
    spark.range(3).write.parquet(stopped)
    second = spark_rows(daily.daily_run(spark, lines, records, scratch, day))
    assert first == second and len(first) == 2
    assert spark.read.parquet(stopped).count() == 3
    committed = daily.committed_run(spark, scratch, day)
    assert committed is not None and "run=stopped" not in committed
    assert spark.read.parquet(f"{committed}/trusted/credits").count() == \
        spark.read.parquet(f"{committed}/trusted/credits").select("artist_name").distinct().count()
    after_other = sorted(str(r) for r in read_landed_credits(spark, f"{scratch}/raw/credits").filter(
        (F.col("month") == 1) & (F.col("day") == 2)).collect())
    assert before_other == after_other
    landed = read_landed_credits(spark, f"{scratch}/raw/credits")
    y, m, d = (int(x) for x in day.split("-"))
    assert landed.filter((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d)).count() == \
        lines.filter(F.col("load_date") == F.lit(day).cast("date")).count()
    # Same answer as the report over tables holding only that date's rows.
    only_day = reports.subgenre_report(
        report_view_of(spark, lines.filter(F.col("load_date") == F.lit(day).cast("date")),
                       records.filter(F.col("load_date") == F.lit(day).cast("date")))
    )
    assert spark_rows(only_day) == first


def report_view_of(spark, lines, records):
    from lakemart.plans import refined, trusted
    wide = refined.refined_wide(trusted.trusted_credits(lines), trusted.trusted_catalog(records))
    return refined.view_from_wide(wide, refined.dim_genre(spark))


def test_approximate_film_counts_within_five_percent(spark):
    view = report_view(spark, data_dir("sf0.01"))
    exact = {r.genre: r.films for r in reports.subgenre_report(view).collect()}
    estimate = {r.genre: r.films_estimate for r in reports.approx_films_by_subgenre(view).collect()}
    assert estimate.keys() == exact.keys()
    for genre, films in exact.items():
        assert abs(estimate[genre] - films) <= 0.05 * films


def test_approximate_quartiles_within_five_percent_and_observed(spark):
    view = report_view(spark, data_dir("sf0.01"))
    rows = view.filter("rating IS NOT NULL").select("decade", "rating").collect()
    by_decade = {}
    for r in rows:
        by_decade.setdefault(r.decade, []).append(r.rating)
    got = {r.decade: (r.q25, r.q50, r.q75) for r in reports.approx_rating_quantiles(view).collect()}
    assert got.keys() == by_decade.keys()
    for decade, values in by_decade.items():
        values.sort()
        for q, estimate in zip((0.25, 0.5, 0.75), got[decade]):
            exact = next(v for i, v in enumerate(values, 1) if i >= q * len(values))
            assert estimate in values
            assert abs(estimate - exact) <= 0.05 * abs(exact)


def test_hot_titles_match_exact_shares(spark):
    lines = credit_lines(spark, data_dir("sf0.01"))
    total = lines.count()
    exact = {r.original_title: r["count"] for r in lines.groupBy("original_title").count().collect() if r.original_title}
    got = {r.original_title: r.rows_estimate for r in checks.hot_titles(lines).collect()}
    must = {t for t, n in exact.items() if n >= 0.01 * total}
    assert got == {t: exact[t] for t in must}
