"""Ready-to-run jobs over a folder of raw Parquet tables.

Each function takes a session and the folder holding the raw tables
(``credit_lines``, ``catalog_records``, ``catalog_pages``, ``genre_lists``)
and returns the job's result as a DataFrame.  Jobs that write (landing,
trusted and refined datasets) write to a fresh folder under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans import (
    artists,
    checks,
    crawl,
    daily,
    dashboard,
    incremental,
    lake,
    matching,
    publish,
    refined,
    reports,
    trusted,
)
from lakemart.plans.refined import Star
from lakemart.session import fresh_folder, run_together, table_path
from lakemart.sources import landing
from lakemart.sources.files import read_parquet, write_tables
from lakemart.sources.snapshots import SnapshotTable


# --------------------------------------------------------------- raw tables


def credit_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "credit_lines"))


def catalog_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "catalog_records"))


def catalog_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "catalog_pages"))


def genre_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "genre_lists"))


# ------------------------------------------------------- one-plan datasets


def trusted_credits_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trusted.trusted_credits(credit_lines(spark, sf_dir))


def trusted_catalog_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trusted.trusted_catalog(catalog_records(spark, sf_dir))


def wide_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refined.refined_wide(trusted_credits_plan(spark, sf_dir), trusted_catalog_plan(spark, sf_dir))


def report_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The reporting view's rows as one plan from the raw tables (no files written)."""
    return refined.view_from_wide(wide_plan(spark, sf_dir), refined.dim_genre(spark))


def star_plan(spark: SparkSession, sf_dir: str) -> Star:
    """The star schema computed from the raw tables, with the wide rows checkpointed once."""
    wide = wide_plan(spark, sf_dir).checkpoint(eager=True)
    films, dates, artists = run_together(
        lambda: refined.dim_film(wide), lambda: refined.dim_date(wide), lambda: refined.dim_artist(wide)
    )
    fact = refined.fact_rows(wide, films, artists, dates)
    return Star(refined.dim_genre(spark), films, dates, artists, fact)


def build_lake(spark: SparkSession, sf_dir: str, land: bool = False) -> lake.Lake:
    return lake.build_lake(spark, credit_lines(spark, sf_dir), catalog_records(spark, sf_dir),
                           fresh_folder(spark, "lake"), land=land, new_root=True)


# -------------------------------------------------------------- landing


def land_credit_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = fresh_folder(spark, "raw-credits")
    landing.land_credit_files(credit_lines(spark, sf_dir), root, new_root=True)
    return landing.read_landed_credits(spark, root)


def land_catalog_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = fresh_folder(spark, "raw-catalog")
    landing.land_catalog_responses(catalog_pages(spark, sf_dir), f"{root}/records", f"{root}/rejects", new_root=True)
    return landing.read_landed_records(spark, f"{root}/records")


def land_genre_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = fresh_folder(spark, "raw-genres")
    landing.land_genre_list(genre_lists(spark, sf_dir), path)
    return landing.read_landed_genres(spark, path)


def page_fetch_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return landing.page_fetch_errors(catalog_pages(spark, sf_dir))


# ---------------------------------------------------------- trusted jobs


def trusted_credits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the credit lines as CSV, run the trusted credits job, return the written dataset."""
    root = fresh_folder(spark, "trusted-credits")
    landing.land_credit_files(credit_lines(spark, sf_dir), f"{root}/raw", new_root=True)
    lake.trusted_credits_job(spark, landing.read_landed_credits(spark, f"{root}/raw"), f"{root}/trusted")
    return read_parquet(spark, f"{root}/trusted")


def trusted_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the film records as JSON Lines, run the trusted catalog job, return the written dataset."""
    root = fresh_folder(spark, "trusted-catalog")
    lake.land_catalog_records(catalog_records(spark, sf_dir), f"{root}/raw", new_root=True)
    lake.trusted_catalog_job(spark, lake.read_landed_catalog(spark, f"{root}/raw"), f"{root}/trusted")
    return read_parquet(spark, f"{root}/trusted")


def quarantine_credits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the trusted credits and, beside them, the credit rows that are dropped or cannot be typed; returns the latter."""
    root = fresh_folder(spark, "trusted")
    run_together(
        lambda: trusted_credits_plan(spark, sf_dir).write.parquet(f"{root}/credits"),
        lambda: trusted.quarantine_credits(credit_lines(spark, sf_dir)).write.parquet(f"{root}/credits_quarantine"))
    return read_parquet(spark, f"{root}/credits_quarantine")


def quarantine_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the trusted catalog and, beside it, the film records that are dropped; returns the latter."""
    root = fresh_folder(spark, "trusted")
    run_together(
        lambda: trusted_catalog_plan(spark, sf_dir).write.parquet(f"{root}/catalog"),
        lambda: trusted.quarantine_catalog(catalog_records(spark, sf_dir)).write.parquet(f"{root}/catalog_quarantine"))
    return read_parquet(spark, f"{root}/catalog_quarantine")


# ---------------------------------------------------------- refined jobs


def refined_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write both trusted datasets, then the wide rows read from them (credits from nested folders)."""
    root = fresh_folder(spark, "refined-wide")
    trusted_credits_plan(spark, sf_dir).write.parquet(f"{root}/trusted/credits/part=0")
    trusted_catalog_plan(spark, sf_dir).write.parquet(f"{root}/trusted/catalog")
    return lake.wide_job(spark, f"{root}/trusted/credits", f"{root}/trusted/catalog", f"{root}/wide")


def refined_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_lake(spark, sf_dir).star.fact


def dim_film(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refined.dim_film(wide_plan(spark, sf_dir)).select("film_id", "film_name", "original_title")


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refined.dim_date(wide_plan(spark, sf_dir)).select("date_id", "release_year", "decade_index")


def dim_artist(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refined.dim_artist(wide_plan(spark, sf_dir)).select(
        "artist_id", "artist_name", "sex", "birth_year", "death_year"
    )


def star_join_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refined.star_join_check(star_plan(spark, sf_dir))


def orphan_fact_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refined.orphan_fact_rows(star_plan(spark, sf_dir))


def star_publish_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the star and publish it only if all business rules hold; returns what each rule found."""
    published = SnapshotTable(spark, fresh_folder(spark, "published-star"))
    return publish.publish_star(published, credit_lines(spark, sf_dir), catalog_records(spark, sf_dir))


def register_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_lake(spark, sf_dir).register(spark)


def subgenre_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the lake, register its tables and define the view by name; returns the view."""
    return build_lake(spark, sf_dir).define_view(spark)


def subgenre_report(spark: SparkSession, sf_dir: str, decades: Sequence[int] | None = None) -> DataFrame:
    """Flagship: raw tables through trusted and refined jobs to the per-subgenre report."""
    view = build_lake(spark, sf_dir, land=True).define_view(spark)
    return reports.subgenre_report(view, decades)


def stage_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count of every stage, observed while the lake is built and the view is read."""
    built = build_lake(spark, sf_dir)
    view = built.stages.watch(built.define_view(spark), "subgenre_view")
    reports.subgenre_report(view).collect()
    counts = built.stages.counts()
    rows = [(stage, counts[stage]) for stage in lake.STAGES]
    return spark.createDataFrame(rows, "stage string, rows bigint")


# --------------------------------------------------------------- reports


def releases_by_decade(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.releases_by_decade(report_view(spark, sf_dir))


def scores_by_decade(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.scores_by_decade(report_view(spark, sf_dir))


def leading_decades(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.leading_decades(report_view(spark, sf_dir))


def top_films(spark: SparkSession, sf_dir: str, k: int = 5, decades: Sequence[int] | None = None) -> DataFrame:
    return reports.top_films(report_view(spark, sf_dir), k, decades)


def top_film_subgenres(spark: SparkSession, sf_dir: str, k: int = 5,
                       decades: Sequence[int] | None = None) -> DataFrame:
    return reports.top_film_subgenres(report_view(spark, sf_dir), k, decades)


def rating_vs_popularity(spark: SparkSession, sf_dir: str, k: int = 5,
                         decades: Sequence[int] | None = None) -> DataFrame:
    return reports.rating_vs_popularity(report_view(spark, sf_dir), k, decades)


def top_films_per_subgenre(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    return reports.top_films_per_subgenre(report_view(spark, sf_dir), k)


def top_films_per_decade(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    return reports.top_films_per_decade(report_view(spark, sf_dir), k)


def decade_subgenre_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.decade_subgenre_matrix(report_view(spark, sf_dir))


def subgenre_share_by_decade(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.subgenre_share_by_decade(report_view(spark, sf_dir))


def rating_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.rating_histogram(report_view(spark, sf_dir))


def age_at_death_by_subgenre(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.age_at_death_by_subgenre(report_view(spark, sf_dir))


def lifespan_by_decade(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.lifespan_by_decade(report_view(spark, sf_dir))


def sex_share_by_subgenre(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.sex_share_by_subgenre(report_view(spark, sf_dir))


def film_cast_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.film_cast_summary(report_view(spark, sf_dir))


def genres_per_film(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.genres_per_film(report_view(spark, sf_dir))


def popularity_rank_in_decade(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.popularity_rank_in_decade(report_view(spark, sf_dir))


def releases_by_year_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    wide = wide_plan(spark, sf_dir)
    shown = wide.filter(F.col("film_name").isNotNull() & F.col("release_year").isNotNull()).join(
        F.broadcast(refined.dim_genre(spark).select("genre_id")), "genre_id", "left_semi"
    )
    return reports.releases_by_year_change(shown)


def subgenre_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.subgenre_pairs(report_view(spark, sf_dir))


def artists_in_several_films(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.artists_in_several_films(report_view(spark, sf_dir))


def rating_popularity_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.rating_popularity_correlation(report_view(spark, sf_dir))


def popularity_rating_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.popularity_rating_fit(report_view(spark, sf_dir))


def approx_films_by_subgenre(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.approx_films_by_subgenre(report_view(spark, sf_dir))


def approx_rating_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.approx_rating_quantiles(report_view(spark, sf_dir))


# ----------------------------------------------------------- data checks


def unmatched_credit_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.unmatched_credit_titles(trusted_credits_plan(spark, sf_dir), trusted_catalog_plan(spark, sf_dir))


def unknown_genre_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.unknown_genre_ids(trusted_catalog_plan(spark, sf_dir), refined.dim_genre(spark))


def title_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.title_collisions(trusted_catalog_plan(spark, sf_dir))


def namesake_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    complete = trusted.complete_credits(trusted.movie_credits(credit_lines(spark, sf_dir)))
    return checks.namesake_artists(complete)


def normalized_title_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.normalized_title_matches(trusted_credits_plan(spark, sf_dir), trusted_catalog_plan(spark, sf_dir))


def bad_numeric_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.bad_numeric_values(credit_lines(spark, sf_dir))


def duplicate_landings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.duplicate_landings(credit_lines(spark, sf_dir))


def latest_credit_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the credit lines, then read only the newest landed folder of each category."""
    root = fresh_folder(spark, "raw-credits")
    landing.land_credit_files(credit_lines(spark, sf_dir), root, new_root=True)
    landing.register_landed_credits(spark, "landed_credit_lines", root)
    return landing.newest_landed_credits(spark, "landed_credit_lines")


def genre_lookup_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.genre_lookup_drift(landing.genre_pairs(genre_lists(spark, sf_dir)), refined.dim_genre(spark))


def approx_hot_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.hot_titles(credit_lines(spark, sf_dir))


# ------------------------------------------------------ similar-films graph


def similar_film_reach(spark: SparkSession, sf_dir: str, seeds: Sequence[int] = crawl.DEFAULT_SEEDS,
                       max_hops: int | None = None) -> DataFrame:
    return crawl.similar_film_reach(catalog_records(spark, sf_dir), seeds, max_hops)


def similar_film_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    return crawl.similar_film_components(catalog_records(spark, sf_dir))


def similar_crawl_frontier(spark: SparkSession, sf_dir: str) -> DataFrame:
    return crawl.similar_crawl_frontier(catalog_records(spark, sf_dir), catalog_pages(spark, sf_dir))


def next_crawl_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The similar-films pages to request in the next extraction run."""
    return crawl.next_crawl_requests(catalog_records(spark, sf_dir), catalog_pages(spark, sf_dir))


# ------------------------------------------------------------ incremental


def _by_quarter(df: DataFrame) -> DataFrame:
    """Batches of load dates: one per calendar quarter of ``load_date``."""
    return df.withColumn("load_batch", F.trunc("load_date", "quarter"))


def _deliveries(df: DataFrame) -> list[DataFrame]:
    """The rows of the earlier half of the load dates, and the others."""
    first, last = df.agg(F.min("load_date"), F.max("load_date")).first()
    if first is None:
        return [df]
    early = F.coalesce(F.col("load_date") <= first + (last - first) / 2, F.lit(False))
    return [df.filter(early), df.filter(~early)]


def catalog_current_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep a current catalog by film_ref: land film records twice, and upsert the new files each time."""
    root = fresh_folder(spark, "catalog-current")
    table = SnapshotTable(spark, f"{root}/current")
    for number, records in enumerate(_deliveries(catalog_records(spark, sf_dir))):
        lake.land_catalog_records(records, f"{root}/raw", new_root=not number)
        current = incremental.merge_landed_catalog(table, f"{root}/raw")
    return current


def credits_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the trusted credits by artist: land credit files twice, and merge the new files each time."""
    root = fresh_folder(spark, "credits-merge")
    table = SnapshotTable(spark, f"{root}/survivors")
    for number, lines in enumerate(_deliveries(credit_lines(spark, sf_dir))):
        landing.land_credit_files(lines, f"{root}/raw", new_root=not number)
        merged = incremental.merge_landed_credits(table, f"{root}/raw")
    return merged


def artist_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge load dates quarter by quarter into the artist state history; returns the versions."""
    states = fresh_folder(spark, "artist-states")
    return incremental.merge_artist_history(states, _by_quarter(credit_lines(spark, sf_dir)), folder_unit="month")


def star_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the star from the earlier half of the load dates, then bring it up to date with the others.

    Returns the refreshed facts.  Those that the later dates don't touch keep
    their ids, and so do all films, artists and years.
    """
    root = fresh_folder(spark, "star-refresh")
    credits, records = credit_lines(spark, sf_dir), catalog_records(spark, sf_dir)
    versions = {
        "credits_before": trusted.trusted_credits(_deliveries(credits)[0]),
        "catalog_before": trusted.trusted_catalog(_deliveries(records)[0]),
        "credits": trusted.trusted_credits(credits),
        "catalog": trusted.trusted_catalog(records),
    }
    run_together(*[lambda name=name, df=df: df.write.parquet(f"{root}/{name}") for name, df in versions.items()])
    written = {name: read_parquet(spark, f"{root}/{name}") for name in versions}
    refined.refined_wide(written["credits_before"], written["catalog_before"]).write.parquet(f"{root}/wide")
    issued = lake.star_job(spark, read_parquet(spark, f"{root}/wide"), f"{root}/issued")
    write_tables(incremental.refresh_changed_facts(issued, **written).tables(), f"{root}/refreshed")
    return read_parquet(spark, f"{root}/refreshed/fact")


# ------------------------------------------------------------- whole runs


def lake_to_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land credits and API responses, build the star and view, and write every chart's dataset."""
    root = fresh_folder(spark, "dashboard")
    built = dashboard.lake_from_responses(spark, credit_lines(spark, sf_dir), catalog_pages(spark, sf_dir), root)
    return dashboard.write_charts(spark, built.define_view(spark), f"{root}/charts")


def daily_run(spark: SparkSession, sf_dir: str, load_date: str | None = None,
              decades: Sequence[int] | None = None) -> DataFrame:
    """Land, clean, model and report one load date (the newest one unless given) into a new lake."""
    credits, records = credit_lines(spark, sf_dir), catalog_records(spark, sf_dir)
    load_date = load_date or daily.latest_load_date(credits)
    return daily.daily_run(spark, credits, records, fresh_folder(spark, "daily-lake"), load_date, decades)


# ------------------------------------------------------ matching and profiles


def title_fuzzy_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    return matching.title_fuzzy_match(trusted_credits_plan(spark, sf_dir), trusted_catalog_plan(spark, sf_dir))


def film_crosswalk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which title codes of the credits and film ids of the catalog are the same film."""
    return matching.film_crosswalk(credit_lines(spark, sf_dir), catalog_records(spark, sf_dir))


def artist_careers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movies, series, active years and posthumous releases of every artist in the raw credits."""
    return artists.artist_careers(credit_lines(spark, sf_dir))
