"""The whole run from landed files to the datasets behind the dashboard's charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans import lake, reports
from lakemart.plans.lake import Lake
from lakemart.session import run_together
from lakemart.sources import landing
from lakemart.sources.files import read_parquet

CHARTS = ["decade", "subgenre", "film"]


def lake_from_responses(spark: SparkSession, credit_lines: DataFrame, pages: DataFrame, root: str) -> Lake:
    """Land credits and the horror films of captured API responses in a new ``root``, and build the lake from those files."""
    raw = f"{root.rstrip('/')}/raw"
    run_together(
        lambda: landing.land_credit_files(credit_lines, f"{raw}/credits", new_root=True),
        lambda: landing.land_catalog_responses(pages, f"{raw}/catalog", f"{raw}/rejected", new_root=True),
    )
    return lake.build_lake(
        spark, landing.read_landed_credits(spark, f"{raw}/credits"), landing.read_landed_records(spark, f"{raw}/catalog"), root, land=False)


def _points(chart: str, rows: DataFrame, item: str, genres: str | None = None) -> DataFrame:
    listed = F.col(genres) if genres else F.lit(None)
    return rows.select(
        F.lit(chart).alias("chart"), F.col(item).cast("string").alias("item"), "films", "avg_rating", "avg_popularity",
        listed.cast("array<string>").alias("genres"))


def write_charts(spark: SparkSession, view: DataFrame, root: str, k: int = 5) -> DataFrame:
    """Write each chart's dataset under ``root`` and return all points.

    'decade' covers the whole view.  'subgenre' and the ``k`` best films in
    'film' cover the decade with most films, the earlier one on a tie.
    """
    decades = reports.releases_by_decade(view).join(reports.scores_by_decade(view), "decade")
    _points("decade", decades, "decade").write.parquet(f"{root}/decade")
    written = read_parquet(spark, f"{root}/decade")
    leading = written.orderBy(F.desc("films"), F.col("item").cast("int")).select("item").first()
    chosen = [int(leading["item"])] if leading else []
    best = reports.top_films(view, k, chosen).withColumn("films", F.lit(1).cast("bigint"))
    genres = reports.top_film_subgenres(view, k, chosen).groupBy("film").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    run_together(
        lambda: _points("subgenre", reports.subgenre_report(view, chosen), "genre").write.parquet(f"{root}/subgenre"),
        lambda: _points("film", best.join(genres, "film"), "film", "genres").write.parquet(f"{root}/film"),
    )
    for chart in CHARTS[1:]:
        written = written.unionByName(read_parquet(spark, f"{root}/{chart}"))
    return written
