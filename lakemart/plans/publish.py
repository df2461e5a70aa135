"""Publishing a star only if the business rules hold.

A new star is built in a folder of its own that no reader knows.  One commit
marker makes all five tables current at once; if a rule fails, or the job stops
before the marker, readers keep the star published before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.plans import lake, refined
from lakemart.plans.refined import Star
from lakemart.schemas import HORROR_GENRE_ID
from lakemart.sources.files import read_parquet
from lakemart.sources.snapshots import SnapshotTable


def _rule(name: str, rows: DataFrame, broken: Column) -> DataFrame:
    return rows.agg(F.count("*").alias("checked"), F.count_if(broken).alias("violations")).select(
        F.lit(name).alias("rule"), "checked", "violations")


def rule_violations(star: Star, catalog: DataFrame, wide: DataFrame) -> DataFrame:
    """Per business rule how many items were checked and how many break it; always four rows.

    'horror': every film has the horror genre in the trusted catalog.
    'deceased': every artist has a death year.  'one_film': every artist is in
    one film only.  'keys': every fact finds a row in all four dimensions.  A
    NULL film name counts as one film.
    """
    is_horror = F.coalesce(F.array_contains("genre_ids", HORROR_GENRE_ID), F.lit(False))
    genres = catalog.groupBy(F.col("film_name").alias("name")).agg(F.max(is_horror).alias("horror"))
    films = star.dim_film.join(genres, star.dim_film["film_name"].eqNullSafe(genres["name"]), "left")
    casts = wide.groupBy(F.col("artist_name").alias("name")).agg(
        (F.min("film_name") != F.max("film_name")).alias("names"), F.max(F.col("film_name").isNull()).alias("unnamed"), F.max("film_name").alias("any"))
    artists = star.dim_artist.join(casts, star.dim_artist["artist_name"].eqNullSafe(casts["name"]), "left")
    resolved = refined.star_join_check(star).select(F.col("fact_id").alias("resolved"))
    facts = star.fact.select("fact_id").join(resolved, F.col("fact_id") == F.col("resolved"), "left")
    return (
        _rule("horror", films, ~F.coalesce("horror", F.lit(False)))
        .unionByName(_rule("deceased", star.dim_artist, F.col("death_year").isNull()))
        .unionByName(_rule("one_film", artists, F.col("names") | (F.col("unnamed") & F.col("any").isNotNull())))
        .unionByName(_rule("keys", facts, F.col("resolved").isNull()))
    )


def publish_star(published: SnapshotTable, credit_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Build a star apart and make it the published one if no rule is broken; returns the rules' counts."""
    spark = published.spark
    version = (published.latest_version() or 0) + 1
    folder, run = published.new_folder(version)
    built = lake.build_lake(spark, credit_lines, records, folder, land=False)
    catalog, wide = (read_parquet(spark, built.paths[name]) for name in ("trusted_catalog", "wide"))
    report = rule_violations(built.star, catalog, wide)
    counts = report.collect()
    if not any(r["violations"] for r in counts):
        published.mark_committed(version, run)
    return spark.createDataFrame(counts, report.schema)


def published_star(published: SnapshotTable) -> Star | None:
    """The star that was published last, or None."""
    version = published.latest_version()
    return None if version is None else lake.read_star(published.spark, f"{published.folder(version)}/refined")
