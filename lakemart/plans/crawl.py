"""The similar-films graph: each film record links the film whose similar list was
requested (``source_ref``) to a film in that list (``film_ref``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.graph import connected_components, directed_edges, shortest_hops, undirected_edges
from lakemart.schemas import HORROR_GENRE_ID
from lakemart.sources.landing import PARSED, parse_responses, response_records

DEFAULT_SEEDS = (1,)


def similar_film_reach(records: DataFrame, seeds: Sequence[int] = DEFAULT_SEEDS,
                       max_hops: int | None = None) -> DataFrame:
    """Films reachable from ``seeds`` through similar lists, with the fewest hops (seeds at 0)."""
    return shortest_hops(directed_edges(records, "source_ref", "film_ref"), seeds, max_hops)


def similar_film_components(records: DataFrame) -> DataFrame:
    """Every film id appearing as source or listed film, with the least id of its connected cluster."""
    nodes = records.select(F.col("source_ref").alias("film_ref")).unionByName(records.select("film_ref")).filter(
        F.col("film_ref").isNotNull()
    )
    return connected_components(undirected_edges(records, "source_ref", "film_ref"), nodes)


def similar_crawl_frontier(records: DataFrame, pages: DataFrame, genre_id: int = HORROR_GENRE_ID) -> DataFrame:
    """Horror films seen in similar lists but never requested: the next seeds to fetch.

    Occurrences are film records and the results elements of parsed 200
    responses.  ``times_seen`` counts every occurrence of the film.
    """
    occurrences = records.select("film_ref", "genre_ids").unionByName(
        response_records(pages).select("film_ref", "genre_ids")
    ).filter(F.col("film_ref").isNotNull())
    seen = occurrences.groupBy("film_ref").agg(
        F.count(F.lit(1)).alias("times_seen"),
        F.max(F.coalesce(F.array_contains("genre_ids", genre_id), F.lit(False))).alias("horror"),
    )
    requested = records.select(F.col("source_ref").alias("film_ref")).unionByName(
        pages.select(F.col("seed_ref").alias("film_ref"))
    )
    return (
        seen.filter("horror")
        .join(requested, "film_ref", "left_anti")
        .select("film_ref", "times_seen")
    )


def next_crawl_requests(records: DataFrame, pages: DataFrame, genre_id: int = HORROR_GENRE_ID) -> DataFrame:
    """Every similar-films page to request next: ``seed_ref``, ``page`` and the ``reason``.

    'retry': the page was requested, but no response to it can be used.
    'missing': the page was never requested, though a usable response says
    that the seed has so many pages.  'new': the first page of a horror film
    that was seen in a list but never requested itself.
    """
    usable = (F.col("status_code") == 200) & F.col(f"{PARSED}.results").isNotNull()
    responses = parse_responses(pages).select(
        "seed_ref", "page", usable.alias("usable"), F.when(usable, F.col(f"{PARSED}.total_pages")).alias("total_pages"))
    requested = responses.groupBy("seed_ref", "page").agg(
        F.max(F.coalesce("usable", F.lit(False))).alias("captured"), F.max("total_pages").alias("total_pages"))
    sizes = requested.groupBy("seed_ref").agg(F.max("total_pages").alias("total_pages")).filter("total_pages >= 1")
    expected = sizes.select("seed_ref", F.explode(F.sequence(F.lit(1), "total_pages")).alias("page"))
    missing = expected.join(requested.select("seed_ref", "page"), ["seed_ref", "page"], "left_anti")
    new = similar_crawl_frontier(records, pages, genre_id).select(F.col("film_ref").alias("seed_ref"), F.lit(1).alias("page"))
    return (
        requested.filter("NOT captured").select("seed_ref", "page", F.lit("retry").alias("reason"))
        .unionByName(missing.withColumn("reason", F.lit("missing")))
        .unionByName(new.withColumn("reason", F.lit("new")))
    )
