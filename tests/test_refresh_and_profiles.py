"""Key-preserving star refresh and film profile clusters."""

from collections import Counter

from pyspark.sql import functions as F

from lakemart.plans import incremental, refined, trusted
from lakemart.plans.queries import catalog_records, credit_lines
from tests.conftest import data_dir


def test_refresh_keeps_issued_ids_and_numbers_new_keys_after_them(spark):
    lines, records = credit_lines(spark, data_dir("sf0.01")), catalog_records(spark, data_dir("sf0.01"))
    cutoff = F.lit("2024-07-01").cast("date")
    early = refined.refined_wide(
        trusted.trusted_credits(lines.filter(F.col("load_date") < cutoff)),
        trusted.trusted_catalog(records.filter(F.col("load_date") < cutoff)),
    ).checkpoint(eager=True)
    first = refined.Star(refined.dim_genre(spark), refined.dim_film(early), refined.dim_date(early),
                         refined.dim_artist(early), None)
    wide = refined.refined_wide(trusted.trusted_credits(lines), trusted.trusted_catalog(records)).checkpoint(eager=True)
    refreshed = incremental.refresh_star(first, wide)
    for dim, key, id_col in [("dim_film", "film_name", "film_id"), ("dim_artist", "artist_name", "artist_id"),
                             ("dim_date", "release_year", "date_id")]:
        before = {r[key]: r[id_col] for r in getattr(first, dim).collect()}
        after = {r[key]: r[id_col] for r in getattr(refreshed, dim).collect()}
        current = {r[key] for r in getattr(refined, dim)(wide).collect()}
        assert set(after) == current | set(before)
        assert all(after[k] == before[k] for k in before)
        new_ids = sorted(after[k] for k in after if k not in before)
        top = max(before.values(), default=0)
        assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))
    fact = refreshed.fact
    assert fact.count() == wide.count()
    assert fact.filter(F.col("film_id").isNotNull()).join(refreshed.dim_film, "film_id", "left_anti").count() == 0


def test_a_film_that_leaves_and_returns_keeps_its_id(spark):
    def films(*names):
        return spark.createDataFrame([(n, n.lower()) for n in names], "film_name string, original_title string")

    dim = refined.dense_ids(films("A", "B", "C"), [F.col("film_name")], "film_id")
    for names in (("A", "B", "D"), ("A", "C", "D", "E")):
        dim = incremental.extend_ids(dim, films(*names), "film_name", "film_id").checkpoint()
    assert {r.film_name: r.film_id for r in dim.collect()} == {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5}


def test_refreshing_changed_facts_equals_a_full_build(spark):
    lines, records = credit_lines(spark, data_dir("odd")), catalog_records(spark, data_dir("odd"))
    early = F.month("load_date") <= 8
    before = [trusted.trusted_credits(lines.filter(early)).checkpoint(), trusted.trusted_catalog(records.filter(early)).checkpoint()]
    after = [trusted.trusted_credits(lines).checkpoint(), trusted.trusted_catalog(records).checkpoint()]
    first = refined.refined_wide(*before).checkpoint()
    dims = refined.dim_film(first), refined.dim_date(first), refined.dim_artist(first)
    issued = refined.Star(refined.dim_genre(spark), *dims, refined.fact_rows(first, dims[0], dims[2], dims[1]))
    star = incremental.refresh_changed_facts(issued, *before, *after)

    shown = ["film_name", "original_title", "artist_name", "sex", "birth_year", "death_year", "release_year", "decade_index",
             "genre_id", "rating", "popularity", "vote_count"]
    resolved = star.fact.join(star.dim_film, "film_id", "left").join(star.dim_artist, "artist_id", "left").join(star.dim_date, "date_id", "left")
    wide = refined.refined_wide(*after).withColumn("original_title", F.when(F.col("film_name").isNotNull(), F.col("original_title"))).withColumn(
        "decade_index", F.when(F.col("release_year").isNotNull(), F.col("decade_index")))
    assert Counter(resolved.select(*shown).collect()) == Counter(wide.select(*shown).collect())
    ids = star.fact.select("fact_id")
    assert ids.distinct().count() == ids.count()
    kept = star.fact.intersect(issued.fact.select(*star.fact.columns)).count()
    assert 0 < kept < issued.fact.count() < ids.count()
