"""Reports over the reporting view (film, genre, decade, rating, popularity, artist, sex, age_at_death).

Every function takes the view's rows as a DataFrame, so it runs the same on
the registered view or on the view computed in one plan from raw tables.
Means are exact (see ``operators.stats``); every view row weighs once, so a
film with more artists or genre rows weighs more.  Distinct counts are
planned by Spark as a partial aggregation on (group, value) before the
shuffle, so a large group never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.operators.dedup import keep_first
from lakemart.operators.ranking import rank_within, top_films_per_group
from lakemart.operators.ranking import top_films as ranked_top_films
from lakemart.operators.stats import mean, mean_key


def in_decades(view: DataFrame, decades: Sequence[int] | None = None) -> DataFrame:
    """Rows whose decade is in ``decades``; all rows when no list is given."""
    if decades is None:
        return view
    return view.filter(F.col("decade").isin([int(d) for d in decades]))


def subgenre_report(view: DataFrame, decades: Sequence[int] | None = None) -> DataFrame:
    """Per genre: distinct films, mean rating and mean popularity."""
    return in_decades(view, decades).groupBy("genre").agg(
        F.countDistinct("film").alias("films"),
        mean("rating").alias("avg_rating"),
        mean("popularity").alias("avg_popularity"),
    )


def releases_by_decade(view: DataFrame) -> DataFrame:
    return view.groupBy("decade").agg(F.countDistinct("film").alias("films"))


def scores_by_decade(view: DataFrame) -> DataFrame:
    return view.groupBy("decade").agg(
        mean("rating").alias("avg_rating"), mean("popularity").alias("avg_popularity")
    )


def leading_decades(view: DataFrame) -> DataFrame:
    """The leading decade per metric ('releases', 'popularity', 'rating'); earlier decade wins ties."""
    per_decade = view.groupBy("decade").agg(
        F.countDistinct("film").alias("films"),
        mean("rating").alias("avg_rating"),
        mean("popularity").alias("avg_popularity"),
        mean_key("rating").alias("rating_key"),
        mean_key("popularity").alias("popularity_key"),
    )
    candidates = per_decade.select(
        "decade",
        F.explode(
            F.array(
                F.struct(F.lit("releases").alias("metric"), F.col("films").cast("double").alias("value"),
                         F.col("films").cast("decimal(38,19)").alias("key")),
                F.struct(F.lit("popularity").alias("metric"), F.col("avg_popularity").alias("value"),
                         F.col("popularity_key").cast("decimal(38,19)").alias("key")),
                F.struct(F.lit("rating").alias("metric"), F.col("avg_rating").alias("value"),
                         F.col("rating_key").cast("decimal(38,19)").alias("key")),
            )
        ).alias("m"),
    ).select("m.metric", "decade", "m.value", "m.key").filter(F.col("key").isNotNull())
    best = keep_first(candidates, ["metric"], [F.col("key").desc(), F.col("decade").asc()])
    return best.select("metric", "decade", "value")


def top_films(view: DataFrame, k: int = 5, decades: Sequence[int] | None = None) -> DataFrame:
    """The ``k`` best films by mean rating, then mean popularity, then name."""
    return ranked_top_films(in_decades(view, decades), k)


def top_film_subgenres(view: DataFrame, k: int = 5, decades: Sequence[int] | None = None) -> DataFrame:
    """One row per distinct genre of each of the ``k`` best films, within the chosen decades."""
    rows = in_decades(view, decades)
    best = ranked_top_films(rows, k).select("film")
    return rows.join(F.broadcast(best), "film", "left_semi").select("film", "genre").distinct()


def rating_vs_popularity(view: DataFrame, k: int = 5, decades: Sequence[int] | None = None) -> DataFrame:
    """Scatter points (mean rating, mean popularity) of the ``k`` best films."""
    return ranked_top_films(in_decades(view, decades), k).select("film", "avg_rating", "avg_popularity")


def top_films_per_subgenre(view: DataFrame, k: int = 3) -> DataFrame:
    return top_films_per_group(view, "genre", k)


def top_films_per_decade(view: DataFrame, k: int = 3) -> DataFrame:
    return top_films_per_group(view, "decade", k)


def decade_subgenre_matrix(view: DataFrame) -> DataFrame:
    return view.groupBy("decade", "genre").agg(
        F.countDistinct("film").alias("films"),
        mean("rating").alias("avg_rating"),
        mean("popularity").alias("avg_popularity"),
    )


def subgenre_share_by_decade(view: DataFrame) -> DataFrame:
    """Each genre's share of its decade's distinct films (shares can sum above 1)."""
    cells = view.groupBy("decade", "genre").agg(F.countDistinct("film").alias("films"))
    decades = view.groupBy("decade").agg(F.countDistinct("film").alias("decade_films"))
    return cells.join(decades, "decade").select(
        "decade", "genre", "films", (F.col("films") / F.col("decade_films")).alias("share")
    )


def rating_histogram(view: DataFrame) -> DataFrame:
    """Rows and distinct films per (genre, whole-point rating bucket); NULL ratings form bucket NULL."""
    return view.withColumn("bucket", F.floor("rating").cast(T.IntegerType())).groupBy("genre", "bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("film").alias("films")
    )


def _artists(view: DataFrame, group: str) -> DataFrame:
    """One row per (group, artist) with the artist's age at death and sex."""
    return view.groupBy(group, "artist").agg(
        F.min("age_at_death").alias("age_at_death"), F.min("sex").alias("sex")
    )


def age_at_death_by_subgenre(view: DataFrame) -> DataFrame:
    """Per genre: distinct artists and the mean, least and greatest age at death, each artist once."""
    return _artists(view, "genre").groupBy("genre").agg(
        F.count(F.lit(1)).alias("artists"),
        mean("age_at_death").alias("avg_age"),
        F.min("age_at_death").alias("min_age"),
        F.max("age_at_death").alias("max_age"),
    )


def lifespan_by_decade(view: DataFrame) -> DataFrame:
    """Per decade: distinct artists and their mean age at death, each artist once."""
    return _artists(view, "decade").groupBy("decade").agg(
        F.count(F.lit(1)).alias("artists"), mean("age_at_death").alias("avg_age")
    )


def sex_share_by_subgenre(view: DataFrame) -> DataFrame:
    """Per (genre, sex): distinct artists and their share of the genre's distinct artists."""
    cells = view.groupBy("genre", "sex").agg(F.countDistinct("artist").alias("artists"))
    totals = view.groupBy("genre").agg(F.countDistinct("artist").alias("genre_artists"))
    return cells.join(totals, "genre").select(
        "genre", "sex", "artists", (F.col("artists") / F.col("genre_artists")).alias("share")
    )


def film_cast_summary(view: DataFrame) -> DataFrame:
    """Per film: distinct genres, cast size by sex, mean age at death (artists once), mean scores."""
    per_film = view.groupBy("film").agg(
        F.countDistinct("genre").alias("genres"),
        mean("rating").alias("avg_rating"),
        mean("popularity").alias("avg_popularity"),
    )
    cast = _artists(view, "film").groupBy("film").agg(
        F.count(F.lit(1)).alias("artists"),
        F.count(F.when(F.col("sex") == "F", 1)).alias("women"),
        F.count(F.when(F.col("sex") == "M", 1)).alias("men"),
        mean("age_at_death").alias("avg_age"),
    )
    return per_film.join(cast, "film").select(
        "film", "genres", "artists", "women", "men", "avg_age", "avg_rating", "avg_popularity"
    )


def genres_per_film(view: DataFrame) -> DataFrame:
    """How many films have each number of distinct genres."""
    counts = view.groupBy("film").agg(F.countDistinct("genre").alias("genres"))
    return counts.groupBy("genres").agg(F.count(F.lit(1)).alias("films"))


def popularity_rank_in_decade(view: DataFrame) -> DataFrame:
    """Rank films by mean popularity within their decade; ties share a rank, NULL means rank last."""
    scores = view.groupBy("decade", "film").agg(
        mean("popularity").alias("avg_popularity"), mean_key("popularity").alias("key")
    )
    ranked = rank_within(scores, "decade", F.col("key").desc_nulls_last())
    return ranked.select("decade", "film", "avg_popularity", "rank")


def releases_by_year_change(view_wide: DataFrame) -> DataFrame:
    """Distinct films per release year and the change from the year before (0 when absent)."""
    years = view_wide.groupBy("release_year").agg(F.countDistinct("film_name").alias("films"))
    previous = years.select(
        (F.col("release_year").cast("bigint") + 1).alias("release_year"), F.col("films").alias("previous_films")
    )
    return (
        years.join(previous, "release_year", "left")
        .withColumn("previous_films", F.coalesce("previous_films", F.lit(0)).cast("bigint"))
        .select("release_year", "films", "previous_films", (F.col("films") - F.col("previous_films")).alias("change"))
    )


def subgenre_pairs(view: DataFrame) -> DataFrame:
    """Distinct films having both genres of each unordered pair (genre_a < genre_b, binary order).

    Films are first reduced to their genre sets and counted per set; pairs
    are expanded once per distinct set (at most a few hundred pairs each,
    since the genre lookup is fixed), never once per film.
    """
    sets = view.select("film", "genre").distinct().groupBy("film").agg(
        F.array_sort(F.collect_set("genre")).alias("genres")
    )
    per_set = sets.groupBy("genres").agg(F.count(F.lit(1)).alias("films"))
    pairs = per_set.select(
        F.explode(
            F.flatten(
                F.transform(
                    "genres",
                    lambda a, i: F.transform(
                        F.slice("genres", i + 2, F.size("genres")), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("p"),
        "films",
    )
    return pairs.groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b")).agg(
        F.sum("films").alias("films")
    )


def artists_in_several_films(view: DataFrame) -> DataFrame:
    """Artists appearing with more than one distinct film, with the sorted film list."""
    pairs = view.select("artist", "film").distinct()
    return (
        pairs.groupBy("artist")
        .agg(F.count(F.lit(1)).alias("films"), F.array_sort(F.collect_list("film")).alias("titles"))
        .filter(F.col("films") > 1)
    )


def _film_points(view: DataFrame) -> DataFrame:
    """Per (genre, film): the film's mean rating (x) and mean popularity (y); films with a NULL mean drop."""
    points = view.groupBy("genre", "film").agg(mean("rating").alias("x"), mean("popularity").alias("y"),
        mean_key("rating").alias("exact_x"), mean_key("popularity").alias("exact_y"))
    return points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def _per_genre_moments(view: DataFrame) -> DataFrame:
    """All genres with rows, and the point moments of those that have points."""
    genres = view.select("genre").distinct()
    moments = _film_points(view).groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        # equal means can be different doubles, so whether they vary is asked of the exact means
        (F.min("exact_x") < F.max("exact_x")).alias("x_varies"),
        (F.min("exact_y") < F.max("exact_y")).alias("y_varies"),
    )
    return genres.join(moments, "genre", "left").withColumn("films", F.coalesce("films", F.lit(0)).cast("bigint"))


def rating_popularity_correlation(view: DataFrame) -> DataFrame:
    """Per genre: Pearson correlation of films' mean rating and mean popularity."""
    m = _per_genre_moments(view)
    defined = F.col("x_varies") & F.col("y_varies")
    corr = F.when(defined, F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
    return m.select("genre", "films", corr.alias("correlation"))


def popularity_rating_fit(view: DataFrame) -> DataFrame:
    """Per genre: least-squares line popularity = intercept + slope * rating, and its r2."""
    m = _per_genre_moments(view)
    fits = F.col("x_varies")
    slope = F.when(fits, F.col("cxy") / F.col("vx"))
    intercept = F.when(fits, F.col("my") - F.col("cxy") / F.col("vx") * F.col("mx"))
    r2 = F.when(fits & F.col("y_varies"), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return m.select("genre", "films", slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error is five deviations.
APPROX_DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
APPROX_QUANTILE_ACCURACY = 10000


def approx_films_by_subgenre(view: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Estimated distinct films per genre with a HyperLogLog++ sketch (mergeable, one pass)."""
    return view.groupBy("genre").agg(F.approx_count_distinct("film", rsd).cast("double").alias("films_estimate"))


def approx_rating_quantiles(view: DataFrame, accuracy: int = APPROX_QUANTILE_ACCURACY) -> DataFrame:
    """Estimated rating quartiles per decade from a mergeable quantile sketch; values occur in the data."""
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (
        view.filter(F.col("rating").isNotNull())
        .groupBy("decade")
        .agg(q.alias("q"))
        .select("decade", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )

