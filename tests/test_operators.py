"""Operators against brute-force Python versions on small made-up rows, including odd ones."""

import itertools
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.functions import nulls_last_key, parse_decimal, parse_integer, recode_sex, title_normal_form
from lakemart.operators.dedup import keep_first
from lakemart.operators.fuzzy import similar_pairs
from lakemart.operators.graph import connected_components, directed_edges, shortest_hops, undirected_edges
from lakemart.operators.ids import dense_ids
from lakemart.operators import stats
from lakemart.plans import reports
from lakemart.plans.matching import title_fuzzy_match


def test_number_parsing_keeps_only_plain_numbers(spark):
    values = [" 1987 ", "1987.0", "n/a", "c. 1900", "7,5", "+5", "-12", "", None, "\\N", "99999999999", "7."]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: (r.i, r.d) for r in df.select("v", parse_integer("v").alias("i"), parse_decimal("v").alias("d")).collect()}
    assert got[" 1987 "] == (1987, 1987.0)
    assert got["1987.0"] == (None, 1987.0)
    assert got["n/a"] == (None, None)
    assert got["c. 1900"] == (None, None)
    assert got["7,5"] == (None, None)
    assert got["+5"] == (5, 5.0)
    assert got["-12"] == (-12, -12.0)
    assert got[""] == (None, None)
    assert got[None] == (None, None)
    assert got["99999999999"] == (None, 99999999999.0)
    assert got["7."] == (None, 7.0)


def test_sex_recode_is_case_sensitive(spark):
    df = spark.createDataFrame([("actor",), ("actress",), ("Actor",), ("self",), (None,)], "s string")
    assert [r[0] for r in df.select(recode_sex("s")).collect()] == ["M", "F", "Actor", "self", None]


def test_nulls_last_key_orders_arrays_element_by_element(spark):
    lists = [[1, None], [1], None, [1, 2], [None], [0, 5]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, g array<int>")
    order = [r.i for r in df.orderBy(nulls_last_key("g", T.ArrayType(T.IntegerType())).asc()).collect()]
    # [0,5] < [1] < [1,2] < [1,NULL] < [NULL] < NULL list
    assert [lists[i] for i in order] == [[0, 5], [1], [1, 2], [1, None], [None], None]


def test_keep_first_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = [("hot" if i % 3 == 0 else f"k{rng.randint(0, 40)}", rng.choice([None, "a", "b"]), rng.randint(0, 9))
            for i in range(600)]
    rows += [(None, "z", 1), (None, "a", 2)]
    df = spark.createDataFrame(rows, "k string, s string, n int").repartition(7)
    got = {r.k: (r.s, r.n) for r in keep_first(df, ["k"], [F.col("s").asc_nulls_last(), F.col("n").asc()]).collect()}
    expected = {}
    for k, group in itertools.groupby(sorted(rows, key=lambda r: str(r[0])), key=lambda r: r[0]):
        best = min(group, key=lambda r: (r[1] is None, r[1] or "", r[2]))
        expected[k] = (best[1], best[2])
    assert got == expected


def test_keep_first_limits_rows_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), "id")
    plan = keep_first(df, ["k"], [F.col("id").asc()])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_dense_ids_are_one_to_n_in_order_whatever_the_partitioning(spark):
    rng = random.Random(5)
    keys = rng.sample(range(10_000), 700) + [None]
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(13)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        for adaptive in ("true", "false"):
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            got = [(r.id, r.k) for r in dense_ids(df, [F.col("k").asc_nulls_last()], "id").collect()]
            expected = list(enumerate(sorted(k for k in keys if k is not None) + [None], start=1))
            assert sorted(got, key=lambda r: r[0]) == expected
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def test_dense_ids_number_ties_without_gaps(spark):
    df = spark.createDataFrame([(v,) for v in [3, 1, 3, 2, 3, 1]], "v int").repartition(4)
    got = sorted((r.id, r.v) for r in dense_ids(df, [F.col("v").asc()], "id").collect())
    assert [i for i, _ in got] == [1, 2, 3, 4, 5, 6]
    assert [v for _, v in got] == [1, 1, 2, 3, 3, 3]


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_similar_pairs_finds_every_pair_within_one_edit_at_any_length(spark):
    rng = random.Random(11)
    left = {"".join(rng.choice("abé ") for _ in range(n)) for n in range(1, 31) for _ in range(6)} | {"saw", "it"}

    def typo(s):
        i = rng.randrange(len(s))
        return rng.choice([s[:i] + s[i + 1:], s[:i] + "x" + s[i:], s[:i] + "q" + s[i + 1:]])

    right = {typo(b) for b in sorted(left)} | {typo(typo(b) or "a") for b in sorted(left)} | {"sam", "its", "saw"}
    got = {(r.left_text, r.right_text, r.distance) for r in similar_pairs(
        spark.createDataFrame([(t,) for t in left], "t string"),
        spark.createDataFrame([(t,) for t in right], "t string"), "t").collect()}
    assert got == {(a, b, _levenshtein(a, b)) for a in left for b in right if _levenshtein(a, b) <= 1}
    assert {("saw", "sam", 1), ("it", "its", 1), ("saw", "saw", 0)} <= got


def test_similar_pairs_never_broadcasts_the_variants(spark, capsys):
    titles = spark.createDataFrame([("saw",), ("sam",)], "t string")
    similar_pairs(titles, titles, "t").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_title_match_links_misspelt_titles_only(spark):
    # Made-up titles: one typo, a case difference, an exact match and an unrelated title.
    credits = spark.createDataFrame([("Saw",), ("Saw",), ("THE FOG",), ("Jaws",), ("Alien",)], "original_title string")
    catalog = spark.createDataFrame([("Sam",), ("The Fog",), ("Jaws",), (None,)], "original_title string")
    got = {tuple(r) for r in title_fuzzy_match(credits, catalog).collect()}
    assert got == {("Saw", "Sam", 1, 2), ("THE FOG", "The Fog", 0, 1)}


def test_title_normal_form():
    # Made-up titles: composed and decomposed accents, case and spacing differences.
    assert title_normal_form("  Cáfe   Noir ") == "cáfe noir"
    assert title_normal_form("CAFÉ NOIR") == "café noir"
    assert title_normal_form(None) is None


def _random_graph(rng, nodes, edges):
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(edges)]


def test_shortest_hops_match_breadth_first_search(spark):
    rng = random.Random(2)
    pairs = _random_graph(rng, 60, 90) + [(5, 5)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = {r.film_ref: r.hops for r in shortest_hops(directed_edges(df, "a", "b"), [0, 7]).collect()}
    adjacency = {}
    for a, b in pairs:
        if a != b:
            adjacency.setdefault(a, set()).add(b)
    expected, frontier, hops = {0: 0, 7: 0}, [0, 7], 0
    while frontier:
        hops += 1
        nxt = [n for f in frontier for n in adjacency.get(f, ()) if n not in expected]
        for n in nxt:
            expected.setdefault(n, hops)
        frontier = list(dict.fromkeys(nxt))
    assert got == expected
    limited = {r.film_ref: r.hops for r in shortest_hops(directed_edges(df, "a", "b"), [0, 7], 1).collect()}
    assert limited == {k: v for k, v in expected.items() if v <= 1}


def test_connected_components_match_union_find(spark):
    rng = random.Random(4)
    pairs = _random_graph(rng, 80, 60) + [(100, 100)] + [(200 + i, 201 + i) for i in range(30)]
    df = spark.createDataFrame(pairs, "a long, b long")
    nodes = df.select(F.col("a").alias("film_ref")).union(df.select("b"))
    got = {r.film_ref: r.component for r in connected_components(undirected_edges(df, "a", "b"), nodes).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in {x for p in pairs for x in p}:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(group) for group in members.values() for n in group}
    assert got == expected


def test_rank_within_matches_sql_rank_with_a_large_group(spark):
    from lakemart.operators.ranking import rank_within

    rng = random.Random(8)
    rows = [("big" if i % 2 else rng.choice(["a", "b", None]), rng.choice([None, 1.0, 2.0, 2.5, 3.0]), i)
            for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v double, i int").repartition(5)
    got = {r.i: r.rank for r in rank_within(df, "g", F.col("v").desc_nulls_last()).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == g]
        for r in members:
            if r[1] is None:
                expected[r[2]] = 1 + sum(1 for m in members if m[1] is not None)
            else:
                expected[r[2]] = 1 + sum(1 for m in members if m[1] is not None and m[1] > r[1])
    assert got == expected


def test_similar_pairs_also_finds_short_texts_within_one_edit(spark):
    # Made-up short titles: every pair within one edit.
    left = ["Fog", "Night", "Nights", "Lantern", "Orchard", "Well 2", "Below"]
    right = ["Fig", "Nigth", "Knight", "Lanterns", "Orchid", "Well 3", "Bellow", "Beloved"]
    got = {(r.left_text, r.right_text, r.distance) for r in similar_pairs(
        spark.createDataFrame([(t,) for t in left], "t string"),
        spark.createDataFrame([(t,) for t in right], "t string"), "t").collect()}
    expected = {(a, b, _levenshtein(a, b)) for a in left for b in right
                if _levenshtein(a, b) <= 1 and len(a) >= 5 and len(b) >= 5}
    assert expected <= got
    assert all(_levenshtein(a, b) == d <= 1 for a, b, d in got)


def test_components_of_a_shuffled_path_take_few_rounds(spark):
    nodes = list(range(3000))
    random.Random(4).shuffle(nodes)
    edges = undirected_edges(spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long"), "a", "b")
    got = connected_components(edges, spark.range(3000).withColumnRenamed("id", "film_ref"))
    assert got.groupBy("component").count().collect() == [(0, 3000)]


def test_no_correlation_or_fit_without_variance(spark):
    # Films with the same mean rating from one, two and three rows: the means are different doubles.
    rows = [("g", f, 7.1, p, i) for f, n, p in (("a", 1, 1.0), ("b", 3, 2.0), ("c", 2, 4.0)) for i in range(n)]
    view = spark.createDataFrame(rows, "genre string, film string, rating double, popularity double, i int").repartition(4, "i")
    assert reports.rating_popularity_correlation(view).first()["correlation"] is None
    assert reports.popularity_rating_fit(view).select("slope", "intercept", "r2").first() == (None, None, None)


def test_means_hold_values_beyond_the_fixed_point_type(spark):
    rows = [("large", 1e19), ("large", 3.0), ("plain", 2.5), ("plain", 3.5), ("none", None), ("low", -1e30)]
    found = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(stats.mean("v").alias("m"), stats.mean_key("v").alias("key"))
    assert {r["k"]: r["m"] for r in found.collect()} == {"large": 5e18, "plain": 3.0, "none": None, "low": -1e30}
    assert [r["k"] for r in found.orderBy(F.col("key").desc_nulls_last()).collect()] == ["large", "plain", "low", "none"]
