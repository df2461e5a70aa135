"""Allow or block web pages by their address: listed rules first, path templates for the rest.

Addresses that a rule covers, and pages with a label of their own, teach the rest.
Every host's paths form a tree that grows one segment at a time.  Segments that
few of a branch's pages share become one wildcard, and siblings whose shares of
blocked labels don't differ clearly are merged into one branch.  A page without
a rule is blocked if the share of blocked labels in its branch is high, smoothed
by the share in the branch above.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.session import checkpoint_root

Rule = tuple[str, str, str]

RULES: tuple[Rule, ...] = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both empty for NULL or without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule for the host or a parent domain whose path starts the path; else NULL."""
    found = F.lit(None)
    for domain, prefix, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _totals() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("pages", "blocked", "labelled")]


def merged_siblings(children: DataFrame, constant_share: float, similar_z: float) -> DataFrame:
    """The segments that stay in the tree, with the name of the ``child`` branch each belongs to.

    ``children`` has the figures of every segment below a branch.  A segment
    stays if it has a label and at least ``constant_share`` of the branch's
    pages, so a branch has few of them however many pages it has.  By share of
    blocked labels, each is held against the one before: a new branch starts
    where the two shares lie ``similar_z`` standard errors apart.
    """
    whole = children.groupBy("host", "branch").agg(F.sum("pages").alias("all_pages"))
    kept = children.join(whole, ["host", "branch"]).filter((F.col("labelled") > 0) & (F.col("pages") >= constant_share * F.col("all_pages")))
    by_share = Window.partitionBy("host", "branch").orderBy(F.col("blocked") / F.col("labelled"), "segment")
    before = lambda c: F.lag(c).over(by_share)
    pooled = (F.col("blocked") + before("blocked")) / (F.col("labelled") + before("labelled"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / before("labelled")))
    apart = F.col("blocked") / F.col("labelled") - before("blocked") / before("labelled") > similar_z * error
    groups = kept.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("number", F.sum("apart").over(by_share))
    names = F.array_join(F.array_sort(F.collect_set("segment").over(Window.partitionBy("host", "branch", "number"))), "|")
    return groups.select("host", "branch", "segment", names.alias("child"))


def grow_tree(addresses: DataFrame, depth: int, constant_share: float, similar_z: float, smoothing: float) -> DataFrame:
    """Put every address into a child of its ``branch`` by its path segment at ``depth``, and update the branch's ``purity``."""
    placed = addresses.withColumn("segment", F.coalesce(F.get(F.split("path", "/"), F.lit(depth)), F.lit("")))
    kept = merged_siblings(placed.groupBy("host", "branch", "segment").agg(*_totals()), constant_share, similar_z)
    moved = placed.join(kept, ["host", "branch", "segment"], "left").withColumn("child", F.coalesce("child", F.lit("*")))
    children = moved.groupBy("host", "branch", "child").agg(*_totals(), F.first("purity").alias("above"))
    parents = children.groupBy("host", "branch").agg(F.count("*").alias("children"))
    smoothed = (F.col("blocked") + smoothing * F.col("above")) / (F.col("labelled") + smoothing)
    purities = children.join(parents, ["host", "branch"]).select(
        "host", "branch", "child", F.when(F.col("children") == 1, F.col("above")).otherwise(smoothed).alias("purity"))
    return moved.drop("purity").join(purities, ["host", "branch", "child"]).select(
        "host", "path", "pages", "blocked", "labelled", F.concat_ws("/", "branch", "child").alias("branch"), "purity")


def address_branches(addresses: DataFrame, constant_share: float = 0.02, similar_z: float = 2.0, smoothing: float = 10.0, depth: int = 4) -> DataFrame:
    """``addresses`` (host, path, pages, blocked, labelled) with their ``branch`` and its ``purity``, the smoothed share of blocked labels.

    Segments beyond ``depth`` don't divide branches further.
    """
    checkpoint_root(addresses.sparkSession)
    overall = addresses.agg(F.coalesce(F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1)), F.lit(0.0))).first()[0]
    hosts = addresses.groupBy("host").agg(((F.sum("blocked") + smoothing * overall) / (F.sum("labelled") + smoothing)).alias("purity"))
    grown = addresses.join(hosts, "host").withColumn("branch", F.lit(""))
    for level in range(1, depth + 1):
        grown = grow_tree(grown, level, constant_share, similar_z, smoothing).checkpoint()
    return grown


def judge_pages(pages: DataFrame, url: str = "url", rules: Sequence[Rule] = RULES, label: str | None = None,
                block_purity: float = 0.8, **options) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (NULL if none covers the page) and ``verdict``, allow or block.

    ``label`` names a column that says 'allow' or 'block' for pages that were
    judged before; such labels teach the tree but bind no verdict, as only rules
    do.  A page without a rule is blocked if its branch's purity is at least
    ``block_purity``.  ``options`` go to ``address_branches``.  NULL and malformed
    addresses have an empty host and path and form one branch.  Columns of
    ``pages`` that are named like a new one are replaced.
    """
    host, path = address_parts(F.col(f"`{url}`"))
    covering = longest_rule(F.col("host"), F.col("path"), rules)
    known = F.col(f"`{label}`") if label else F.lit(None).cast("string")
    parts = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), host.alias("host"), path.alias("path"), known.alias("known"))
    judged = parts.withColumn("covering", covering).withColumn("taught", F.coalesce("covering.verdict", "known"))
    addresses = judged.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count_if(F.col("taught") == "block").alias("blocked"),
        F.count_if(F.col("taught").isin("allow", "block")).alias("labelled"))
    rejected = address_branches(addresses, **options).filter(F.col("purity") >= block_purity).select("host", "path", F.lit("block").alias("rejected"))
    new = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("covering.rule"),
           "verdict": F.coalesce("covering.verdict", "rejected", F.lit("allow"))}
    return judged.join(rejected, ["host", "path"], "left").select(
        *[F.col("page")[c].alias(c) for c in pages.columns if c not in new], *[value.alias(name) for name, value in new.items()])


def page_verdicts(pages: DataFrame, **options) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, the ``rule`` that covers it and the ``verdict``."""
    return judge_pages(pages.select("page_id", "url"), **options).select("page_id", "host", "path", "rule", "verdict")
