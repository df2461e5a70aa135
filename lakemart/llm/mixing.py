"""Mix overlapping document sources to target weights.

Documents are summed per membership pattern, the set of sources they belong
to.  A small flow network then routes tokens from patterns to source quotas:
a pattern may send its tokens once, twice, up to ``max_repeats`` times, and
every further pass costs more than the one before, so no document repeats
while another that would serve has not been used.  Finally the pattern's
tokens are taken from its documents in a seeded random order.

Only sums per pattern, and there are few patterns, reach the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
MAX_PATTERNS = 100_000
_DIGIT_BITS = 16


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   max_repeats: int = 2) -> dict[str | None, float]:
    """Tokens wanted from each source.

    The sources, by name with NULL last, have the ``weights`` in turn and share
    ``share`` times all tokens.  None is asked for more than ``max_repeats``
    times what it has; the excess goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, cycle(weights)))
    targets: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    open_names = names
    while open_names:
        unit = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if weight[s] * unit > max_repeats * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_names}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_names = [s for s in open_names if s not in targets]
    return targets


def route_tokens(patterns: dict[str, tuple[int, Sequence[str | None]]], quotas: dict[str | None, int],
                 max_repeats: int) -> dict[str, int]:
    """Tokens to take from each pattern, given its size and sources, to fill the quotas at least cost.

    A pass over a pattern costs more than the pass before, whatever the
    pattern, and routing is free.  So the cheapest flow fills up one pass of
    all patterns, rerouting earlier tokens where that helps, before the next.
    """
    flow = {p: dict.fromkeys(sources, 0) for p, (_, sources) in patterns.items()}
    members: dict[str | None, list[str]] = {}
    for p, (_, sources) in patterns.items():
        for s in sources:
            members.setdefault(s, []).append(p)
    room = dict(quotas)

    def path(start: str) -> list[tuple[str, str | None]] | None:
        """Steps (pattern, source): the pattern sends more to the source, the next pattern less."""
        came: dict[str | None, tuple[str, str | None]] = {}
        seen, queue = {start}, deque([(start, None, True)])
        while queue:
            p, entry, first = queue.popleft()
            for s in flow[p]:
                if s in came:
                    continue
                came[s] = (p, entry, first)
                if room.get(s, 0) > 0:
                    steps = []
                    while True:
                        p, entry, first = came[s]
                        steps.append((p, s))
                        if first:
                            return steps[::-1]
                        s = entry
                for q in members[s]:
                    if q not in seen and flow[q][s] > 0:
                        seen.add(q)
                        queue.append((q, s, False))
        return None

    for _ in range(max_repeats):
        for p, (size, _) in sorted(patterns.items()):
            left = size
            while left > 0 and (steps := path(p)):
                back = [(q, s) for (_, s), (q, _) in zip(steps, steps[1:])]
                amount = min(left, room[steps[-1][1]], *(flow[q][s] for q, s in back))
                for q, s in steps:
                    flow[q][s] += amount
                for q, s in back:
                    flow[q][s] -= amount
                room[steps[-1][1]] -= amount
                left -= amount
    return {p: sum(out.values()) for p, out in flow.items()}


def _last_taken(sizes: DataFrame, wanted: dict[str, int]) -> dict[str, tuple[int, int, int]]:
    """For each pattern the place in the random order where its wanted tokens end.

    Returns (place, tokens left for that place, documents there).  The order's
    64 bits are fixed 16 at a time, each time from token sums per digit, so no
    task sorts a pattern's documents.
    """
    spark = sizes.sparkSession
    schema = "pattern string, prefix long, left_over long"
    state = [(p, 0, n) for p, n in wanted.items() if n > 0]
    rows: list = []
    for shift in range(64 - _DIGIT_BITS, -1, -_DIGIT_BITS):
        prefix = F.lit(0).cast("long") if shift + _DIGIT_BITS == 64 else F.shiftrightunsigned("place", shift + _DIGIT_BITS)
        digits = (
            sizes.join(F.broadcast(spark.createDataFrame(state, schema)), "pattern").filter(prefix == F.col("prefix"))
            .groupBy("pattern", "prefix", "left_over", F.shiftrightunsigned("place", shift).alias("digit"))
            .agg(F.sum("size").alias("tokens"), F.count("*").alias("documents"))
            .withColumn("before", F.expr("sum(tokens) OVER (PARTITION BY pattern ORDER BY digit) - tokens"))
        )
        rows = digits.filter("before < left_over AND left_over <= before + tokens").collect()
        state = [(r["pattern"], r["digit"], r["left_over"] - r["before"]) for r in rows]
    return {r["pattern"]: (r["digit"], r["left_over"] - r["before"], r["documents"]) for r in rows}


def mix_sources(docs: DataFrame, sources: Column, size: Column, key: Sequence[str], weights: Sequence[float] = (5, 2, 1),
                share: float = 1.5, max_repeats: int = 2, seed: int = 7) -> tuple[DataFrame, dict, dict]:
    """``docs`` with a column ``taken``: how many of its tokens the mix takes, repeats counted.

    ``sources`` is an array of the names a document belongs to; an empty array
    or NULL stands for the nameless source, NULL.  ``size`` is its tokens and
    ``key`` names the columns that set its place in the random order: rows
    that agree in them all share a place, and share what is taken there to
    within one token.  Also returns the tokens and the target of every source.
    A document in several sources counts in full in each source's size.

    Every source gets its target to within rounding, where its documents allow.
    """
    checkpoint_root(docs.sparkSession)
    spark = docs.sparkSession
    names = F.array_sort(F.array_distinct(sources))
    names = F.when(F.coalesce(F.size(names), F.lit(0)) > 0, names).otherwise(F.array(F.lit(None).cast("string")))
    place = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in key])
    pattern = F.to_json(F.struct(names.alias("s")), {"ignoreNullFields": "false"})
    sizes = docs.select(pattern.alias("pattern"), names.alias("names"), size.alias("size"), place.alias("place")).checkpoint()

    found = sizes.groupBy("pattern").agg(F.first("names").alias("names"), F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources")
    patterns = {r["pattern"]: (r["size"], r["names"]) for r in found}
    totals: dict[str | None, int] = {}
    for tokens, members in patterns.values():
        for name in members:
            totals[name] = totals.get(name, 0) + tokens
    targets = source_targets(totals, weights, share, max_repeats)
    taken = route_tokens(patterns, {s: int(t) for s, t in targets.items()}, max_repeats)

    passes = {p: divmod(taken[p], n) if n else (0, 0) for p, (n, _) in patterns.items()}
    ends = _last_taken(sizes, {p: rest for p, (_, rest) in passes.items()})
    plan = [(p, whole, *ends.get(p, (None, 0, 1))) for p, (whole, _) in passes.items()]
    plan_df = spark.createDataFrame(plan, "_pattern string, _whole long, _end long, _rest long, _sharers long")
    # places count as unsigned numbers: flipping the top bit makes signed comparison follow that order
    unsigned = lambda c: c.bitwiseXOR(F.lit(-(2**63)))
    extra = (
        F.when(F.col("_end").isNull() | (unsigned(F.col("_place")) > unsigned(F.col("_end"))), 0)
        .when(F.col("_place") == F.col("_end"), F.expr("_rest div _sharers"))
        .otherwise(F.col("_size"))
    )
    mixed = (
        docs.withColumns({"_pattern": pattern, "_place": place, "_size": size})
        .join(F.broadcast(plan_df), "_pattern", "left")
        .withColumn("taken", (F.col("_whole") * F.col("_size") + extra).cast("long"))
        .drop("_pattern", "_place", "_size", "_whole", "_end", "_rest", "_sharers")
    )
    return mixed, totals, targets


def repeat_documents(mixed: DataFrame, size: Column) -> DataFrame:
    """One row for every whole copy of a document in the mix; ``taken`` is rounded to whole copies.

    A document without tokens costs nothing and stays once.
    """
    copies = F.when(size == 0, 1).otherwise(F.round(F.col("taken") / size).cast("int"))
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).drop("_copy", "taken")


def mixed_documents_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: ``doc_id``, its ``size`` in words, its source's size and target, and the words ``taken``."""
    size = word_count(F.col("text"))
    columns = docs.select("doc_id", "text", "source")
    mixed, totals, targets = mix_sources(columns, F.array("source"), size, ["doc_id", "text"], **options)
    per_source = docs.sparkSession.createDataFrame(
        [(s, totals[s], targets[s]) for s in totals], T.StructType([
            T.StructField("name", T.StringType()), T.StructField("source_size", T.LongType()),
            T.StructField("target", T.DoubleType())]))
    return mixed.withColumn("size", size).join(
        F.broadcast(per_source), F.col("source").eqNullSafe(F.col("name")), "left"
    ).select("doc_id", "size", "source_size", "target", "taken")
