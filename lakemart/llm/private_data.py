"""Find personal data: fixed patterns first, then identifiers that appear in the same contexts.

E-mail addresses, IP addresses, card numbers and phone numbers that the fixed
patterns find are the seeds.  The words next to them become context patterns.
A context is trusted as far as its word, wherever it occurs in the corpus,
stands next to known personal data.  An unknown word or row of digit groups that
looks like an identifier is scored by its contexts, and what it scores raises the trust in
its other contexts in the next round.  Confident finds join the seeds.

Everything runs on built-in expressions.  Positions are code points, ends
exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.session import checkpoint_root

# Runs of address characters and of digits are tried from their first character only, or from
# where the last match ended, so that a very long run is read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
_FROM_FIRST_DIGIT = r"[0-9@][^\x20\x09-\x0D]*+"
_DIGIT_GROUPS = r"(?<![^\s\p{Punct}])\(?[0-9]++(?:(?:\)?\x20?\(?|[.-])[0-9]++(?![^\s\p{Punct}]))++"
_MOST_DIGITS = 19
_CONTEXT_CHARS = 64
_SPACES = "\t\n\x0b\f\r"
_KEY = ["_text_hash", "_text_check"]


def _has_digit(text: Column) -> Column:
    return reduce(Column.__or__, [text.contains(str(digit)) for digit in range(10)])


def _spaced(text: Column) -> Column:
    """``text`` with a space for every white-space character."""
    return F.translate(text, _SPACES, " " * len(_SPACES))


def _spans(text: Column, pattern: str, possible: Column) -> Column:
    """All matches as an array of ``struct(start, end, value)``: the texts between them give their places.

    Only texts that pass the cheap test ``possible`` are searched.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.expr("CAST(array() AS array<struct<start: int, end: int, value: string>>)")
    pairs = F.zip_with(matches, F.split(text, pattern, -1), lambda m, gap: F.struct(m.alias("value"), gap.alias("gap")))
    found = F.aggregate(
        F.filter(pairs, lambda p: p["value"].isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["gap"]) + F.length(p["value"])).alias("at"),
            F.array_append(done["spans"], F.struct(
                (done["at"] + F.length(p["gap"])).alias("start"),
                (done["at"] + F.length(p["gap"]) + F.length(p["value"])).alias("end"), p["value"].alias("value"))).alias("spans")),
        lambda done: done["spans"])
    return F.when(possible, F.when(text.rlike(pattern), found).otherwise(none)).otherwise(none)


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def known_spans(text: Column) -> Column:
    """What the fixed patterns find, as ``struct(start, rank, end, kind, value)`` by start, then kind."""
    possible = {"email": text.contains("@"), "phone": text.contains("+")}

    def of_kind(rank: int, kind: str) -> Column:
        valid = F.filter(_spans(text, PATTERNS[kind], possible.get(kind, _has_digit(text))), lambda s: _is_valid(kind, s["value"]))
        return F.transform(valid, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            s["value"].alias("value")))

    return F.array_sort(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(KINDS)]))


def _before(text: Column, start: Column) -> Column:
    return F.substring(text, F.greatest(start - _CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(_CONTEXT_CHARS)))


def _unknown_spans(text: Column, known: Column) -> Column:
    """What may be an identifier and no known span touches, without closing punctuation.

    That is every word with an @ or at least four digits, and every row of digit
    groups with single spaces, brackets, hyphens or dots between them that has
    at least four digits and no more than the longest known kind.  Of what stands before a word's first digit or @, the last ``_CONTEXT_CHARS`` characters count.
    """
    ahead = lambda s: F.substring_index(_spaced(_before(text, s["start"])), " ", -1)
    whole = F.transform(_spans(text, _FROM_FIRST_DIGIT, _has_digit(text) | text.contains("@")), lambda s: F.struct(
        (s["start"] - F.length(ahead(s))).alias("start"), F.concat(ahead(s), s["value"]).alias("value")))
    bare = F.transform(whole, lambda s: F.struct(
        s["start"].alias("start"), F.regexp_replace(s["value"], r"[\p{Punct}]++$", "").alias("value")))
    ended = F.transform(bare, lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), (s["start"] + F.length(s["value"])).alias("end"),
        F.lit(None).cast("string").alias("kind"), s["value"].alias("value")))
    rows = F.transform(_spans(text, _DIGIT_GROUPS, _has_digit(text)), lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), s["end"].alias("end"),
        F.lit(None).cast("string").alias("kind"), s["value"].alias("value")))
    spaced = F.filter(rows, lambda s: s["value"].contains(" ") & (F.regexp_count(s["value"], F.lit("[0-9]")) <= _MOST_DIGITS))
    return F.filter(F.concat(ended, spaced), lambda s: s["value"].rlike("@|(?:[0-9][^0-9]*+){4}") & ~F.exists(
        known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))


def _with_contexts(text: Column, spans: Column) -> Column:
    """The spans with the words right before and after them, in lower case."""
    before = lambda s: F.lower(F.substring_index(F.rtrim(_spaced(_before(text, s["start"]))), " ", -1))
    after = lambda s: F.lower(F.substring_index(F.ltrim(_spaced(F.substring(text, s["end"] + 1, F.lit(_CONTEXT_CHARS)))), " ", 1))
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"), F.array(
            F.struct(F.lit("before").alias("side"), before(s).alias("word")),
            F.struct(F.lit("after").alias("side"), after(s).alias("word")),
        ).alias("contexts")))


def discover_identifiers(texts: DataFrame, rounds: int = 3, smoothing: float = 5.0, least_score: float = 0.6) -> DataFrame:
    """Further identifiers in ``texts`` (the key columns, ``text`` and its ``known`` spans).

    Returns per text key an array ``added`` of ``struct(start, rank, end, kind, value)``.
    The trust in a context for a kind is the weight of that kind next to it
    over the word's count in the whole corpus plus ``smoothing``.
    """
    checkpoint_root(texts.sparkSession)
    unknown = _unknown_spans(F.col("text"), F.col("known"))
    seen = _with_contexts(F.col("text"), F.concat("known", unknown))
    places = texts.select(*_KEY, F.explode(seen).alias("s")).select(*_KEY, "s.*").checkpoint()

    contexts = places.select("value", "kind", F.explode("contexts").alias("c")).select("value", "kind", "c.*").filter("word <> ''")
    useful = contexts.groupBy("side", "word").agg(F.count("kind").alias("seeds")).filter("seeds > 0")
    words = texts.select(F.explode(F.split(F.lower(_spaced(F.col("text"))), " ")).alias("word")).groupBy("word").count()
    counts = useful.join(words, "word").select("side", "word", "count")
    links = (
        contexts.groupBy("side", "word", "value", "kind").agg(F.count("*").alias("times"))
        .join(counts, ["side", "word"]).checkpoint()
    )
    seeds = links.filter("kind IS NOT NULL").groupBy("side", "word", "count", "kind").agg(F.sum("times").alias("weight"))
    open_links = links.filter("kind IS NULL").drop("kind")
    uses = places.filter("kind IS NULL").groupBy("value").agg(F.count("*").alias("uses"))

    evidence = seeds
    for _ in range(rounds):
        trust = evidence.groupBy("side", "word", "kind").agg((F.sum("weight") / (F.first("count") + smoothing)).alias("trust"))
        # each use of a value has one word on either side; the better side's mean trust is its score
        scores = (
            open_links.join(trust, ["side", "word"]).groupBy("value", "kind", "side").agg(F.sum(F.col("times") * F.col("trust")).alias("sum"))
            .groupBy("value", "kind").agg(F.max("sum").alias("sum")).join(uses, "value")
            .select("value", "kind", (F.col("sum") / F.col("uses")).alias("score")).checkpoint()
        )
        evidence = seeds.unionByName(open_links.join(scores, "value").select(
            "side", "word", "count", "kind", (F.col("times") * F.col("score")).alias("weight")))
    best = scores.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best")).filter(F.col("best.score") >= least_score)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("best.kind")).cast("int") - 1
    found = places.filter("kind IS NULL").join(best, "value").groupBy(*_KEY).agg(F.collect_set(F.struct(
        "start", rank.alias("rank"), "end", F.col("best.kind").alias("kind"), "value")).alias("added"))
    # a word inside a row of digit groups that was found as a whole is no find of its own
    return found.withColumn("added", F.filter("added", lambda s: ~F.exists("added", lambda o: (
        o["start"] <= s["start"]) & (s["end"] <= o["end"]) & (o["end"] - o["start"] > s["end"] - s["start"]))))


def find_private_data(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with ``known_spans`` and ``private_spans``, the latter with the discovered ones.

    Both are arrays of ``struct(start, rank, end, kind, value)`` by start, then
    kind.  A NULL text has none.  Equal texts get equal spans.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    keyed = docs.withColumns({_KEY[0]: F.xxhash64(body), _KEY[1]: F.xxhash64(F.lit(1), body), "known_spans": known_spans(body)})
    added = discover_identifiers(keyed.select(*_KEY, body.alias("text"), F.col("known_spans").alias("known")), **options)
    return keyed.join(added, _KEY, "left").withColumn("private_spans", F.when(
        F.col("added").isNull(), F.col("known_spans")).otherwise(F.array_sort(F.concat("known_spans", "added")))).drop(*_KEY, "added")


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; a span that starts inside an earlier one is part of it."""
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("parts"))
    done = F.aggregate(spans, start, lambda done, s: F.when(s["start"] < done["at"], F.struct(
        F.greatest(done["at"], s["end"]).alias("at"), done["parts"].alias("parts"))).otherwise(F.struct(
            s["end"].alias("at"), F.array_append(done["parts"], F.concat(
                F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("parts"))))
    return F.when(F.size(spans) > 0, F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.lit(2**31 - 1)))).otherwise(text)


def private_data_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: how many spans of each kind the fixed patterns find, their digest, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = find_private_data(docs.select("doc_id", "text"), **options)
    count = lambda kind: F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("known_spans")), 256).alias("base_sha256"), listed(F.col("private_spans")).alias("spans"))
