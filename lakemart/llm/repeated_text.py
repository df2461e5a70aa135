"""Remove text that the corpus already holds elsewhere, sentence by sentence.

Lines are cut at sentence ends into units, since shared passages seldom fill
whole lines.  Units are compared by a digest of their words in lower case.  Of
equal units the one in the lowest document, then the first in it, stays.  The
others go if, with the repeated units next to them, they make up at least
``least_words`` words: short phrases that just happen to recur stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrow import map_columns

_UNIT = re.compile(r"[^\n]*?[.!?]+(?=\s)|[^\n]+")
_LEAST_UNIT_WORDS = 4
_SPAN = "struct<start: int, end: int, first_doc: bigint, first_start: int>"


def units(text: str | None) -> Iterator[tuple[int, int, str]]:
    """Start, end and normal form (lower case, single spaces) of every unit with a word."""
    for match in _UNIT.finditer(text or ""):
        words = match.group().lower().split()
        if words:
            yield match.start() + len(match.group()) - len(match.group().lstrip()), match.end(), " ".join(words)


def _digests(batch: dict[str, list]) -> Iterator[dict]:
    import xxhash

    for at in range(0, len(batch["doc"]), 500):
        out: dict[str, list] = {"digest": [], "doc": [], "start": []}
        for doc, text in zip(batch["doc"][at : at + 500], batch["text"][at : at + 500], strict=True):
            for start, _, words in units(text):
                if words.count(" ") + 1 >= _LEAST_UNIT_WORDS:
                    out["digest"].append(xxhash.xxh3_128_digest(words.encode("utf-8", "surrogatepass")))
                    out["doc"].append(doc)
                    out["start"].append(start)
        yield out


def without_spans(text: str | None, repeats: list[dict] | None, least_words: int) -> tuple[str | None, list[dict]]:
    """``text`` without its runs of repeated units of at least ``least_words`` words, and those units' spans.

    Units too short to compare belong to a run if repeated units surround them.
    """
    first = {r["start"]: r for r in repeats or []}
    if not first:
        return text, []
    removed: list[dict] = []
    run: list[tuple[int, int, int]] = []
    for start, end, words in [*units(text), (len(text), len(text), " ".join("-" * _LEAST_UNIT_WORDS))]:
        count = words.count(" ") + 1
        if start in first or run and count < _LEAST_UNIT_WORDS:
            run.append((start, end, count))
            continue
        while run and run[-1][0] not in first:
            run.pop()
        if sum(r[2] for r in run) >= least_words:
            source = first[run[0][0]]
            for s, e, _ in run:
                source = first.get(s, source)
                removed.append({"start": s, "end": e, "first_doc": source["first_doc"], "first_start": source["first_start"]})
        run = []
    kept, at = [], 0
    for span in removed:
        kept.append(text[at : span["start"]])
        at = span["end"]
    return "".join([*kept, text[at:]]), removed


def remove_repeated_text(docs: DataFrame, document: str = "doc_id", text: str = "text", least_words: int = 10) -> DataFrame:
    """``document``, ``text`` without repeated passages, and ``removed``: their spans in the original text.

    A span also names the document and place of the occurrence that stays.
    Positions are code points, ends exclusive.  Rows with the same id count as
    one document, rows without an id are left as they are, and a NULL text stays NULL.
    """
    rows = docs.select(F.col(document).cast("long").alias("doc"), F.col(text).alias("text"))
    found = map_columns(rows.filter("doc IS NOT NULL"), {"doc": "doc", "text": "text"}, _digests, "digest binary, doc long, start int")
    # partial sums leave one row per task for a unit that a large part of the corpus shares
    firsts = found.groupBy("digest").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("times")).filter("times > 1")
    repeats = (
        found.join(firsts, "digest").filter(~F.struct("doc", "start").eqNullSafe(F.col("first")))
        .groupBy("doc").agg(F.collect_set(F.struct("start", F.col("first.doc").alias("first_doc"), F.col("first.start").alias("first_start"))).alias("repeats"))
    )

    def cut(batch: dict[str, list]) -> Iterator[dict]:
        done = [without_spans(t, r, least_words) for t, r in zip(batch["text"], batch["repeats"], strict=True)]
        yield {"doc": batch["doc"], "text": [d[0] for d in done], "removed": [d[1] for d in done]}

    joined = rows.join(repeats, "doc", "left")
    out = map_columns(joined, {c: c for c in ("doc", "text", "repeats")}, cut, f"doc long, text string, removed array<{_SPAN}>")
    return out.withColumnRenamed("doc", document).withColumnRenamed("text", text)
