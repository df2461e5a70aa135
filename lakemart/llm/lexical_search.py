"""Ranked lexical search: the best documents for each query text, found without scoring every match.

Documents are held in shards that fit a task.  Within a shard every query term
has a posting list, clustered into blocks of similar documents.  A block keeps
its coordinatewise maximum: the highest score that any of its documents gets
from each term.  The maxima of a query's terms bound every document's score in
the block, and only blocks whose bound falls short of the best scores so far
are skipped, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.hashing import mix, word_hashes

QUERY_TERMS_PER_PASS = 1 << 18
_BLOCK_DOCUMENTS = 32
_SHARD_CELLS = 1 << 23
_LARGEST_SHARD = 4096
_BATCH_BYTES = 1 << 22
# Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII; A-Z counts as a-z.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def _terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts in order, and each text's number of terms."""
    data = [(t or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES) for t in texts]
    hashes, starts = word_hashes(b" ".join(data))
    ends = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in data]))
    return hashes, np.diff(ends, prepend=0)


def _groups(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts of a few megabytes, or one long text, with the position of the first."""
    first, size = 0, 0
    for place, text in enumerate(texts):
        if place > first and size + len(text or "") > _BATCH_BYTES:
            yield first, texts[first:place]
            first, size = place, 0
        size += len(text or "")
    if first < len(texts):
        yield first, texts[first:]


# The ten best documents of every benchmark item, for tables ``documents`` and ``benchmark``.
BEST_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT doc_id, UNNEST(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
sizes AS (SELECT doc_id, COUNT(*) AS n FROM terms GROUP BY doc_id),
overall AS (SELECT COUNT(*) AS docs, SUM(n)::BIGINT AS occurrences FROM sizes),
counts AS (SELECT doc_id, term, COUNT(*) AS tf FROM terms GROUP BY doc_id, term),
weights AS (
    SELECT term, FLOOR(1000 * LN((2 * docs + 2)::DOUBLE / (2 * COUNT(*) + 1)))::BIGINT AS w FROM counts, overall GROUP BY term, docs),
wanted AS (
    SELECT DISTINCT item_id, UNNEST(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, SUM(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // occurrences))))::BIGINT AS score
    FROM wanted JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), overall GROUP BY item_id, doc_id),
ranked AS (
    SELECT item_id, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
    FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""


@dataclass
class Queries:
    """Query texts as positions in the sorted distinct ``terms`` of all of them."""

    ids: list
    terms: np.ndarray
    held: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[object, np.ndarray]]) -> Queries:
        terms = np.unique(np.concatenate([np.empty(0, np.uint64), *[t for _, t in rows]]))
        return cls([i for i, _ in rows], terms, [np.searchsorted(terms, np.unique(t)) for _, t in rows])

    def together(self) -> list[np.ndarray]:
        """For each term all terms that some query has besides it, itself included."""
        sizes = [len(h) for h in self.held]
        term, query = np.concatenate(self.held), np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(term, kind="stable")
        holders = np.split(query[order], np.cumsum(np.bincount(term, minlength=len(self.terms)))[:-1])
        return [np.unique(np.concatenate([self.held[q] for q in found])) for found in holders]

    def counts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Owner, term and number of occurrences of every query term in the texts; and each text's number of terms."""
        hashes, sizes = _terms(texts)
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        found = self.terms[place] == hashes
        owner = np.repeat(np.arange(len(texts)), sizes)[found]
        keys, times = np.unique(owner * len(self.terms) + place[found], return_counts=True)
        return keys // len(self.terms), keys % len(self.terms), times, sizes


@dataclass
class Statistics:
    """Figures over all documents that scores need: how many have terms, all their terms, and who holds each query term."""

    documents: int
    occurrences: int
    holders: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(n) + 1))) for n in self.holders], np.int64)

    def parts(self, times: np.ndarray, sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What terms found ``times`` times in documents of ``sizes`` terms add to the score."""
        length = 10 + 90 * sizes.astype(np.int64) * self.documents // max(1, self.occurrences)
        return weights * (1_000_000_000 * times // (1000 * times + 8 * length))


@dataclass
class PostingList:
    """Documents with one term, clustered by similarity, and each block's highest part from each of ``terms``."""

    documents: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    highest: np.ndarray


@dataclass
class Shard:
    """Documents as rows of score parts, one column per query term; rows that are alike stand together."""

    ids: np.ndarray
    parts: np.ndarray
    together: list[np.ndarray]
    lists: dict[int, PostingList] = field(default_factory=dict)

    def posting_list(self, term: int) -> PostingList:
        if term not in self.lists:
            documents = np.flatnonzero(self.parts[:, term])
            starts = np.arange(0, len(documents), _BLOCK_DOCUMENTS)
            terms = self.together[term]
            highest = np.maximum.reduceat(self.parts[np.ix_(documents, terms)], starts, axis=0)
            self.lists[term] = PostingList(documents, starts, terms, highest)
        return self.lists[term]

    def search(self, terms: np.ndarray, best: list[tuple[int, int]], k: int, highest: np.ndarray) -> list[tuple[int, int]]:
        """The ``k`` best of ``best`` and this shard's documents, as (-score, id)."""
        terms = terms[highest[terms] > 0]
        terms = terms[np.argsort(-highest[terms], kind="stable")]
        left = np.cumsum(highest[terms][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for place, term in enumerate(terms):
            least = -best[-1][0] if len(best) == k else 1
            if left[place] < least:  # documents without any of the terms before can't reach the best
                break
            found = self.posting_list(int(term))
            open_blocks = found.highest[:, np.searchsorted(found.terms, terms)].sum(axis=1) >= least
            rows = found.documents[np.repeat(open_blocks, np.diff(found.starts, append=len(found.documents)))]
            rows = rows[~seen[rows]]
            seen[rows] = True
            scores = self.parts[np.ix_(rows, terms)].sum(axis=1)
            good = np.flatnonzero(scores >= least)
            if len(good) > k:
                good = good[np.lexsort((self.ids[rows[good]], -scores[good]))[:k]]
            best = sorted([*best, *zip((-scores[good]).tolist(), self.ids[rows[good]].tolist(), strict=True)])[:k]
        return best


def _shard(ids: np.ndarray, owner: np.ndarray, term: np.ndarray, part: np.ndarray, together: list[np.ndarray]) -> Shard:
    """Put documents with equal least hashes of their terms next to each other: the more two share, the likelier."""
    signs = np.full((3, len(ids)), np.iinfo(np.uint64).max, np.uint64)
    for seed, sign in enumerate(signs):
        np.minimum.at(sign, owner, mix(term.astype(np.uint64) + np.uint64(seed + 1 << 40)))
    order = np.lexsort(signs)
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    parts = np.zeros((len(ids), len(together)), np.int64)
    parts[place[owner], term] = part
    return Shard(ids[order], parts, together)


def collect_statistics(docs: DataFrame, queries: Queries) -> Statistics:
    """One pass over all documents; each task sums its own before Spark adds up the tasks' sums."""
    shipped = docs.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(shipped.value.terms) + 2, np.int64)
        for batch in batches:
            for _, texts in _groups(batch.column(1).to_pylist()):
                _, term, _, sizes = shipped.value.counts(texts)
                sums[:2] += np.count_nonzero(sizes), sizes.sum()
                sums[2:] += np.bincount(term, minlength=len(sums) - 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["place", "value"])

    found = docs.mapInArrow(run, "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).collect()
    sums = np.zeros(len(queries.terms) + 2, np.int64)
    for row in found:
        sums[row["place"]] = row["value"]
    return Statistics(int(sums[0]), int(sums[1]), sums[2:])


def _best_documents(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Every task's ``k`` best documents for each query."""
    statistics = collect_statistics(docs, queries)
    shipped = docs.sparkSession.sparkContext.broadcast((queries, statistics))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, known = shipped.value
        weights, together = known.weights(), asked.together()
        size = max(_BLOCK_DOCUMENTS, min(_LARGEST_SHARD, _SHARD_CELLS // len(together)))
        best: list[list[tuple[int, int]]] = [[] for _ in asked.held]

        def search(ids: np.ndarray, texts: list[str | None]) -> None:
            counted = [(first, *asked.counts(part)) for first, part in _groups(texts)]
            owner = np.concatenate([first + c[0] for first, *c in counted])
            term, times = (np.concatenate([c[i] for c in counted]) for i in (2, 3))
            part = known.parts(times, np.concatenate([c[4] for c in counted])[owner], weights[term])
            shard = _shard(ids, owner, term, part, together)
            highest = shard.parts.max(axis=0)
            for place, held in enumerate(asked.held):
                best[place] = shard.search(held, best[place], k, highest)

        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_pylist()
            for at in range(0, len(texts), size):
                search(ids[at:at + size], texts[at:at + size])
        rows = [(place, doc, -score) for place, found in enumerate(best) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["query", "doc", "score"])

    return docs.filter("doc IS NOT NULL").mapInArrow(run, "query long, doc long, score long")


def _query_passes(items: DataFrame, limit: int) -> Iterator[list[tuple[object, np.ndarray]]]:
    """The queries in parts of at most ``limit`` terms, or one longer query."""
    part, size = [], 0
    for item, text in items.toLocalIterator():
        terms = np.unique(_terms([text])[0])
        if part and size + len(terms) > limit:
            yield part
            part, size = [], 0
        if len(terms):
            part.append((item, terms))
            size += len(terms)
    if part:
        yield part


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, document: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text", terms_per_pass: int = QUERY_TERMS_PER_PASS) -> DataFrame:
    """The ``k`` best rows of ``docs`` for each row of ``items``: item, ``rank`` from 1, document and ``score``.

    A score adds, over the item's distinct terms in the document, the term's
    weight times its saturated frequency, all in whole numbers.  Only scores
    above 0 count, and equal ones rank by ascending document id.  Texts that are
    NULL or have no terms match nothing; repeated rows rank one by one, and rows
    without a document id are left out, though the statistics count them.

    Every ``terms_per_pass`` query terms take two more passes over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{document}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    item_type = items.schema[item].dataType.simpleString()
    best = spark.createDataFrame([], f"item {item_type}, number long, doc long, score long")
    for number, rows in enumerate(_query_passes(items.select(item, item_text), terms_per_pass)):
        queries = Queries.of(rows)
        names = spark.createDataFrame([(i, name) for i, name in enumerate(queries.ids)], f"query long, item {item_type}")
        found = _best_documents(texts, queries, k).join(names, "query")
        best = best.unionByName(found.select("item", (F.col("query") + (number << 40)).alias("number"), "doc", "score"))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        F.col("item").alias(item), "rank", F.col("doc").alias(document), "score")
