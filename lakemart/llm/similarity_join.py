"""Exact join of documents whose sets of word shingles overlap, down to a given Jaccard similarity.

Documents with equal sets are one set from the start.  Two similar sets must
share keys, and which keys a set offers depends on its size.  Small sets offer
pairs of shingles, which few unrelated sets have in common; large sets, for
which pairs would be too many, offer single shingles whose inverted lists are
scanned.  The boundary is where the estimated cost over the corpus is least.
In both cases the first few shingles in a global order are enough, and the
order puts shingles that much of the corpus shares last.

Sets in one list are first held against the list's most typical set only, which
joins large groups of near copies without comparing all their members.  Of the
pairs that are not yet connected, those that share enough keys are compared,
unless the shingles that no unconnected set has, or the parities of the two
sets, already rule a link out.  Keys that exactly the same sets offer count as one
key with a weight, so long near copies do not meet once per shingle.
Every link is decided by an exact count over both whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrow import releasing
from lakemart.llm.hashing import mix, shingle_sets
from lakemart.operators.graph import connected_components
from lakemart.session import checkpoint_root, fresh_folder

_BLOCK_DOCUMENTS = 4096
_BLOCK_SHINGLES = 1 << 21
_KEYS_PER_BUCKET = 1 << 19
_ROWS_PER_BUCKET = 1 << 18
_PAIRS_PER_STEP = 1 << 20
_PAIRS_PER_CELL = 1_000
_LARGEST_BOUNDARY = 200
_CLASSES = 1024
_KEYS = "key long, set long, size int"


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` must share with any similar set."""
    return -(-percent * size // 100)


def may_be_similar(percent: int, boundary: int) -> str:
    """SQL that fails only for sets whose ``a_size``, ``b_size`` and number of shared ``keys`` rule out a link.

    Large sets offer their first shingles in one order.  What two of them share
    beyond is at most the larger number of shingles that either does not offer.
    """
    held_back = f"CEIL({percent} * GREATEST(a_size, b_size) / 100) - 1"
    overlap = f"CEIL({percent} * (a_size + b_size) / {100 + percent})"
    return (f"100 * LEAST(a_size, b_size) >= {percent} * GREATEST(a_size, b_size)"
            f" AND (GREATEST(a_size, b_size) <= {boundary} OR keys >= {overlap} - ({held_back}))")


def most_overlap(percent: int, boundary: int) -> str:
    """SQL for a number that a set reaches if it is similar to a smaller or equally large set that it isn't connected with.

    The number is the overlap needed or more.  If the large set offers no shared
    shingle that the other one holds back, all shared ones are ``open`` or not
    offered.  If it does, the other one offers all that it has before those, so
    it holds back at most as many shared ones as the large set doesn't offer.
    For the smaller set of a pair this does not hold.
    """
    return f"IF(size > {boundary}, open + CEIL({percent} * size / 100) - 1, size)"


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether the set has an odd number of shingles in each of ``_CLASSES`` classes, as bits of 64-bit integers."""
    odd = np.bincount((shingles % np.uint64(_CLASSES)).astype(np.int64), minlength=_CLASSES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def size_boundary(sizes: dict[int, int], percent: int, scan_cost: float = 3.0) -> int:
    """Largest size that offers pairs of shingles: where pairs to write and lists to scan cost least.

    ``sizes`` counts sets by size.  An entry in a list costs ``scan_cost`` times
    a pair, as lists of single shingles also bring unrelated sets together.
    Sets that may be similar to a set beyond the boundary are in the lists too.
    """
    def cost(boundary: int) -> float:
        pairs = sum(c * math.comb(n - least_overlap(n, percent) + 2, 2) for n, c in sizes.items() if 1 < n <= boundary)
        lists = sum(c * (n - least_overlap(n, percent) + 1) for n, c in sizes.items() if n >= least_overlap(boundary + 1, percent))
        return pairs + scan_cost * lists

    return min(range(_LARGEST_BOUNDARY), key=cost)


def _set_id(shingles: np.ndarray) -> int:
    places = np.uint64(len(shingles)) + mix(shingles).sum(dtype=np.uint64)
    return int(mix(np.array([places]))[0].astype(np.int64))


def shingle_statistics(docs: DataFrame, common_share: float) -> DataFrame:
    """Per document its id, set size, set id and parities; one row per block also has ``common`` shingles and their ``holders``.

    These are the shingles that at least ``common_share`` of the block's
    documents have.  A block ends after some thousand documents or a few million
    shingles, so long texts take no more memory than short ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, size = [], [], 0

        def block() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(sets), return_counts=True)
            frequent = counts >= max(5, common_share * len(sets))
            rest = [None] * (len(ids) - 1)
            return pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int32()),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([parities(s) for s in sets], pa.list_(pa.int64())),
                pa.array([found[frequent].view(np.int64), *rest], pa.list_(pa.int64())),
                pa.array([counts[frequent], *rest], pa.list_(pa.int64()))], names=["doc", "size", "set", "parities", "common", "holders"])

        for batch in batches:
            for doc, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1).to_pylist()), strict=True):
                ids.append(doc)
                sets.append(shingles)
                size += len(shingles)
                if len(ids) == _BLOCK_DOCUMENTS or size >= _BLOCK_SHINGLES:
                    yield block()
                    ids, sets, size = [], [], 0
        if ids:
            yield block()

    return docs.mapInArrow(releasing(run), "doc long, size int, set long, parities array<long>, common array<long>, holders array<long>")


def common_shingles(counted: DataFrame, common_share: float) -> np.ndarray:
    """Shingles that reach ``common_share`` of all documents by the blocks where they are common; at most the mean set size over it."""
    found = counted.filter("common IS NOT NULL").select(F.explode(F.arrays_zip("common", "holders")).alias("s")).groupBy("s.common").agg(
        F.sum("s.holders").alias("holders")).filter(F.col("holders") >= max(5, common_share * counted.count()))
    return np.sort(np.array([r["common"] for r in found.select("common").toLocalIterator()], np.int64).view(np.uint64))


def _offered_keys(shingles: np.ndarray, common: np.ndarray, percent: int, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of one set and whether each is common."""
    size = len(shingles)
    is_common = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles if len(common) else np.zeros(size, bool)
    ordered = np.concatenate([shingles[~is_common], shingles[is_common]])
    rare = size - int(is_common.sum())
    keys, shared = [np.empty(0, np.uint64)], [np.empty(0, bool)]
    if 1 < size <= boundary:
        first, second = np.triu_indices(min(size, size - least_overlap(size, percent) + 2), 1)
        keys.append(mix(mix(ordered[first]) + ordered[second]))
        shared.append(first >= rare)
    if size >= least_overlap(boundary + 1, percent):
        count = size - least_overlap(size, percent) + 1
        keys.append(ordered[:count])
        shared.append(np.arange(count) >= rare)
    return np.concatenate(keys), np.concatenate(shared)


_ENTRY = np.dtype([("key", "<i8"), ("set", "<i8"), ("size", "<i4"), ("common", "?")])


def shared_keys(docs: DataFrame, common: np.ndarray, percent: int, boundary: int, buckets: int) -> DataFrame:
    """Keys that at least two different sets offer, with those sets.

    Keys travel packed by bucket.  Common ones are known to be shared, so their
    entries are spread over all buckets instead of meeting in one.  Of equal
    sets in one task only the first offers its keys.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(common)

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offered = set()
        for batch in batches:
            parts = []
            for shingles in shingle_sets(batch.column(1).to_pylist()):
                if len(shingles) and (name := _set_id(shingles)) not in offered:
                    offered.add(name)
                    keys, is_common = _offered_keys(shingles, shipped.value, percent, boundary)
                    part = np.empty(len(keys), _ENTRY)
                    part["key"], part["set"], part["size"] = keys.view(np.int64), name, len(shingles)
                    part["common"] = is_common
                    parts.append(part)
            if not parts:
                continue
            entries = np.concatenate(parts)
            place = np.where(entries["common"], entries["key"] ^ entries["set"], entries["key"]).view(np.uint64)
            place = (mix(place) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            found, starts = np.unique(place[order], return_index=True)
            packed = [p.tobytes() for p in np.split(entries[order], starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(packed, pa.binary())], names=["bucket", "entries"])

    def keep_shared(table: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(table.column("entries").to_pylist()), _ENTRY)
        entries = entries[np.lexsort((entries["set"], entries["key"]))]
        new_key = np.diff(entries["key"], prepend=entries["key"][0] - 1) != 0
        entries = entries[new_key | (np.diff(entries["set"], prepend=entries["set"][0]) != 0)]
        _, place, counts = np.unique(entries["key"], return_inverse=True, return_counts=True)
        entries = entries[(counts[place] > 1) | entries["common"]]
        return pa.table({name: np.ascontiguousarray(entries[name]) for name in ("key", "set", "size")})

    return docs.mapInArrow(releasing(offer), "bucket long, entries binary").groupBy("bucket").applyInArrow(keep_shared, _KEYS)


def meeting_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different components that share keys, with both sizes and the ``keys`` they share.

    ``entries`` has a row per key and set.  Pairs are counted within a bucket of
    keys, so two long texts with many keys in common give one row per bucket,
    not one per key.  Pairs are left out if their sizes, the larger set's
    ``reach`` or their parities rule a link out: every class with different
    parities has a shingle that only one of the two sets has.
    """
    buckets = 1 + entries.count() // _ROWS_PER_BUCKET

    def meet(table: pa.Table) -> pa.Table:
        key, name, size, component, reach, weight = (table.column(c).to_numpy() for c in ("key", "set", "size", "component", "reach", "weight"))
        bits = table.column("parities").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(key), -1)
        order = np.lexsort((name, size, key))
        key, name, size, component, reach, weight = (x[order].astype(np.int64) for x in (key, name, size, component, reach, weight))
        found, held = np.empty((0, 5), np.int64), []
        first, step = np.arange(len(key)), 0
        while len(first):
            step += 1
            first = first[first + step < len(key)]
            other = first + step
            near = (key[first] == key[other]) & (100 * size[first] >= percent * size[other])
            first, other = first[near], other[near]
            sizes = size[first] + size[other]
            fits = (component[first] != component[other]) & ((100 + percent) * reach[other] >= percent * sizes)
            a, b, sizes = first[fits], other[fits], sizes[fits]
            differing = np.bitwise_count(bits[order[a]] ^ bits[order[b]]).sum(axis=1, dtype=np.int64)
            fits = (100 + percent) * differing <= (100 - percent) * sizes
            a, b = a[fits], b[fits]
            held.append(np.stack([name[a], name[b], size[a], size[b], weight[a]], axis=1))
            if sum(map(len, held)) >= _PAIRS_PER_STEP:
                found, held = _added_up(np.concatenate([found, *held])), []
        found = _added_up(np.concatenate([found, *held]))
        return pa.table({c: np.ascontiguousarray(found[:, i]) for i, c in enumerate(("a", "b", "a_size", "b_size", "keys"))})

    met = entries.select(
        F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket"), "key", "set", "size", "component", "reach", "weight", "parities"
    ).groupBy("bucket").applyInArrow(meet, "a long, b long, a_size long, b_size long, keys long")
    return met.groupBy("a", "b", "a_size", "b_size").agg(F.sum("keys").alias("keys"))


def _added_up(rows: np.ndarray) -> np.ndarray:
    """One row per pair in the first two columns, with the sum of the last column."""
    if not len(rows):
        return rows
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    starts = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
    return np.column_stack([rows[starts, :4], np.add.reduceat(rows[:, 4], starts)])


def similar_pairs(pairs: DataFrame, holders: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar.  ``holders`` names a document in ``texts`` for every set.

    Pairs are dealt over a square of cells by both ids.  A text travels once to
    each cell that needs it, however many pairs there it is in, and a set in
    very many pairs is spread over a whole row of cells.
    """
    side = 1 + math.isqrt(pairs.count() // _PAIRS_PER_CELL)
    cell = (F.pmod("a", F.lit(side)) * side + F.pmod("b", F.lit(side))).alias("cell")
    placed = pairs.select(cell, "a", "b")
    wanted = placed.select(F.col("cell").alias("at"), F.explode(F.array("a", "b")).alias("set")).distinct().join(
        holders.select("set", "doc"), "set")
    needed = texts.join(wanted, "doc").select("at", "set", "text")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        held = dict(zip(right.column("set").to_pylist(), shingle_sets(right.column("text").to_pylist()), strict=True))
        links = []
        for a, b in zip(left.column("a").to_pylist(), left.column("b").to_pylist(), strict=True):
            both = np.concatenate([held[a], held[b]])
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= percent * (len(both) - common):
                links.append((a, b))
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return placed.groupBy("cell").cogroup(needed.groupBy("at")).applyInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, document: str = "doc_id", text: str = "text", percent: int = 75,
                   common_share: float = 0.001) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of distinct five-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths; the component is the
    least document id that links lead to.  Texts of fewer than five words have
    their word sequence as only shingle.  NULL texts and texts without words
    have none and are linked with nothing.

    ``common_share`` only orders shingles and changes no result.  The common
    shingles sent to all tasks number at most the mean set size over it.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(document).cast("long").alias("doc"), F.col(text).alias("text"))
    counted = shingle_statistics(texts, common_share).checkpoint()
    common = common_shingles(counted, common_share)
    by_size = counted.groupBy(F.least("size", F.lit(2 * _LARGEST_BOUNDARY)).alias("n")).agg(
        F.count("*").alias("sets"), F.sum("size").alias("shingles")).collect()
    boundary = size_boundary({r["n"]: r["sets"] for r in by_size}, percent)
    buckets = 1 + sum(r["shingles"] for r in by_size) * (100 - percent) // 100 // _KEYS_PER_BUCKET
    folder = fresh_folder(spark, "similar")
    shared_keys(texts, common, percent, boundary, buckets).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    sets = keys.groupBy("set").agg(F.count("*").alias("shared"), F.first("size").alias("size")).checkpoint()
    holders = counted.groupBy("set").agg(F.min("doc").alias("doc"), F.first("parities").alias("parities")).join(sets.select("set"), "set").checkpoint()
    possible = F.expr(may_be_similar(percent, boundary))

    typical = keys.join(sets.select("set", (F.col("shared") / F.col("size")).alias("share")), "set")
    leaders = typical.groupBy("key").agg(F.max(F.struct("share", "set", "size")).alias("leader"))
    led = keys.join(leaders, "key").filter("set <> leader.set").groupBy(
        F.col("set").alias("a"), F.col("leader.set").alias("b"), F.col("size").alias("a_size"), F.col("leader.size").alias("b_size")
    ).agg(F.count("*").alias("keys")).filter(possible)
    best = led.groupBy("a").agg(F.max(F.struct("keys", "b"))["b"].alias("b")).checkpoint()
    links = similar_pairs(best, holders, texts, percent).checkpoint()
    merged = connected_components(_both_ways(links), sets.select("set"), "set")

    placed = keys.join(merged, "set")
    open_keys = placed.groupBy("key").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.bit_xor(F.xxhash64("set")).alias("list")
    ).filter("x < y").groupBy("list").agg(F.min("key").alias("key"), F.count("*").alias("weight")).select("key", "weight")
    placed.join(open_keys, "key").write.parquet(f"{folder}/open")
    unsettled = spark.read.parquet(f"{folder}/open")
    bounds = unsettled.groupBy("set", "size").agg(F.sum("weight").alias("open")).select("set", F.expr(most_overlap(percent, boundary)).alias("reach"))
    left = unsettled.join(bounds.join(holders.select("set", "parities"), "set"), "set")
    rest = meeting_pairs(left, percent).filter(possible).select("a", "b").checkpoint()
    every = links.unionByName(similar_pairs(rest, holders, texts, percent))
    components = connected_components(_both_ways(every), sets.select("set"), "set")

    grouped = counted.join(components, "set", "left").withColumn("component", F.coalesce("component", "set"))
    least = grouped.filter("set IS NOT NULL").groupBy("component").agg(F.min("doc").alias("least"))
    return grouped.join(least, "component", "left").select(
        F.col("doc").alias(document), F.col("size").cast("long").alias("n_shingles"), F.coalesce("least", "doc").alias("component_id"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))).alias("e")).select("e.*")
