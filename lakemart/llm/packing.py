"""Pack tokenised documents into fixed-length training sequences.

Documents are dealt at random over groups of bounded size, and every group is
packed on its own by first-fit decreasing: pieces in falling length, each into
the first sequence with room, which a tournament tree over the sequences' room
finds in logarithmic time.  What room is left is then closed by cutting up the
emptiest sequences, and the last few tokens of a group become short sequences
whose lengths are powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_BYTES = 4
_MAX_CACHED_WORDS = 800_000

PIECES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class TokenIds:
    """Token ids of texts as little-endian unsigned 32-bit integers, end id included.

    If the tokenizer drops white space, texts are encoded word by word and the
    ids of words met before are reused.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end = np.array([end_id], "<u4").tobytes()
        self._cache: dict[bytes, bytes] = {}
        one, two, both = self._encode(["a", "b.", " a \n\tb. "])
        self._by_word = one + two == both

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        for text in texts:
            if not self._by_word:
                yield self._encode([text or ""])[0] + self._end
                continue
            words = (text or "").encode("utf-8").split()
            new = list({w for w in words if w not in self._cache})
            if len(self._cache) + len(new) > _MAX_CACHED_WORDS:
                self._cache, new = {}, list(set(words))
            self._cache.update(zip(new, self._encode([w.decode() for w in new]), strict=True))
            yield b"".join(map(self._cache.__getitem__, words)) + self._end


@lru_cache(maxsize=1)
def _worker_token_ids(tokenizer_json: str, end_id: int) -> TokenIds:
    """One encoder for all tasks of a Python worker, so that they share the words met."""
    return TokenIds(tokenizer_json, end_id)


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indexes into ``lengths``: longest first, each into the first bin with room for it.

    The tree's leaves are the bins' room and every inner node is the larger of
    its two children, so the first bin with enough room is found from the root.
    """
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins: list[list[int]] = []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        need, node = lengths[item], 1
        while node < leaves:
            node *= 2
            node += room[node] < need
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


Piece = tuple[int, int, int]


def _close_gaps(sequences: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Cut the pieces of the emptiest sequences into the room of the others; split the rest by powers of two."""
    filled = sorted(((sum(p[2] for p in s), i) for i, s in enumerate(sequences)), reverse=True)
    first, last = 0, len(filled) - 1
    room = capacity - filled[0][0] if filled else 0
    while first < last:
        if not room:
            first += 1
            room = capacity - filled[first][0]
            continue
        source = sequences[filled[last][1]]
        document, start, length = source.pop()
        part = min(length, room)
        sequences[filled[first][1]].append((document, start, part))
        room -= part
        if part < length:
            source.append((document, start + part, length - part))
        elif not source:
            last -= 1
    if not filled:
        return []
    rest = sequences[filled[first][1]]
    left = sum(p[2] for p in rest)
    if left == capacity:
        return [s for s in sequences if s]
    sequences[filled[first][1]] = []
    for bit in range(left.bit_length() - 1, -1, -1):
        want, short = left & 1 << bit, []
        while want:
            document, start, length = rest.pop()
            part = min(length, want)
            short.append((document, start, part))
            want -= part
            if part < length:
                rest.append((document, start + part, length - part))
        sequences.append(short)
    return [s for s in sequences if s]


def pack_group(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces (document, start, length) that hold every token of the group's documents once."""
    whole = [[(d, at, capacity)] for d, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    rest = [(d, n - n % capacity, n % capacity) for d, n in enumerate(lengths) if n % capacity]
    packed = [[rest[i] for i in items] for items in first_fit_decreasing([r[2] for r in rest], capacity)]
    return whole + _close_gaps(packed, capacity)


def pack_documents(docs: DataFrame, tokenizer_path: str, document: str = "doc_id", text: str = "text",
                   sequence_length: int = 2048, end_id: int = 1, group_tokens: int = 1 << 22, seed: int = 11) -> DataFrame:
    """All of ``docs`` as pieces of sequences of at most ``sequence_length`` tokens.

    A document is its text's tokens and ``end_id``; a NULL text has only that.
    One row per piece: the document's id, ``start`` (its tokens before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence, whose pieces follow each
    other without a gap.  Repeated rows are separate documents.

    A sequence is full or its length is a power of two.  Groups hold about
    ``group_tokens`` tokens, or one longer document, which bounds a task's memory.
    The tokenizer file is read where the job is started and sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        encode = _worker_token_ids(tokenizer_json.value, end_id)
        context = TaskContext.get()
        sequence = (context.partitionId() if context else 0) << 40

        def packed(keys: list, ids: list[bytes]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows: list[tuple] = []
            for pieces in pack_group([len(x) // ID_BYTES for x in ids], sequence_length):
                at = 0
                for number, start, length in pieces:
                    part = ids[number][ID_BYTES * start : ID_BYTES * (start + length)]
                    rows.append((keys[number], start, length, part, len(ids[number]) // ID_BYTES, sequence, at))
                    at += length
                sequence += 1
                if len(rows) > 4000:
                    yield to_batch(rows)
                    rows = []
            if rows:
                yield to_batch(rows)

        def to_batch(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [key_type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)], names=names)

        key_type, keys, ids, size = None, [], [], 0
        for batch in batches:
            key_type = batch.column(0).type
            for key, tokens in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist()), strict=True):
                if size and size + len(tokens) > group_tokens * ID_BYTES:
                    yield from packed(keys, ids)
                    keys, ids, size = [], [], 0
                keys.append(key)
                ids.append(tokens)
                size += len(tokens)
        if keys:
            yield from packed(keys, ids)

    names = [document, *(part.split()[0] for part in PIECES.split(", "))]
    rows = docs.select(F.col(document), F.col(text).alias("_text")).withColumn("_order", F.xxhash64(F.lit(seed), document, "_text"))
    dealt = rows.repartition("_order").sortWithinPartitions("_order", document).select(document, "_text")
    kind = docs.schema[document].dataType.simpleString()
    return dealt.mapInArrow(pack, f"`{document}` {kind}, {PIECES}")


def packing_report(docs: DataFrame, tokenizer_path: str, **options) -> DataFrame:
    """The packed pieces of ``docs`` with a checksum in place of their ids."""
    pieces = pack_documents(docs, tokenizer_path, **options)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
