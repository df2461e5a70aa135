"""Byte-level BPE: texts to token ids and back by a file of ranked byte sequences.

The distinct words of a block of documents are encoded together.  A word starts
with one token per byte.  Each step looks up all neighbouring pairs of all
unfinished words and merges the pair with the lowest rank in each.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrow import releasing
from lakemart.llm.pieces import blocks, list_array

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONGEST_WORD = 256
# No word reaches over a single space between other characters.
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
BLOCK_CHARS = 1 << 23
_NO_MERGE = np.iinfo(np.int32).max
_SLOTS = 1 << 20
_HASH_FACTOR = 0x9E3779B97F4A7C1
_BYTES_PER_STEP = 1 << 20
_TOKENS_PER_BATCH = 1 << 20


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Byte sequences and their ranks, which are the token ids, from lines of base64 text and a number."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class PairMerges:
    """Merges the bytes of words to tokens, always the pair with the lowest rank first and the leftmost of equals."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        self._size = max(ranks.values()) + 1
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self._size + right] = rank
        self._of_bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        # Chained by a hash, so that most pairs are found or missed at the first look.
        keys, merged = np.array([*pairs, -1], np.int64), np.array([*pairs.values(), _NO_MERGE], np.int32)
        slots = self._slot(keys)
        order = np.argsort(slots, kind="stable")
        self._keys, self._merged, slots = keys[order], merged[order], slots[order]
        self._first = np.searchsorted(slots, np.arange(_SLOTS + 1)).astype(np.int32)
        self._chain = int(np.diff(self._first).max())

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * _HASH_FACTOR) >> 40) & (_SLOTS - 1)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, or ``_NO_MERGE``."""
        keys = left.astype(np.int64).ravel() * self._size + right.ravel()
        slots = self._slot(keys)
        found = np.full(len(keys), _NO_MERGE, np.int32)
        at, end = self._first[slots], self._first[slots + 1]
        open_ = np.flatnonzero(at < end)
        for step in range(self._chain):
            place = at[open_] + step
            hit = self._keys[place] == keys[open_]
            found[open_[hit]] = self._merged[place[hit]]
            open_ = open_[~hit & (place + 1 < end[open_])]
        return found.reshape(left.shape)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """The token ids of each of the non-NULL ``words``; the time grows with the square of a word's length."""
        ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
        parts, first = [], 0
        while first < len(words):
            begin = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, begin + _BYTES_PER_STEP, side="right")))
            parts.append(self._encode_some(words.slice(first, last - first)))
            first = last
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def _encode_some(self, words: pa.Array) -> pa.ListArray:
        """Words with equally many tokens form a table; each merge moves a word to the next narrower one."""
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        tokens = self._of_bytes[np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8)]
        by_size = np.argsort(sizes, kind="stable")
        edges = np.searchsorted(sizes[by_size], np.arange(sizes.max() + 2))
        done, owner = [], np.empty(0, np.int64)
        table = np.empty((0, sizes.max()), np.int32)
        for width in range(sizes.max(), 0, -1):
            new = by_size[edges[width]:edges[width + 1]]
            owner = np.concatenate([owner, new])
            table = np.concatenate([table, tokens[starts[new][:, None] + np.arange(width)]])
            ranks = np.column_stack([self._ranks(table[:, :-1], table[:, 1:]), np.full(len(table), _NO_MERGE, np.int32)])
            place = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(table)), place]
            ended = lowest == _NO_MERGE
            done.append((owner[ended], table[ended]))
            owner, table, place = owner[~ended], table[~ended], place[~ended]
            row = np.arange(len(table))
            table[row, place] = lowest[~ended]
            kept = np.ones(table.shape, bool)
            kept[row, place + 1] = False
            table = table[kept].reshape(len(table), width - 1)
        counts = np.zeros(len(words), np.int64)
        for word, found in done:
            counts[word] = found.shape[1]
        begins = np.cumsum(counts) - counts
        ids = np.empty(counts.sum(), np.int32)
        for word, found in done:
            ids[begins[word][:, None] + np.arange(found.shape[1])] = found
        return list_array(pa.array(ids), counts)


def word_encoder(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function from a column of words to their token ids; its time grows with the square of a word's length."""
    merges = PairMerges(ranks)

    @F.arrow_udf("array<int>")
    def encode(words: pa.Array) -> pa.Array:
        return merges.encode(words)

    return encode


def encode_documents(docs: DataFrame, ranks_file: str, document: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``token_ids``, as the tiktoken library would give them.

    NULL and empty texts have no tokens.  No special tokens are used; their
    names in a text are ordinary text.  Words of more than ``LONGEST_WORD``
    bytes, such as long runs of one sign, are left to the library, as merging
    pair by pair would take too long.  Other columns of ``docs`` play no part.

    Each task takes its documents in blocks of ``BLOCK_CHARS`` characters and
    encodes a block's distinct words once.  Nothing is shuffled or stored.
    """
    id_type = docs.schema[document].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ranks = regex.compile(WORDS), read_ranks(ranks_file)
        merges, library = PairMerges(ranks), None
        for block in blocks(batches, _BETWEEN_WORDS.split, BLOCK_CHARS):
            found = block.cut(words.findall)
            pieces = pa.array(found.pieces, pa.string())
            long = pc.greater(pc.binary_length(pieces), LONGEST_WORD)
            ids = merges.encode(pc.if_else(long, "", pieces))
            if pc.any(long).as_py():
                library = library or tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
                others = pa.array([library.encode_ordinary(word) for word in pieces.filter(long).to_pylist()], pa.list_(pa.int32()))
                place = np.arange(len(pieces))
                place[long.to_numpy(zero_copy_only=False)] = len(pieces) + np.arange(len(others))
                ids = pa.concat_arrays([ids, others]).take(pa.array(place))
            yield from _documents(found.documents, found.counts, found.codes, ids)

    return docs.select(F.col(f"`{document}`"), F.col(f"`{text}`")).mapInArrow(releasing(run), f"`{document}` {id_type}, token_ids array<int>")


def _documents(documents: pa.Array, counts: np.ndarray, codes: np.ndarray, ids: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """The documents of a block with the ids of their words put together, some at a time."""
    ends = np.cumsum(counts)
    first = 0
    while first < len(documents):
        begin = ends[first] - counts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + _TOKENS_PER_BATCH)))
        part = ids.take(pa.array(codes[begin:ends[last - 1]]))
        edges = np.concatenate([ends[first:last] - counts[first:last], ends[last - 1:last]]) - begin
        places = part.offsets.to_numpy()[edges]
        yield pa.RecordBatch.from_arrays(
            [documents.slice(first, last - first), pa.ListArray.from_arrays(pa.array(places - places[0], pa.int32()), part.flatten())],
            names=["document", "token_ids"])
        first = last


def decode_tokens(token_ids: Column, ranks_file: str) -> Column:
    """The bytes of the tokens in the array ``token_ids``, put together; empty for no tokens."""
    ranks = read_ranks(ranks_file)
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.decode("latin-1")
    known = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return F.encode(F.array_join(F.transform(token_ids, lambda i: F.get(known, i)), ""), "ISO-8859-1")


def encoding_report(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document its number of tokens and digests of their ids and of the text that they give back."""
    encoded = encode_documents(docs, ranks_file)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode_tokens(F.col("token_ids"), ranks_file), 256).alias("decoded_sha256"))
