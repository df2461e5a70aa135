"""Documents in blocks with each block's distinct pieces of text, so that costly work runs once per distinct piece."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 1 << 25


def list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as lists of ``counts`` elements."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all runs of ``sizes`` whole numbers from ``starts``, one run after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Numbers(defaultdict):
    """Numbers new keys from 0 as they are asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number

    def of(self, keys: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int32, len(keys))


@dataclass
class Block:
    """Ids of documents, how many pieces each has, and for every piece its position among the distinct ``pieces``."""

    documents: pa.Array
    counts: np.ndarray
    codes: np.ndarray
    pieces: list[str]

    def cut(self, split: Callable[[str], list[str]]) -> Block:
        """The block with every piece cut further."""
        numbers = _Numbers()
        parts = [numbers.of(split(piece)) for piece in self.pieces]
        sizes = np.array([len(p) for p in parts], np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes[self.codes])])
        last = np.cumsum(self.counts)
        codes = np.concatenate([np.empty(0, np.int32), *parts])[runs((np.cumsum(sizes) - sizes)[self.codes], sizes[self.codes])]
        return Block(self.documents, ends[last] - ends[last - self.counts], codes, list(numbers))


def blocks(batches: Iterator[pa.RecordBatch], split: Callable[[str], list[str]], block_chars: int = BLOCK_CHARS) -> Iterator[Block]:
    """Blocks of the documents in batches of ids and texts; ``split`` cuts a text into pieces, and NULL is an empty text.

    A block ends with the text that reaches ``block_chars`` characters, or with its task.
    """
    ids, codes, numbers, size = [], [], _Numbers(), 0

    def take() -> Block:
        """What was gathered; nothing of it is kept here while the block is in use."""
        nonlocal ids, codes, numbers, size
        block = Block(pa.chunked_array(ids).combine_chunks(), np.array([len(c) for c in codes], np.int64), np.concatenate(codes), list(numbers))
        ids, codes, numbers, size = [], [], _Numbers(), 0
        return block

    for batch in batches:
        start = 0
        for place, value in enumerate(batch.column(1), 1):
            text = value.as_py() or ""
            codes.append(numbers.of(split(text)))
            size += len(text)
            if size >= block_chars:
                ids.append(batch.column(0).slice(start, place - start))
                yield take()
                start = place
        if start < batch.num_rows:
            ids.append(batch.column(0).slice(start))
    if ids:
        yield take()
