"""Stable 64-bit hashes of words and word shingles, computed with numpy for many texts at once.

Words are maximal runs of bytes other than space, tab, newline, vertical tab,
form feed and carriage return; ``A-Z`` counts as ``a-z``.  The hashes depend
only on the text, so they agree between processes, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that close values get unrelated hashes (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _BASE, dtype=np.uint64))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_SHORT_POWERS = _powers(256)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start position of every word in ``data``."""
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = np.flatnonzero(~_IS_SPACE[codes])
    if not len(inside):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    firsts = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    starts = inside[firsts]
    lengths = np.diff(firsts, append=len(inside))
    offsets = inside - np.repeat(starts, lengths)
    longest = int(lengths.max())
    powers = _SHORT_POWERS if longest <= len(_SHORT_POWERS) else _powers(longest)
    return np.add.reduceat(_BYTE_CODES[codes[inside]] * powers[offsets], firsts), starts


def _blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Lower-cased UTF-8 texts, grouped so that a block holds about a megabyte or one long text."""
    block: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if block and size + len(data) > _BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield block


def shingle_sets(texts: Iterable[str | None], words: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``words`` words.

    A text with fewer words has its whole word sequence as its one shingle; a
    NULL text or one without words has none.
    """
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for block in _blocks(texts):
        hashes, starts = word_hashes(b"\n".join(block))
        ends = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in block]))
        padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
        rolled = mix(sum(padded[i : i + len(hashes)] * weights[i] for i in range(words)) + np.uint64(words))
        begin = 0
        for end in ends:
            count = end - begin
            if count >= words:
                yield np.unique(rolled[begin : end - words + 1])
            elif count:
                yield mix(np.array([(hashes[begin:end] * weights[:count]).sum(dtype=np.uint64) + np.uint64(count)]))
            else:
                yield np.empty(0, np.uint64)
            begin = end


def span_hashes(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the consecutive, non-empty spans of ``codes`` that end at ``ends``."""
    if not len(ends):
        return np.empty(0, np.uint64)
    starts = np.concatenate([[0], ends[:-1]])
    lengths = ends - starts
    offsets = np.arange(ends[-1]) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    powers = _SHORT_POWERS if longest <= len(_SHORT_POWERS) else _powers(longest)
    return mix(np.add.reduceat((codes[: ends[-1]].astype(np.uint64) + np.uint64(1)) * powers[offsets], starts))


def word_sequences(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text the hashes of its words in order, upper and lower case apart."""
    for text in texts:
        yield word_hashes((text or "").encode("utf-8", "surrogatepass"))[0]
