"""Fingerprints of whole texts that compare them as a dictionary compressor would.

A text is parsed from the left into phrases, each the shortest piece that has
not been a phrase before.  Texts that share content share phrases, so the
overlap of two phrase sets says how well one text would compress with the
other's dictionary.  The fingerprint is the smallest hashes of the phrase set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.llm.hashing import span_hashes

HASHES = 128
_USUAL_LENGTH = 3


def phrase_ends(text: str) -> list[int]:
    """End of every phrase of ``text``; what is left at the end, if seen before, is no phrase.

    All beginnings of a phrase are phrases too, so the search for the shortest
    new piece can start at a usual length and go either way.
    """
    seen = {""}
    ends, start, size = [], 0, len(text)
    while start < size:
        end = start + _USUAL_LENGTH
        piece = text[start:end]
        if piece in seen:
            while piece in seen and end < size:
                end += 1
                piece = text[start:end]
            if piece in seen:
                break
        else:
            shorter = piece[:-1]
            while shorter not in seen:
                piece, shorter = shorter, shorter[:-1]
        seen.add(piece)
        start += len(piece)
        ends.append(start)
    return ends


def _fingerprint(text: str | None, hashes: int) -> str:
    ends = np.array(phrase_ends(text or ""), np.int64)
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.unique(span_hashes(codes, ends) >> np.uint64(32))[:hashes]
    return found.astype(">u4").tobytes().hex()


def fingerprint(text: Column, hashes: int = HASHES) -> Column:
    """Up to ``hashes`` smallest 32-bit phrase hashes as hexadecimal text; empty for an empty or NULL text."""

    @F.pandas_udf("string")
    def of_texts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([_fingerprint(t, hashes) for t in texts], dtype=object)

    return of_texts(text)


def likeness(left: Column, right: Column, hashes: int = HASHES) -> Column:
    """Estimated share of phrases that two fingerprinted texts have in common, from 0 to 1.

    Of the smallest hashes in either fingerprint, the share that is in both.
    Two empty texts are alike.  NULL if either is NULL.
    """

    def share(a: str, b: str) -> float:
        one, two = (np.frombuffer(bytes.fromhex(x), ">u4") for x in (a, b))
        smallest = np.union1d(one, two)[:hashes]
        both = np.intersect1d(one, two, assume_unique=True)
        return float((both <= smallest[-1]).sum() / len(smallest)) if len(smallest) else 1.0

    @F.pandas_udf("double")
    def compare(lefts: pd.Series, rights: pd.Series) -> pd.Series:
        return pd.Series([None if a is None or b is None else share(a, b) for a, b in zip(lefts, rights)], dtype=float)

    return compare(left, right)
