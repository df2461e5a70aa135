"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The vector of an n-gram is the
product of its letters' vectors, each rotated by its place in the n-gram; a
text's vector is the sum over its n-grams, and a language's prototype the sum
over its texts.  A text gets the language whose prototype has the highest
cosine with it.  Vectors follow from code points alone, so nothing but the
prototypes, a few kilobytes per language, has to be learned or shipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.llm.arrow import releasing
from lakemart.llm.hashing import mix

UNDETERMINED = "und"
DIMENSIONS = 1024
MAX_LANGUAGES = 10_000
_PIECE_CHARS = 1 << 20
_BLOCK_TEXTS = 512
_COLUMNS = 4096
_KEPT_TRIGRAMS = 8 * _COLUMNS


class TextVectors:
    """Sums of trigram vectors for groups of texts; keeps the vectors of trigrams met before."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self._letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
        self._known: dict[int, int] = {}
        self._vectors = np.empty((_KEPT_TRIGRAMS, dimensions), np.int8)

    def _letter_vectors(self, codes: np.ndarray) -> np.ndarray:
        words = np.arange(self.dimensions // 64, dtype=np.uint64)
        bits = mix(mix(codes.astype(np.uint64) + np.uint64(1))[:, None] + words)
        return np.unpackbits(bits.astype("<u8").view(np.uint8).reshape(len(codes), -1), axis=1).astype(np.int8) * 2 - 1

    def _trigram_vectors(self, trigrams: np.ndarray) -> np.ndarray:
        """One row per trigram, each given as three code points of 21 bits."""
        keys = trigrams.tolist()
        if len(self._known) + len(keys) > _KEPT_TRIGRAMS:
            self._known = {}
        new = [k for k in keys if k not in self._known]
        if new:
            codes = np.array(new, np.int64)
            parts = [np.roll(self._letter_vectors(codes >> shift & 0x1FFFFF), place, axis=1)
                     for place, shift in enumerate((0, 21, 42))]
            first = len(self._known)
            self._known.update(zip(new, range(first, first + len(new)), strict=True))
            self._vectors[first:len(self._known)] = parts[0] * parts[1] * parts[2]
        return self._vectors[[self._known[k] for k in keys]].astype(np.float32)

    def _symbols(self, text: str) -> np.ndarray:
        """Lower-case letters as code points; every run of other characters as one 0."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(self._letters[codes], codes, 0).astype(np.int32)
        if not codes.any():
            return codes[:0]
        codes = np.concatenate([[0], codes, [0]]).astype(np.int32)
        return codes[(codes != 0) | (np.diff(codes, append=1) != 0)]

    def _blocks(self, texts: Iterable[str | None], groups: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        symbols, owners, size = [], [], 0
        for text, group in zip(texts, groups, strict=True):
            for at in range(0, len(text or ""), _PIECE_CHARS):
                part = self._symbols(text[at : at + _PIECE_CHARS])
                if symbols and (size + len(part) > _PIECE_CHARS or len(symbols) == _BLOCK_TEXTS):
                    yield np.concatenate(symbols), np.concatenate(owners)
                    symbols, owners, size = [], [], 0
                symbols.append(part)
                owners.append(np.full(len(part), group, np.int32))
                owners[-1][-2:] = -1
                size += len(part)
        if size:
            yield np.concatenate(symbols), np.concatenate(owners)

    def sums(self, texts: Iterable[str | None], groups: Iterable[int], count: int) -> np.ndarray:
        """``count`` vectors: for each group number the sum over its texts' trigrams."""
        total = np.zeros((count, self.dimensions))
        for symbols, owners in self._blocks(texts, groups):
            letters = np.flatnonzero(np.bincount(symbols))
            place = np.zeros(int(symbols.max(initial=0)) + 1, np.int64)
            place[letters] = np.arange(len(letters))
            small, n = place[symbols], len(letters)
            keys = ((small[:-2] * n + small[1:-1]) * n + small[2:])[owners[:-2] >= 0]
            first, rows = np.unique(owners[:-2][owners[:-2] >= 0], return_inverse=True)
            if not len(keys):
                continue
            if n**3 <= 1 << 22:
                found = np.flatnonzero(np.bincount(keys))
                lookup = np.zeros(n**3, np.int64)
                lookup[found] = np.arange(len(found))
                columns = lookup[keys]
            else:
                found, columns = np.unique(keys, return_inverse=True)
            trigrams = letters[found // n // n] << 42 | letters[found // n % n] << 21 | letters[found % n]
            for at in range(0, len(found), _COLUMNS):
                part = trigrams[at : at + _COLUMNS]
                inside = slice(None) if len(found) <= _COLUMNS else (columns >= at) & (columns < at + _COLUMNS)
                counts = np.bincount(rows[inside] * len(part) + columns[inside] - at, minlength=len(first) * len(part))
                total[first] += counts.reshape(len(first), -1).astype(np.float32) @ self._trigram_vectors(part)
        return total


def language_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang",
                        dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A prototype of length 1 for every language in ``docs``; rows with a NULL text or language teach nothing.

    Every task sums its own texts per language, so a language that holds most
    rows costs no more than another.  The prototypes come to the driver: at
    most ``MAX_LANGUAGES`` vectors, or an error.
    """
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("vector", T.ArrayType(T.DoubleType()))])

    def partial(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder, totals = TextVectors(dimensions), {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            names = sorted(set(langs))
            sums = encoder.sums(texts, map({x: i for i, x in enumerate(names)}.get, langs), len(names))
            for name, vector in zip(names, sums, strict=True):
                totals[name] = totals.get(name, 0) + vector
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()), pa.array([v.tolist() for v in totals.values()], pa.list_(pa.float64()))],
            names=["lang", "vector"])

    learned = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    places = learned.mapInArrow(releasing(partial), schema).select("lang", F.posexplode("vector"))
    summed = places.groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    vectors = summed.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "value")))["value"].alias("vector"))
    rows = vectors.limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    prototypes = {r["lang"]: np.array(r["vector"]) for r in sorted(rows)}
    return {k: v / np.linalg.norm(v) for k, v in prototypes.items() if v.any()}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> Column:
    """``struct(language, score)`` of the column ``text``: the nearest prototype and its cosine, from 0 to 1.

    The language is ``und`` and the score 0 for a NULL text, a text without
    letters, or when no prototype exists.  Equal cosines go to the language
    that sorts first.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[k] for k in names]).T if names else None
    dimensions = len(matrix) if names else DIMENSIONS

    def judge(encoder: TextVectors, texts: pd.Series) -> pd.DataFrame:
        vectors = encoder.sums(texts, range(len(texts)), len(texts))
        lengths = np.linalg.norm(vectors, axis=1)
        known = lengths > 0 if names else np.zeros(len(texts), bool)
        cosines = vectors @ matrix / np.maximum(lengths, 1e-9)[:, None] if names else np.zeros((len(texts), 1))
        best = cosines.argmax(axis=1)
        return pd.DataFrame({
            "language": np.where(known, np.array([*names, UNDETERMINED], object)[best], UNDETERMINED),
            "score": np.where(known, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0.0)})

    def judged(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = TextVectors(dimensions)
        for texts in parts:
            yield pd.concat([judge(encoder, texts[at:at + _BLOCK_TEXTS]) for at in range(0, len(texts), _BLOCK_TEXTS)] or [judge(encoder, texts)])

    @F.pandas_udf("language string, score double")
    def identify(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from releasing(judged)(parts)

    return identify(docs[text])


def with_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text",
                  language: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """``docs`` with the predicted language and its score in two more columns."""
    guess = "_identified_language"
    return docs.withColumn(guess, identify_language(docs, prototypes, text)).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in (language, score)],
        F.col(guess)["language"].alias(language), F.col(guess)["score"].alias(score))
