"""Approximate string join: pairs of strings at most one edit apart.

Two strings are at most one edit (a character inserted, removed or replaced)
apart only if they are equal after removing at most one character from each.
So every string offers itself and its variants with one character removed, as
hashes, and strings that meet in a variant are compared with ``levenshtein``.
No pair is lost, whatever the strings' length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _variants(df: DataFrame, text: str, name: str) -> DataFrame:
    """One row per text and hash of the text or of one of its variants."""
    whole = F.col(text)
    without = F.transform(F.sequence(F.lit(0), F.length(whole)), lambda i: F.xxhash64(F.concat(
        F.substring(whole, F.lit(1), F.greatest(i - 1, F.lit(0))), F.substring(whole, i + 1, F.length(whole)))))
    return df.select(whole.alias(name), F.explode(F.array_distinct(without)).alias("variant"))


def similar_pairs(left: DataFrame, right: DataFrame, text: str) -> DataFrame:
    """Pairs ``(left_text, right_text, distance)`` with an edit distance of 0 or 1.

    ``left`` and ``right`` hold one distinct, non-NULL ``text`` per row.
    """
    # Spark judges a side by its size before the variants are made, and would broadcast far more than it can hold.
    candidates = _variants(left, text, "left_text").join(_variants(right, text, "right_text").hint("merge"), "variant")
    close = candidates.filter(F.abs(F.length("left_text") - F.length("right_text")) <= 1).select("left_text", "right_text").distinct()
    return close.withColumn("distance", F.levenshtein("left_text", "right_text", 1)).filter("distance >= 0")
