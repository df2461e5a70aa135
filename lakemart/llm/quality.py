"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Every rule is a measure of a text that is high for junk.  Labelled documents
decide, per stratum and rule, from which value on a text is rejected.  Cutoffs
are tried from the mildest on, each only if an exact binomial test has shown
the one before to reject at most the allowed share of good texts; of those
that pass, the mildest that rejects the most bad texts is used.  The test level
is divided by the number of strata and rules, so all guarantees hold together.
A stratum with too few labels to prove anything rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.llm.arrow import map_columns
from lakemart.llm.hashing import mix, word_sequences
from lakemart.session import checkpoint_root

RULES = ("symbols", "repeated_words", "repeated_lines", "capitals", "odd_word_length")
STEPS = 50
MAX_STRATA = 10_000
_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\f\r"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: np.ndarray, window: int = 3) -> int:
    """Words inside runs of ``window`` words that occur at least twice in the text."""
    runs = len(words) - window + 1
    if runs < 2:
        return 0
    rolled = sum(mix(words[i : i + runs] + np.uint64(i)) * np.uint64(2 * i + 1) for i in range(window))
    _, place, counts = np.unique(rolled, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i : i + runs] |= counts[place] > 1
    return int(covered.sum())


def _repeated_lines(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines)), len(lines)


def _capitals(text: str) -> int:
    """Letters A to Z."""
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return int(((codes - np.uint8(65)) < 26).sum())


def _measure(batch: dict[str, list]) -> list[dict]:
    rows = []
    for text, words in zip(batch["text"], word_sequences(batch["text"]), strict=True):
        text, n = text or "", len(words)
        chars = len(text) - sum(map(text.count, _SPACES))
        symbols = sum(map(text.count, _SYMBOLS))
        again, lines = _repeated_lines(text)
        repeats = repeated_words(words)
        capitals = _capitals(text)
        shares = (symbols / max(n, 1), repeats / max(n, 1), again / max(lines, 1), capitals / max(chars, 1),
                  abs(chars / max(n, 1) - 6) / 12)
        rows.append((n, chars, symbols, again, repeats, [min(int(s * STEPS), STEPS) for s in shares]))
    return [dict(zip((*_COUNTS, "levels"), zip(*rows), strict=True)) | {k: v for k, v in batch.items() if k != "text"}] if rows else []


def with_measures(docs: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns, exact counts over the whole text, and ``levels``: every rule's value in ``STEPS`` steps."""
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(c, T.LongType()) for c in _COUNTS]
                          + [T.StructField("levels", T.ArrayType(T.IntegerType()))])
    return map_columns(docs, {c: c for c in keep} | {"text": text}, _measure, schema)


def is_limited(rejected: int, good: int, share: float, level: float) -> bool:
    """Whether ``rejected`` of ``good`` texts prove, at the test ``level``, a true rejected share of at most ``share``.

    That is so if a share of ``share`` would give so few or fewer with a
    probability of at most ``level``; the same as the exact upper bound test.
    """
    if good == 0 or rejected >= share * good:
        return False
    log = (math.lgamma(good + 1) - math.lgamma(rejected + 1) - math.lgamma(good - rejected + 1)
           + rejected * math.log(share) + (good - rejected) * math.log1p(-share))
    term = total = math.exp(log)
    for k in range(rejected, 0, -1):
        term *= k * (1 - share) / ((good - k + 1) * share)
        total += term
        if term < 1e-12 * total:
            break
    return total <= level


def choose_cutoff(good: np.ndarray, bad: np.ndarray, share: float, level: float) -> int | None:
    """The least value that is rejected, given how many good and bad texts have each value; None to reject none."""
    best, most = None, 0
    for cutoff in range(len(good) - 1, 0, -1):
        if not is_limited(int(good[cutoff:].sum()), int(good.sum()), share, level):
            break
        if bad[cutoff:].sum() > most:
            best, most = cutoff, bad[cutoff:].sum()
    return best


def learn_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str, key: str = "doc_id", label: str = "quality",
                  false_share: float = 0.05, level: float = 0.05) -> dict[str | None, list[int | None]]:
    """Per stratum one cutoff for every rule, from labels 1 (good) and 0 (bad); other labels are ignored.

    All rules together reject at most ``false_share`` of a stratum's good texts,
    in every stratum at once, but for a chance of ``level``.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).filter("_label IN (0, 1)")
    counts = (
        measured.join(known, F.col(key) == F.col("_key")).select(F.col(stratum).alias("stratum"), "_label", F.posexplode("levels"))
        .groupBy("stratum", "pos", "col", "_label").count().limit(MAX_STRATA * len(RULES) * 2 * (STEPS + 1) + 1).collect())
    tables: dict[str | None, np.ndarray] = {}
    for r in counts:
        tables.setdefault(r["stratum"], np.zeros((len(RULES), 2, STEPS + 1), np.int64))[r["pos"], r["_label"], r["col"]] += r["count"]
    if len(tables) > MAX_STRATA:
        raise ValueError(f"more than {MAX_STRATA} strata")
    tests = len(tables) * len(RULES)
    return {s: [choose_cutoff(good, bad, false_share / len(RULES), level / tests) for bad, good in table] for s, table in tables.items()}


def rejected_by_rules(cutoffs: dict[str | None, list[int | None]], stratum: Column, levels: Column) -> Column:
    """Whether any rule's value reaches its cutoff in the text's stratum; strata without cutoffs reject nothing."""
    rejected = F.lit(False)
    for name, row in cutoffs.items():
        hits = [levels[i] >= cutoff for i, cutoff in enumerate(row) if cutoff is not None]
        for hit in hits:
            rejected = rejected | (stratum.eqNullSafe(F.lit(name)) & hit)
    return rejected


def quality_report(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **options) -> DataFrame:
    """Per document: its counts, whether it fails the fixed limits, and whether it is kept.

    The fixed limits are fewer than 50 words, or more than half the words in
    repeated runs of three.  NULL and empty texts fail them.
    """
    checkpoint_root(docs.sparkSession)
    measured = with_measures(docs, ["doc_id", stratum]).checkpoint()
    cutoffs = learn_cutoffs(measured, labels, stratum, **options)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rejected = rejected_by_rules(cutoffs, F.col(stratum), F.col("levels"))
    return measured.select("doc_id", *_COUNTS, failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))
