"""Where two tokenizers cut the same text: groups of tokens between common cuts, and which tokens go together.

A byte-level BPE of the ``tokenizers`` library (A) meets a SentencePiece model
(B).  The spans that both libraries report give the cuts between characters.
Where tokens hold parts of a character, their decoded bytes refine them.
No token reaches over a single space between two words, so every distinct word
of a block of documents is aligned once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.arrow import releasing
from lakemart.llm.pieces import Block, blocks, list_array, runs
from lakemart.session import fresh_folder

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_WORDS_PER_STEP = 1 << 17
_CHARS_PER_STEP = 1 << 17
_CHARS_PER_TEXT = 1 << 10  # both libraries take longer per word for single words and for long texts
_BLOCK_CHARS = 8 << 20
_B_IDS = 1 << 24
_Found = tuple[list[int], list[tuple[int, int]]]


def split_words(text: str) -> list[str]:
    """The text cut at single spaces between other characters; white space elsewhere stays in the words."""
    if text.split() == text.replace("\n", " ").split(" "):  # all white space stands alone
        return text.split(" ")
    return _BETWEEN_WORDS.split(text) if text else []


def _bytes_of_characters() -> dict[str, int]:
    """Which byte each character of a byte-level vocabulary stands for: itself if printable, else from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """Both tokenizers and the bytes of each of their tokens; loaded where it is first used, once in a Python worker."""

    def __init__(self, byte_level_file: str, piece_file: str):
        self.files = byte_level_file, piece_file

    def __reduce__(self):
        return _worker_pair, self.files

    @cached_property
    def a(self) -> tokenizers.Tokenizer:
        found = tokenizers.Tokenizer.from_file(self.files[0])
        found.encode_special_tokens = True
        found.post_processor = tokenizers.processors.ByteLevel(trim_offsets=False)
        return found

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_file=self.files[1])

    @cached_property
    def a_bytes(self) -> list[bytes]:
        values = _bytes_of_characters()
        known = {i: piece for piece, i in self.a.get_vocab().items()}
        return [bytes(values[c] for c in known[i]) if i in known and set(known[i]) <= values.keys() else b"" for i in range(max(known) + 1)]

    @cached_property
    def b_bytes(self) -> list[bytes]:
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    @cached_property
    def over_spaces(self) -> bool:
        """Whether a token can reach over a space between two words."""
        return any(re.search(r"\S ", piece.decode("utf-8", "replace")) for piece in [*self.a_bytes, *self.b_bytes])

    def splitter(self) -> Callable[[str], list[str]]:
        """``split_words`` if no token reaches over a space between words, else a function that leaves texts whole."""
        return (lambda text: [text] if text else []) if self.over_spaces else split_words

    def encode_a(self, texts: list[str]) -> list[_Found]:
        """Ids and spans of each text's A tokens."""
        return [(x.ids, x.offsets) for x in self.a.encode_batch(texts, add_special_tokens=False)]

    def encode_b(self, texts: list[str]) -> list[_Found]:
        """Ids and spans of each text's B tokens.  The model adds the first space itself, and its spans leave it out."""
        found = self.b.encode([text[1:] for text in texts], out_type="offset_mapping", num_threads=1)
        return [(x["ids"], x["offsets"]) for x in found]


@lru_cache(maxsize=1)
def _worker_pair(byte_level_file: str, piece_file: str) -> TokenizerPair:
    return TokenizerPair(byte_level_file, piece_file)


@dataclass
class Tokens:
    """Tokens of consecutive words: ids, spans in characters, and ends in bytes as decoded."""

    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    decoded: np.ndarray

    def between_characters(self) -> np.ndarray:
        """Character positions where one token ends and the next starts, without a character that both share."""
        return self.ends[np.append(self.begins[1:], self.ends[-1:]) == self.ends]


@dataclass
class Alignment:
    """Aligned words.  Links are pairs of token ids with how often they meet; ``links`` says where each word's start."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str | None]
    links: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


@dataclass
class Encoded:
    """Token ids of consecutive words, how many each word has, their spans from the word's start, and their sizes in bytes.

    A word that its tokens don't give back has none.
    """

    ids: np.ndarray
    counts: np.ndarray
    spans: np.ndarray
    sizes: np.ndarray

    def of(self, right: np.ndarray, starts: np.ndarray) -> Tokens:
        """The tokens of the words ``right``, which start at ``starts``."""
        chosen = np.zeros(len(self.counts), bool)
        chosen[right] = True
        held, counts = np.repeat(chosen, self.counts), self.counts[right]
        places = self.spans[held] + np.repeat(starts, counts)[:, None]
        places[np.cumsum(counts) - counts, 0] = starts
        return Tokens(self.ids[held], places[:, 0], places[:, 1], counts, np.cumsum(self.sizes[held]))


def _joined(texts: list[str]) -> list[int]:
    """The words, each with a space before it, that start a text of their own; the others can follow the word before them.

    White space at a word's edge could join the space between two words, so such a word stands alone.
    """
    edges = [i for i, text in enumerate(texts) if text[-1].isspace() or text[1:2].isspace()]
    size = np.cumsum([0, *map(len, texts)])[:-1] // _CHARS_PER_TEXT
    return sorted({*np.flatnonzero(np.diff(size, prepend=-1)).tolist(), *edges, *(i + 1 for i in edges if i + 1 < len(texts))})


def _encode(texts: list[str], first: list[int], encode: Callable[[list[str]], list[_Found]], known: list[bytes], left_out: int = 0) -> Encoded:
    """Encode words with a space before each, joined to longer texts that start with the words ``first``.

    If a longer text isn't given back byte by byte, its words are encoded alone.
    Spans leave out the first ``left_out`` characters of a text.
    """
    def right(text: str, ids: list[int]) -> bool:
        return b"".join([known[i] for i in ids]) == text.encode("utf-8", "surrogatepass")

    ends = [*first[1:], len(texts)]
    longer = ["".join(texts[begin:end]) for begin, end in zip(first, ends, strict=True)]
    places, found = [], []
    for begin, end, text, tokens in zip(first, ends, longer, encode(longer), strict=True):
        if right(text, tokens[0]):
            places.append(begin)
            found.append(tokens)
        elif end - begin > 1:
            for place, tokens in enumerate(encode(texts[begin:end]), begin):
                if right(texts[place], tokens[0]):
                    places.append(place)
                    found.append(tokens)

    starts = np.cumsum([0, *map(len, texts)])[:-1]
    ids = np.fromiter(chain.from_iterable(x for x, _ in found), np.int64)
    spans = np.fromiter(chain.from_iterable(chain.from_iterable(x for _, x in found)), np.int64, 2 * len(ids)).reshape(-1, 2)
    spans += np.repeat(starts[places] + left_out, [len(x) for x, _ in found])[:, None]
    word = np.searchsorted(starts, spans[:, 0], "right") - 1
    sizes = np.fromiter(map(len, known), np.int64, len(known))
    return Encoded(ids, np.bincount(word, minlength=len(texts)), spans - starts[word][:, None], sizes[ids])


def _both(size: int, some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For the whole numbers up to ``size``: whether each is in both arrays."""
    found, also = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
    found[some], also[others] = True, True
    return found & also


def align_words(words: list[str], pair: TokenizerPair) -> Alignment:
    """Align every word, each with a space before it.

    A word whose tokens don't give back its bytes has ``groups`` None and no tokens.
    """
    texts = [" " + w for w in words]
    first = list(range(len(texts))) if pair.over_spaces else _joined(texts)
    a_found, b_found = _encode(texts, first, pair.encode_a, pair.a_bytes), _encode(texts, first, pair.encode_b, pair.b_bytes, 1)
    right = np.flatnonzero((a_found.counts > 0) & (b_found.counts > 0))
    starts = np.cumsum([0, *[len(texts[i]) for i in right]])[:-1]
    a, b = a_found.of(right, starts), b_found.of(right, starts)

    codes = np.frombuffer("".join([texts[i] for i in right]).encode("utf-32-le", "surrogatepass"), np.uint32)
    place = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])
    cut = _both(place[-1], a.decoded, b.decoded)
    cut[place] = _both(len(codes), a.between_characters(), b.between_characters())
    cut[0] = False
    cuts = np.flatnonzero(cut)
    return _linked(len(words), right, a, b, np.searchsorted(cuts, a.decoded), np.searchsorted(cuts, b.decoded), len(cuts))


def align_all(words: list[str], pair: TokenizerPair) -> Alignment:
    """Align the words some at a time, as the libraries' results take far more memory than what is kept."""
    parts, first, size = [], 0, 0
    for place, word in enumerate(words, 1):
        size += len(word)
        if size >= _CHARS_PER_STEP or place == len(words):
            parts.append(align_words(words[first:place], pair))
            first, size = place, 0
    if not parts:
        parts = [align_words([], pair)]
    one = {name: np.concatenate([getattr(p, name) for p in parts]) for name in ("n_a", "n_b", "n_groups", "n_links", "pairs", "times")}
    links = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.links) for p in parts]))])
    return Alignment(**one, links=links, groups=[g for p in parts for g in p.groups])


def _linked(count: int, right: np.ndarray, a: Tokens, b: Tokens, a_group: np.ndarray, b_group: np.ndarray, groups: int) -> Alignment:
    word_of_a = np.repeat(right, a.counts)
    word_of_group = word_of_a[np.searchsorted(a_group, np.arange(groups))]
    in_a, in_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)

    def total(values: np.ndarray, where: np.ndarray = word_of_group) -> np.ndarray:
        return np.bincount(where, values, count).astype(np.int64)

    def distinct(ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        keys, times = np.unique(group * _B_IDS + ids, return_counts=True)
        sizes = np.bincount(keys // _B_IDS, minlength=groups)
        return keys % _B_IDS, times, sizes, np.cumsum(sizes) - sizes

    a_id, a_times, a_size, a_first = distinct(a.ids, a_group)
    b_id, b_times, b_size, b_first = distinct(b.ids, b_group)
    sizes = a_size * b_size
    group = np.repeat(np.arange(groups), sizes)
    number = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left, other = a_first[group] + number // b_size[group], b_first[group] + number % b_size[group]

    order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
    last = np.concatenate([np.diff(a_group, append=groups) != 0, np.diff(b_group, append=groups) != 0])
    ids = np.concatenate([a.ids, b.ids])
    known, number = np.unique(3 * ids + np.where(last, np.repeat([1, 2], [len(a.ids), len(b.ids)]), 0), return_inverse=True)
    parts = np.array([f"{i // 3}{',|;'[i % 3]}" for i in known.tolist()], object)[number[order]].tolist()
    ends = np.cumsum(a.counts + b.counts).tolist()
    texts: list[str | None] = [None] * count
    for word, begin, end in zip(right.tolist(), [0, *ends], ends, strict=False):
        texts[word] = "".join(parts[begin:end])[:-1]
    return Alignment(
        total(in_a), total(in_b), total(np.ones(groups)), total(in_a * in_b), texts,
        np.concatenate([[0], np.cumsum(total(sizes))]), a_id[left] * _B_IDS + b_id[other], a_times[left] * b_times[other])


def _per_document(values: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the words' ``values`` over each document."""
    sums = np.concatenate([[0], np.cumsum(values[codes])])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct whole numbers from 0 in ``values``, which get sorted; faster than numpy's hashing for many different ones."""
    values.sort()
    return values[np.diff(values, prepend=-1) != 0]


def _document_pairs(codes: np.ndarray, counts: np.ndarray, words: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's distinct pairs, where each link's pair stands among them, and how many documents have each."""
    pairs = _distinct(words.pairs.copy())
    place = np.searchsorted(pairs, words.pairs).astype(np.int32)
    found = np.zeros(len(pairs), np.int64)
    ends, first = np.cumsum(counts), 0
    while first < len(counts):
        begin = ends[first] - counts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + _WORDS_PER_STEP)))
        owner = np.repeat(np.arange(last - first), counts[first:last])
        held = _distinct(owner * len(words.groups) + codes[begin:ends[last - 1]])
        word = held % len(words.groups)
        sizes = words.links[word + 1] - words.links[word]
        at = runs(words.links[word], sizes)
        met = _distinct(np.repeat(held // len(words.groups), sizes) * len(pairs) + place[at]) if len(pairs) else at
        found += np.bincount(met % max(1, len(pairs)), minlength=len(pairs))
        first = last
    return pairs, place, found


def _aligned_blocks(docs: DataFrame, pair: TokenizerPair, document: str, text: str) -> DataFrame:
    """Per block the documents' figures, their words, the words' links and the documents that have each pair of ids."""
    id_type = docs.schema[document].dataType.simpleString()
    split = pair.splitter()
    figures = ["n_a", "n_b", "n_groups", "n_links"]

    def aligned(block: Block) -> pa.RecordBatch:
        words = align_all(block.pieces, pair)
        wrong = _per_document(np.array([g is None for g in words.groups], np.int64), block.codes, block.counts) > 0
        codes, counts = block.codes[np.repeat(~wrong, block.counts)], np.where(wrong, 0, block.counts)
        sums = [_per_document(getattr(words, name), codes, counts) for name in figures]
        ends = np.cumsum(counts).tolist()
        digests = [hashlib.sha256(";".join([words.groups[c] for c in codes[begin:end].tolist()]).encode()).hexdigest() if end > begin else ""
                   for begin, end in zip([0, *ends], ends, strict=False)]
        pairs, place, found = _document_pairs(codes, counts, words)
        return pa.RecordBatch.from_arrays([
            list_array(block.documents, [len(counts)]), *[list_array(pa.array(s), [len(s)]) for s in sums],
            pa.array([digests], pa.list_(pa.string())), *[list_array(pa.array(x.astype(np.int32)), [len(x)]) for x in (
                counts, codes, np.diff(words.links), place, words.times)],
            list_array(pa.array(pairs), [len(pairs)]), list_array(pa.array(found), [len(found)])],
            names=["documents", *figures, "digests", "counts", "codes", "links", "places", "times", "pairs", "found"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Nothing of a block is kept while the next one is gathered.
        yield from map(aligned, blocks(batches, split, _BLOCK_CHARS))

    return docs.select(F.col(f"`{document}`"), F.col(f"`{text}`")).mapInArrow(releasing(run), f"""documents array<{id_type}>,
        {", ".join(f"{name} array<bigint>" for name in figures)}, digests array<string>, counts array<int>, codes array<int>, links array<int>,
        places array<int>, times array<int>, pairs array<bigint>, found array<bigint>""")


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, document: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``groups``, the token ids between common cuts as ``a1,a2|b1;a3|b2,b3``.

    ``groups`` is empty for a NULL or empty text and for one that either
    tokenizer doesn't give back byte by byte.
    """
    pair = TokenizerPair(byte_level_file, piece_file)
    split = pair.splitter()
    id_type = docs.schema[document].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for block in blocks(batches, split, _BLOCK_CHARS):
            known = align_all(block.pieces, pair).groups
            ends = np.cumsum(block.counts).tolist()
            texts = ([known[c] for c in block.codes[begin:end]] for begin, end in zip([0, *ends], ends, strict=False))
            yield pa.RecordBatch.from_arrays(
                [block.documents, pa.array(["" if None in found else ";".join(found) for found in texts], pa.string())], names=["document", "groups"])

    return docs.select(F.col(f"`{document}`"), F.col(f"`{text}`")).mapInArrow(releasing(run), f"`{document}` {id_type}, groups string")


def alignment_report(docs: DataFrame, byte_level_file: str, piece_file: str, document: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document how its tokens align, and how common its links are over all documents.

    A link is an A and a B token in one group.  Its count is the number of
    documents that have a link with the same two ids; ``count_sum`` adds these
    counts over a document's links, and ``n_best`` counts the links with the
    highest count of their A id.  Texts without an alignment have zeros.  Every
    block of documents asks once for the counts of the pairs that it holds.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "alignment")
    _aligned_blocks(docs, TokenizerPair(byte_level_file, piece_file), document, text).withColumn(
        "block", F.monotonically_increasing_id()).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    held = blocks.select("block", F.explode(F.arrays_zip("pairs", "found")).alias("p")).select("block", "p.pairs", "p.found")
    total = held.groupBy("pairs").agg(F.sum("found").alias("count"))
    of_a = Window.partitionBy(F.expr(f"pairs div {_B_IDS}"))
    ranked = total.select("pairs", "count", (F.col("count") == F.max("count").over(of_a)).cast("long").alias("best"))
    answers = held.select("block", "pairs").join(ranked, "pairs").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("pairs", "count", "best"))).alias("answer"))
    # A block is one large row.  With as many partitions as blocks, few of them are sorted in one task.
    answered = blocks.drop("pairs", "found").repartition(max(1, blocks.count()), "block").join(answers, "block", "left").select(
        "block", "documents", "n_a", "n_b", "n_groups", "n_links", "digests", "counts", "codes", "links", "places", "times",
        F.col("answer.count").alias("count"), F.col("answer.best").alias("best"))

    def report(block: pa.Table) -> pa.Table:
        known = {name: block[name].chunk(0)[0].values for name in block.column_names[1:]}
        counts, codes, links, places, times = (known[name].to_numpy() for name in ("counts", "codes", "links", "places", "times"))
        word = np.repeat(np.arange(len(links)), links)
        sums = []
        for name in ("best", "count"):
            of_pair = known[name].to_numpy() if known[name] is not None else np.empty(0, np.int64)
            of_word = np.zeros(len(links), np.int64)
            np.add.at(of_word, word, of_pair[places] * times)
            sums.append(pa.array(_per_document(of_word, codes, counts)))
        return pa.Table.from_arrays([*[known[name] for name in ("documents", "n_a", "n_b", "n_groups", "n_links")], *sums, known["digests"]], names=[
            document, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    id_type = docs.schema[document].dataType.simpleString()
    # As a group of its own, a block reaches its worker alone, however many blocks a task has.
    return answered.groupBy("block").applyInArrow(report, f"""`{document}` {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint,
        n_best bigint, count_sum bigint, groups_sha256 string""")
