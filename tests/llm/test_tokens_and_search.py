"""Byte-pair encoding, token alignment and ranked search against the libraries, brute force and reference SQL."""

import hashlib
import pickle
import random
from collections import Counter, defaultdict

import duckdb
import pytest
import tiktoken

from lakemart.llm import byte_pairs, lexical_search, token_alignment
from lakemart.llm.queries import tokenizer_file
from tests.compare import spark_rows
from tests.conftest import data_dir

RANKS = tokenizer_file(name="byte_bpe_50k.tiktoken")
PAIR = tokenizer_file(name="byte_bpe_50k.json"), tokenizer_file(name="piece_bpe_32k.model")

# Made-up texts: white space of all kinds, several scripts, marker signs, special tokens' names and long runs.
ODD_TEXTS = [
    None, "", " ", "  ", "plain words", "plain words", " led", "trailed ", "it's 12 o'clock, they'll see", "a\n\n b\t c \r\n",
    "日本語 and ﷽ 𓀀𓀁 😀☃", "x ▁ y", "<|endoftext|> </s> <s>", "\xa0 　 é́ ﬁ", "a" * 3000, "é" * 700 + " " * 900 + "x", "word " * 30_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a missing id, a repeated row, and columns named like the operators' own."""
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "words without an id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, pieces string, groups string, rank int").repartition(3).checkpoint()


def test_encoding_equals_the_library_and_round_trips(docs):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.WORDS, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={})
    found = byte_pairs.encode_documents(docs, RANKS)
    decoded = found.select("doc_id", "token_ids", byte_pairs.decode_tokens(found["token_ids"], RANKS)).collect()
    assert Counter((i, tuple(ids), bytes(text)) for i, ids, text in decoded) == Counter(
        (i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in docs.select("doc_id", "text").collect())


def test_word_merges_equal_the_library_on_random_words(spark):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.WORDS, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={})
    rng = random.Random(5)
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for letters in ("ab", "aeinrst", "éèöß", "0123456789", "日本語中文", "-=*#") for _ in range(100)]
    encode = byte_pairs.word_encoder(byte_pairs.read_ranks(RANKS))
    table = spark.createDataFrame([(w,) for w in words], "word string")
    assert [list(r[0]) for r in table.select(encode(table["word"])).collect()] == [library.encode_ordinary(w) for w in words]


def test_encoding_keeps_documents_where_they_are(docs, capsys):
    byte_pairs.encode_documents(docs, RANKS).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan and "FileScan" not in plan


def _brute_force_alignment(rows, pair):
    """Groups, and for every document the pairs of ids that it links."""
    groups, links = [], []
    for _, text in rows:
        found, pairs = [], Counter()
        a, b = (pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)) if text else ([], [])
        if b"".join(pair.a_bytes[i] for i in a) == b"".join(pair.b_bytes[i] for i in b) == (" " + (text or "")).encode():
            ends, place = [], 0
            for side, known in ((a, pair.a_bytes), (b, pair.b_bytes)):
                place, reached = 0, []
                for i in side:
                    place += len(known[i])
                    reached.append(place)
                ends.append(reached)
            cuts = sorted(set(ends[0]) & set(ends[1]))
            for begin, end in zip([0, *cuts], cuts, strict=False):
                one, other = ([i for i, e in zip(side, reached, strict=True) if begin < e <= end] for side, reached in zip((a, b), ends, strict=True))
                found.append((one, other))
                pairs.update((x, y) for x in one for y in other)
        groups.append(found)
        links.append(pairs)
    return groups, links


def test_alignment_matches_brute_force(docs):
    rows = [(i, t) for i, t in docs.select("doc_id", "text").collect() if len(t or "") < 10_000]
    short = docs.filter("text IS NULL OR length(text) < 10000")
    groups, links = _brute_force_alignment(rows, token_alignment.TokenizerPair(*PAIR))
    shown = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found) for found in groups]
    assert spark_rows(token_alignment.align_tokens(short, *PAIR)) == Counter((i, s) for (i, _), s in zip(rows, shown, strict=True))

    documents = Counter(p for found in links for p in found)
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    expected = Counter(
        (i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(p.values()),
         sum(n for x, n in p.items() if documents[x] == best[x[0]]), sum(n * documents[x] for x, n in p.items()),
         hashlib.sha256(s.encode()).hexdigest() if s else "")
        for (i, _), g, p, s in zip(rows, groups, links, shown, strict=True))
    assert spark_rows(token_alignment.alignment_report(short, *PAIR)) == expected


def _reference_search(docs, items):
    con = duckdb.connect()
    for name, df in (("documents", docs), ("benchmark", items)):
        con.register(name, df.toArrow())
    return Counter(con.sql(lexical_search.BEST_DOCUMENTS_SQL).fetchall())


def test_ranked_search_matches_reference_sql_on_sample(spark):
    docs, items = (spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet") for name in ("documents", "benchmark"))
    found = spark_rows(lexical_search.ranked_search(docs, items))
    assert len(found) == 10 * items.count()
    assert found == spark_rows(lexical_search.ranked_search(docs.repartition(5), items, terms_per_pass=100)) == _reference_search(docs, items)


def test_ranked_search_handles_ties_and_odd_texts(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("Aa b c d e f g é 7 ...".split(), k=rng.randint(1, 12))) for _ in range(300)] + [None, "", "!?", "b " * 50_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score long").repartition(4)
    items = spark.createDataFrame([(1, "a b"), (2, "É é"), (3, None), (4, ""), (5, "zz"), (6, "b b C 7")], "item_id long, text string")
    assert spark_rows(lexical_search.ranked_search(docs, items)) == _reference_search(docs, items)
    repeated = docs.unionByName(docs.filter("doc_id = 1"))
    assert lexical_search.ranked_search(repeated, items).groupBy("item_id", "rank").count().filter("count > 1").isEmpty()


def test_empty_tables(docs, spark):
    empty = docs.filter("doc_id < 0")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert byte_pairs.encoding_report(empty, RANKS).isEmpty()
    assert token_alignment.alignment_report(empty, *PAIR).isEmpty()
    assert lexical_search.ranked_search(empty, items).isEmpty()
    assert lexical_search.ranked_search(docs, items.limit(0)).isEmpty()


def test_alignment_report_hands_over_one_block_at_a_time(docs, capsys):
    token_alignment.alignment_report(docs, *PAIR).explain()
    plan = capsys.readouterr().out
    assert "FlatMapGroupsInArrow" in plan and "MapInArrow" not in plan.replace("FlatMapGroupsInArrow", "")


def test_a_worker_loads_the_tokenizers_once():
    sent = pickle.dumps(token_alignment.TokenizerPair(*PAIR))
    assert pickle.loads(sent) is pickle.loads(sent)


def test_both_tokenizers_get_many_words_in_one_text():
    class Counting(token_alignment.TokenizerPair):
        texts = Counter()

        def encode_a(self, texts):
            self.texts["a"] += len(texts)
            return super().encode_a(texts)

        def encode_b(self, texts):
            self.texts["b"] += len(texts)
            return super().encode_b(texts)

    pair = Counting(*PAIR)
    words = [f"word{i}" for i in range(2000)]
    together = token_alignment.align_words(words, pair)
    assert 0 < pair.texts["a"] < 50 and 0 < pair.texts["b"] < 50
    assert together.groups == [token_alignment.align_words([w], pair).groups[0] for w in words]


def test_a_word_that_is_not_given_back_leaves_its_neighbours_alone():
    words = ["one", "▁", "two", " ", "x\n", "three", "a▁b", "▁four"]
    pair = token_alignment.TokenizerPair(*PAIR)
    groups = token_alignment.align_words(words, pair).groups
    assert groups == [token_alignment.align_words([w], pair).groups[0] for w in words]
    assert [g is None for g in groups] == ["▁" in w for w in words]
