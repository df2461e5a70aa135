"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.llm import chat, fingerprints, language, mixing, packing, private_data, quality, repeated_text, similarity_join, url_filter
from lakemart.llm.queries import tokenizer_file

WORDS = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, lang string, source string, taken string, size string"


def _text(rng, words, vocabulary="abcdefgh"):
    return " ".join("".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents with extra columns named like the operators' own: NULLs, empty, repeated and long texts."""
    rng = random.Random(3)
    texts = [_text(rng, n) for n in (1, 3, 4, 5, 6, 30, 200, 4000)]
    near = texts[6].split()
    texts += [" ".join([*near[:100], "changed", *near[101:]]), " ".join(near[:150]), texts[6], texts[6].upper(), "", " \n\t", None, "é𝒳ß " * 9]
    rows = [(i, t, ["en", None, "de"][i % 3], ["a", "b", None][i % 3], "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("doc_id < 0").checkpoint()


def test_similar_groups_match_brute_force(docs, empty):
    def shingles(text):
        words = re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    least = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    least[a] = min(least[a], least[b])
    got = [tuple(r) for r in similarity_join.similar_groups(docs).collect()]
    assert sorted(got) == sorted((r.doc_id, len(sets[r.doc_id]), least[r.doc_id]) for r in docs.collect())
    assert least[8] == 6 and least[11] == 6
    assert similarity_join.similar_groups(empty).count() == 0


def test_similar_groups_join_growing_and_shrinking_versions(spark):
    rng, versions = random.Random(6), {}
    for group in range(500):
        text = [f"{group}w{i}" for i in range(rng.randint(60, 110))]
        for number in range(12):
            at, size = rng.randint(0, len(text)), rng.randint(3, 25)
            text = text[:at] + [f"{group}v{number}w{i}" for i in range(size)] + text[at:] if rng.random() < 0.5 or len(text) < 50 else text[:at] + text[at + size :]
            versions[12 * group + number] = text
    sets = {d: {tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))} for d, t in versions.items()}
    least = {d: d for d in sets}
    for group in range(0, len(sets), 12):
        members = range(group, group + 12)
        for _ in members:
            for a in members:
                for b in members:
                    if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                        least[a] = min(least[a], least[b])
    rows = spark.createDataFrame([(d, " ".join(t)) for d, t in versions.items()], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similarity_join.similar_groups(rows).collect()} == least


def test_packing_holds_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = collections.Counter((r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in docs.collect())
    pieces = packing.pack_documents(docs, tokenizer_file(), sequence_length=64, group_tokens=3000).collect()
    sequences = collections.defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    for spans in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(spans)]).tolist()]
        assert [o for o, _ in sorted(spans)] == ends[:-1]
        assert ends[-1] == 64 or ends[-1] & (ends[-1] - 1) == 0
    whole = collections.defaultdict(dict)
    for p in pieces:
        whole[p.doc_id].setdefault(p.start, []).append(p.ids)
    single = {d: b"".join(parts[s][0] for s in sorted(parts)) for d, parts in whole.items() if d != 3}
    assert single == {d: ids for (d, ids), n in want.items() if n == 1}
    assert sum(p.length for p in pieces) == sum(len(ids) // 4 * n for (_, ids), n in want.items())
    assert packing.pack_documents(empty, tokenizer_file()).count() == 0


def test_first_fit_decreasing_matches_a_plain_scan():
    rng = random.Random(5)
    lengths = [rng.randint(1, 99) for _ in range(300)]
    bins, room = [], []
    for i in sorted(range(300), key=lambda i: (-lengths[i], i)):
        at = next((k for k, r in enumerate(room) if r >= lengths[i]), len(bins))
        if at == len(bins):
            bins.append([])
            room.append(100)
        bins[at].append(i)
        room[at] -= lengths[i]
    assert packing.first_fit_decreasing(lengths, 100) == bins
    assert packing.first_fit_decreasing([], 100) == []


def test_phrases_and_likeness(spark):
    def plain(text):
        seen, start, ends = set(), 0, []
        for end in range(1, len(text) + 1):
            if text[start:end] not in seen:
                seen.add(text[start:end])
                ends.append(end)
                start = end
        return ends

    rng = random.Random(1)
    texts = ["", "a", "aaaaaaa", "abababab", _text(rng, 900), _text(rng, 900, "rstuvwxy")]
    assert [fingerprints.phrase_ends(t) for t in texts] == [plain(t) for t in texts]
    half = texts[4][:2000]
    rows = spark.createDataFrame([(texts[4], half), (texts[4], texts[5]), (texts[4], texts[4]), ("", None), ("", "a")], "a string, b string")
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    alike = [r[0] for r in rows.select(a.alias("a"), b.alias("b")).select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert alike[0] > 0.4 and alike[1] < 0.1 and alike[2:] == [1.0, 1.0, 0.0]


def test_private_data_base_spans_masks_and_discoveries(spark, empty):
    # Made-up contact data.
    texts = ["write a.b@c.de_ or +1 (234) 555-1234, host 10.0.0.256 10.0.0.1", "card 4111 1111 1111 1111 x 4111111111111112", None, ""]
    texts += [f"word phone: +1 234 555 {1000 + i} end" for i in range(30)] + ["other phone: 234-555-77 end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = private_data.find_private_data(rows)
    got = {r.doc_id: ([(s.kind, s.value) for s in r.private_spans], r.masked) for r in found.withColumn(
        "masked", private_data.mask_spans(F.col("text"), F.col("private_spans"))).collect()}
    assert got[0] == ([("email", "a.b@c.de"), ("phone", "+1 (234) 555-1234"), ("ip", "10.0.0.1")], "write [EMAIL]_ or [PHONE], host 10.0.0.256 [IP]")
    assert got[1] == ([("card", "4111 1111 1111 1111")], "card [CARD] x 4111111111111112")
    assert got[2] == ([], None) and got[3] == ([], "")
    assert got[len(texts) - 1] == ([("phone", "234-555-77")], "other phone: [PHONE] end")
    assert private_data.find_private_data(empty).count() == 0


def test_identifiers_written_with_spaces_are_found_whole(spark):
    # Made-up phone numbers.
    texts = [f"word phone: +1 234 555 {1000 + i} end" for i in range(60)]
    wanted = {"my phone: 234 555 7712 stop": "234 555 7712", "a phone: (234) 555-7713, yes": "(234) 555-7713", "b phone: 234 555 7714 end": "234 555 7714",
              "c phone: 2345557715 12x": "2345557715", "sizes 12 345 6789 here": None, "d phone: " + "12 " * 5000: None}
    rows = spark.createDataFrame(list(enumerate([*texts, *wanted])), "doc_id long, text string")
    got = {r.text: [(s.kind, s.value, r.text[s.start : s.end]) for s in r.private_spans] for r in private_data.find_private_data(rows).collect()}
    assert {t: got[t] for t in wanted} == {t: [("phone", v, v)] if v else [] for t, v in wanted.items()}


def test_repeated_passages_go_once(spark, empty):
    passage = "This sentence has exactly seven words here. Another sentence follows it right after that."
    texts = [f"First. {passage} Own ending words stand here.", f"Quite another start stands here. {passage} Bye.", "Short one. Short one.", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_text.remove_repeated_text(rows).collect()}
    assert [got[i].text for i in (0, 2, 3, 4)] == [texts[0], texts[2], None, ""]
    assert passage not in got[1].text and got[1].text.startswith("Quite another start stands here.") and got[1].text.endswith("Bye.")
    assert [texts[1][s.start : s.end] for s in got[1].removed] == re.split(r"(?<=\.) ", passage)
    assert {s.first_doc for s in got[1].removed} == {0}
    assert repeated_text.remove_repeated_text(empty).count() == 0


def test_quality_cutoffs_keep_their_promise(spark, docs):
    for good, share in ((200, 0.05), (50, 0.2)):
        for k in range(0, 12):
            exact = sum(math.comb(good, i) * share**i * (1 - share) ** (good - i) for i in range(k + 1))
            assert quality.is_limited(k, good, share, 0.01) == (exact <= 0.01 and k < share * good)
    rng = random.Random(2)
    rows = [(i, " ".join(("w$$" if i % 10 == 0 else "word") + _text(rng, 1) + str(j) for j in range(60)), "en") for i in range(2000)]
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(2000)] + [(None, 1), (5, None)], "doc_id long, quality int")
    report = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()
    assert {r.doc_id for r in report if not r.kept} == set(range(0, 2000, 10))
    assert {r.doc_id for r in quality.quality_report(docs, labels.limit(0)).filter("kept").collect()} <= {6, 7, 8, 9, 10, 11}


def test_page_verdicts(spark):
    urls = ["http://X.Example.org/en/12?q", "http://example.org/en/2", "http://example.org/es/", "https://a.com/fr/1#x", "https://a.com/de/1",
            "http://notexample.orgx/en/1", None, "no address", "http://a.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.page_verdicts(pages).collect()}
    assert got[0] == ("x.example.org", "/en/12", "example.org/en/1", "block")
    assert [got[i][2:] for i in (1, 2, 3, 4)] == [("org/", "allow"), ("example.org/es/", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
    assert [got[i] for i in (5, 6, 7, 8)] == [("notexample.orgx", "/en/1", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.net", "", None, "allow")]
    blocked = spark.createDataFrame([(i, f"http://bad.com/de/{i}") for i in range(200)] + [(-1, "http://bad.com/en/1")], "page_id long, url string")
    assert url_filter.page_verdicts(blocked).filter("page_id = -1").first()["verdict"] == "block"
    assert url_filter.page_verdicts(pages.limit(0)).count() == 0


def test_chat_windows_round_trip(spark):
    # Made-up turns, some of which look like control strings.
    rng = random.Random(8)
    turns = [(1, 0, "system", "be <|end|> kind")]
    turns += [(1, i, ["assistant", "user"][i % 2], _text(rng, rng.randint(0, 30)) + rng.choice(["", "<|turn|>", r"<\|end|>", "</s>[INST]", "<", "["])) for i in range(1, 60)]
    turns += [(2, None, None, None), (2, 0, "assistant", "x"), (2, 0, "assistant", "x"), (None, 0, "user", "alone")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(rows, window_tokens=120, history_tokens=40).checkpoint()
    assert windows.filter("conv_id = 1").count() > 5
    assert windows.filter("conv_id = 1").filter(~F.col("text").startswith("<|turn|>system<|text|>")).count() == 0
    assert max(len(re.sub(r"<\|\w+\|>", " m ", r.text).split()) for r in windows.collect()) <= 240
    assert windows.filter("repeated > 1").count() > 0
    read = {r.conv_id: r for r in chat.read_windows(windows).collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [(r, t) for _, _, r, t in turns[:60]]
    assert read[1].learned == [t for _, _, r, t in turns[:60] if r == "assistant"]
    assert [(t.role, t.text) for t in read[2].turns] == [("assistant", "x"), ("assistant", "x"), ("", "")]
    assert read[None].learned == []


def test_chat_windows_are_filled(spark):
    # Made-up turns of given lengths.
    sizes = {1: [5, 1000, 900], 2: [1000, 900, 10, 1000, 900], 3: [1800, 100, 1800, 100], 4: [10, 3000, 10, 10], None: [1000, 900]}
    turns = [(c, i, ["user", "assistant"][i % 2] if c != 1 else ["system", "user", "assistant"][i], "w " * n) for c, ns in sizes.items() for i, n in enumerate(ns)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = collections.defaultdict(list)
    for r in chat.chat_windows(rows).orderBy("conv_id", "window").collect():
        got[r.conv_id].append((r.repeated, [len(re.findall(r"\bw\b", part)) for part in r.text.split("<|end|>")[:-1]]))
    assert got == {
        1: [(0, [5, 1000, 900])], None: [(0, [1000, 900])], 2: [(0, [1000, 900, 10]), (1, [10, 1000, 900])],
        3: [(0, [1800, 100]), (1, [100, 1800, 100])], 4: [(0, [10]), (0, [3000]), (0, [10, 10])]}


def test_chat_windows_count_long_words_and_scripts_without_spaces(spark):
    # Made-up turns: each text is one word or a few, but many tokens.
    turns = [(c, i, ["user", "assistant"][i % 2], text) for c, text in enumerate(["\u6c34" * 1000, "internationalization " * 250]) for i in range(4)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(rows).groupBy("conv_id").count().collect()
    assert {r.conv_id: r["count"] for r in windows} == {0: 4, 1: 4}


def test_language_on_held_out_texts(spark, docs):
    rng = random.Random(4)
    rows = [(i, _text(rng, 40, ["abcdeg", "abcdrs"][i % 2]), ["xx", "yy"][i % 2]) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language.language_prototypes(texts.filter("doc_id < 200"))
    judged = language.with_language(texts.filter("doc_id >= 200"), prototypes)
    assert judged.filter("lang = lang_pred AND lang_score BETWEEN 0 AND 1").count() >= 195
    unknown = {r.doc_id for r in language.with_language(docs, prototypes).filter("lang_pred = 'und'").collect()}
    assert unknown == {12, 13, 14}
    assert language.language_prototypes(texts.limit(0)) == {}
    assert language.with_language(docs, {}).filter("lang_pred <> 'und'").count() == 0


def test_language_of_a_very_long_first_text():
    # with single spaces no character is dropped, so the piece with its edge marks is longer than a block
    text = "a b " * (1 << 18) + "a"
    sums = language.TextVectors(64).sums([text, "a b a"], [0, 1], 2)
    assert sums[0] @ sums[1] > 0.9 * np.linalg.norm(sums[0]) * np.linalg.norm(sums[1]) > 0


def test_mix_reaches_its_targets(spark, docs, empty):
    # shares of 5, 2 and 1 in 450: a stops at 200, and b and NULL share the other 250 by 2 and 1
    assert mixing.source_targets({"a": 100, None: 100, "b": 100}) == {"a": 200.0, "b": pytest.approx(500 / 3), None: pytest.approx(250 / 3)}
    # p serves both sources, q only b: q's tokens must go to b so that p's can fill a before anything repeats
    flow = mixing.route_tokens({"p": (100, ["a", "b"]), "q": (100, ["b"])}, {"a": 100, "b": 100}, 2)
    assert flow == {"p": 100, "q": 100}
    report = mixing.mixed_documents_report(docs).collect()
    assert len(report) == docs.count()
    by_source = collections.defaultdict(lambda: [0, 0.0])
    sources = {r.doc_id: r.source for r in docs.collect()}
    for r in report:
        assert 0 <= r.taken <= 2 * r["size"]
        by_source[sources[r.doc_id]][0] += r.taken
        by_source[sources[r.doc_id]][1] = r.target
    assert all(abs(taken - target) <= 2 for taken, target in by_source.values())
    assert sorted(map(str, report)) == sorted(map(str, mixing.mixed_documents_report(docs.repartition(5)).collect()))
    assert mixing.mixed_documents_report(empty).count() == 0


def test_pipeline_on_odd_documents(spark, docs, empty):
    import corpus_pipeline

    rows = docs.withColumn("n_chars", F.length("text").cast("long"))
    for table in (rows, rows.filter("doc_id < 0")):
        current = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            current = stage(spark, current, "").checkpoint()
            assert current.columns == rows.columns
        pieces = corpus_pipeline.STAGES[-1][1](spark, current, "")
        assert (pieces.count() > 0) == (current.count() > 0)
