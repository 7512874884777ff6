"""Corpus operators against brute-force versions on small tables. All texts, keys and ids are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm.components import components
from riskframe.llm.contamination import build_index, contamination, search
from riskframe.llm.language import learn_languages, predict_language
from riskframe.llm.masking import mask_live_secrets
from riskframe.llm.near_dups import band_count, near_duplicates, odd_sketch, sketch_matcher
from riskframe.llm.neighbours import nearest_vectors
from riskframe.llm.packing import pack_documents, packing_plan
from riskframe.llm.quality import fit_quality, quality_of
from riskframe.llm.repeated_spans import remove_repeated_spans
from riskframe.llm.secrets import find_secrets
from riskframe.llm.token_store import read_tokens, write_tokens
from riskframe.llm.tokens import CachedTokenizer
from riskframe.llm.warc import read_archives, write_archives
from riskframe.session import new_output_path

DOCS = "doc_id long, text string, lang string, source string, node long, hash string"


def words(rng: random.Random, n: int, size: int = 3000) -> list[str]:
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def documents(spark, texts: dict | list):
    """A table with further columns whose names operators also use."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, f"s{(i or 0) % 7}", 1, "x") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def byte_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def word_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def groups_by_force(texts: dict[int, str | None], n: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * common >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    texts: dict[int, str | None] = {}
    for family in range(8):
        base = words(rng, rng.choice([1, 2, 3, 40, 120]))
        for copy in range(6):
            w = list(base)
            for _ in range(copy * len(w) // 40):
                w[rng.randrange(len(w))] = "changed"
            texts[family * 10 + copy + 1] = " ".join(w)
    texts |= {200: None, 201: "", 202: " \t\n", 203: "One  TWO\nthree", 204: "one two three"}
    got = near_duplicates(documents(spark, texts), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == groups_by_force(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_long_texts_at_the_threshold_pass_the_sketches():
    rng = np.random.default_rng(3)
    for _ in range(300):
        union = rng.integers(0, 1 << 64, 20_000, dtype=np.uint64)
        pair = [np.sort(union[:18_000]), np.sort(np.delete(union, np.s_[16_000:18_000]))]
        samples, sketches = zip(*map(odd_sketch, pair))
        bits = np.array([np.frombuffer(s, np.uint64) for s in sketches])
        assert sketch_matcher(0.8, np.array([18_000, 18_000]), np.array(samples), bits)(0, np.array([1])).all()
    assert all((1 - s ** 6) ** band_count(s) <= 1 / 80_000 for s in (0.5, 0.8, 0.85, 0.95))


def test_near_duplicates_of_repeated_rows_and_missing_ids(spark):
    text = "a b c d e f g"
    got = near_duplicates(documents(spark, [(5, text), (5, text), (3, text), (None, text)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (3, 3, True), (5, 3, False), (5, 3, False)]


def test_large_group_in_blocks(spark, monkeypatch):
    from riskframe.llm import near_dups
    monkeypatch.setattr(near_dups, "NODES_PER_BLOCK", 5)
    monkeypatch.setattr(near_dups, "SHINGLES_PER_BLOCK", 500)
    rng = random.Random(2)
    base = words(rng, 100)
    texts = {i: " ".join([*base, f"end{i}"]) for i in range(40)} | {90: " ".join(words(rng, 100))}
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == dict.fromkeys(range(40), 0) | {90: 90}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == dict.fromkeys(range(51), 0) | {100: 100, 101: 100}


def test_benchmark_windows(spark):
    rng = random.Random(3)
    item = words(rng, 20)
    docs = {
        1: " ".join(words(rng, 30) + item[2:17] + words(rng, 30)),
        2: " ".join(item[:12] + ["gap"] + item[12:]).upper(),
        3: "short one", 4: None, 5: "", 6: "a SHORT, one! " + " ".join(words(rng, 60)),
        7: " ".join(item[5:18]) + " " + " ".join(words(rng, 400)),
    }
    items = spark.createDataFrame([(10, " ".join(item)), (9, "short; one"), (8, None), (7, "")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated) for r in contamination(documents(spark, docs), items).collect()}
    assert got == {
        1: (75, 15, ["10"], True), 2: (21, 0, [], False), 3: (2, 2, ["9"], True), 4: (0, 0, [], False),
        5: (0, 0, [], False), 6: (63, 2, ["9"], False), 7: (413, 13, ["10"], False)}
    near = search(build_index(documents(spark, docs)), items, slop=1).where("size(items) > 0").collect()
    assert {r.doc_id for r in near} == {1, 2, 3, 6, 7}


def test_repeated_passages_stay_once(spark):
    rng = random.Random(4)

    def sentences(n: int) -> str:
        return " ".join(" ".join(words(rng, 9, 10**9)) + "." for _ in range(n))

    shared, own = sentences(6), {i: (sentences(4), sentences(3)) for i in range(1, 6)}
    texts = {i: f"{a} {shared} {b}" for i, (a, b) in own.items()} | {7: None, 8: "", 9: "Yes. No."}
    got = {r.doc_id: r for r in remove_repeated_spans(documents(spark, texts)).collect()}
    assert got[1].text == texts[1] and got[1].first_doc_ids == []
    for i in range(2, 6):
        assert got[i].text == f"{own[i][0]} {own[i][1]}" and got[i].n_removed == 6 and got[i].first_doc_ids == [1]
    assert (got[7].text, got[8].text, got[9].text) == (None, "", "Yes. No.")


def test_other_texts_under_one_id_keep_their_words(spark):
    rng = random.Random(5)
    shared, other = (" ".join(" ".join(words(rng, 10, 10**9)) + "." for _ in range(6)) for _ in range(2))
    rows = [(1, shared), (5, shared), (5, other), (5, other), (None, shared)]
    got = sorted((r.doc_id or 0, r.text) for r in remove_repeated_spans(documents(spark, rows)).collect())
    assert got == sorted([(1, shared), (5, ""), (5, other), (5, other), (0, shared)])


def test_any_long_passage_is_found(spark):
    rng = random.Random(8)
    texts = {}
    for k in range(60):
        shared = words(rng, 51, (1, 3, 10**9)[k % 3])
        if k % 2:
            shared[5 + k % 9::(19, 45)[k % 4 // 2]] = [f"{w}." for w in shared[5 + k % 9::(19, 45)[k % 4 // 2]]]
        for copy in (0, 100):
            before, after = (words(rng, rng.randrange(30), 10**9) for _ in range(2))
            texts[copy + k] = (" \n" if copy else " ").join([*before, *shared, *after])
    got = {r.doc_id: r for r in remove_repeated_spans(documents(spark, texts)).collect()}
    assert all(len(got[100 + k].text.split()) <= len(texts[100 + k].split()) - 20 for k in range(60))


def test_overlapping_repeats_leave_the_first(spark):
    got = {r.doc_id: r.text for r in remove_repeated_spans(documents(spark, {1: "la " * 90, 2: "la " * 70})).collect()}
    assert got == {1: "la " * 20, 2: ""}


def test_short_last_sentence_of_a_passage_goes_too(spark):
    rng = random.Random(9)
    shared = " ".join(" ".join(words(rng, n, 10**9)) + "." for n in (12, 12, 4))
    got = {r.doc_id: r.text for r in remove_repeated_spans(documents(spark, {
        1: f"One. {shared} Two more words.", 2: f"Three. {shared} Four others."})).collect()}
    assert got[2] == "Three. Four others."


def test_secret_spans_and_owners(spark):
    live, example, odd = "9f8e7d6c5b4a39281706", "AKIA" + "EXAMPLE0" * 2, "Zk3vQ9xT7bL2mN8pR4wY"
    texts = [(i, f"key {example} é") for i in range(1, 6)] + [
        (6, f'x API_KEY = "{live}" and token: short'), (7, None), (8, ""), (9, f"see {odd} here"), (9, f"see {odd} here")]
    docs = documents(spark, texts)
    got = find_secrets(docs, F.col("source"), F.col("source")).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    by = {r.doc_id: r for r in got}
    assert by[1].all_spans == "access:4:24" and not by[1].findings[0].live and by[1].findings[0].n_owners == 5
    assert by[6].base_spans == "assign:2:33,hex:13:33" and by[6].n_live == 2
    assert by[9].base_spans == "" and by[9].all_spans == "owned:4:24"
    assert by[7].findings == by[8].findings == []
    masked = {r.doc_id: r for r in mask_live_secrets(docs, F.col("source"), F.col("source")).collect()}
    assert masked[6].text == 'x [secret]" and token: short' and masked[1].text == texts[0][1] and masked[7].text is None
    assert masked[9].text == "see [secret] here" and masked[6].hash == "x"


def test_quality_model_on_unseen_texts(spark):
    rng = random.Random(5)
    good = {i: " ".join(words(rng, 60)).replace("w", "word") + "." for i in range(0, 300, 2)}
    bad = {i: " ".join(f"{w.upper()}!!" for w in words(rng, 60)) for i in range(1, 300, 2)}
    docs = documents(spark, good | bad | {900: None, 901: ""})
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(200)] + [(None, 1), (5, None), (777, 1)], "doc_id long, label int")
    model = fit_quality(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality_of(F.col("text"), model).alias("s")).collect()}
    assert all((got[i] >= 0.5) == (i % 2 == 0) for i in range(200, 300)) and got[900] == got[901] and 0 <= got[900] <= 1
    untaught = fit_quality(docs, labels.where("label = 1"))
    assert docs.select(quality_of(F.col("text"), untaught).alias("s")).where("s < 0.5").isEmpty()


def test_language_of_unseen_words(spark):
    rng = random.Random(6)
    parts = {"xx": ["ba", "do", "ki"], "yy": ["sch", "tz", "ung"]}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(parts[lang], k=rng.randrange(2, 7))) for _ in range(30))

    rows = [(i, text("xx" if i % 2 else "yy"), "xx" if i % 2 else "yy") for i in range(120)]
    rows += [(200, None, "xx"), (201, "", None), (202, "12 34 — !", "yy"), (203, "Ω", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in predict_language(docs, learn_languages(docs.where("doc_id < 60"))).collect()}
    assert all(got[i].lang_pred == rows[i][2] and 0.5 < got[i].score <= 1 for i in range(60, 120))
    assert [(got[i].lang_pred, got[i].score) for i in (200, 201, 202)] == [("und", 0.0)] * 3
    assert got[203].lang_pred in parts
    untaught = learn_languages(docs.where("lang = 'zz'"))
    assert predict_language(docs, untaught).where("lang_pred <> 'und'").isEmpty()


ODD_TEXTS = ["", "a  b", " a", "a ", "  ", "\n\n a\n b", "x\n\ny", "It's  don't\tno 'll  ", "é!?\n\n", "<|endoftext|> x",
             "naïve café's—“q”  \r\n z", "İstanbul ß≠ é! 12,345 x2", "\x1c \x1d a \x85 b", "word. \nNext\n", "日本語 text 😀!"]


def test_cached_ids_equal_the_tokenizers(byte_file, word_file):
    for path in (byte_file, word_file):
        plain, cached = Tokenizer.from_file(path), CachedTokenizer(path)
        plain.encode_special_tokens = True
        for text in ODD_TEXTS:
            assert np.frombuffer(cached.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_packing_is_whole_and_near_the_bound(spark, byte_file):
    rng = random.Random(7)
    docs = documents(spark, [(i, " ".join(words(rng, rng.choice([3, 20, 60, 700])))) for i in range(300)] + [(1, "again"), (900, None)])
    got = pack_documents(docs, byte_file, capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append((r.piece, r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert len(by_doc) == 301 and by_doc[900] == [(0, 0, 1)] and len(by_doc[1]) >= 2
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by_sequence) <= 1.03 * sum(r.length for r in got) / 256 + 1


def test_plan_matches_exhaustive_packing():
    def fewest(left: tuple[int, ...], room: tuple[int, ...] = ()) -> int:
        if not left:
            return len(room)
        first, rest = left[0], left[1:]
        options = [fewest(rest, (*room, 20 - first))]
        options += [fewest(rest, (*room[:k], r - first, *room[k + 1:])) for k, r in enumerate(room) if r >= first]
        return min(options)

    rng, extra = random.Random(8), 0
    for _ in range(60):
        lengths = [rng.randrange(1, 21) for _ in range(7)]
        plan = packing_plan({x: lengths.count(x) for x in lengths}, 20)
        best = fewest(tuple(sorted(lengths, reverse=True)))
        used = {int(s) for s in plan["sequence"]}
        extra += max(used) + 1 > best + 1
    assert extra == 0


def test_token_files_round_trip(spark, word_file):
    rng = random.Random(9)
    rows = [(i, " ".join(words(rng, rng.randrange(200)))) for i in rng.sample(range(-50, 5000), 200)] + [(6000, None), (6001, "")]
    path = new_output_path(spark, "tokens")
    write_tokens(documents(spark, rows), word_file, 2, path)
    got = {r.doc_id: r for r in read_tokens(spark, path).collect()}
    plain, start = Tokenizer.from_file(word_file), 0
    for i, text in sorted(rows):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_archives_round_trip(spark):
    rng = random.Random(10)
    long = "é" + " ".join(words(rng, 9000)) + "\r\n\r\nWARC/1.1\r\n"
    same = "x" * 1000
    rows = [(1, "http://a/\r\nEvil: 1", same), (2, None, same), (9, "http://b", same), (3, "http://c", "x" * 999), (4, "http://c", "x" * 999),
            (5, "http://d", long), (6, "http://e", None), (7, "http://f", ""), (8, "http://g", long[::-1]), (8, "http://g", long[::-1])]
    path = new_output_path(spark, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = defaultdict(list)
    for r in read_archives(spark, path).collect():
        got[r.page_id].append(r)
    assert sum(map(len, got.values())) == len(rows)
    for i, _, html in rows:
        payload = (html or "").encode()
        for r in got[i]:
            assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", 9) if i in (1, 2) else ("response", None))
            assert r.payload == (None if i in (1, 2) else payload)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(11)
    x = rng.standard_normal((1500, 16))
    x[7] = x[50]
    x[8] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] + [1.0] * 15), (2150, [None] + [1.0] * 15), (2200, [1.0, 2.0]), (2251, [2.0, 4.0]), (3, x[3].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        order = [k for k in np.lexsort([np.arange(1500), -(unit @ unit[q])]) if k != q][:5]
        hits += len(set(order) & set(found[q]))
    assert hits >= 0.95 * 150 and found[50][:2] == [7, 8]
    assert found[2200] == [2251] and not {2000, 2050, 2100, 2150} & set(found)


def test_repeated_rows_crowd_no_neighbour_out(spark):
    x = np.random.default_rng(12).standard_normal((40, 8))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(7, x[7].tolist(), "x")] * 200 + [(0, x[0].tolist(), "x")] * 200
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, size string").coalesce(1)
    got = [r.vec_id for r in nearest_vectors(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert got == (np.argsort(-(unit[1:] @ unit[0]))[:5] + 1).tolist()


def test_empty_tables(spark, byte_file, word_file):
    docs = documents(spark, {1: "a"}).where("doc_id is null")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicates(docs).isEmpty() and contamination(docs, items).isEmpty() and remove_repeated_spans(docs).isEmpty()
    assert not contamination(documents(spark, {1: "a"}), items).collect()[0].contaminated
    assert find_secrets(docs, F.col("source"), F.col("source")).isEmpty() and pack_documents(docs, byte_file).isEmpty()
    assert predict_language(docs, learn_languages(docs)).isEmpty() and nearest_vectors(vectors, vectors).isEmpty()
    tokens, archives = new_output_path(spark, "tokens"), new_output_path(spark, "archives")
    write_tokens(docs, word_file, 2, tokens)
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), archives)
    assert read_tokens(spark, tokens).isEmpty() and read_archives(spark, archives).isEmpty()
