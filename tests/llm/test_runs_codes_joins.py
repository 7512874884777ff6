"""Periodic runs, vector codes and exact set joins against plain versions. All texts and vectors are made up."""

from __future__ import annotations

import glob
import math
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import set_join
from riskframe.llm.jobs import coded_vectors, linked_documents
from riskframe.llm.periodic_runs import find_runs, periodic_runs
from riskframe.llm.set_join import join_similar, linking_edges, part_keys
from riskframe.llm.storage import likely_rows
from riskframe.llm.vector_codes import fit_codes, reassign, squared_distances
from riskframe.session import shared_dir


def runs_by_force(w: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((a, b, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(rng.randrange(1, 6)):
            n = rng.choice([0, 1, 5, 7, 20, 60, 150])
            w = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(n)]
            if n and rng.random() < 0.5:
                a = rng.randrange(n)
                p = 1 + (n - a) // rng.randrange(3, 11)
                w = [w[a + (i - a) % p] if i >= a else w[i] for i in range(n)]
            texts.append(w)
        got = zip(*(x.tolist() for x in find_runs(np.array(sum(texts, []), np.int64), np.array([len(w) for w in texts]))))
        starts = np.cumsum([0, *map(len, texts)]).tolist()
        assert list(got) == [(a + s, b + s, q) for s, w in zip(starts, texts) for a, b, q in runs_by_force(w)]


def test_text_without_cubes_has_no_runs():
    # such sequences defeat simple rolling hashes
    parities = np.array([i.bit_count() & 1 for i in range(1 << 14)])
    assert not len(find_runs(parities, np.array([len(parities)]))[0])


def test_collapsed_texts_of_odd_rows(spark):
    rows = [(1, "Aa aa aa aa aa aa aa  end", "x"), (1, "Aa aa aa aa aa aa aa  end", "x"), (None, "b c\tb c b c b c b\né", "y"), (3, None, None),
            (4, " \n", "z"), (5, "x " * 300_000, "long"), (6, "a a a a a", "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    one = (1, [(1, 6, 1)], "Aa aa end")
    assert got == sorted([one, one, (None, [(0, 9, 2)], "b c é"), (3, [], ""), (4, [], ""), (5, [(0, 300_000, 1)], "x"),
                          (6, [], "a a a a a")], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0


def codes_by_force(numbers: np.ndarray, parts: int, k: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, errors and codebooks, comparing every part with every entry in every round."""
    points = numbers.reshape(len(numbers), parts, -1).transpose(1, 0, 2)
    books = points[:, :k].copy()
    for step in range(rounds + 1):
        distance = ((points[:, :, None] - books[:, None]) ** 2).sum(3)
        codes = distance.argmin(2)
        if step == rounds:
            return codes.T, distance.min(2).sum(0), books
        for p in range(parts):
            for e in range(books.shape[1]):
                chosen = points[p][codes[p] == e]
                if len(chosen):
                    books[p, e] = chosen.sum(0) // len(chosen)


def test_vector_codes_equal_full_comparison(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 16)) / 5).astype(np.float32)
    vectors[500:520] = vectors[3]  # equal vectors: ties
    odd = [(9001, None), (9002, [None] + [0.0] * 15), (9003, [math.nan] * 16), (9004, [math.inf] * 16), (9005, [1e30] * 16),
           (9006, []), (9007, [1.0] * 8), (9008, [1.0] * 15)]
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)] + [(i, v, 1, "x") for i, v in odd]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    coded, books = fit_codes(df.repartition(5), "label", parts=4)
    codes, errors, expected = codes_by_force(np.floor(vectors.astype(float) * 4096).astype(np.int64), 4, 16, 6)
    got = sorted(coded.collect())
    assert (books == expected).all()
    assert [(r.vec_id, r.label, list(r.code), r.error) for r in got] == [
        (i, i % 3 or None, c.tolist(), e) for i, (c, e) in enumerate(zip(codes, errors))]


@pytest.mark.parametrize("n", [0, 1, 5])
def test_codes_of_few_vectors(spark, n):
    rows = [(i, [float(i)] * 8) for i in range(n)]
    coded, books = fit_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted((r.vec_id, list(r.code), r.error) for r in coded.collect()) == [(i, [i] * 8, 0) for i in range(n)]
    assert books.shape == (8, n, 1)


def test_most_parts_keep_their_entry_unseen():
    rng = np.random.default_rng(2)
    points = (rng.integers(0, 12, (4000, 1)) * 5000 + rng.integers(0, 900, (4000, 8))).astype(np.int64)
    book = points[:16].copy()
    near, low, _, needed = reassign(points, book, np.zeros(16), np.zeros((4000, 5), int), np.zeros((4000, 5), np.float32), 4)
    assert (needed == 5).all()
    moved = book + rng.integers(-3, 4, book.shape)
    shift = np.sqrt(((moved - book) ** 2).sum(1))
    after, _, own, needed = reassign(points, moved, shift, near, low, 2)
    exact = squared_distances(points, moved[None])
    assert (after[:, 0] == exact.argmin(1)).all() and (own == exact.min(1)).all()
    assert (needed == 0).mean() > 0.5


def test_coded_vectors_of_a_table(spark, sf_small):
    rows = coded_vectors(spark, sf_small).collect()
    by_label: dict = {}
    for r in rows:
        by_label[r.label_error] = by_label.get(r.label_error, 0) + r.error
    assert all(total % one == 0 for one, total in by_label.items())
    assert {len(r.code) for r in rows} == {16} and len({r.codebooks_sha256 for r in rows}) == 1


def similar_sets(rng, percent: int) -> list[np.ndarray]:
    sets = []
    for _ in range(rng.integers(1, 4)):
        base = rng.integers(0, 1 << 64, int(rng.choice([1, 5, 9, 10, 12, 20, 30, 60, 200])), dtype=np.uint64)
        for _ in range(rng.integers(1, 9)):
            k = int(len(base) * rng.choice([0, 0.03, 0.05, 0.08, 0.1, 0.2])) + rng.integers(0, 2)
            new = rng.integers(0, 1 << 64, k * rng.integers(0, 2), dtype=np.uint64)
            s = np.unique(np.concatenate([base[k:], new]))
            if len(s):
                sets.append(s)
    return sets or [np.arange(3, dtype=np.uint64)]


def classes(n: int, edges) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_links_within_a_group_equal_all_pairs():
    rng = np.random.default_rng(3)
    for _ in range(300):
        percent = int(rng.choice([60, 80, 90, 95]))
        sets = similar_sets(rng, percent)
        keys = [set(part_keys(s, percent).tolist()) for s in sets]
        edges = set()
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                common = len(np.intersect1d(one, other))
                if 100 * common >= percent * (len(one) + len(other) - common):
                    edges.add((b, a))
                    assert keys[a] & keys[b] or (len(one) == common == len(other))
        found = {(min(e), max(e)) for e in linking_edges(sets, percent)}
        assert found <= edges and classes(len(sets), found) == classes(len(sets), edges)


def documents_by_force(texts: dict[int, str | None], n: int, percent: int) -> dict[int, int]:
    sets = []
    for text in texts.values():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set())
    edges = [(b, a) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if x and 100 * len(x & y) >= percent * len(x | y)]
    ids = list(texts)
    return {ids[i]: ids[c] for i, c in enumerate(classes(len(ids), edges))}


@pytest.mark.parametrize("block", [500_000, 600])
def test_joined_documents_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(set_join, "SHINGLES_PER_BLOCK", block)
    rng = random.Random(4)
    texts: dict[int, str | None] = {}
    for family in range(6):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([2, 12, 40, 120]))]
        for copy in range(30):
            w = list(base)
            for _ in range(rng.randrange(1 + len(w) // 25)):
                w[rng.randrange(len(w))] = f"new{rng.randrange(4)}"
            texts[family * 100 + copy] = " ".join(w)
    texts |= {900: None, 901: "", 902: " \t\n", 903: "One  TWO\nthree", 904: "one two three"}
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in texts.items()], "doc_id long, text string, node long, keys string")
    got = {r.doc_id: r.component_id for r in join_similar(docs, words=3, percent=90).collect()}
    assert got == documents_by_force(texts, 3, 90)


def test_a_join_leaves_no_keys_and_no_shuffle_files_behind(spark):
    def keys() -> set[str]:
        tables = glob.glob(f"{shared_dir(spark)}/llm/*")
        return {t for t in tables if "keys" in spark.read.parquet(t).columns}

    def shuffled() -> int:
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum("shuffle_" in blocks.apply(i).getName() for i in range(blocks.size()))

    before, files = keys(), shuffled()
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.sequence(F.col("id") % 7, F.lit(40))).alias("text"))
    joined = join_similar(docs, words=3, percent=90)
    for _ in range(50):  # Spark deletes them shortly after each query
        if shuffled() <= files:
            break
        time.sleep(0.2)
    assert keys() == before and shuffled() <= files
    assert joined.count() == 60


def test_joined_documents_with_repeated_rows_and_missing_ids(spark):
    one, other = "a b c d e f g", "q r s t u v w x y"
    docs = spark.createDataFrame([(5, one), (5, one), (3, one), (None, one), (7, other), (3, other)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in join_similar(docs).collect()), key=str)
    assert got == sorted([(5, 3, 3), (5, 3, 3), (3, 3, 3), (None, 3, None), (7, 5, 3), (3, 5, 3)], key=str)
    assert join_similar(docs.limit(0)).count() == 0


def test_linked_documents_of_a_table(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").orderBy("doc_id").collect()}
    assert {r.doc_id: r.component_id for r in linked_documents(spark, sf_small).collect()} == documents_by_force(texts, 3, 90)


def test_likely_rows_keep_all_wanted(spark):
    df = spark.range(50_000).withColumn("_bits", F.lit("x"))
    wanted = spark.range(0, 50_000, 7).select((F.col("id") * 1).alias("other"))
    got = {r.id for r in likely_rows(df, "id", wanted).collect()}
    assert got >= set(range(0, 50_000, 7)) and len(got) < 12_000
    assert likely_rows(df, "id", wanted.limit(0)).count() == 0
