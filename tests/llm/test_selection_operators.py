"""Whitening, importance resampling and decontamination against plain versions, odd rows included."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from blotter.llm import decontamination, eigenvectors, resampling, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("size, wanted", [(5, 32), (64, 32), (200, 10)])
def test_eigenvectors_reach_double_precision(size, wanted):
    rng = np.random.default_rng(size)
    rows = rng.standard_normal((3 * size, size))
    matrix = rows.T @ rows
    values, vectors = eigenvectors.leading_eigenvectors(lambda block: matrix @ block, size, wanted)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:wanted], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() <= 2e-13 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_corrections_solve_the_projected_equations():
    rng = np.random.default_rng(4)
    matrix = rng.standard_normal((12, 12))
    matrix += matrix.T
    space = np.linalg.qr(rng.standard_normal((12, 3)))[0]
    right, shifts = rng.standard_normal((12, 4)), np.array([0.1, 0.5, -1.0, 3.0])
    found = eigenvectors.minres(lambda block: matrix @ block, shifts, right, space, 9)
    outside = np.eye(12) - space @ space.T
    assert np.allclose(outside @ (matrix @ found - shifts * found), outside @ right, atol=1e-9)
    assert np.allclose(space.T @ found, 0, atol=1e-12)


def whole_numbers(vectors):
    return np.floor(64 * np.stack(vectors).astype(np.float64)) + 1_000_000


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_whitening_matches_a_full_decomposition(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found = whitening.whitened_embeddings(spark, tables).toPandas()
    table = spark.read.parquet(f"{tables}/embeddings.parquet").toPandas()
    usable = [v is not None and np.isfinite(np.array(v, np.float64)).all() for v in table["embedding"]]
    table = table[usable]
    x = whole_numbers(table["embedding"])
    n, sums = len(x), x.sum(axis=0).astype(np.int64)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    deviation = ((n * x.astype(np.int64) - sums) ** 2).sum(axis=1)
    order = np.lexsort((deviation, table["vec_id"]))
    assert len(found) == 32 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for k, rows in found.groupby("component"):
        rows = rows.sort_values(["vec_id", "deviation"])
        assert (rows["deviation"].to_numpy() == deviation[order]).all()
        assert np.isclose(rows["explained"].iloc[0], values[k - 1] / values.sum(), rtol=1e-10)
        want = ((x - sums / n) @ vectors[:, k - 1] / np.sqrt(values[k - 1]))[order]
        got = rows["whitened"].to_numpy()
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-7


def test_whitening_leaves_out_unusable_vectors_and_directions(spark):
    rows = [(1, [0.0, 1.0, 2.0]), (2, [1.0, 1.0, 2.0]), (2, [1.0, 1.0, 2.0]), (3, [1.0, 5.0, 2.0]), (None, [3.0, 0.5, 2.0]),
            (4, None), (5, []), (6, [1.0, None, 2.0]), (7, [1.0, float("nan"), 2.0]), (8, [1.0, float("inf"), 2.0]), (9, [1.0])]
    stored = whitening.in_steps(spark.createDataFrame(rows, "vec_id long, vector array<double>"))
    assert sorted(r.vec_id or 0 for r in stored.collect()) == [0, 1, 2, 2, 3]
    model = whitening.fit(stored)
    assert len(model.values) == 2  # the third entry never changes
    assert whitening.identity_error(stored, model) < 1e-12
    assert all(len(r.whitened) == 2 for r in whitening.whitened(stored, model).collect())
    equal = whitening.in_steps(spark.createDataFrame([(1, [2.0, 3.0])] * 3, "vec_id long, vector array<double>"))
    assert len(whitening.fit(equal).values) == 0
    assert whitening.fit(stored.limit(0)) is None


def plain_draw(documents, target, percent=10, least_words=20):
    def features(text):
        return [zlib.crc32(w.encode()) % 10_000 for w in words(text)]

    each = [features(t) for _, t in documents]
    corpus, wanted = Counter(b for f in each for b in f), Counter(b for t in target for b in features(t))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    rows = []
    for (i, _), found in zip(documents, each):
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        draw = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = place
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_resampling_matches_a_plain_draw(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found = resampling.resampled_documents(spark, tables).collect()
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    assert sorted(map(tuple, found), key=str) == plain_draw(documents, target)


def test_joined_texts_share_no_features():
    texts = ["One two\nthree", None, "", "--", "three ONE", "\n", "é1 é1"]
    found, features, n_words = resampling.hashed_features(texts, longest=3, buckets=1 << 31)
    want = [
        [" ".join(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)]
        for w in map(words, texts)
    ]
    assert features.tolist() == [len(w) for w in want] and n_words.tolist() == [len(words(t)) for t in texts]
    parts = np.split(found, np.cumsum(features)[:-1])
    for got, runs in zip(parts, want):
        assert sorted(got.tolist()) == sorted(zlib.crc32(r.encode()) % (1 << 31) for r in runs)


def test_resampling_of_odd_and_empty_tables(spark):
    schema = "doc_id long, text string, score int"
    rows = [(1, None, 0), (2, "", 0), (3, "a " * 30, 0), (3, "a " * 30, 0), (None, "b " * 30, 0)]
    target = spark.createDataFrame([(0, "a b c")], "item_id int, text string")
    draw = resampling.Draw(percent=100)
    found = resampling.resampled(spark.createDataFrame(rows, schema), target, draw).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 0, 1, 2, 3]
    assert resampling.resampled(spark.createDataFrame([], schema), target, draw).count() == 0
    assert len(resampling.resampled(spark.createDataFrame(rows, schema), target.limit(0), draw).collect()) == 5


def plain_overlap(documents, items, window=10):
    windows = {}
    for i, text in items:
        w = words(text)
        size = min(window, len(w))
        for at in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[at : at + size]), set()).add(i)
    sizes, out = {len(w) for w in windows}, []
    for i, text in documents:
        w, hit, ids = words(text), set(), set()
        for size in sizes:
            for at in range(len(w) - size + 1):
                found = windows.get(tuple(w[at : at + size]))
                if found:
                    hit.update(range(at, at + size))
                    ids |= found
        names = sorted(str(x) for x in ids if x is not None)
        out.append((i, len(w), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder, block_words", [("tables_dir", 200_000), ("odd_dir", 200_000), ("odd_dir", 300)])
def test_decontamination_matches_a_plain_search(spark, request, monkeypatch, folder, block_words):
    tables = request.getfixturevalue(folder)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    found = decontamination.contaminated_documents(spark, tables).collect()
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    assert sorted(map(tuple, found), key=str) == plain_overlap(documents, items)


def test_automaton_matches_every_window():
    rnd = random.Random(1)
    for _ in range(300):
        items = {" ".join(rnd.choices("abc"[: rnd.randint(1, 3)], k=rnd.randint(1, 9))) for _ in range(rnd.randint(0, 6))}
        items, window = sorted(items), rnd.randint(1, 5)
        automaton = decontamination.Automaton([i.encode().split() for i in items], window)
        for _ in range(5):
            text = " ".join(rnd.choices("abcd", k=rnd.randint(0, 20)))
            starts, ends, found = automaton.repeats(text.encode().split())
            _, _, n_hit, n_items, digest, _ = plain_overlap([(0, text)], list(enumerate(items)), window)[0]
            assert (ends - starts).sum() == n_hit and len(found) == n_items
            assert hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest() == digest


def test_passages_are_cut_out(spark):
    items = spark.createDataFrame([(1, "one two three"), (2, None), (None, "x y z"), (3, "")], "item_id int, text string")
    rows = [(1, "Hello, One (two) three! Bye for now"), (1, None), (2, "one two three"), (2, ""), (3, "a b c d X-y z"), (3, "one two")]
    documents = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id int, text string, spans int")
    clean = decontamination.without_items(documents, items)
    assert clean.columns == documents.columns
    assert sorted(map(str, (r.text for r in clean.collect()))) == sorted(["Hello, ! Bye for now", "None", "", "a b c d ", "one two"])
    assert decontamination.without_items(documents, items.limit(0)).count() == 6
    assert decontamination.without_items(documents.limit(0), items).count() == 0
