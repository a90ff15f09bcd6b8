"""Packing, near duplicates, pieces, neighbours, archives, shards and the pipeline on small odd rows."""

import base64
import gzip
import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from blotter.llm import neighbours, packing, pieces, sharding, simhash, warc
from blotter.operators import components

SCHEMA = "doc_id long, text string, lang string, _row int"
BASE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree by a quiet river bank at dusk"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(1, None), (2, ""), (3, "one"), (3, "one"), (None, "ONE"), (5, BASE), (6, BASE.upper()), (7, BASE + " again"), (8, "x " * 9000)]
    return spark.createDataFrame([(i, t, "en", 0) for i, t in rows], SCHEMA)


def plain_fingerprint(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(links):
    """Root of each node: the smallest node reachable."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_near_duplicates_match_all_pairs(spark, tables_dir):
    found = simhash.near_duplicate_documents(spark, tables_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= 2)
    root = grouped((ids[a], ids[b]) for a, b in near)
    assert {r.doc_id: r.component_id for r in found} == {i: root[i] for i in ids}


def test_crowded_branches_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BRANCH_ROWS", 40)
    rng = np.random.default_rng(2)
    near = {int(rng.integers(1 << 62)) ^ sum(1 << int(b) for b in rng.choice(64, 2, replace=False)) for _ in range(300)}
    centre = 0x0123456789ABCDEF
    near |= {centre ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))) for _ in range(300)}
    values = np.array(sorted(near), np.uint64)
    signed = values.view(np.int64)
    found = simhash.close_fingerprints(spark.createDataFrame([(int(v),) for v in signed], "print long")).collect()
    pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= 2)
    want = grouped((int(signed[a]), int(signed[b])) for a, b in pairs)
    got = grouped([(r.a, r.b) for r in found] + [(int(v), int(v)) for v in signed])
    assert got == want


def test_one_of_each_group_stays(documents):
    kept = simhash.one_of_each(documents)
    assert kept.columns == documents.columns
    prints = {i: plain_fingerprint(t) for i, t in ((5, BASE), (7, BASE + " again"))}
    near = (prints[5] ^ prints[7]).bit_count() <= simhash.MAX_BITS
    assert sorted(r.doc_id for r in kept.collect()) == ([1, 3, 5, 8] if near else [1, 3, 5, 7, 8])


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    assert all(roots[i] == 0 for i in range(1, 61)) and roots[101] == 100


def test_packing_places_every_token_once(spark, documents):
    rng = np.random.default_rng(5)
    sizes = [(i, int(s)) for i, s in enumerate(rng.integers(1, 40000, 300))] + [(7, 5), (7, 5), (None, 9), (8, None), (9, 0)]
    rows = packing.pack(spark.createDataFrame(sizes, "doc_id long, size long")).collect()
    assert sum(r.size for r in rows) == sum(s or 0 for _, s in sizes)
    bins = defaultdict(list)
    for r in rows:
        bins[r.bin, r.bin_length].append((r.offset, r.size))
    assert len({b for b, _ in bins}) == len(bins)
    for (_, length), parts in bins.items():
        parts.sort()
        assert [o for o, _ in parts] == [sum(s for _, s in parts[:i]) for i in range(len(parts))]
        used = sum(s for _, s in parts)
        assert length == min(n for n in packing.SEQUENCE_LENGTHS if n >= used)
    assert sum(r.size for r in rows) > 0.9 * sum(n for _, n in bins)


def test_packed_texts_join_to_the_whole(documents):
    texts = defaultdict(str)
    for r in sorted(packing.packed_texts(documents).collect(), key=lambda r: (r.doc_id or 0, r.piece)):
        texts[r.doc_id] += r.text
    assert texts[8] == "x " * 9000 and texts[5] == BASE and texts[1] == "" and texts[3] == "oneone"


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_path):
    with open(model_path, "rb") as file:
        return pieces.Vocabulary.load(file.read())


def best_score(vocabulary, text):
    """The best segmentation's score over the whole text, without words or chunks."""
    best = [0.0]
    for end in range(1, len(text) + 1):
        options = [best[end - 1] + vocabulary.unknown]
        for start in range(max(0, end - vocabulary.longest), end):
            piece = vocabulary.pieces.get(text[start:end])
            if piece:
                options.append(best[start] + piece[1])
        best.append(max(options))
    return best[-1]


def test_pieces_are_the_best_segmentation(vocabulary):
    for text in ("", "  two  spaces ", "a\n\nb ▁ 𝄞é", BASE, "x" * 90, " " * 40):
        ids, score = vocabulary.encode(text)
        assert vocabulary.decode(ids) == text
        assert score == pytest.approx(best_score(vocabulary, text))


def test_words_are_segmented_once_for_all_texts(vocabulary, monkeypatch):
    texts = ["two words", "words " + "x" * 90 + " two", "", "other words\n"]
    want = [list(vocabulary.encode(t)[0]) for t in texts]
    segmented, segment = [], vocabulary._short_words
    monkeypatch.setattr(vocabulary, "_short_words", lambda words: segmented.extend(words) or segment(words))
    vocabulary._forget()
    assert [vocabulary.encode_all([t])[0].tolist() for t in texts] == want
    assert sorted(segmented) == sorted(set(segmented))
    monkeypatch.setattr(pieces, "KNOWN_WORDS", 1)  # words are forgotten before each text
    assert [vocabulary.encode_all([t])[0].tolist() for t in texts] == want


def test_chunked_texts_lose_nothing_to_their_edges(spark, model_path, vocabulary):
    texts = [None, "", BASE * 20, "internationalization" * 30, "a  b\n" * 100, "短い文" * 70]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(list)
    for r in sorted(pieces.encode(rows, model_path, chunk_chars=64).collect(), key=lambda r: (r.doc_id, r.chunk_no)):
        found[r.doc_id] += r.ids
    scores = {i: s for i, s in vocabulary.pieces.values()}
    for i, text in enumerate(texts):
        assert vocabulary.decode(found[i]) == (text or "")
        if i in (2, 3):  # texts without unknown characters: the ids give the score
            assert sum(scores[x] for x in found[i]) == pytest.approx(best_score(vocabulary, text))


def test_stored_documents_round_trip(spark, small_dir):
    encoded = pieces.encoded_documents(spark, small_dir)
    want = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id", "crc32(text) want")
    assert encoded.join(want, "doc_id").where("chunk_no = 0 and length(want) > 0 and text_crc32 <> want").count() == 0


def test_neighbours_reach_the_required_recall(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 16))
    points[100:600] = points[100]  # many copies of one vector
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(5001, None), (5002, []), (5003, [0.0] * 16), (5004, [None] * 16), (5005, [float("nan")] * 16), (5006, [1.0]), (None, rows[0][1])]
    found = defaultdict(list)
    for r in neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, vector array<double>"), "vec_id % 50 = 0").orderBy("rank").collect():
        found[r.query_id].append(r.vec_id)
        unit = points[[r.query_id, r.vec_id]]
        assert r.score == pytest.approx(unit[0] @ unit[1] / np.linalg.norm(unit[0]) / np.linalg.norm(unit[1]), abs=1e-12)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        want = np.lexsort((np.arange(3000), -scores))[:5].tolist()
        hits += len(set(want) & set(found[q]))
        assert len(found[q]) == 5
    assert hits >= 0.9 * 5 * 60
    assert found[150] == [100, 101, 102, 103, 104] and found[100] == [101, 102, 103, 104, 105]


@pytest.mark.parametrize("count", [50_000, 200_000, 800_000])
def test_neighbours_stay_in_reach_as_lists_grow_in_number(count):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((count, 64), dtype=np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    lists = count // neighbours.LIST_VECTORS + 1
    centroids = neighbours.Centroids.place(points[: neighbours.SAMPLED_FOR_LIST * lists].astype(np.float64), lists)
    scores = points[-100:] @ points.T
    scores[np.arange(100), np.arange(count - 100, count)] = -2
    nearest = np.argpartition(-scores, 5, axis=1)[:, :5].ravel()
    scanned, listed = np.zeros((100, lists), bool), np.zeros((500, lists), bool)
    scanned[centroids.near(points[-100:], neighbours.SCANNED_WITHIN)] = True
    listed[centroids.near(points[nearest], neighbours.LISTED_WITHIN)] = True
    assert (listed & np.repeat(scanned, 5, axis=0)).any(axis=1).mean() >= 0.9


def test_archives_give_back_every_page(spark, tmp_path):
    bodies = [None, "", "a", "a", "é" * 5000, "é" * 5000, "WARC/1.1\r\nWARC-Type: response\r\n\r\nx", "\r\n\r\n", "line\n" * 3000]
    pages = [(i, None if i == 2 else f"http://x.example/{i}\r\n", b) for i, b in enumerate(bodies)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    folder = str(tmp_path / "archive")
    warc.write_archives(spark.read.parquet(f"{tmp_path}/pages.parquet"), folder, chunk_chars=1000)
    chunks = warc.read_archives(spark, folder)
    assert chunks.where("chunked").count() == 5 + 15  # the two long payloads that are stored
    digests = {r.payload_digest for r in warc.describe_records(chunks).where("record_type <> 'revisit'").collect()}
    want = {base64.b32encode(hashlib.sha1((b or "").encode()).digest()).decode() for b in bodies}
    assert digests == want
    for r in warc.archived_pages(spark, str(tmp_path)).collect():
        body = (bodies[r.page_id] or "").encode()
        same = [i for i, b in enumerate(bodies) if (b or "").encode() == body]
        assert r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == max(same) else ("revisit", max(same)))


@pytest.mark.parametrize("suffix", ["warc", "warc.gz"])
def test_archives_of_other_writers(spark, tmp_path, suffix):
    # Made up for the test: records with binary, nested and blank content, in one file of several gzip members.
    inner = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    bodies = [b"", b"\r\n\r\n\r\n", inner, bytes(range(256)) * 3000, b"\n", b"plain"]
    pack = gzip.compress if suffix.endswith("gz") else bytes
    with open(tmp_path / f"other.{suffix}", "wb") as file:
        file.write(pack(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:info>\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"))
        for i, body in enumerate(bodies):
            block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body
            head = f"WARC/1.0\r\ncontent-length:{len(block)}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:{i}>\r\nContent-Type: application/http; msgtype=response\r\n\r\n"
            file.write(pack(head.encode() + block + b"\r\n\r\n"))
    chunks = warc.read_archives(spark, str(tmp_path), chunk_bytes=1000).where("record_type = 'response'")
    found = defaultdict(bytes)
    for r in chunks.orderBy("record_id", "chunk_no").collect():
        assert len(r.payload) <= 1000
        found[r.record_id] += r.payload
    assert found == {f"<urn:x:{i}>": body for i, body in enumerate(bodies)}
    digests = {r.record_id: (r.payload_bytes, r.payload_digest) for r in warc.describe_records(chunks).collect()}
    assert digests == {k: (len(b), base64.b32encode(hashlib.sha1(b).digest()).decode()) for k, b in found.items()}


def test_shards_are_even_gapless_and_keep_groups(spark):
    groups = [0] * 700 + [i // 3 for i in range(3, 1500)] + [None] * 3
    rows = spark.createDataFrame([(i % 900, g) for i, g in enumerate(groups)], "doc_id long, group long")
    shards = defaultdict(list)
    together = defaultdict(set)
    for r in sharding.assign_shards(rows).collect():
        shards[r.shard].append(r.slot)
        together[r.group].add(r.shard)
    assert sum(map(len, shards.values())) == len(groups)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sum(len(s) > 1 for s in together.values()) < 0.1 * len(together)


def test_pipeline_keeps_clean_documents_once(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    total = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    ids = packed.select("doc_id").distinct().count()
    assert 0.75 * total < ids <= total
    assert packed.where("text rlike 'token = \"?[0-9a-f]{24}'").count() == 0


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    queries = [packing.packed_documents, simhash.near_duplicate_documents, pieces.encoded_documents, neighbours.nearest_embeddings,
               warc.archived_pages, sharding.sharded_documents, corpus_pipeline.run]
    for query in queries:
        assert query(spark, str(tmp_path)).count() == 0


def test_equal_cosines_go_to_the_smallest_ids(spark):
    # Vectors of equal direction and different length, and vectors at equal angles.
    rows = [(i, [1.0, 0.0, float(2 ** (i % 7)), 0.0]) for i in range(40, 80)]
    rows += [(i, [0.0] * i + [1.0] + [0.0] * (63 - i)) for i in range(40)]
    rows = [(i, (v + [0.0] * 60)[:64]) for i, v in rows]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = neighbours.nearest(vectors, "vec_id = 30").orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 1, 2, 3, 4]
