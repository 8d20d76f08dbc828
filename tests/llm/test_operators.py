import hashlib
import os

import numpy as np
import pytest

from carelens.llm import (jobs, language_mix, licenses, minhash, packing, phrase_fingerprint, piece_sampling, quantised_neighbours, token_matrix, toxicity, warc)

LONG = " ".join(f"w{i}" for i in range(40))

# Invented documents: copies, a near copy, blank, NULL, repeated and very long rows, and a clashing column name.
ROWS = [(1, LONG), (2, LONG), (3, LONG.upper() + " more"), (4, "something else entirely here"), (5, ""), (6, None), (7, " \n"), (8, "one"), (9, "ONE"),
        (10, "Released under the MIT License.\nmore text"), (None, LONG), (10, "Released under the MIT License.\nmore text"), (12, "x" * 100_000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in ROWS], "doc_id long, text string, component long").repartition(3)


def test_near_duplicates(spark, docs):
    got = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in minhash.near_duplicates(docs, width=3, threshold="0.85").collect()}
    assert got == {(1, 38): (1, True), (2, 38): (1, False), (3, 39): (1, False), (4, 2): (4, True), (5, 0): (5, True), (6, 0): (6, True), (7, 0): (7, True),
                   (8, 1): (8, True), (9, 1): (8, False), (10, 5): (10, True), (None, 38): (1, False), (12, 1): (12, True)}
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_archives_round_trip(spark):
    page = "<p>" + "é" * 60
    rows = [(4, "http://a.org/x", page), (2, "http://a.org/x", page), (3, None, page), (5, "http://b.org/", "short"), (6, "http://b.org/", "short"), (7, "http://c.org/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    index = warc.build_index(warc.write_archives(pages))
    got = {r.page_id: r for r in warc.read_captures(warc.find_captures(index, pages.select("url"))).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        2: ("response", None), 3: ("revisit", 2), 4: ("revisit", 2), 5: ("response", None), 6: ("response", None), 7: ("response", None)}
    assert all(got[i].payload_digest == hashlib.sha256((h or "").encode()).hexdigest() and got[i].payload_bytes == len((h or "").encode()) for i, _, h in rows)
    assert {r.page_id for r in warc.read_captures(warc.find_captures(index, spark.createDataFrame([("http://a.org/x",), ("http://none/",)], "u string"))).collect()} == {2, 4}


def test_license_notices(spark, docs):
    assert [tuple(r)[:4] for r in licenses.license_notices(docs).collect()] == [(10, 1, "MIT", 1.0)]


def test_license_texts_across_lines_and_inside_text(spark):
    # Invented surroundings of real licence texts.
    read = lambda name: (licenses.TEXTS / f"{name}.txt").read_text()
    gpl = dict(licenses.NOTICES)["GPL-3.0-or-later"]
    prose = " ".join(f"word{i}" for i in range(300))
    rows = [(1, "Copyright 2020 Somebody\n\n" + read("MIT")), (2, f"{prose}\n{read('BSD-3-Clause')}\n{prose}"), (3, read("BSD-2-Clause")),
            (4, f"{prose} {' '.join(gpl.split())} {prose}"), (5, f"{prose}\nReleased under\nthe MIT\nLicense.\n{prose}"), (6, read("GPL-3.0-only")),
            (7, f"{prose} Released under the MIT License. Licensed under CC BY 4.0. {prose}"), (8, prose), (9, "Released under the MIT")]
    found = {}
    for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, []).append((r.license, r.line_no))
    assert {i: sorted(f) for i, f in found.items()} == {
        1: [("MIT", 3)], 2: [("BSD-3-Clause", 2)], 3: [("BSD-2-Clause", 1)], 4: [("GPL-3.0-or-later", 1)], 5: [("MIT", 2)],
        6: [("GPL-3.0-only", 1), ("GPL-3.0-or-later", 637)], 7: [("CC-BY-4.0", 1), ("MIT", 1)], 9: [("MIT", 1)]}


def test_text_to_pieces_tokens_and_rows(spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    model, vocabulary = os.path.join(folder, "piece_bpe_32k.model"), os.path.join(folder, "byte_bpe_50k.json")
    pieces = piece_sampling.sampled_pieces(docs, model).collect()
    assert sorted(piece_sampling.decode_pieces(r.piece_ids, model) for r in pieces) == sorted(t or "" for _, t in ROWS)
    packed = packing.pack_sequences(docs, vocabulary, max_tokens=64).toPandas()
    totals = packed.groupby("sequence_id").length.sum()
    assert (totals <= 64).all() and all(n & (n - 1) == 0 for n in totals)
    assert packed.length.sum() == packed[packed.start == 0].doc_tokens.sum()
    rows = token_matrix.token_rows(docs, vocabulary, width=32).collect()
    assert sum(r.cu_seqlens[-1] for r in rows) == packed.length.sum()
    for r in rows:
        assert len(r.input_ids) == 128 and all(np.frombuffer(r.position_ids, "<u4")[s] == 0 for s in r.cu_seqlens[:-1])


def test_languages_and_toxicity(spark, docs):
    # Made-up training sentences; "blockhead" and "dimwit" stand for insults.
    plain = ["the weather was fine and we walked home", "we had bread and tea with them"]
    rude = ["you blockhead the weather was dimwit fine", "we had bread you dimwit blockhead"]
    rows = [(f"{t} {i}", int(k)) for i in range(30) for k, ts in enumerate((plain, rude)) for t in ts]
    score = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    new = spark.createDataFrame([(1, "they walked home with bread"), (2, "oh you dimwit blockhead go home"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score(new).collect()}
    assert got[2] > 0.7 > 0.3 > max(got[1], got[3])
    assert {r.score for r in toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic int"))(new).collect()} == {0.0}
    model = language_mix.fit_languages(spark.createDataFrame([("en", " ".join(plain)), ("de", "der hund und die katze waren dort"), (None, "x")], "lang string, text string"))
    found = {r.doc_id: r.lang_pred for r in language_mix.document_languages(new, model).collect()}
    assert found == {1: "en", 2: "en", 3: "und"}


def test_toxicity_counts_rare_markers_and_fits_few_rows(spark):
    # Made-up sentences; "blockhead" stands for a common insult and "lackwit" for one that few documents have.
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("aeioumnst"), 6)) for _ in range(300)]
    filler = lambda: " ".join(rng.choice(words, rng.integers(0, 20)))
    rows = [(filler() + " blockhead", 1) for i in range(400)] + [(filler() + " lackwit", 1) for i in range(25)] + [(filler(), 0) for _ in range(900)]
    score = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    new = spark.createDataFrame([(1, filler() + " lackwit"), (2, filler()), (2, filler()), (None, ""), (5, None)], "doc_id long, text string")
    got = [(r.doc_id, r.score > 0.7) for r in score(new).collect()]
    assert sorted(got, key=str) == [(1, True), (2, False), (2, False), (5, False), (None, False)]
    assert score(new.limit(0)).collect() == []
    for texts in (("a", "b"), ("c", "d"), ("e", "f"), ("g", "h"), ("i", "k")):
        few = toxicity.fit_toxicity(spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, toxic int"))
        assert all(0 <= r.score <= 1 for r in few(new).collect())


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 16))
    vectors = [(i, int(i % 2), (base[rng.integers(12)] + rng.normal(scale=0.07, size=16)).tolist()) for i in range(200)]
    vectors += [(200, 0, vectors[0][2]), (201, None, vectors[0][2]), (202, 0, [0.0] * 16), (203, 0, None), (204, 0, [float("nan")] * 16), (205, 0, [None] * 16)]
    df = spark.createDataFrame(vectors, "vec_id long, label int, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in quantised_neighbours.near_duplicate_vectors(df).collect()}
    x = np.array([v[2] for v in vectors[:201]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([v[1] for v in vectors[:201]])
    links = (x @ x.T >= 0.98) & (label[:, None] == label) & ~np.eye(201, dtype=bool)
    root = np.arange(201)
    for _ in range(201):
        root = np.array([min(root[i], *root[links[i]]) if links[i].any() else root[i] for i in range(201)])
    assert links.any() and got == {i: (int(links[i].sum()), int(root[i])) for i in range(201)} | {i: (0, i) for i in range(201, 206)}


def test_embeddings_of_every_length_link(spark, monkeypatch):
    # Made-up vectors of three lengths under one label; with a small sample, rare lengths have no quantiser.
    rng = np.random.default_rng(5)
    rows = [(i, 0, rng.normal(size=16).tolist()) for i in range(50)]
    for width, first in ((16, 100), (8, 200), (3, 300)):
        x = rng.normal(size=width)
        rows += [(first, 0, x.tolist()), (first + 1, 0, x.tolist()), (first + 2, 0, (x * 2 + 0.001).tolist())]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(2)
    for size in (quantised_neighbours.SAMPLE_ROWS, 5):
        monkeypatch.setattr(quantised_neighbours, "SAMPLE_ROWS", size)
        got = {r.vec_id: (r.n_links, r.component_id) for r in quantised_neighbours.near_duplicate_vectors(df).collect() if r.vec_id >= 100}
        assert got == {first + k: (2, first) for first in (100, 200, 300) for k in range(3)}
    nothing = quantised_neighbours.near_duplicate_vectors(df.where("vec_id < 0")).collect()
    assert nothing == []


def test_fingerprints_of_edited_texts(spark):
    texts = {i: " ".join(hashlib.md5(f"{i}-{k}".encode()).hexdigest()[:6] for k in range(100)) for i in range(20)} | {20: "", 21: "ab"}
    got = {r.doc_id: r for r in phrase_fingerprint.document_fingerprints(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for i, text in texts.items():
        n = len(text) // 4
        edited = text[:len(text) - n] + texts[(i + 1) % 22][:n]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        assert i > 18 or got[i].near_edited > 0.35 > 0.15 > got[i].near_next


def test_held_out_languages(spark, sf01):
    docs = jobs.read_table(spark, sf01, "documents").select("doc_id", "lang")
    held = jobs.document_languages(spark, sf01).where("held_out").join(docs, "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.95 * held.count()
